"""Tests for ML jobs: holdout quality, label leakage and degenerate training data."""

import json
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when
from linkrank.learning import page_models
from linkrank.learning.features import page_features
from linkrank.plans.lineage import store
from linkrank.plans.skew import ROWS_PER_PIECE_SETTING
from tests import awkward_site
from tests.frames import make_links_df, read_text_lines, collect_sorted_tuples


def read_report(folder):
    (line,) = read_text_lines(folder)
    return json.loads(line)


def compute_pairwise_auc(positive_scores, negative_scores):
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


@pytest.fixture(scope="module")
def features(spark):
    return store(page_features(make_links_df(spark, awkward_site.links())))


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


def test_holdout_labels_do_not_leak_into_saved_model(features, tmp_path):
    def with_labels(holdout_label):
        label = when(col("page_id") % 4 == 0, holdout_label).when(
            col("page_id") % 3 == 0, "spam"
        )
        return features.withColumn("review_label", label.otherwise("good"))

    def predict_scores(model):
        return dict(model.transform(features).select("page_id", "spam_score").collect())

    page_models.fit_spam_model(with_labels("good")).save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert predict_scores(loaded_model) == pytest.approx(
        predict_scores(page_models.fit_spam_model(with_labels("spam")))
    )


def test_single_class_training_data_yields_constant_scores(features):
    pages = features.withColumn(
        "review_label", when(col("page_id") % 4 == 0, "spam").otherwise("good")
    )
    assert (
        page_models.fit_spam_model(pages)
        .transform(pages)
        .select("spam_score")
        .distinct()
        .count()
        == 1
    )
