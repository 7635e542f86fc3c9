"""Linear models that score link spam and predict traffic from page features.

Both are MLlib pipelines, saved and loaded as ``PipelineModel``. Held-out pages are excluded from training.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log1p, var_pop

from linkrank.learning.evaluation import area_under_roc, is_held_out
from linkrank.learning.features import FEATURES

REGULARIZATION = 1e-3

# Cap on predicted log visits, set above any realistic value. Keeps extreme extrapolations finite.
MAX_LOG_VISITS = 50


def _fit(pages: DataFrame, family: str, output_expr: str) -> PipelineModel:
    """Fit a model of ``label`` on the training split, or a constant if there are fewer than two distinct labels."""
    training = pages.filter(~is_held_out()).dropna(subset="label").persist()
    try:
        min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            stages = [
                SQLTransformer(
                    statement=f"SELECT *, DOUBLE({min_label or 0.0}) AS prediction FROM __THIS__"
                )
            ]
        else:
            stages = [
                VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                GeneralizedLinearRegression(family=family, regParam=REGULARIZATION),
            ]
        return Pipeline(
            stages=[
                *stages,
                SQLTransformer(statement=f"SELECT *, {output_expr} FROM __THIS__"),
            ]
        ).fit(training)
    finally:
        training.unpersist()


def fit_spam_model(pages: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``review_label`` on the page features. The model adds ``spam_score``."""
    labeled = pages.withColumn("label", (col("review_label") == "spam").cast("double"))
    return _fit(labeled, "binomial", "prediction AS spam_score")


def evaluate_spam_model(predictions: DataFrame) -> dict[str, float | None]:
    """Return the number of labeled held-out pages and the ROC AUC on them."""
    held_out = predictions.filter(is_held_out()).dropna(subset="review_label")
    return {
        "held_out_pages": held_out.count(),
        "area_under_roc": area_under_roc(
            held_out, "spam_score", col("review_label") == "spam"
        ),
    }


def fit_traffic_model(pages: DataFrame) -> PipelineModel:
    """Fit a regression of ln(1 + ``visit_count``) on the page features. The model adds ``predicted_visits``."""
    output_expr = (
        f"expm1(least(greatest(prediction, 0), {MAX_LOG_VISITS})) AS predicted_visits"
    )
    return _fit(
        pages.withColumn("label", log1p("visit_count")), "gaussian", output_expr
    )


def evaluate_traffic_model(predictions: DataFrame) -> dict[str, float | None]:
    """Return the held-out mean squared error of ln(1 + visits) for the model and the best constant baseline."""
    actual = log1p("visit_count")
    metrics = predictions.filter(is_held_out()).agg(
        count("*").alias("held_out_pages"),
        avg((log1p("predicted_visits") - actual) ** 2).alias("error"),
        var_pop(actual).alias("constant_error"),
    )
    return metrics.first().asDict()
