import math
import random
from collections import Counter

import numpy as np
import pytest

from linkrank.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_packed_texts,
    make_docs_df,
    to_sorted_tuples,
    make_labels_df,
    make_text,
)

# Synthetic toxic words, short enough to be unchanged by stemming.
TOXIC_WORDS = ["grumk", "zlork", "fnurb", "qwex", "blyx"]
FILLER_WORDS = [f"w{i}" for i in range(400)]


def make_document(doc_id):
    rng = random.Random(doc_id)
    tokens = rng.choices(FILLER_WORDS, k=rng.randint(20, 300))
    if doc_id % 5 == 0:
        tokens += rng.choices(TOXIC_WORDS, k=rng.randint(2, 5))
    # Add a common word with a significant but weak correlation with the toxic label.
    tokens += ["you"] * (rng.random() < (0.9 if doc_id % 5 == 0 else 0.5))
    return " ".join(rng.sample(tokens, len(tokens)))


DOCS = [(doc_id, make_document(doc_id)) for doc_id in range(900)]
NEAR_DUPLICATES = [
    (doc_id, f"{make_text('copied', 80)} grumk zlork n{doc_id}")
    for doc_id in range(1000, 1040)
]
LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)] + [
    (doc_id, 1) for doc_id, _ in NEAR_DUPLICATES
]
EDGE_CASE_LABELS = [
    (None, 1),
    (601, None),
    (602, 7),
    (603, 0),
    (603, 1),
    (0, 1),
    (123456, 1),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        make_docs_df(spark, DOCS + NEAR_DUPLICATES),
        make_labels_df(spark, LABELS + EDGE_CASE_LABELS),
    )


@pytest.fixture(scope="module")
def held_out(spark, model):
    return score_toxicity(make_docs_df(spark, DOCS[600:]), model).collect()


def test_held_out_predictions_are_correct_and_confident(held_out):
    assert all(
        (row.score >= TOXICITY_THRESHOLD) == (row.doc_id % 5 == 0) for row in held_out
    )
    assert (
        np.mean([(row.score - (row.doc_id % 5 == 0)) ** 2 for row in held_out]) < 0.01
    )


def test_vocabulary_excludes_common_words_and_filler_from_toxic_near_duplicates(model):
    assert len(model.vocabulary) == len(TOXIC_WORDS)
    assert model.score(to_packed_texts([make_text("copied", 80)]))[0] < 0.1


def test_evidence_lists_nearest_neighbors_by_cosine_similarity(held_out):
    def count_terms(text):
        return Counter(
            word if word in TOXIC_WORDS else "other" for word in text.split()
        )

    doc_frequencies = Counter(
        term for _, text in DOCS + NEAR_DUPLICATES for term in count_terms(text)
    )
    idf = {
        term: 1 + math.log((1 + len(DOCS + NEAR_DUPLICATES)) / (1 + count))
        for term, count in doc_frequencies.items()
    }

    def compute_tfidf(text):
        term_counts = count_terms(text)
        weights = np.array(
            [
                (
                    (1 + math.log(term_counts[term])) * idf[term]
                    if term_counts[term]
                    else 0
                )
                for term in idf
            ]
        )
        return weights / np.linalg.norm(weights)

    train_vectors = np.array([compute_tfidf(text) for _, text in DOCS[:600]])
    for row in held_out:
        cosines = train_vectors @ compute_tfidf(DOCS[row.doc_id][1])
        neighbors = [entry for entry in row.evidence if int(entry.example_id) < 600]
        assert [entry.cosine for entry in neighbors] == pytest.approx(
            [cosines[int(entry.example_id)] for entry in neighbors]
        )
        assert neighbors[0].cosine == pytest.approx(cosines.max())
        assert len(set(cosines[cosines > neighbors[-1].cosine + 1e-9].round(9))) < len(
            neighbors
        )


def test_scores_edge_case_rows_without_truncation(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{make_text('long', 50_000)} {'GRUMK, Zlork! fnurb ' * 300}"),
    ]
    scored = score_toxicity(
        make_docs_df(spark, rows), model, carry=["doc_id", "score"]
    ).collect()
    predictions = [(row.doc_id, row.score >= TOXICITY_THRESHOLD) for row in scored]
    assert to_sorted_tuples(predictions) == to_sorted_tuples(
        (doc_id, doc_id == 1) for doc_id, _ in rows
    )
    assert all(
        0 < row.score < 0.1 and not row.evidence
        for row in scored
        if row.doc_id in (9001, 9002, 9003)
    )
    assert score_toxicity(make_docs_df(spark, []), model).collect() == []


def check_unfit(spark, rows, labels, low, high):
    model = fit_toxicity(
        make_docs_df(spark, EDGE_CASE_ROWS[:rows]), make_labels_df(spark, labels)
    )
    assert all(
        low <= score <= high
        for score in model.score(to_packed_texts(["", "some words"]))[0]
    )


@pytest.mark.parametrize(
    ("rows", "labels", "low", "high"),
    [(0, [], 0.5, 0.5), (99, [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS], 0, 0.2)],
)
def test_fits_empty_or_all_negative_training_set(in_parallel, rows, labels, low, high):
    in_parallel(check_unfit)
