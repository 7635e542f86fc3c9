import numpy as np
import pytest

from linkrank.llm.attention import GatedAttention
from linkrank.llm.quality import (
    QUALITY_THRESHOLD,
    PASSAGE_WORDS,
    fit_quality,
    passage_features,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_packed_texts,
    make_docs_df,
    to_sorted_tuples,
    make_labels_df,
    words,
)


def make_document(doc_id):
    """Build a six-passage document, corrupting one passage if ``doc_id`` is odd."""
    passages = [words(f"{doc_id} {i}", PASSAGE_WORDS) for i in range(6)]
    if doc_id % 2:
        passages[doc_id // 2 % 6] = [f"{word}$$$" for word in passages[0]]
    return " ".join(word for passage in passages for word in passage)


DOCS = [(doc_id, make_document(doc_id)) for doc_id in range(300)]
LABELS = [(doc_id, 1 - doc_id % 2) for doc_id in range(200)] + [
    (None, 1),
    (201, None),
    (9001, 0),
    (9008, 1),
]


@pytest.fixture(scope="module")
def network(spark):
    return fit_quality(
        make_docs_df(spark, DOCS + EDGE_CASE_ROWS),
        make_labels_df(spark, LABELS),
        max_passages=1000,
        steps=400,
    )


def test_learns_to_locate_corrupted_passage_from_document_labels(spark, network):
    for row in score_quality(make_docs_df(spark, DOCS[200:]), network).collect():
        assert (row.score >= QUALITY_THRESHOLD) == (row.doc_id % 2 == 0)
        if row.doc_id % 2:
            assert row.attention[row.doc_id // 2 % 6] > 0.5


def test_scores_edge_case_rows_without_truncation(spark, network):
    scored = score_quality(make_docs_df(spark, EDGE_CASE_ROWS), network).collect()
    passage_counts = (
        (doc_id, max(1, -(-len((text or "").split()) // PASSAGE_WORDS)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert to_sorted_tuples(
        (row.doc_id, len(row.attention)) for row in scored
    ) == to_sorted_tuples(passage_counts)
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1, abs=1e-4)
        for row in scored
    )
    assert score_quality(make_docs_df(spark, []), network).collect() == []


def test_empty_training_set_gives_scores_of_one_half(spark):
    network = fit_quality(make_docs_df(spark, []), make_labels_df(spark, []))
    assert list(
        network.forward(
            *passage_features(to_packed_texts(["", "a text"]))
        ).probabilities
    ) == [0.5, 0.5]


def test_features_do_not_depend_on_other_texts_in_batch():
    texts = [make_document(1), "", " la la la ", "la", make_document(2)]
    unbatched_features = [
        passage_features(to_packed_texts([text]))[0] for text in texts
    ]
    assert np.array_equal(
        passage_features(to_packed_texts(texts))[0], np.vstack(unbatched_features)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention(5)
    network.weights = {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in network.weights.items()
    }
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(name, delta):
        network.weights[name] += delta
        probabilities = network.forward(features, offsets).probabilities
        network.weights[name] -= delta
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in network.gradients(features, offsets, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)
