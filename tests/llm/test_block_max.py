import numpy as np
import pytest

from linkrank.llm import block_max
from linkrank.llm.arrays import sizes_to_offsets
from linkrank.llm.block_max import BlockMaxIndex, SparseRows

VOCAB_SIZE = 40


def random_vectors(seed, count):
    """Generate random vectors with Zipf-like term frequencies, as in natural language."""
    rng = np.random.default_rng(seed)
    return rng.random((count, VOCAB_SIZE)) * (
        rng.random((count, VOCAB_SIZE)) < 0.8 / np.arange(1, VOCAB_SIZE + 1)
    )


def to_sparse_rows(vectors):
    rows, terms = np.nonzero(vectors)
    return SparseRows(
        terms, vectors[rows, terms], sizes_to_offsets((vectors > 0).sum(axis=1))
    )


@pytest.fixture(autouse=True)
def small_chunks(monkeypatch):
    monkeypatch.setattr(block_max, "BOUNDS_AT_ONCE", 5000)


@pytest.mark.parametrize("block_size", [1, 4, 16, 1000])
@pytest.mark.parametrize("n_items", [0, 1, 300])
def test_threshold_search_matches_brute_force(block_size, n_items):
    items = random_vectors(1, n_items)
    queries = random_vectors(2, 200)
    thresholds = np.linspace(0.01, 1.5, 200)
    hits = BlockMaxIndex(to_sparse_rows(items), VOCAB_SIZE, block_size).above(
        to_sparse_rows(queries), thresholds
    )
    scores = queries @ items.T
    actual = np.zeros((200, n_items))
    np.add.at(actual, (hits.queries, hits.items), hits.scores)
    assert actual == pytest.approx(scores * (scores >= thresholds[:, None]))


@pytest.mark.parametrize("block_size", [2, 16])
def test_nearest_neighbors_match_brute_force(block_size):
    items = random_vectors(3, 300)
    queries = random_vectors(4, 200)
    copy_counts = np.arange(300) % 3 + 1
    items[100:110] = items[200]
    hits = BlockMaxIndex(to_sparse_rows(items), VOCAB_SIZE, block_size).nearest(
        to_sparse_rows(queries), 7, copy_counts
    )
    for query, scores in enumerate((queries @ items.T).round(12)):
        ranked = [
            item for item in np.argsort(-scores, kind="stable") if scores[item] > 0
        ]
        expected = [
            item
            for rank, item in enumerate(ranked)
            if copy_counts[ranked[:rank]].sum() < 7
        ]
        assert list(hits.items[hits.queries == query]) == expected
