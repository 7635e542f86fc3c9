import random
import re
from itertools import combinations

import numpy as np
import pytest

from linkrank.llm import hyperminhash, near_dedup
from linkrank.llm.arrays import sizes_to_offsets
from linkrank.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from linkrank.llm.words import Hashes
from linkrank.session import scoped_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    to_sorted_tuples,
    make_text,
    words,
)


def brute_force_dedup(rows, shingle_size, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_percent * len(shingles[left] | shingles[right]):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(tokens, num_edits, rng):
    edited = list(tokens)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] += rng.choice("xy")
    return edited


def make_near_duplicate_clusters():
    """Build a cluster near the Jaccard threshold, a chain with dissimilar ends, and pairs at and just below the threshold."""
    rng = random.Random(3)
    base_tokens = words("crowd", 120)
    numbered_tokens = [f"w{i}" for i in range(102)]
    texts = [
        apply_random_edits(base_tokens, rng.randint(1, 6), rng) for _ in range(150)
    ]
    texts += [words("chain", 400)[start : start + 100] for start in range(0, 200, 6)]
    texts += [
        numbered_tokens,
        numbered_tokens[:87],
        [f"{word}!" for word in numbered_tokens],
        [f"{word}!" for word in numbered_tokens[:86]],
    ]
    texts = [" ".join(text) for text in texts] + [
        make_text(seed, 50) for seed in range(30)
    ]
    texts += ["Two Words", "two\twords", "two", "ÄB", "äb", "", "", None, None]
    rng.shuffle(texts)
    return list(enumerate(texts))


CASES = {
    "one block": (make_near_duplicate_clusters(), 3, 85, 400_000),
    "many blocks": (make_near_duplicate_clusters(), 3, 85, 8_000),
    "five words": (make_near_duplicate_clusters(), 5, 80, 20_000),
    "no rows": ([], 5, 80, 400_000),
}


def check_case(spark, case):
    rows, shingle_size, threshold_percent, block_shingles = CASES[case]
    result_df = near_duplicate_groups(
        make_docs_df(spark, rows), shingle_size, threshold_percent / 100, block_shingles
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute_force_dedup(rows, shingle_size, threshold_percent)
    )


@pytest.mark.parametrize("case", CASES)
def test_matches_brute_force(in_parallel, case):
    in_parallel(check_case)


def test_matches_brute_force_when_candidates_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("linkrank.plans.skew.MAX_BROADCAST_IDS", 0)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        check_case(spark, "many blocks")


def test_cluster_below_threshold_avoids_pairwise_comparison(spark, monkeypatch):
    """The templated texts are 80% similar, so they share LSH bands, but each has too many unique words to match."""
    row_counts = []
    original_meetings = near_dedup._meetings
    monkeypatch.setattr(
        near_dedup,
        "_meetings",
        lambda df: row_counts.append(original_meetings(df).count())
        or original_meetings(df),
    )
    rows = [
        (doc_id, f"{make_text('template', 82)} {make_text(doc_id, 10)}")
        for doc_id in range(1000)
    ]
    rows += [(1000 + doc_id, f"{text} again") for doc_id, text in rows[:10]]
    duplicates_df = near_duplicate_groups(
        make_docs_df(spark, rows), 3, 0.85, block_shingles=30_000
    ).filter("NOT kept")
    assert {(row.doc_id, row.component_id) for row in duplicates_df.collect()} == {
        (1000 + doc_id, doc_id) for doc_id in range(10)
    }
    assert row_counts[1] < 2 * row_counts[0] < 20 * len(rows)


def test_drops_only_duplicates_from_edge_case_rows(spark):
    deduplicated = drop_near_duplicates(
        make_docs_df(spark, EDGE_CASE_ROWS), carry=["kept"]
    ).collect()
    assert to_sorted_tuples(deduplicated) == to_sorted_tuples(
        {(*row, "clash") for row in EDGE_CASE_ROWS if row[0] != 9011}
    )


def sketches(num_shared, num_unique, num_pairs):
    """Return the HyperMinHash registers of ``num_pairs`` pairs of random sets as two matrices."""
    values = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, num_shared + 2 * num_unique), dtype=np.uint64
    )
    offsets = sizes_to_offsets([num_shared + num_unique] * num_pairs)
    return [
        hyperminhash.sketch(Hashes(side.ravel(), offsets))
        for side in (values[:, :-num_unique], values[:, num_unique:])
    ]


def estimate_similarities(num_shared, num_unique, num_pairs):
    probabilities = hyperminhash.leading_zero_probabilities(
        np.array([num_shared + num_unique])
    )
    sketch_pairs = zip(*sketches(num_shared, num_unique, num_pairs), strict=True)
    return np.hstack(
        [
            hyperminhash.estimate(left, right[None], probabilities[0], probabilities)
            for left, right in sketch_pairs
        ]
    )


@pytest.mark.parametrize(("shared", "own"), [(34, 3), (340, 30), (3400, 300)])
def test_pairs_at_threshold_share_a_band_and_pass_similarity_filter(shared, own):
    left, right = (
        hyperminhash.bands(side, hyperminhash.band_width(0.85))
        for side in sketches(shared, own, 1000)
    )
    similarity, used_buckets = estimate_similarities(shared, own, 1000)
    assert (left == right).any(axis=1).all()
    assert hyperminhash.may_reach_threshold(similarity, used_buckets, 0.85).all()
    assert similarity.mean() == pytest.approx(0.85, abs=0.004)


def test_disjoint_sets_have_expected_collision_count():
    left, right = sketches(0, 2000, 2000)
    probabilities = hyperminhash.leading_zero_probabilities(np.array([2000]))[0]
    expected = (
        probabilities
        @ probabilities
        * hyperminhash.BUCKETS
        / 2**hyperminhash.MANTISSA_BITS
    )
    assert ((left == right) & (left > 0)).sum() == pytest.approx(
        2000 * expected, rel=0.25
    )
