import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm.arrays import RollingHash
from linkrank.llm.batches import pack_texts
from linkrank.llm.prefix_free import (
    find_triggers,
    parse,
    repeated_suffixes,
    suffix_ranks,
    trigger_width,
)
from linkrank.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, to_sorted_tuples, make_text

NO_TRIGGERS = np.empty(0, np.int64)
repetitive_texts = st.lists(
    st.text("ab\0", max_size=70).map(str.encode), min_size=1, max_size=6
)


def brute_force_dedup(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[i : i + min_length])
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        spans = []
        for i in range(len(text) - min_length + 1):
            if counts[hash(text[i : i + min_length])] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + min_length))
        boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
        kept_bytes = b"".join(
            text[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        yield doc_id, len(text), len(text) - len(kept_bytes), spans, kept_bytes


def patchwork():
    """Build texts from overlapping substrings of one source, so duplicate spans start and end at varied offsets."""
    rng = random.Random(1)
    source = make_text("source", 900)
    slices = [(rng.randrange(len(source)), rng.randint(150, 330)) for _ in range(120)]
    fragments = [
        source[start : start + size] + make_text(start, rng.randint(0, 9))
        for start, size in slices
    ]
    random_text = "".join(rng.choices("abcdefgh", k=400))
    texts = ["".join(fragments[i : i + 2]) for i in range(0, 120, 2)]
    texts += [
        f"<{random_text[:200]}>",
        f"({random_text[:200]})",
        f"<{random_text[201:]}>",
        f"({random_text[201:]})",
        "q" * 200,
        "r" * 201,
    ]
    return list(enumerate(texts))


def make_near_duplicates(num_copies):
    """Generate copies of one text, each with two words replaced by unique tokens."""
    rng = random.Random(2)
    words = make_text("copied", 300).split()
    edits = [
        {rng.randrange(len(words)): f"{copy_id}x{edit_id}" for edit_id in range(2)}
        for copy_id in range(num_copies)
    ]
    return list(
        enumerate(
            " ".join(replacements.get(i, word) for i, word in enumerate(words))
            for replacements in edits
        )
    )


# Each case is (rows, minimum substring length, entries per shard).
CASES = {
    "patchwork": (patchwork(), 200, 2000),
    "crowded shards": (patchwork(), 200, 3),
    "near copies": (make_near_duplicates(150), 200, 6),
    "short strings": (patchwork(), 17, 50),
    "odd rows": (EDGE_CASE_ROWS, 200, 2000),
    "no rows": ([], 200, 2000),
}


def check_case(spark, case):
    rows, min_length, shard_entries = CASES[case]
    result = remove_repeated_strings(
        make_docs_df(spark, rows).repartition(3), min_length, shard_entries
    ).collect()
    actual = [
        (*row[:3], list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_dedup(rows, min_length)
    )


@pytest.mark.parametrize("case", CASES)
def test_matches_brute_force(in_parallel, case):
    in_parallel(check_case)


def test_skewed_shards_missed_by_sampling_are_split_later(spark, monkeypatch):
    monkeypatch.setattr(
        "linkrank.llm.suffix_dedup._crowded_triggers", lambda *_: NO_TRIGGERS
    )
    check_case(spark, "crowded shards")


def test_splitting_hot_triggers_does_not_emit_one_entry_per_suffix():
    texts = pack_texts([text.encode() for _, text in make_near_duplicates(300)])
    _, unsplit_entries = parse(texts, 200, NO_TRIGGERS)
    triggers, shard_sizes = np.unique(unsplit_entries.trigger, return_counts=True)
    _, split_entries = parse(texts, 200, triggers[shard_sizes > 5])
    assert (
        split_entries.copies @ split_entries.n_suffixes
        == unsplit_entries.copies @ unsplit_entries.n_suffixes
    )
    assert len(split_entries.trigger) < 4 * len(unsplit_entries.trigger)
    assert (
        np.unique(split_entries.trigger, return_counts=True)[1].max()
        < shard_sizes.max() / 2
    )


@settings(deadline=None)
@given(repetitive_texts, st.integers(16, 50), st.integers(1, 3))
def test_equal_suffixes_share_a_shard_after_repeated_splits(texts, depth, num_splits):
    texts, hot_triggers = [text + texts[0] for text in texts], NO_TRIGGERS
    for _ in range(num_splits):
        hot_triggers = np.union1d(
            hot_triggers, parse(pack_texts(texts), depth, hot_triggers)[1].trigger
        )
    rows, entries = parse(pack_texts(texts), depth, hot_triggers)
    location_by_prefix, counts = {}, Counter()
    for row, trigger, _, copies, start, num_suffixes, lead in zip(
        rows, *entries, strict=True
    ):
        for offset in range(num_suffixes):
            prefix = texts[row][start + offset :][:depth]
            counts[prefix] += copies
            assert location_by_prefix.setdefault(prefix, (trigger, lead - offset)) == (
                trigger,
                lead - offset,
            )
    assert counts == Counter(
        text[i : i + depth] for text in texts for i in range(len(text) - depth + 1)
    )


@given(repetitive_texts)
def test_suffix_ranks_match_lexicographic_order(texts):
    data, offsets = pack_texts(texts)
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    ranks = np.unique(
        suffix_ranks(data.astype(np.int64), offsets), return_inverse=True
    )[1]
    assert list(ranks) == [sorted(set(suffixes)).index(suffix) for suffix in suffixes]


@given(st.binary(min_size=60, max_size=300), st.integers(16, 60))
def test_every_window_of_length_depth_contains_a_trigger(text, depth):
    width = trigger_width(depth)
    triggers = find_triggers(RollingHash(np.frombuffer(text, np.uint8)), width)
    assert all(
        ((triggers >= i) & (triggers + width <= i + depth)).any()
        for i in range(len(text) - depth + 1)
    )


@settings(deadline=None)
@given(st.text("ab\0", min_size=16, max_size=40).map(str.encode), repetitive_texts)
def test_repeated_suffixes_finds_all_duplicate_prefixes(shared_substring, contexts):
    texts = [text[:9] + shared_substring + text[9:] for text in contexts]
    rows, entries = parse(pack_texts(texts), 16, NO_TRIGGERS)
    assert (entries.copies * entries.n_suffixes).sum() == sum(
        len(text) - 15 for text in texts
    )
    locations = zip(rows, entries.start, entries.n_suffixes, strict=True)
    contents = [
        texts[row][start : start + num_suffixes + 15]
        for row, start, num_suffixes in locations
    ]
    prefixes = [
        content[i : i + 16] for content in contents for i in range(len(content) - 15)
    ]
    assert list(repeated_suffixes(pack_texts(contents), entries.lead, 16)) == [
        prefixes.count(p) > 1 for p in prefixes
    ]


def test_rejects_min_length_below_16(spark):
    with pytest.raises(ValueError, match="at least 16"):
        remove_repeated_strings(make_docs_df(spark, []), min_length=15)
