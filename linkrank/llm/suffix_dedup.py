"""Exact deduplication of long substrings, using suffix arrays built by prefix-free parsing.

Suffixes that share their first ``min_length`` bytes start with the same phrase suffix, so their phrases end
in the same trigger (see :mod:`linkrank.llm.prefix_free`). The corpus suffix order is therefore built in *shards*,
one per trigger, and no task holds the full dictionary or parse:

1. Parse every text. Entries are shuffled as digests, and duplicates are aggregated into one row with a count.
2. A shard with one distinct entry needs no sorting: its suffixes are duplicated if the entry is.
3. The remaining shards fetch the bytes of each distinct entry once, sort the suffixes of their dictionary and of
   their parse, and combine the two orderings.

Sorting cost therefore scales with the amount of distinct repeated text, not with the number of copies. Oversized
shards, such as those from near-duplicates or boilerplate boundaries, are split on more bytes of each suffix.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    pmod,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from linkrank.llm.arrays import sizes_to_offsets, offsets_to_row_indices, run_offsets
from linkrank.llm.batches import flat_map_texts, texts_from_arrow
from linkrank.llm.prefix_free import HASH_WINDOW, PIECE_SIZES, parse, repeated_suffixes
from linkrank.llm.spans import (
    TEXT_KEY,
    attach,
    aggregate_by_text,
    byte_count,
    remove_spans,
    gaps,
    add_text_key,
    concat_arrays,
    merged,
)
from linkrank.plans.lineage import store
from linkrank.plans.skew import find_hot_keys

ENTRY_SCHEMA = (
    "trigger bigint, content bigint, copies bigint, start int, n_suffixes int, lead int"
)

# Duplicate entries within a text slice of this size are pre-aggregated before the shuffle.
COMBINE_SLICE_BYTES = 1 << 24

# Number of sampled entries needed to detect a hot trigger.
SAMPLES_PER_TRIGGER = 20


def remove_repeated_strings(
    docs: DataFrame,
    min_length: int = 200,
    entries_per_shard: int = 2000,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``min_length``-byte substring that occurs more than once.

    Duplicates are detected within and across documents, and all occurrences are removed. Substrings may overlap
    but never cross document boundaries. ``entries_per_shard`` is the approximate number of entries sorted at
    once; it does not affect the result.

    Returns one row per input row: ``doc_id``, ``carry``, ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal
    runs, as 0-based half-open byte ranges) and ``kept_bytes``, which is binary because a span may split a
    multi-byte character. Null text is treated as empty, long texts are never truncated, and empty input gives
    empty output. Ids may be null or duplicated: each row is a separate document, so identical rows are duplicates.
    """
    if min_length < 2 * HASH_WINDOW:
        raise ValueError(f"min_length must be at least {2 * HASH_WINDOW}.")
    texts = add_text_key(docs)
    entries = _parse_entries(
        texts, min_length, _crowded_triggers(texts, min_length, entries_per_shard / 2)
    )
    summaries = store(_summarize_entries_by_text(entries, entries_per_shard))
    unique_after_sorting = store(
        _sort_shards(texts, summaries, min_length, entries_per_shard)
    )
    annotated = attach(
        attach(add_text_key(docs, carry), summaries.drop("to_sort")),
        unique_after_sorting,
    )

    starts = concat_arrays("starts", "sorted_starts")
    ends = concat_arrays("ends", "sorted_ends")
    duplicate_ranges = gaps(starts, ends, byte_count() - min_length + 1)
    byte_spans = transform(
        duplicate_ranges,
        lambda span: span.withField("end", span["end"] + min_length - 1),
    )
    return remove_spans(
        annotated.withColumn("covered", byte_spans), merged(F.col("covered"))
    ).drop("text")


def _parse_entries(texts: DataFrame, depth: int, crowded: np.ndarray) -> DataFrame:
    return flat_map_texts(
        texts,
        partial(parse, depth=depth, crowded=crowded),
        ENTRY_SCHEMA,
        TEXT_KEY,
        COMBINE_SLICE_BYTES,
    )


def _crowded_triggers(texts: DataFrame, depth: int, threshold: float) -> np.ndarray:
    """Return a bounded array of hot triggers, estimated by sampling to have over ``threshold`` distinct entries.

    Their shards are split during parsing, which reduces skew before any shuffle and needs only digests. Any large
    shard the sample misses is split once its size is known, so sampling never affects the result.
    """
    fraction = min(1.0, SAMPLES_PER_TRIGGER / threshold)
    sample = texts.sample(fraction, seed=0)
    hot_triggers = np.empty(0, np.int64)
    for _ in PIECE_SIZES:
        sizes = (
            _parse_entries(sample, depth, hot_triggers)
            .select("trigger", "content")
            .distinct()
            .groupBy("trigger")
            .count()
        )
        new_triggers = (
            find_hot_keys(sizes, ["trigger"], threshold * fraction)
            .toArrow()["trigger"]
            .to_numpy()
        )
        if not len(new_triggers):
            break
        hot_triggers = np.union1d(hot_triggers, new_triggers)
    return hot_triggers


def _summarize_entries_by_text(entries: DataFrame, entries_per_shard: int) -> DataFrame:
    """Collect each text's unique suffix ranges from single-entry shards, and its entries to sort in ``to_sort``."""
    location = struct(*TEXT_KEY, "start", "n_suffixes", "lead")
    distinct_entries = (
        entries.repartition("trigger")
        .groupBy("trigger", "content")
        .agg((F.sum("copies") == 1).alias("is_single"), F.min(location).alias("place"))
        .select("trigger", "is_single", "place.*")
        .withColumn("shard_size", count("*").over(Window.partitionBy("trigger")))
    )
    is_only_entry = F.col("shard_size") == 1
    is_split = (F.col("shard_size") > entries_per_shard).alias("is_split")
    to_sort = when(
        ~is_only_entry,
        struct("trigger", "is_single", "start", "n_suffixes", "lead", is_split),
    )
    candidates = distinct_entries.filter(F.col("is_single") | ~is_only_entry).select(
        *TEXT_KEY,
        to_sort.alias("entry"),
        when(is_only_entry, F.col("start")).alias("start"),
        "n_suffixes",
    )
    return aggregate_by_text(
        candidates,
        collect_list("start").alias("starts"),
        collect_list(F.col("start") + F.col("n_suffixes")).alias("ends"),
        collect_list("entry").alias("to_sort"),
    )


def _sort_shards(
    texts: DataFrame, summaries: DataFrame, depth: int, entries_per_shard: int
) -> DataFrame:
    """Sort the multi-entry shards and return the unique suffix ranges found for each text."""
    pending = summaries.select(*TEXT_KEY, "to_sort").filter(size("to_sort") > 0)
    n_buckets = math.ceil(
        (pending.agg(F.sum(size("to_sort"))).first()[0] or 1) / entries_per_shard
    )

    def with_content(entry: Column) -> Column:
        return entry.withField(
            "content",
            substring("bytes", entry["start"] + 1, entry["n_suffixes"] + depth - 1),
        )

    source_texts = attach(
        texts.select(*TEXT_KEY, F.col("text").cast("binary").alias("bytes")),
        pending,
        "inner",
    )
    entries = source_texts.select(
        *TEXT_KEY, inline(transform("to_sort", with_content))
    ).transform(_split_shards)

    def find_unique_ranges(shards: pa.Table) -> pa.Table:
        is_repeated = repeated_suffixes(
            texts_from_arrow(shards["content"].combine_chunks()),
            shards["lead"].to_numpy(),
            depth,
        )
        offsets = sizes_to_offsets(shards["n_suffixes"].to_numpy())
        entry_indices = offsets_to_row_indices(offsets)
        is_unique = ~is_repeated & shards["is_single"].to_numpy()[entry_indices]
        runs = run_offsets(entry_indices, is_unique)
        run_starts = runs[:-1][is_unique[runs[:-1]]]
        run_lengths = np.diff(runs)[is_unique[runs[:-1]]]
        starts = (
            shards["start"].to_numpy()[entry_indices[run_starts]]
            + run_starts
            - offsets[entry_indices[run_starts]]
        )
        keys = {name: shards[name].take(entry_indices[run_starts]) for name in TEXT_KEY}
        return pa.table(
            {
                **keys,
                "start": starts.astype(np.int32),
                "end": (starts + run_lengths).astype(np.int32),
            }
        )

    schema = entries.select(*TEXT_KEY, "start", F.col("start").alias("end")).schema
    ranges = entries.groupBy(pmod("trigger", lit(n_buckets))).applyInArrow(
        find_unique_ranges, schema
    )
    return aggregate_by_text(
        ranges,
        collect_list("start").alias("sorted_starts"),
        collect_list("end").alias("sorted_ends"),
    )


def _split_shards(entries: DataFrame) -> DataFrame:
    """Explode ``is_split`` entries into one entry per suffix, sharded by the hash of the suffix's full prefix."""
    is_split = F.col("is_split")
    max_offset = F.col("n_suffixes") - 1
    prefix = substring("content", F.col("skipped") + 1, length("content") - max_offset)
    overrides = {
        "trigger": xxhash64(prefix),
        "content": prefix,
        "start": F.col("start") + F.col("skipped"),
        "n_suffixes": lit(1),
        "lead": lit(0),
    }
    suffixes = entries.withColumn(
        "skipped", explode(sequence(lit(0), when(is_split, max_offset).otherwise(0)))
    )
    return suffixes.withColumns(
        {
            name: when(is_split, col).otherwise(F.col(name))
            for name, col in overrides.items()
        }
    )
