"""Substring deduplication by content-defined chunking.

A gear rolling hash scores each position from the few bytes before it, and a chunk starts at each local maximum
of the score. Boundaries therefore depend only on nearby content: an insertion affects only the surrounding
chunks. Identical chunks are grouped by digest, and the first occurrence is kept.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, when

from linkrank.llm.arrays import BYTE_HASHES, RollingHash, sliding_extreme, spread
from linkrank.llm.batches import Texts, flat_map_texts
from linkrank.llm.spans import (
    TEXT_KEY,
    attach,
    aggregate_by_text,
    byte_count,
    remove_spans,
    gaps,
    add_text_key,
    concat_arrays,
)
from linkrank.llm.words import IS_NOT_SPACE
from linkrank.plans.lineage import store

# The hash is `(hash << GEAR_SHIFT) + GEAR[byte]` in 32 bits, so it depends only on the last GEAR_WINDOW bytes.
GEAR = (BYTE_HASHES >> np.uint64(32)).astype(np.uint32)
GEAR_SHIFT = 4
GEAR_WINDOW = 32 // GEAR_SHIFT


def remove_repeated_chunks(
    docs: DataFrame,
    chunk_bytes: int = 32,
    min_run_bytes: int = 128,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove passages from ``text`` that occur earlier in the same document or in one with a lower ``doc_id``.

    Chunks average ``chunk_bytes``. Duplicate chunks are removed only in runs of at least ``min_run_bytes``, which
    preserves common phrases; about one chunk remains at each end of a duplicate passage. The defaults detect
    passages of 250 bytes or 45 words. Text is split at word boundaries where available, and never inside a
    character.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the ``carry`` columns, ``n_bytes`` (original
    size), ``n_removed`` and ``removed_spans`` (zero-based byte offsets, end exclusive). Null and empty texts are
    unchanged, texts are never truncated, and empty input gives empty output. Null ids sort first, and ties on id
    are broken by text hash. Rows with the same id and text are treated as one document and get the same result.
    """
    chunk_fn = partial(_distinct_chunks, reach=max(1, chunk_bytes // 2))
    chunks = flat_map_texts(
        add_text_key(docs), chunk_fn, "digest bigint, start int, size int", TEXT_KEY
    )
    first_chunks = (
        chunks.groupBy("digest")
        .agg(F.min(struct(*TEXT_KEY, "start", "size")).alias("first"))
        .select("first.*")
    )
    ends = collect_list(col("start") + col("size"))
    retained_spans = store(
        aggregate_by_text(
            first_chunks, collect_list("start").alias("starts"), ends.alias("ends")
        )
    )
    duplicate_spans = gaps(
        concat_arrays("starts"), concat_arrays("ends"), byte_count(), min_run_bytes
    )
    result = remove_spans(
        attach(add_text_key(docs, carry), retained_spans), duplicate_spans
    )
    deduped_text = when(
        col("n_removed") > 0, col("kept_bytes").cast("string")
    ).otherwise(col("text"))
    return result.withColumn("text", deduped_text).drop("kept_bytes")


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the gear hash after each byte. The recurrence is unrolled by doubling to avoid a per-byte loop."""
    hashes, window_size = GEAR.take(data), 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << np.uint32(
            GEAR_SHIFT * window_size
        )
        window_size *= 2
    return hashes


def find_chunk_boundaries(texts: Texts, reach: int) -> np.ndarray:
    """Return the offsets in ``texts.data`` of text boundaries and of per-text score maxima within ``reach`` bytes."""
    # UTF-8 continuation bytes score zero, so padding with them isolates adjacent texts from each other.
    padding = max(reach, GEAR_WINDOW)
    padded_positions = spread(
        texts.offsets[:-1] + padding * np.arange(1, texts.n_rows + 1),
        np.diff(texts.offsets),
    )
    data = np.full(len(texts.data) + padding * (texts.n_rows + 1), 0x80, np.uint8)
    data[padded_positions] = texts.data
    is_word_start = ~IS_NOT_SPACE.take(data[:-1])
    scores = np.zeros(len(data), np.uint32)
    scores[1:] = (
        (gear_hashes(data)[:-1] >> 1) | (is_word_start.astype(np.uint32) << 31) | 1
    )
    scores[(data & 0xC0) == 0x80] = 0
    center_scores = scores[reach:-reach]
    is_peak = (center_scores == sliding_extreme(np.maximum, scores, 2 * reach + 1)) & (
        center_scores > 0
    )
    is_boundary = np.append(is_peak[padded_positions - reach], True)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _distinct_chunks(texts: Texts, reach: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the first occurrence of each chunk in each text."""
    boundaries = find_chunk_boundaries(texts, reach)
    starts, ends = boundaries[:-1], boundaries[1:]
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    digests = RollingHash(texts.data).digests(starts, ends).view(np.int64)
    first_indices = np.sort(np.unique(digests ^ rows, return_index=True)[1])
    return rows[first_indices], [
        column[first_indices]
        for column in (digests, starts - texts.offsets[rows], ends - starts)
    ]
