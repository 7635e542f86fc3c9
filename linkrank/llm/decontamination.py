"""Finding benchmark items in training text: BM25 retrieval, then a check of word overlap.

The items form an inverted index that every task holds. Each document is cut into overlapping passages, and
each passage is a query that retrieves, by block-max WAND, all items above a BM25 threshold. A retrieved item
has *leaked* if the document holds most of its question, most of its answer, or a long stretch of it word for
word. The corpus is never shuffled.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    concat,
    length,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    xxhash64,
)

from linkrank.llm.arrays import (
    lookup_sorted,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from linkrank.llm.batches import Texts, list_column, map_texts, pack_texts
from linkrank.llm.block_max import BlockMaxIndex, SparseRows, term_counts
from linkrank.llm.words import Hashes, tokenize_alphanumeric, shingles
from linkrank.plans.lineage import store

# Standard BM25 parameters.
K1, B = 1.2, 0.75

# Items are indexed in segments of at most this many words. Passages are twice as long and use this as their
# stride, so a copied segment is always fully contained in one of them.
SEGMENT_WORDS = 64

# A word in an item counts as shared if it is part of an n-gram of this length that also occurs in the document.
GRAM_WORDS = 5

# Smaller overlaps occur by chance; items with fewer words than this must match in full.
MIN_SHARED_WORDS = 12

# A contiguous match of this many words counts as a quotation, regardless of the item's length.
QUOTED_WORDS = 13

BLOCK_SIZE = 4


def to_question_answer_pairs(benchmark: DataFrame) -> DataFrame:
    """Split each completion-style ``text`` into a ``question`` (first two thirds) and an ``answer`` (last third)."""
    words = regexp_extract_all("text", lit(r"\S+"), 0)
    question_length = ceil(size(words) * 2 / 3).cast("int")
    parts = {
        "question": F.slice(words, 1, question_length),
        "answer": F.slice(words, question_length + 1, size(words)),
    }
    return benchmark.select(
        "item_id", *(array_join(part, " ").alias(name) for name, part in parts.items())
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = 0.5,
    min_overlap: float = 0.7,
    max_index_bytes: int = 16 << 20,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Find the benchmark ``items`` (``item_id``, ``question``, ``answer``) that leaked into each ``text``.

    Returns the ``carry`` columns and a ``leaks`` array. Each leak has the ``item_id``, its best BM25 ``score``
    relative to a full copy, and the fractions of words matched, ``question_overlap`` and ``answer_overlap``. At
    least one of these reaches ``min_overlap`` unless 13 consecutive words match. Case, punctuation and whitespace
    are ignored. A benchmark larger than ``max_index_bytes`` is searched in multiple passes, one index at a time.

    Each input row produces one output row regardless of its id, and texts are never truncated. ``leaks`` is empty
    for null or empty texts and when there are no items. Items are deduplicated, a null question or answer is
    treated as empty, and items under five words never match. Leaks are sorted by ``item_id``.
    """
    parts = [
        coalesce(name, lit("")).cast("binary").alias(name)
        for name in ("question", "answer")
    ]
    items = items.select("item_id", *parts).distinct()
    total_bytes = (
        items.agg(F.sum(length("question") + length("answer") + 8)).first()[0] or 1
    )
    n_passes = math.ceil(total_bytes / max_index_bytes)
    id_type = items.schema["item_id"].dataType.simpleString()
    leak_schema = f"item_id: {id_type}, score: double, question_overlap: double, answer_overlap: double"
    carry = [name for name in carry if name.lower() != "leaks"]

    result, leak_columns = docs, []
    for pass_index in range(n_passes):
        shard = items.filter(
            pmod(xxhash64(*items.columns), lit(n_passes)) == pass_index
        )
        index = ItemIndex(shard.toArrow(), min_score, min_overlap)
        is_last = pass_index == n_passes - 1
        passthrough_columns = dict.fromkeys(
            [*carry, *leak_columns] if is_last else [*carry, *leak_columns, "text"]
        )
        leak_columns.append(f"_leaks_{pass_index}")
        result = map_texts(
            result,
            index.leaks,
            f"{leak_columns[-1]} array<struct<{leak_schema}>>",
            list(passthrough_columns),
        )
        result = result if is_last else store(result)
    return result.select(*carry, sort_array(concat(*leak_columns)).alias("leaks"))


class ItemIndex:
    """A BM25 index of benchmark item segments, with the item n-grams used to verify retrieved candidates."""

    def __init__(self, items: pa.Table, min_score: float, min_overlap: float):
        self.ids = items["item_id"].combine_chunks()
        self.min_score = min_score
        self.min_overlap = min_overlap
        pairs = zip(
            items["question"].to_pylist(), items["answer"].to_pylist(), strict=True
        )
        parts = tokenize_alphanumeric(
            pack_texts([part for pair in pairs for part in pair])
        ).hashes()
        self.part_lengths = np.diff(parts.offsets).reshape(-1, 2)
        self.grams = shingles(Hashes(parts.values, parts.offsets[::2]), GRAM_WORDS)
        self.terms, term_ids = np.unique(parts.values, return_inverse=True)

        boundaries = _segment_boundaries(parts.offsets)
        counts = term_counts(
            offsets_to_row_indices(boundaries),
            term_ids,
            len(boundaries) - 1,
            len(self.terms),
        )
        doc_freqs = np.bincount(counts.terms, minlength=len(self.terms))
        # Segments with the same most common term share a language, and those of similar length have similar weights.
        max_doc_freqs = np.maximum.reduceat(
            doc_freqs[counts.terms], counts.offsets[:-1]
        )
        order = np.lexsort((np.diff(boundaries), max_doc_freqs))
        self.segment_items = (
            np.searchsorted(parts.offsets[::2], boundaries[order], "right") - 1
        )
        self.index = BlockMaxIndex(
            _normalized_bm25_weights(counts, doc_freqs).take(order),
            len(self.terms),
            BLOCK_SIZE,
        )

    def leaks(self, texts: Texts) -> list[pa.Array]:
        words = tokenize_alphanumeric(texts).hashes()
        passages, passage_rows = self._passages(words)
        hits = self.index.above(passages, np.full(passages.n_rows, self.min_score))
        rows = passage_rows[hits.queries]
        items = self.segment_items[hits.items]
        order = np.lexsort((-hits.scores, items, rows))
        best_hits = order[run_offsets(rows[order], items[order])[:-1]]
        rows = rows[best_hits]
        items = items[best_hits]
        scores = hits.scores[best_hits]

        ngrams = shingles(words, GRAM_WORDS)
        for row in set(rows):
            ngrams.row(row).sort()
        counts = np.array(
            list(map(self._shared_words, items, map(ngrams.row, rows)))
        ).reshape(-1, 3)
        shared_counts = counts[:, :2]
        longest_run = counts[:, 2]
        lengths = self.part_lengths[items]
        overlaps = shared_counts / np.maximum(lengths, 1)
        has_enough_words = shared_counts.sum(axis=1) >= np.minimum(
            lengths.sum(axis=1), MIN_SHARED_WORDS
        )
        is_leak = ((overlaps.max(axis=1) >= self.min_overlap) & has_enough_words) | (
            longest_run >= QUOTED_WORDS
        )
        fields = [self.ids.take(items[is_leak]), scores[is_leak], *overlaps[is_leak].T]
        leaks = pa.StructArray.from_arrays(
            fields, ["item_id", "score", "question_overlap", "answer_overlap"]
        )
        return [
            list_column(
                leaks, np.searchsorted(rows[is_leak], np.arange(texts.n_rows + 1))
            )
        ]

    def _passages(self, words: Hashes) -> tuple[SparseRows, np.ndarray]:
        """Return each passage's set of indexed terms and the row index of its source text."""
        passages_per_text = np.maximum(1, (np.diff(words.offsets) - 1) // SEGMENT_WORDS)
        offsets = sizes_to_offsets(passages_per_text)
        term_ids = lookup_sorted(self.terms, words.values)
        indexed_positions = np.flatnonzero(term_ids >= 0)
        rows = offsets_to_row_indices(words.offsets)[indexed_positions]
        stride_index = (indexed_positions - words.offsets[rows]) // SEGMENT_WORDS
        previous_passage = np.maximum(stride_index - 1, 0)
        current_passage = np.minimum(stride_index, passages_per_text[rows] - 1)
        passage_ids = np.concatenate(
            [offsets[rows] + previous_passage, offsets[rows] + current_passage]
        )
        counts = term_counts(
            passage_ids,
            np.tile(term_ids[indexed_positions], 2),
            offsets[-1],
            len(self.terms),
        )
        return counts._replace(
            weights=np.ones(len(counts.terms))
        ), offsets_to_row_indices(offsets)

    def _shared_words(
        self, item_index: int, sorted_ngrams: np.ndarray
    ) -> tuple[int, int, int]:
        """Count the words matched by a text's n-grams in the item's question, answer and longest contiguous run."""
        question_length, answer_length = self.part_lengths[item_index]
        is_match = lookup_sorted(sorted_ngrams, self.grams.row(item_index)) >= 0
        if question_length + answer_length < GRAM_WORDS or not is_match.any():
            return 0, 0, 0
        is_shared = np.convolve(is_match, np.ones(GRAM_WORDS)) > 0
        longest_run = row_sums(is_match, run_offsets(is_match)).max() + GRAM_WORDS - 1
        return (
            is_shared[:question_length].sum(),
            is_shared[question_length:].sum(),
            longest_run,
        )


def _segment_boundaries(part_offsets: np.ndarray) -> np.ndarray:
    """Return segment offsets, splitting long spans evenly.

    The question and answer are indexed separately if each is long enough to establish a leak on its own.
    """
    is_separable = np.diff(part_offsets).reshape(-1, 2).min(1) >= MIN_SHARED_WORDS
    boundaries = np.unique(
        np.concatenate([part_offsets[::2], part_offsets[1::2][is_separable]])
    )
    lengths = np.diff(boundaries)
    n_segments = -(-lengths // SEGMENT_WORDS)
    span_ids = offsets_to_row_indices(sizes_to_offsets(n_segments))
    index_in_span = np.arange(len(span_ids)) - sizes_to_offsets(n_segments)[span_ids]
    return np.append(
        boundaries[span_ids]
        + index_in_span * lengths[span_ids] // n_segments[span_ids],
        boundaries[-1],
    )


def _normalized_bm25_weights(counts: SparseRows, doc_freqs: np.ndarray) -> SparseRows:
    """Compute BM25 weights normalized to sum to 1 per segment, so one threshold works for all segment lengths."""
    rows = offsets_to_row_indices(counts.offsets)
    relative_lengths = (
        np.bincount(rows, counts.weights)[rows]
        * counts.n_rows
        / max(1, counts.weights.sum())
    )
    idf = np.log(1 + (counts.n_rows - doc_freqs + 0.5) / (doc_freqs + 0.5))
    weights = (
        idf[counts.terms]
        * counts.weights
        * (K1 + 1)
        / (counts.weights + K1 * (1 - B + B * relative_lengths))
    )
    return counts._replace(weights=weights / np.bincount(rows, weights)[rows])
