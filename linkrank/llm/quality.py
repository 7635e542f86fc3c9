"""Attention-based multiple-instance quality classifier, trained on document-level labels.

Each document is a bag of passages. Passage features cover character classes, word lengths and repetition;
:mod:`linkrank.llm.attention` encodes the features, applies attention pooling and scores the pooled vector.
Feature extraction and scoring run in Spark. Only the features of a bounded sample are collected for training.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from linkrank.llm.arrays import sizes_to_offsets, offsets_to_row_indices, run_offsets
from linkrank.llm.attention import GatedAttention
from linkrank.llm.batches import Texts, list_column, lists_from_arrow, map_texts
from linkrank.llm.tables import labelled_sample
from linkrank.llm.words import tokenize_whitespace
from linkrank.plans.lineage import scratch_scope, store

# Minimum score for a text to be classified as high quality.
QUALITY_THRESHOLD = 0.5

PASSAGE_WORDS = 64

# Each group of bytes forms one class. Every other ASCII character gets its own class.
BYTE_GROUPS = (
    b"aeiouy",
    b"bcdfghjklmnpqrstvwxz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    bytes([*range(9), *range(14, 32), 127]),
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0xF0)),
    bytes(range(0xF0, 0x100)),
)
BYTE_CLASSES = np.unique(
    [
        next((group[0] for group in BYTE_GROUPS if byte in group), byte)
        for byte in range(256)
    ],
    return_inverse=True,
)[1].astype(np.uint8)
N_BYTE_CLASSES = int(BYTE_CLASSES.max()) + 1
N_WORD_LENGTHS = 16
N_FEATURES = N_BYTE_CLASSES + N_WORD_LENGTHS + 5


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_passages: int = 120_000,
    steps: int = 1500,
) -> GatedAttention:
    """Train the classifier on the ``docs`` that have a ``label`` (1 for high quality, 0 for low quality).

    Whole documents are sampled by hash, up to ``max_examples`` documents and ``max_passages`` passages in total.
    See :func:`labelled_sample` for how invalid labels are handled. With no training examples, every score is 0.5.
    """

    def extract_features(texts: Texts) -> list[np.ndarray | pa.Array]:
        features, offsets = passage_features(texts)
        return [np.diff(offsets), list_column(features.ravel(), offsets * N_FEATURES)]

    with scratch_scope():
        sample = labelled_sample(docs, labels, max_examples).withColumn(
            "draw", xxhash64("doc_id", "text")
        )
        bags = store(
            map_texts(
                sample,
                extract_features,
                "n_passages int, features array<float>",
                ["draw", "label"],
            )
        )
        bag_sizes = (
            bags.select("draw", "n_passages")
            .filter(col("n_passages") <= max_passages)
            .distinct()
        )
        candidates = bag_sizes.orderBy("draw").limit(max_examples).toArrow()
        train_keys = candidates.filter(
            np.cumsum(candidates["n_passages"].to_numpy()) <= max_passages
        ).select(["draw"])
        train_df = bags.join(
            broadcast(docs.sparkSession.createDataFrame(train_keys)), "draw"
        ).dropDuplicates(["draw"])
        table = train_df.toArrow().sort_by("draw")
    network = GatedAttention(N_FEATURES)
    if table.num_rows:
        values, offsets = lists_from_arrow(table["features"])
        network.fit(
            values.reshape(-1, N_FEATURES),
            offsets // N_FEATURES,
            table["label"].to_numpy(),
            steps,
        )
    return network


def score_quality(
    docs: DataFrame, network: GatedAttention, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns, a quality ``score`` in [0, 1] for ``text``, and per-passage ``attention`` weights.

    Produces one row per input row, regardless of id, and never truncates long texts. A text that is null, empty
    or has no words is treated as a single passage with no words.
    """

    def score_batch(texts: Texts) -> list[np.ndarray | pa.Array]:
        features, offsets = passage_features(texts)
        result = network.forward(features, offsets)
        return [
            result.probabilities,
            list_column(result.attention.astype(np.float32), offsets),
        ]

    return map_texts(docs, score_batch, "score double, attention array<float>", carry)


def passage_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages and return one feature row per passage, with per-text row offsets."""
    words = tokenize_whitespace(texts)
    lengths = np.diff(words.offsets)
    rows = offsets_to_row_indices(words.offsets)
    passage_counts = np.maximum(1, -(-lengths // PASSAGE_WORDS))
    offsets = sizes_to_offsets(passage_counts)
    n_passages = offsets[-1]
    passage_ids = (
        offsets[rows]
        + (np.arange(len(rows)) - words.offsets[rows])
        * passage_counts[rows]
        // lengths[rows]
    )
    n_words = np.bincount(passage_ids, minlength=n_passages)

    byte_offsets = np.append(words.starts, 0)[sizes_to_offsets(n_words)]
    byte_offsets[offsets] = texts.offsets
    byte_counts = _histogram(
        offsets_to_row_indices(byte_offsets),
        BYTE_CLASSES.take(texts.data),
        n_passages,
        N_BYTE_CLASSES,
    )
    word_lengths = np.minimum(words.ends - words.starts, N_WORD_LENGTHS)
    length_counts = _histogram(
        passage_ids, word_lengths - 1, n_passages, N_WORD_LENGTHS
    )

    hashes = words.hashes().values
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[:-1][lengths > 0]] = 0
    repeats = [
        hashes == prev_hashes,
        _is_repeated(hashes, passage_ids),
        _is_repeated(hashes + 3 * prev_hashes, rows),
    ]
    repeat_counts = np.column_stack(
        [np.bincount(passage_ids, mask, n_passages) for mask in repeats]
    )

    word_denominator = np.maximum(n_words, 1)[:, None]
    features = [
        np.sqrt(byte_counts / np.maximum(np.diff(byte_offsets), 1)[:, None]),
        np.sqrt(length_counts / word_denominator),
        repeat_counts / word_denominator,
        n_words / PASSAGE_WORDS,
        np.log1p(n_words),
    ]
    return np.column_stack(features).astype(np.float32), offsets


def _histogram(
    rows: np.ndarray, classes: np.ndarray, n_rows: int, n_classes: int
) -> np.ndarray:
    return np.bincount(
        rows * n_classes + classes, minlength=n_rows * n_classes
    ).reshape(n_rows, n_classes)


def _is_repeated(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their group."""
    keys = hashes + groups.astype(np.uint64)
    order = np.argsort(keys)
    run_lengths = np.diff(run_offsets(keys[order]))
    mask = np.empty(len(keys), bool)
    mask[order] = np.repeat(run_lengths > 1, run_lengths)
    return mask
