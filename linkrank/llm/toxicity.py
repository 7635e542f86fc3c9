"""K-nearest-neighbor toxicity scoring using exact TF-IDF cosine similarity.

A few insults make a long text toxic but barely change its full-vocabulary vector. The vocabulary is therefore
limited to words and stems associated with the toxic label, and all other terms share one out-of-vocabulary bucket.
The score is a calibrated, distance-weighted vote of the nearest labelled examples, which are returned as evidence.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count_if, lit, log, size, when

from linkrank.llm.arrays import (
    BYTE_HASHES,
    lookup_sorted,
    mix64,
    offsets_to_row_indices,
    row_sums,
    sigmoid,
    spread,
)
from linkrank.llm.batches import (
    Texts,
    flat_map_texts,
    list_column,
    lists_from_arrow,
    map_texts,
)
from linkrank.llm.block_max import (
    BlockMaxIndex,
    Matches,
    SparseRows,
    count_preceding_copies,
    term_counts,
)
from linkrank.llm.tables import labelled_sample
from linkrank.llm.words import (
    Hashes,
    distinct,
    tokenize_alphanumeric,
    shingles,
    tokenize_whitespace,
)
from linkrank.plans.lineage import scratch_scope, store

# Minimum score for a text to be classified as toxic.
TOXICITY_THRESHOLD = 0.7

# Words are stemmed by truncating to this many bytes, so inflected forms share a term.
STEM_BYTES = 5

# G-test critical values for p = 1e-4 (candidate terms) and p = 1e-7 (high-confidence terms).
MIN_ASSOCIATION, SURE_ASSOCIATION = 15.1, 28.4

# Minimum ratio of a term's frequency in toxic versus non-toxic examples. With enough examples, every word of a
# language with a slightly higher toxic rate would pass the G-test, outweighing the insults and defeating pruning.
MIN_RATIO = 5

# MinHash signature length for detecting near-duplicate examples.
NUM_MINHASHES = 16

# Keeps the inverse-distance weight of an identical example finite.
MIN_DISTANCE = 0.05

BLOCK_SIZE = 16
SCORING_BYTES = 1 << 20
EVIDENCE_SCHEMA = (
    "array<struct<example_id: string, cosine: double, toxic_share: double>>"
)


class ToxicityModel:
    """Nearest-neighbor index of distinct example vectors, with total and toxic example counts per vector."""

    def __init__(
        self,
        vocabulary: np.ndarray,
        idf: np.ndarray,
        examples: pa.Table,
        n_neighbors: int,
    ):
        self.vocabulary = vocabulary
        self.idf = idf
        self.neighbors = n_neighbors
        terms, offsets = lists_from_arrow(examples["terms"])
        vectors = self._unit_vectors(
            SparseRows(terms, lists_from_arrow(examples["counts"])[0], offsets)
        )
        # Block pruning works best when the vectors in a block share their highest-weighted term.
        top_term_indices = np.lexsort(
            (
                vectors.weights * (terms < len(vocabulary)),
                offsets_to_row_indices(offsets),
            )
        )[offsets[1:] - 1]
        order = np.lexsort((vectors.weights[top_term_indices], terms[top_term_indices]))
        examples = examples.take(order)
        self.vectors = vectors.take(order)
        self.ids = examples["example_id"].combine_chunks()
        self.copies = examples["copies"].to_numpy()
        self.toxic = examples["toxic"].to_numpy()
        self.index = BlockMaxIndex(self.vectors, len(idf), BLOCK_SIZE)
        self.slope, self.intercept = self._calibration()

    def vectorize(self, texts: Texts) -> SparseRows:
        return self._unit_vectors(_count_terms(texts, self.vocabulary))

    def score(self, texts: Texts) -> list[np.ndarray | pa.Array]:
        """Return each text's toxicity probability and nearest neighbors."""
        nearest = self.index.nearest(self.vectorize(texts), self.neighbors, self.copies)
        copies = self.copies[nearest.items]
        toxic_counts = self.toxic[nearest.items]
        votes = self._votes(nearest, copies, toxic_counts, texts.n_rows)
        fields = [
            self.ids.take(nearest.items),
            np.minimum(nearest.scores, 1),
            toxic_counts / copies,
        ]
        evidence = pa.StructArray.from_arrays(
            fields, ["example_id", "cosine", "toxic_share"]
        )
        offsets = np.searchsorted(nearest.queries, np.arange(texts.n_rows + 1))
        return [
            sigmoid(self.slope * votes + self.intercept),
            list_column(evidence, offsets),
        ]

    def _unit_vectors(self, counts: SparseRows) -> SparseRows:
        weights = (1 + np.log(counts.weights)) * self.idf[counts.terms]
        rows = offsets_to_row_indices(counts.offsets)
        return counts._replace(
            weights=weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        )

    def _votes(
        self,
        nearest: Matches,
        copies: np.ndarray,
        toxic_counts: np.ndarray,
        n_queries: int,
    ) -> np.ndarray:
        """Return the neighbors' inverse-distance-weighted toxic fraction. Identical vectors share their top-k slots."""
        slots = np.clip(
            self.neighbors - count_preceding_copies(nearest.queries, copies), 0, copies
        )
        weights = slots / (1 - nearest.scores + MIN_DISTANCE)
        toxic_weights = np.bincount(
            nearest.queries, weights * toxic_counts / np.maximum(copies, 1), n_queries
        )
        return toxic_weights / np.maximum(
            np.bincount(nearest.queries, weights, n_queries), 1e-300
        )

    def _calibration(self) -> tuple[float, float]:
        """Fit Platt scaling on the leave-one-out votes of the training examples."""
        nearest = self.index.nearest(self.vectors, self.neighbors + 1, self.copies)
        is_self = nearest.queries == nearest.items
        copies = self.copies[nearest.items] - is_self
        toxic_counts = self.toxic[nearest.items]
        votes = [
            self._votes(
                nearest, copies, toxic_counts - label * is_self, len(self.copies)
            )
            for label in (0, 1)
        ]
        counts = [self.copies - self.toxic, self.toxic]
        targets = [1 / (counts[0].sum() + 2), 1 - 1 / (counts[1].sum() + 2)]
        return _fit_sigmoid(
            np.concatenate(votes),
            np.repeat(targets, len(self.copies)),
            np.concatenate(counts),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 5000,
    n_neighbors: int = 5,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` of the ``docs`` that have a ``label`` (1 for toxic, 0 for non-toxic).

    Document frequencies are computed over all of ``docs``. See :func:`labelled_sample` for how invalid labels are
    handled. With no training examples, every score is 0.5.
    """
    with scratch_scope():
        examples = _drop_near_duplicate_examples(
            store(labelled_sample(docs, labels, max_examples))
        )
        candidates, g_statistics = _select_discriminative_terms(examples, max_terms)
        toxic_vectors = _distinct_vectors(examples.filter("label = 1"), candidates)
        vocabulary = candidates[~_is_spurious_term(toxic_vectors, g_statistics)]
        vectors = _distinct_vectors(examples, vocabulary)
    return ToxicityModel(
        vocabulary,
        _inverse_document_frequencies(docs, vocabulary),
        vectors,
        n_neighbors,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns, a ``score`` in [0, 1] for ``text``, and neighbors as ``evidence``, nearest first.

    Examples with identical vectors form one entry under their lowest id; other ties follow the fixed index order.
    Produces one row per input row, regardless of id, and never truncates long texts. A text that is null, empty
    or has no words has no neighbors and is scored as if every vote were non-toxic.
    """
    return map_texts(
        docs,
        model.score,
        f"score double, evidence {EVIDENCE_SCHEMA}",
        carry,
        SCORING_BYTES,
    )


def _extract_terms(texts: Texts) -> Hashes:
    """Return the hash of each word, followed by the hash of its stem if the stem is shorter."""
    words = tokenize_alphanumeric(texts)
    stem_ends = np.minimum(words.ends, words.starts + STEM_BYTES)
    hashes = np.column_stack(
        [words.hashes().values, ~words.rolling.digests(words.starts, stem_ends)]
    )
    is_term = np.column_stack([np.ones(len(hashes), bool), stem_ends < words.ends])
    return Hashes(
        hashes[is_term].view(np.int64),
        np.append(0, np.cumsum(is_term))[2 * words.offsets],
    )


def _count_terms(texts: Texts, vocabulary: np.ndarray) -> SparseRows:
    """Count terms by vocabulary index, with one extra index for all out-of-vocabulary terms."""
    hashes, offsets = _extract_terms(texts)
    terms = lookup_sorted(vocabulary, hashes)
    return term_counts(
        offsets_to_row_indices(offsets),
        np.where(terms < 0, len(vocabulary), terms),
        texts.n_rows,
        len(vocabulary) + 1,
    )


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep the examples that are the first within their label for at least half of their MinHash values.

    Without deduplication, every word in a frequently copied insult would appear toxic.
    """

    def compute_minhashes(texts: Texts) -> tuple[np.ndarray, list[np.ndarray]]:
        values, offsets = shingles(tokenize_whitespace(texts).hashes(), 2)
        rows = np.flatnonzero(np.diff(offsets))
        minhashes = [
            np.minimum.reduceat(mix64(values ^ seed), offsets[rows])
            for seed in BYTE_HASHES[:NUM_MINHASHES]
        ]
        return np.tile(rows, NUM_MINHASHES), [np.concatenate(minhashes).view(np.int64)]

    hashes = flat_map_texts(
        examples, compute_minhashes, "min_hash bigint", ["doc_id", "label"]
    )
    first_occurrences = hashes.groupBy("min_hash", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    retained_ids = (
        first_occurrences.groupBy("doc_id")
        .count()
        .filter(col("count") >= NUM_MINHASHES / 2)
    )
    return examples.join(broadcast(store(retained_ids)), "doc_id", "left_semi")


def _select_discriminative_terms(
    examples: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and G statistics of the terms most strongly associated with toxic examples."""

    def extract_distinct_terms(texts: Texts) -> tuple[np.ndarray, list[np.ndarray]]:
        terms = distinct(_extract_terms(texts))
        return offsets_to_row_indices(terms.offsets), [terms.values]

    def log_likelihood(toxic: Column, total: Column) -> Column:
        """Return the Bernoulli log-likelihood of the labels at their observed toxic rate."""
        return sum(
            when(count > 0, count * log(count / total)).otherwise(0)
            for count in (toxic, total - toxic)
        )

    n_toxic, n_examples = map(
        lit, examples.agg(count_if(col("label") == 1), F.count("*")).first()
    )
    terms = flat_map_texts(examples, extract_distinct_terms, "term bigint", ["label"])
    toxic, total = col("toxic"), col("total")
    g_statistic = 2 * (
        log_likelihood(toxic, total)
        + log_likelihood(n_toxic - toxic, n_examples - total)
        - log_likelihood(n_toxic, n_examples)
    )
    top_terms = (
        terms.groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("total"))
        .filter(toxic * (n_examples - n_toxic) > MIN_RATIO * (total - toxic) * n_toxic)
        .filter(g_statistic >= MIN_ASSOCIATION)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    hashes, g_statistics = (
        top_terms.select("term", g_statistic).toArrow().sort_by("term").columns
    )
    return hashes.to_numpy(), g_statistics.to_numpy()


def _is_spurious_term(toxic_vectors: pa.Table, g_statistics: np.ndarray) -> np.ndarray:
    """Flag likely false positives from multiple testing: some terms occur only in toxic texts by chance.

    A term is retained if it occurs in a toxic example with no high-confidence term, or if it always co-occurs with
    one high-confidence term (as a word does with its stem) and the combined statistic reaches ``SURE_ASSOCIATION``.
    """
    terms, offsets = lists_from_arrow(toxic_vectors["terms"])
    rows = offsets_to_row_indices(offsets)
    is_confident = np.append(g_statistics >= SURE_ASSOCIATION, False)
    has_confident_term = row_sums(is_confident[terms], offsets) > 0
    frequencies = np.bincount(terms, minlength=len(is_confident)) / max(
        toxic_vectors.num_rows, 1
    )
    is_spurious = np.zeros(len(g_statistics), bool)
    for term in np.flatnonzero(g_statistics < SURE_ASSOCIATION):
        term_rows = rows[terms == term]
        cooccurrences = np.bincount(
            terms[spread(offsets[term_rows], np.diff(offsets)[term_rows])],
            minlength=len(frequencies),
        )
        min_frequency = frequencies[
            is_confident & (cooccurrences == len(term_rows))
        ].min(initial=1)
        combined_statistic = g_statistics[term] - 2 * len(term_rows) * np.log(
            min_frequency
        )
        is_spurious[term] = (
            has_confident_term[term_rows].all()
            and combined_statistic < SURE_ASSOCIATION
        )
    return is_spurious


def _distinct_vectors(examples: DataFrame, vocabulary: np.ndarray) -> pa.Table:
    """Return ``terms``, ``counts``, ``example_id``, ``copies`` and ``toxic`` for each distinct non-empty vector."""

    def vectorize_batch(texts: Texts) -> list[pa.Array]:
        terms, counts, offsets = _count_terms(texts, vocabulary)
        return [list_column(terms, offsets), list_column(counts, offsets)]

    # A single-term vector has the same direction regardless of its count.
    counts = when(size("terms") == 1, array(lit(1.0))).otherwise(col("counts"))
    return (
        map_texts(
            examples,
            vectorize_batch,
            "terms array<bigint>, counts array<double>",
            ["doc_id", "label"],
        )
        .filter(size("terms") > 0)
        .groupBy("terms", counts)
        .agg(F.min("doc_id").cast("string"), F.count("*"), F.sum("label"))
        .toDF("terms", "counts", "example_id", "copies", "toxic")
        .toArrow()
        .sort_by("example_id")
    )


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    def count_docs_per_term(texts: Texts) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the batch's document frequencies, with its document count appended as an extra term."""
        terms = _count_terms(texts, vocabulary).terms
        counts = np.append(
            np.bincount(terms, minlength=len(vocabulary) + 1), texts.n_rows
        )
        nonzero_terms = np.flatnonzero(counts)
        return np.zeros_like(nonzero_terms), [nonzero_terms, counts[nonzero_terms]]

    frequencies = np.zeros(len(vocabulary) + 2)
    partial_counts = flat_map_texts(
        docs, count_docs_per_term, "term int, docs bigint", [], SCORING_BYTES
    )
    for term, total in partial_counts.groupBy("term").sum("docs").collect():
        frequencies[term] = total
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def _fit_sigmoid(
    inputs: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method. A small L2 penalty keeps them well defined for any data."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    coef = np.zeros(2)
    l2_penalty = 0.01
    for _ in range(50):
        predicted = sigmoid(design @ coef)
        hessian = design.T @ (
            design * (weights * predicted * (1 - predicted))[:, None]
        ) + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (weights * (predicted - targets)) + l2_penalty * coef
        )
        coef -= step / max(1, np.abs(step).max() / 2)
    return float(coef[0]), float(coef[1])
