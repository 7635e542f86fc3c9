"""Near-duplicate detection: HyperMinHash LSH generates candidate pairs, which are verified on full shingle sets.

Candidate pairs are never materialized, because their number is quadratic in the size of a duplicate group. Instead:

1. Documents with identical shingle sets are deduplicated.
2. Documents that share a band form a bucket, whose most connected member is its *hub*. All buckets with the same
   hub form one *candidate group*, so every candidate pair is in a group and a set is shuffled once per group.
3. Each candidate group is split into blocks of bounded size. A task takes a pair of blocks, estimates and verifies
   the document pairs that are not yet connected, and returns only the edges that merge components.
4. The first pass compares only the hub's block with all blocks, which connects a duplicate group in linear time.
5. Most documents still outside the hub's component, such as those that only share boilerplate, have too many unique
   shingles to match anything and are pruned. A second pass compares the rest with all blocks, so no edge is lost.

In each block pair, the ``visiting`` block holds the queries and the ``resident`` block holds their targets.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from linkrank.llm.arrays import (
    lookup_sorted,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    spread,
)
from linkrank.llm.batches import (
    Texts,
    slice_batches,
    list_column,
    lists_from_arrow,
    map_texts,
    matrix_column,
)
from linkrank.llm.hyperminhash import (
    BUCKETS,
    band_width,
    bands,
    estimate,
    may_reach_threshold,
    sketch,
    leading_zero_probabilities,
)
from linkrank.llm.spans import TEXT_KEY, attach, add_text_key
from linkrank.llm.words import Hashes, distinct, shingles, tokenize_whitespace
from linkrank.operators.components import find_non_singleton_components
from linkrank.plans.lineage import checkpoint_reliably, scratch_scope, store
from linkrank.plans.skew import (
    broadcast_if_small,
    find_hot_keys,
    salted_join,
    rows_per_piece,
    skew_join,
)

# Each document counts as at least this many shingles towards the size of a block.
MIN_LOAD = 1000


@dataclass(frozen=True)
class NearDuplicateMatcher:
    """Near-duplicate criteria and the matching steps that run on executors."""

    shingle_words: int
    threshold: float

    def suffices(
        self, n_shared: np.ndarray | Column, total_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether the Jaccard similarity meets the threshold, using integers to avoid rounding errors on ties."""
        min_ratio = Fraction(self.threshold).limit_denominator(10_000)
        return (n_shared > 0) & (
            n_shared * min_ratio.denominator
            >= (total_size - n_shared) * min_ratio.numerator
        )

    def sets(self, texts: Texts) -> Hashes:
        return distinct(
            shingles(tokenize_whitespace(texts).hashes(), self.shingle_words)
        )

    def summarize(self, texts: Texts) -> list[np.ndarray | pa.Array]:
        """Return the size, 128-bit digest and band hashes of each shingle set."""
        sets = self.sets(texts)
        digest = [
            row_sums(values, sets.offsets).view(np.int64)
            for values in (sets.values, mix64(sets.values))
        ]
        band_hashes = bands(sketch(sets), band_width(self.threshold))
        return [np.diff(sets.offsets), *digest, matrix_column(band_hashes)]

    def describe(self, texts: Texts) -> list[pa.Array]:
        """Return each text's full shingle set and sketch registers."""
        sets = self.sets(texts)
        return [
            list_column(sets.values.view(np.int64), sets.offsets),
            matrix_column(sketch(sets).view(np.int16)),
        ]

    def link(self, block_pair: pa.Table) -> pa.Table:
        """Return enough edges to connect each query document to all similar target documents."""
        ids = block_pair["doc_id"].to_numpy()
        groups = block_pair["group"].to_numpy().copy()
        is_target = block_pair["is_resident"].to_numpy()
        values, offsets = lists_from_arrow(block_pair["shingles"])
        sets = Hashes(values.view(np.uint64), offsets)
        sizes = np.diff(offsets)
        registers = (
            lists_from_arrow(block_pair["registers"])[0]
            .view(np.uint16)
            .reshape(-1, BUCKETS)
        )
        band_hashes = bands(registers, band_width(self.threshold))
        probs = leading_zero_probabilities(sizes)

        edges, is_processed = [], np.zeros(len(ids), bool)
        for query in np.flatnonzero(block_pair["is_visitor"].to_numpy()):
            candidates = np.flatnonzero(
                is_target
                & (groups != groups[query])
                & ~(is_processed & is_target[query])
            )
            is_processed[query] = True
            candidates = candidates[
                (band_hashes[candidates] == band_hashes[query]).any(axis=1)
            ]
            estimates, n_buckets = estimate(
                registers[query], registers[candidates], probs[query], probs[candidates]
            )
            likely_matches = np.flatnonzero(
                may_reach_threshold(estimates, n_buckets, self.threshold)
            )
            candidates = candidates[
                likely_matches[np.argsort(-estimates[likely_matches])]
            ]
            batch_size = 4
            # One verified match connects its whole component, so check the best candidates first, in growing batches.
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = batch_size * 4
                for target in batch[self._confirm(sets, query, batch)]:
                    if groups[target] != groups[query]:
                        edges.append((ids[query], ids[target]))
                        groups[groups == groups[target]] = groups[query]
                candidates = candidates[groups[candidates] != groups[query]]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"]
        )

    def _confirm(self, sets: Hashes, query: int, candidates: np.ndarray) -> np.ndarray:
        sizes = sets.offsets[candidates + 1] - sets.offsets[candidates]
        candidate_shingles = sets.values[spread(sets.offsets[candidates], sizes)]
        n_shared = row_sums(
            lookup_sorted(sets.row(query), candidate_shingles) >= 0,
            sizes_to_offsets(sizes),
        )
        return self.suffices(n_shared, sizes + len(sets.row(query)))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 400_000,
) -> DataFrame:
    """Group ``docs`` (integer ``doc_id``, ``text``) whose shingle sets reach a Jaccard similarity of ``threshold``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased; a text shorter than a shingle counts as one shingle.
    Every edge is verified on the full sets. The threshold is inclusive, and LSH misses a pair exactly at the
    threshold about once in a million times. ``block_shingles`` limits the load per task without affecting the result.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the connected
    component) and ``kept`` (whether the two ids are equal). Null, empty and whitespace-only texts match nothing,
    texts are never truncated, and empty input gives empty output. Rows that share an id may cause their groups to
    merge. A row with a null id takes the component of a document with an identical set, if there is one; otherwise
    it is kept with a null ``component_id``.
    """
    return _find_duplicate_groups(
        docs, NearDuplicateMatcher(shingle_words, threshold), block_shingles
    ).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 400_000,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``carry`` columns of the rows kept by :func:`near_duplicate_groups`.

    Rows with the same id and text are deduplicated.
    """
    groups = _find_duplicate_groups(
        docs, NearDuplicateMatcher(shingle_words, threshold), block_shingles
    )
    texts = add_text_key(docs, carry)
    deduped = attach(texts, groups.filter(~col("kept")).select(*TEXT_KEY), "left_anti")
    if not groups.groupBy(*TEXT_KEY).count().filter("count > 1").isEmpty():
        deduped = deduped.dropDuplicates(list(TEXT_KEY))
    return deduped.select(
        "doc_id", "text", *(["carried.*"] if "carried" in texts.columns else [])
    )


def _find_duplicate_groups(
    docs: DataFrame, matcher: NearDuplicateMatcher, block_shingles: int
) -> DataFrame:
    texts = add_text_key(docs)
    digest_columns = ["digest_low", "digest_high"]
    with scratch_scope():
        schema = "n_shingles bigint, digest_low bigint, digest_high bigint, bands array<bigint>"
        summaries = store(map_texts(texts, matcher.summarize, schema, TEXT_KEY))
        distinct_sets = store(
            summaries.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy(*digest_columns)
            .agg(F.min("doc_id").cast("bigint"), first("n_shingles"), first("bands"))
            .toDF(*digest_columns, "doc_id", "n_shingles", "bands")
        )
        components = _find_verified_components(
            texts, store(_find_candidate_groups(distinct_sets)), matcher, block_shingles
        )
        component_id = coalesce("component_id", "doc_id").alias("component_id")
        labeled_sets = distinct_sets.join(components, "doc_id", "left").select(
            *digest_columns, component_id
        )
        result = skew_join(
            summaries.drop("bands"), labeled_sets, digest_columns, "left"
        ).select(*TEXT_KEY, "n_shingles", component_id)
        return checkpoint_reliably(
            result.withColumn("kept", col("component_id").eqNullSafe(col("doc_id")))
        )


def _find_candidate_groups(distinct_sets: DataFrame) -> DataFrame:
    """Return ``hub``, ``doc_id`` and ``load`` for documents that share a band with another document."""
    load = greatest("n_shingles", lit(MIN_LOAD))
    entries = distinct_sets.select(
        "doc_id", load.alias("load"), explode("bands").alias("bucket")
    )
    bucket_sizes = store(entries.groupBy("bucket").count().filter("count > 1"))
    hot_keys = find_hot_keys(
        bucket_sizes, ["bucket"], rows_per_piece(distinct_sets.sparkSession)
    )
    degree = F.sum("count").over(Window.partitionBy("doc_id"))
    collisions = store(
        salted_join(entries, bucket_sizes, ["bucket"], "inner", hot_keys).withColumn(
            "contacts", degree
        )
    )
    hubs = collisions.groupBy("bucket").agg(
        F.max(struct("contacts", "doc_id"))["doc_id"].alias("hub")
    )
    return (
        salted_join(collisions, hubs, ["bucket"], "inner", hot_keys)
        .select("hub", "doc_id", "load")
        .distinct()
    )


def _find_verified_components(
    texts: DataFrame,
    members: DataFrame,
    matcher: NearDuplicateMatcher,
    block_shingles: int,
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for documents with at least one verified match."""
    candidates = texts.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )
    schema = "shingles array<bigint>, registers array<smallint>"
    features = store(map_texts(candidates, matcher.describe, schema, ["doc_id"]))

    def count_blocks(load: Column) -> Column:
        return least(ceil(F.sum(load) / block_shingles), count(load)).cast("int")

    def compare_blocks(df: DataFrame) -> DataFrame:
        assignments = broadcast_if_small(store(_meetings(df)))
        block_pairs = features.join(assignments, "doc_id").groupBy(
            "hub", "visiting", "resident"
        )
        return store(
            block_pairs.applyInArrow(
                lambda block_pair: matcher.link(block_pair), "src bigint, dst bigint"
            )
        )

    def find_components(edges: DataFrame) -> DataFrame:
        return store(
            find_non_singleton_components(edges).withColumnRenamed("page_id", "doc_id")
        )

    block_counts = store(
        members.groupBy("hub").agg(count_blocks(col("load")).alias("blocks"))
    )
    hot_keys = find_hot_keys(
        block_counts.withColumnRenamed("blocks", "count"), ["hub"], 1
    )

    def join_on_hub(df: DataFrame, hub_stats: DataFrame) -> DataFrame:
        """Join on ``hub`` with one salt value per block, so no task receives all of a large candidate group."""
        return salted_join(df, hub_stats, ["hub"], "inner", hot_keys)

    block = when(col("doc_id") == col("hub"), 0).otherwise(
        pmod(F.hash("doc_id"), "blocks")
    )
    members = store(join_on_hub(members, block_counts).withColumn("block", block))
    first_pass_columns = {
        "group": col("doc_id"),
        "visits": col("block") == 0,
        "visiting_blocks": lit(1),
    }
    edges = compare_blocks(members.withColumns(first_pass_columns))
    components = find_components(edges)

    large_groups = members.filter("blocks > 1")
    if large_groups.isEmpty():
        return components
    counts = _count_shared_shingles(
        features,
        store(large_groups.select("doc_id", "load").distinct()),
        block_shingles,
    )
    max_shared = col("shareable")
    size = col("size")
    large_groups = large_groups.join(
        counts.filter(matcher.suffices(max_shared, size + max_shared)), "doc_id"
    )
    large_groups = store(
        large_groups.join(components, "doc_id", "left").withColumn(
            "group", coalesce("component_id", "doc_id")
        )
    )
    hub_group = F.max(when(col("doc_id") == col("hub"), col("group"))).alias(
        "hub_group"
    )
    hub_stats = large_groups.groupBy("hub").agg(
        hub_group, F.min(size).alias("smallest")
    )
    is_query = expr("block > 0 AND NOT group <=> hub_group") & matcher.suffices(
        max_shared, size + col("smallest")
    )
    large_groups = store(
        join_on_hub(large_groups, hub_stats).withColumn("visits", is_query)
    )
    query_block_counts = (
        large_groups.filter("visits")
        .groupBy("hub")
        .agg(count_blocks(col("load")).alias("visiting_blocks"))
    )
    second_pass_edges = compare_blocks(join_on_hub(large_groups, query_block_counts))
    return (
        components
        if second_pass_edges.isEmpty()
        else find_components(edges.union(second_pass_edges))
    )


def _count_shared_shingles(
    features: DataFrame, candidates: DataFrame, block_shingles: int
) -> DataFrame:
    """Return each candidate's set ``size`` and how many of its shingles occur in another candidate (``shareable``)."""
    n_ranges = np.uint64(
        math.ceil(candidates.agg(F.sum("load")).first()[0] / block_shingles)
    )

    def split_by_hash_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles", block_shingles):
            values, offsets = lists_from_arrow(batch["shingles"])
            rows = offsets_to_row_indices(offsets)
            range_ids = ((values.view(np.uint64) >> 32) * n_ranges >> 32).view(np.int64)
            runs = run_offsets(rows, range_ids)
            rows = rows[runs[:-1]]
            range_ids = range_ids[runs[:-1]]
            columns = [
                batch["doc_id"].take(rows),
                np.diff(offsets)[rows],
                range_ids,
                list_column(values, runs),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "size", "range", "shingles"]
            )

    def count_shared_in_range(table: pa.Table) -> pa.Table:
        values, offsets = lists_from_arrow(table["shingles"])
        _, inverse, doc_freqs = np.unique(
            values, return_inverse=True, return_counts=True
        )
        return table.select(["doc_id", "size"]).append_column(
            "shareable", [row_sums(doc_freqs[inverse] > 1, offsets)]
        )

    return (
        features.join(broadcast_if_small(candidates), "doc_id", "left_semi")
        .select(col("doc_id").cast("bigint"), "shingles")
        .mapInArrow(
            split_by_hash_range,
            "doc_id bigint, size bigint, range bigint, shingles array<bigint>",
        )
        .groupBy("range")
        .applyInArrow(
            count_shared_in_range, "doc_id bigint, size bigint, shareable bigint"
        )
        .groupBy("doc_id")
        .agg(F.min("size").alias("size"), F.sum("shareable").alias("shareable"))
    )


def _meetings(members: DataFrame) -> DataFrame:
    """Explode each member into one row per (``visiting``, ``resident``) block pair that it belongs to."""

    def make_block_pair(query_block: Column, target_block: Column) -> Column:
        return struct(query_block.alias("visiting"), target_block.alias("resident"))

    query_block = pmod(F.hash("doc_id"), "visiting_blocks")
    query_blocks, target_blocks = (
        sequence(lit(0), col(name) - 1) for name in ("visiting_blocks", "blocks")
    )
    pairs_as_target = transform(
        query_blocks, lambda block: make_block_pair(block, col("block"))
    )
    pairs_as_query = transform(
        target_blocks, lambda block: make_block_pair(query_block, block)
    )
    block_pairs = when(
        col("visits"), array_union(pairs_as_target, pairs_as_query)
    ).otherwise(pairs_as_target)
    return members.select("*", inline(block_pairs)).select(
        "hub",
        "visiting",
        "resident",
        "doc_id",
        "group",
        (col("visits") & (col("visiting") == query_block)).alias("is_visitor"),
        (col("resident") == col("block")).alias("is_resident"),
    )
