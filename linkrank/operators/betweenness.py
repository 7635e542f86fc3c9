"""Betweenness centrality, estimated from the shortest paths between sampled pairs of pages.

A multi-source BFS represents each sampled source as one bit in a few integer columns, so the graph is traversed
once rather than once per source. Paths are then counted following Brandes ("A faster algorithm for betweenness
centrality", 2001), but only on the links that lie on a sampled pair's shortest paths.
"""

import math
import statistics
import sys
from collections.abc import Iterable
from functools import reduce
from operator import or_

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    expr,
    getbit,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from linkrank.functions.sampling import uniform
from linkrank.operators.links import reverse_links, simple_links
from linkrank.plans.adjacency import Adjacency, adjacency
from linkrank.plans.blocks import Arrays, BlockGraph, Step, packets_to_rows
from linkrank.plans.lineage import LoopStateStore, store
from linkrank.plans.numbering import number_rows
from linkrank.plans.propagation import compute_path_sums
from linkrank.plans.skew import broadcast_if_small, skew_join

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# BFS hops per materialization when the frontier is large and small, respectively.
BUSY_HOPS, QUIET_HOPS = 3, 12

WORD_BITS = 64


class SourceBitsets:
    """Sets of source indices, encoded as bitsets across the integer columns ``words``."""

    def __init__(self, source_count: int):
        self.words = [
            f"bits_{index}" for index in range(math.ceil(source_count / WORD_BITS))
        ]

    def of_start(self) -> list[Column]:
        """Return the columns of a bitset containing only the source index in column ``start``."""
        return [
            expr(
                f"IF(start div {WORD_BITS} = {index}, shiftleft(1L, start % {WORD_BITS}), 0L)"
            ).alias(word)
            for index, word in enumerate(self.words)
        ]

    def by_member(self, df: DataFrame) -> DataFrame:
        """Explode each bitset into one row per ``start`` and drop the bitset columns."""
        other_columns = [name for name in df.columns if name not in self.words]
        return (
            df.select(
                *other_columns, posexplode(array(*self.words)).alias("word_no", "word")
            )
            .filter(col("word") != 0)
            .withColumn("bit", explode(sequence(lit(0), lit(WORD_BITS - 1))))
            .filter(getbit("word", "bit") == 1)
            .select(
                *other_columns, (col("word_no") * WORD_BITS + col("bit")).alias("start")
            )
        )


class MultiSourceBfs:
    """Multi-source breadth-first search over a block-partitioned graph.

    Each block records its results as *marks*: rows of a page id, a hop count and the words of a source bitset.
    """

    def __init__(self, graph: Adjacency, bitsets: SourceBitsets):
        self._sets = bitsets
        self._nothing = np.zeros(len(bitsets.words), np.int64)
        self._mark_schema = ", ".join(
            f"{name} bigint" for name in ("page_id", "hops", *bitsets.words)
        )
        self._blocks = BlockGraph(
            graph,
            self._nothing.nbytes,
            result_bytes=2 * BUSY_HOPS * self._nothing.nbytes,
        )
        self._pages = self._blocks.pack(graph.pages)

    def starts(self) -> DataFrame:
        """Return the pages with a two-hop path to another page. No other source contributes to betweenness."""

        def get_bounds(pages: Arrays) -> np.ndarray:
            return pages.get(
                "bounds",
                np.column_stack([pages["page_id"], ~pages["page_id"]]).view(np.uint64),
            )

        def select_sources(pages: Arrays, state: Arrays) -> list[np.ndarray]:
            return [
                pages["page_id"][
                    state["bounds"].any(axis=1)
                    & (state["bounds"] != get_bounds(pages)).any(axis=1)
                ]
            ]

        # After two steps, each page holds the maximum and minimum page id two hops away.
        step = Step(
            get_bounds,
            lambda _, messages: {"bounds": messages},
            np.zeros(2, np.uint64),
            np.maximum,
            backward=True,
        )
        tables = [self._pages, self._blocks.plan(self._pages, None, [step, step])]
        return store(self._blocks.unpack(tables, select_sources, "page_id bigint"))

    def levels(self, sources: DataFrame) -> dict[range, DataFrame]:
        """Run the forward BFS and map each hop range to the materialized blocks holding its marks."""
        pages = self._blocks.extended(
            self._pages, self._packed(sources.withColumn("hops", lit(0)), "origins")
        )
        levels, state, hops, peak_active = {}, None, range(1 + BUSY_HOPS), 0
        while True:
            steps = [_forward_step(hop, hops, self._nothing) for hop in hops if hop]
            state = levels[hops] = store(self._blocks.plan(pages, state, steps))
            if not (active := state.agg(F.sum("active")).first()[0]):
                return levels
            peak_active = max(peak_active, active)
            hops = range(
                hops.stop,
                hops.stop + min(QUIET_HOPS, BUSY_HOPS * peak_active // active),
            )

    def connected(self, levels: dict[range, DataFrame]) -> DataFrame:
        """Return ``page_id``, ``hops`` and ``start`` for the connected pairs more than one hop apart."""
        marks = self._marks(reduce(DataFrame.union, levels.values()), "levels")
        return self._sets.by_member(marks.filter("hops > 1"))

    def totals(self, levels: dict[range, DataFrame]) -> DataFrame:
        """Count intermediate pages (on one shortest path per pair) and pairs for each ``start`` in :meth:`connected`."""
        schema = "start bigint, inside bigint, goals bigint"
        counts = packets_to_rows(
            reduce(DataFrame.union, levels.values()), _totals_by_source, schema
        )
        return (
            counts.filter("goals > 0")
            .groupBy("start")
            .agg(F.sum("inside"), F.sum("goals"))
        )

    def stops(self, levels: dict[range, DataFrame], pairs: DataFrame) -> DataFrame:
        """Backtrack from the targets in ``pairs`` to find, per page and ``hops``, the sources whose shortest paths use it."""
        targets = self._packed(pairs, "goals")
        max_hops = pairs.agg(F.max("hops")).first()[0] or 1
        state_store, state = LoopStateStore(), None
        for hops, table in reversed(levels.items()):
            if steps := [
                _backward_step(hop, self._nothing)
                for hop in reversed(hops)
                if hop < max_hops
            ]:
                state = state_store.store(
                    self._blocks.plan(
                        self._blocks.extended(self._pages, targets, table), state, steps
                    )
                )
        return store(
            self._merged(
                self._marks(state, "stops").union(self._marks(targets, "goals"))
            )
        )

    def _merged(self, marks: DataFrame) -> DataFrame:
        return marks.groupBy("page_id", "hops").agg(
            *(bit_or(word).alias(word) for word in self._sets.words)
        )

    def _packed(self, df: DataFrame, name: str) -> DataFrame:
        marks = self._merged(df.select("page_id", "hops", *self._sets.of_start()))
        return self._blocks.pack(
            marks, **{name: [col(column) for column in marks.columns]}
        )

    def _marks(self, blocks: DataFrame, name: str) -> DataFrame:
        return packets_to_rows(blocks, lambda block: block[name].T, self._mark_schema)


def _bitsets_at_depth(
    pages: Arrays, depth: int, empty_bitset: np.ndarray, *names: str
) -> np.ndarray:
    """Return each page's bitset at ``depth``, merged from the named mark arrays present in the block."""
    bitsets = np.zeros((len(pages["page_id"]), len(empty_bitset)), np.int64)
    for name in pages.keys() & names:
        marks = pages[name][pages[name][:, 1] == depth]
        bitsets[np.searchsorted(pages["page_id"], marks[:, 0])] |= marks[:, 2:]
    return bitsets


def _to_marks(pages: Arrays, depth: int, bitsets: np.ndarray) -> np.ndarray:
    indices = np.flatnonzero(bitsets.any(axis=1))
    return np.column_stack(
        [pages["page_id"][indices], np.full(len(indices), depth), bitsets[indices]]
    )


def _forward_step(depth: int, batch_depths: range, empty_bitset: np.ndarray) -> Step:
    """Build the BFS step that marks the pages ``depth`` hops from a source."""

    def get_frontier(pages: Arrays) -> np.ndarray:
        return _bitsets_at_depth(pages, depth - 1, empty_bitset, "origins", "levels")

    def update_state(pages: Arrays, messages: np.ndarray) -> Arrays:
        seen = pages["seen"] if depth > 1 else get_frontier(pages)
        marks = _to_marks(pages, depth, messages & ~seen)
        prev_marks = (
            pages.get("levels", marks[:0]) if depth > 1 else _to_marks(pages, 0, seen)
        )
        return {
            "seen": seen | messages,
            "levels": np.vstack([prev_marks, marks]),
            "active": np.array([len(marks)]),
        }

    state_keys = ["seen", "levels"] if depth > batch_depths.start else ["seen"]
    return Step(get_frontier, update_state, empty_bitset, np.bitwise_or, state_keys)


def _backward_step(depth: int, empty_bitset: np.ndarray) -> Step:
    """Build the step that adds to a source's ``stops`` the pages at ``depth`` linking to its ``stops`` or ``goals``."""

    def get_frontier(pages: Arrays) -> np.ndarray:
        return _bitsets_at_depth(pages, depth + 1, empty_bitset, "stops", "goals")

    def update_state(pages: Arrays, messages: np.ndarray) -> Arrays:
        marks = _to_marks(
            pages,
            depth,
            messages & _bitsets_at_depth(pages, depth, empty_bitset, "levels"),
        )
        return {"stops": np.vstack([pages.get("stops", marks[:0]), marks])}

    return Step(
        get_frontier,
        update_state,
        empty_bitset,
        np.bitwise_or,
        ["stops"],
        backward=True,
    )


def _totals_by_source(block: Arrays) -> list[np.ndarray]:
    marks = block["levels"][block["levels"][:, 1] > 1]
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.int64)
    octets = marks[:, 2:].astype("<i8", order="C").view(np.uint8).T.copy()
    intermediate_counts = marks[:, 1] - 1.0
    totals = (
        np.concatenate(
            [
                np.bincount(octet, weights, 256).astype(np.int64) @ bits
                for octet in octets
            ]
        )
        for weights in (intermediate_counts, None)
    )
    return [np.arange(8 * len(octets)), *totals]


def estimate_betweenness(
    links: DataFrame,
    relative_error: float = 0.15,
    batch_starts: int = 512,
    batch_pairs: int = 8_192,
) -> DataFrame:
    """Estimate each page's ``betweenness``: the mean fraction of shortest paths between two other pages that use it.

    Sources are sampled ``batch_starts`` at a time, until three standard errors of the total betweenness are within
    ``relative_error`` of that total, or no sources remain. Every page reachable from a source is a candidate
    target, and each batch traces the paths of about ``batch_pairs`` of those connected pairs.
    """
    links = store(simple_links(links))
    bitsets = SourceBitsets(batch_starts)
    totals = []
    dependencies = []
    with adjacency(links, is_distinct=True) as graph:
        bfs = MultiSourceBfs(graph, bitsets)
        sources = number_rows(bfs.starts(), [xxhash64("page_id")], "draw")
        source_count = sources.count()
        while len(totals) < source_count and not _meets_error_bound(
            totals, source_count, relative_error
        ):
            batch_size = min(batch_starts, source_count - len(totals))
            index = col("draw") - len(totals) - 1
            batch = sources.filter(index.between(0, batch_size - 1)).select(
                "page_id", index.cast("int").alias("start")
            )
            levels = bfs.levels(batch)
            # A shortest path of n links has n - 1 intermediate pages, so each source's total is exact.
            per_source = bfs.totals(levels).collect()
            totals += [total for _, total, _ in per_source] + [0] * (
                batch_size - len(per_source)
            )
            if per_source:
                sample_rate = min(
                    1.0,
                    batch_pairs
                    / sum(target_count for _, _, target_count in per_source),
                )
                sampled = bfs.connected(levels).filter(
                    uniform("start", "page_id", lit(len(totals))) < sample_rate
                )
                pairs = store(sampled.repartition("page_id"))
                dag = store(
                    _build_shortest_path_dag(links, bfs.stops(levels, pairs), bitsets)
                )
                dependencies.append(
                    _sum_pair_dependencies(dag, pairs).withColumn(
                        "shares", col("shares") / sample_rate
                    )
                )

    scale = source_count / max(
        len(totals) * graph.page_count * (graph.page_count - 1), 1
    )
    contributions = reduce(
        DataFrame.union,
        dependencies,
        graph.pages.select("page_id", lit(0.0).alias("shares")),
    )
    return contributions.groupBy("page_id").agg(
        least(F.sum("shares") * scale, lit(1.0)).alias("betweenness")
    )


def _meets_error_bound(
    totals: list[int], source_count: int, relative_error: float
) -> bool:
    if len(totals) < 2 or not any(totals):
        return False
    variance = (
        statistics.variance(totals) / len(totals) * (1 - len(totals) / source_count)
    )
    return 3 * math.sqrt(variance) <= relative_error * statistics.fmean(totals)


def _build_shortest_path_dag(
    links: DataFrame, path_nodes: DataFrame, bitsets: SourceBitsets
) -> DataFrame:
    """Return, for each source, the links that connect its ``path_nodes`` from one BFS level to the next."""
    path_page_ids = broadcast_if_small(path_nodes.select(col("page_id").alias("src")))
    out_links = store(
        links.join(path_page_ids, "src", "left_semi").toDF("page_id", "next_id")
    )
    next_words = (f"{word} AS wanted_{word}" for word in bitsets.words)
    next_nodes = path_nodes.selectExpr(
        "page_id AS next_id", "hops - 1 AS hops", *next_words
    )
    edges = skew_join(
        store(skew_join(out_links, path_nodes, "page_id")),
        next_nodes,
        ["next_id", "hops"],
    )
    shared = edges.selectExpr(
        "page_id",
        "next_id",
        "hops",
        *(f"{word} & wanted_{word} {word}" for word in bitsets.words),
    )
    dag_edges = shared.filter(_any_bit_set(map(col, bitsets.words))).repartition(
        "page_id", "next_id"
    )
    return bitsets.by_member(dag_edges).select(
        _path_node_key("page_id").alias("src"),
        _path_node_key("next_id").alias("dst"),
        "hops",
        lit(1.0).alias("weight"),
    )


def _sum_pair_dependencies(dag: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sum into ``shares``, per page, the fraction of each pair's shortest paths with it as an intermediate page."""
    sources = (
        dag.filter("hops = 0")
        .select(col("src").alias("page_id"), lit(1.0).alias("amount"))
        .distinct()
    )
    from_source = compute_path_sums(dag, sources).withColumnRenamed("arrived", "paths")
    targets = from_source.join(
        pairs.select(_path_node_key("page_id").alias("page_id")), "page_id", "left_semi"
    )
    to_targets = compute_path_sums(
        reverse_links(dag), targets.withColumn("amount", try_divide(lit(1), "paths"))
    )
    return (
        from_source.join(to_targets, "page_id")
        .groupBy(col("page_id.page").alias("page_id"))
        .agg(F.sum(col("paths") * col("arrived")).alias("shares"))
    )


def _path_node_key(page_column: str) -> Column:
    """Build a composite (source, page) key, so that the shortest paths of all sources form a single DAG."""
    return struct("start", col(page_column).alias("page"))


def _any_bit_set(words: Iterable[Column]) -> Column:
    return reduce(or_, (word != 0 for word in words))
