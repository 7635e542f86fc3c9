"""Adjacency lists for all iterative operators: links grouped by source, partitioned once and cached.

Per-page state is co-partitioned with the lists, so one iteration is a local hash join, an explode and one
aggregation. Only that aggregation shuffles, and its map-side combine handles skew from popular destinations.
Sources with a very high out-degree (hubs) are salted, which bounds both list length and partition size.
"""

import copy
import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    transform,
)

from linkrank.plans.lineage import checkpoint_reliably, store
from linkrank.plans.skew import (
    salt_hot_keys,
    find_hot_keys,
    salted_join,
    replicate_hot_keys,
    rows_per_piece,
)
from linkrank.session import scoped_settings

MIN_LINKS_PER_PARTITION = 20_000
MAX_LINKS_PER_PARTITION = 16_000_000

# A hash join holds a partition's page state in memory and cannot spill it.
MAX_STATE_BYTES_PER_PARTITION = 256 * 2**20
PAGE_STATE_BYTES = 200

LOOP_SETTINGS = {
    # Partition sizes are known up front; AQE would only break co-partitioning.
    "spark.sql.adaptive.enabled": "false",
    # Page state grows with the graph, so never broadcast it based on a size estimate.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Every iteration generates the same code; without ids in class names it is compiled once.
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile larger methods, so stages over wide state run faster as several small methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # These two optimizations add planning time on long lineages with no benefit.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
}


def choose_partition_count(spark: SparkSession, link_count: int) -> int:
    """Return a partition count for ``link_count`` links: up to one per core, or more if memory requires it."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(link_count / MIN_LINKS_PER_PARTITION),
    )
    return max(2, parallelism, math.ceil(link_count / MAX_LINKS_PER_PARTITION))


def _with_copies(links: DataFrame) -> DataFrame:
    return (
        links
        if "copies" in links.columns
        else links.withColumn("copies", lit(1).cast("bigint"))
    )


def degrees(links: DataFrame) -> DataFrame:
    """Return ``page_id``, ``out_degree`` and ``in_degree`` for every source and destination.

    For adjacency list input, also return each page's ``list_count``.
    """
    list_count = (
        [count_if(col("end") == 0).alias("list_count")]
        if "dsts" in links.columns
        else []
    )
    targets = col("dsts") if "dsts" in links.columns else array("dst")
    pages = posexplode(array_prepend(targets, col("src"))).alias("end", "page_id")
    endpoints = (
        _with_copies(links)
        .withColumn("targets", F.size(targets))
        .select(pages, "copies", "targets")
    )
    return endpoints.groupBy("page_id").agg(
        F.sum(expr("IF(end = 0, copies * targets, 0)")).alias("out_degree"),
        F.sum(expr("IF(end = 0, 0, copies)")).alias("in_degree"),
        *list_count,
    )


class Adjacency:
    """An adjacency list graph partitioned for iterative algorithms. Create one with :func:`adjacency`.

    ``pages`` is the materialized output of :func:`degrees`. Of its ``page_count`` pages, ``source_count``
    have outgoing links.
    """

    def __init__(self, links: DataFrame, cleanup: ExitStack, is_distinct: bool = False):
        self._links = _with_copies(links)
        self._is_distinct = is_distinct
        self._cleanup = cleanup
        self._lists = None
        self.pages = store(degrees(links))
        self.page_count, self.source_count, self.link_count, max_out_degree = (
            self.pages.selectExpr(
                "count(*)",
                "count_if(out_degree > 0)",
                "coalesce(sum(out_degree), 0)",
                "coalesce(max(out_degree), 0)",
            ).first()
        )
        self._hubs = None
        self._same_source = col("page_id") == col("src")
        if max_out_degree > (bucket_size := rows_per_piece(links.sparkSession)):
            self._hubs = checkpoint_reliably(
                find_hot_keys(
                    self.pages.withColumnRenamed("out_degree", "count"),
                    ["page_id"],
                    bucket_size,
                )
            )
            self._same_source &= col("page_piece") == col("piece")

    @property
    def has_hubs(self) -> bool:
        """Whether any source has more links than fit in one salt bucket."""
        return self._hubs is not None

    @property
    def lists(self) -> DataFrame:
        """Cached adjacency lists with ``src``, ``dsts``, ``copies`` and any other link columns.

        ``copies`` is the number of links per element of ``dsts``. A source may have multiple rows.
        """
        if self._lists is None:
            self._lists = self._hold(self._group_links())
        return self._lists

    def single_links(self) -> DataFrame:
        """Return an edge list with ``src``, ``dst``, ``copies`` and any other link columns.

        If the graph has hubs, duplicate links are aggregated to bound the number of rows per link.
        """
        links = self._links
        if "dsts" in links.columns:
            links = links.withColumn("dst", explode("dsts")).drop("dsts")
        if self._hubs is None or self._is_distinct:
            return links
        return links.groupBy(*links.drop("copies").columns).agg(
            F.sum("copies").alias("copies")
        )

    def with_source_columns(self, pages: DataFrame) -> "Adjacency":
        """Return a copy of the graph with each adjacency list joined to its source's columns from ``pages``."""
        extended = copy.copy(self)
        extended._lists = self._hold(
            self._join(pages, self._group_links(), "inner").drop(
                "page_id", "page_piece"
            )
        )
        return extended

    def attach(self, state: DataFrame, how: str = "inner") -> DataFrame:
        """Join page state (the left side) to each page's adjacency lists."""
        return self._join(state, self.lists, how)

    def send(self, state: DataFrame, *message: Column | str) -> DataFrame:
        """Emit the destination ``page_id`` and ``message`` columns for each outgoing link of a page in ``state``."""
        return self.attach(state).select(explode("dsts").alias("page_id"), *message)

    def join_sources(self, df: DataFrame, state: DataFrame) -> DataFrame:
        """Join page state to ``df``, where a ``page_id`` may appear up to once per outgoing link."""
        return salted_join(
            df, state.hint("shuffle_hash"), ["page_id"], "inner", self._hubs
        )

    def _join(self, state: DataFrame, lists: DataFrame, how: str) -> DataFrame:
        if self._hubs is not None:
            state = replicate_hot_keys(
                state, self._hubs, ["page_id"]
            ).withColumnRenamed("piece", "page_piece")
        return state.hint("shuffle_hash").join(lists, self._same_source, how)

    def _keys(self) -> list[str]:
        return ["src"] if self._hubs is None else ["src", "piece"]

    def _group_links(self) -> DataFrame:
        links = self._links
        if "dsts" in links.columns:
            lists = links.filter(F.size("dsts") > 0)
            return lists if self._hubs is None else self._cut_lists(lists)
        attribute_cols = [
            name for name in links.columns if name not in ("src", "dst", "copies")
        ]
        if self._hubs is not None:
            # Duplicate links would all get the same salt, so aggregate them first.
            merged = links.groupBy("src", "dst", *attribute_cols).agg(
                F.sum("copies").alias("copies")
            )
            links = salt_hot_keys(
                merged, self._hubs.withColumnRenamed("page_id", "src"), ["src"]
            )
        groups = links.repartition(*self._keys()).groupBy(
            *self._keys(), *attribute_cols, "copies"
        )
        return groups.agg(collect_list("dst").alias("dsts"))

    def _cut_lists(self, lists: DataFrame) -> DataFrame:
        size = rows_per_piece(lists.sparkSession)
        slices = transform(
            sequence(lit(1), F.size("dsts"), lit(size)),
            lambda pos: F.slice("dsts", pos, size),
        )
        # A unique id spreads identical lists across salt buckets. It is nondeterministic, so the result is
        # materialized before use.
        chunks = lists.withColumn("dsts", explode(slices)).withColumn(
            "number", monotonically_increasing_id()
        )
        return salt_hot_keys(
            chunks, self._hubs.withColumnRenamed("page_id", "src"), ["src"]
        ).drop("number")

    def _hold(self, lists: DataFrame) -> DataFrame:
        # Use a table rather than a checkpoint: Spark matches a cached checkpoint only once per plan.
        cached = store(lists).repartition(*self._keys()).persist()
        self._cleanup.callback(cached.unpersist)
        return cached


@contextmanager
def adjacency(
    links: DataFrame, state_bytes: int = PAGE_STATE_BYTES, is_distinct: bool = False
) -> Iterator[Adjacency]:
    """Build an :class:`Adjacency` from ``links`` (``src``, ``dst`` and any other columns), scoped to a ``with`` block.

    Rows with a ``dsts`` array instead of ``dst`` are kept as lists, which avoids shuffling individual links.
    An optional ``copies`` column gives each row's multiplicity. ``links`` is read twice, so materialize it first
    if it is expensive to compute. ``state_bytes`` is the maximum state size per page. The block runs under
    ``LOOP_SETTINGS``; checkpoint its results before it exits. Set ``is_distinct`` only if no link is duplicated.
    """
    spark = links.sparkSession
    with ExitStack() as cleanup:
        graph = Adjacency(links, cleanup, is_distinct)
        state_partitions = math.ceil(
            graph.page_count * state_bytes / MAX_STATE_BYTES_PER_PARTITION
        )
        partitions = max(
            choose_partition_count(spark, graph.link_count), state_partitions
        )
        with scoped_settings(
            spark, LOOP_SETTINGS | {"spark.sql.shuffle.partitions": partitions}
        ):
            yield graph
