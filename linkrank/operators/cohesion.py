"""Clustering coefficients and k-core decomposition. Link direction, duplicates and self-links are ignored."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    when,
)

from linkrank.operators.links import (
    get_link_endpoints,
    get_neighbor_pairs,
    to_undirected,
)
from linkrank.plans.adjacency import Adjacency, adjacency
from linkrank.plans.blocks import Arrays, BlockGraph, Step
from linkrank.plans.lineage import store
from linkrank.plans.skew import join_endpoints, skew_join

# Number of k values peeled simultaneously in one pass over the graph.
CORES_PER_PASS = 16

# Peeling iterations between convergence checks when many and few pages are being removed, respectively.
BUSY_WAVES, QUIET_WAVES = 5, 10


def compute_clustering_coefficients(links: DataFrame) -> DataFrame:
    """Compute ``neighbor_count``, ``triangle_count`` and the ``clustering`` coefficient of each non-isolated page.

    Each edge is oriented toward its higher-degree endpoint. With m edges, this bounds every page's out-degree by
    sqrt(2 m), however popular it is, and each triangle is found once by intersecting two adjacency lists.
    """
    pairs = store(get_neighbor_pairs(links))
    degrees = store(
        get_link_endpoints(pairs)
        .groupBy("page_id")
        .agg(count("*").alias("neighbor_count"))
    )
    is_ordered = col("src_neighbor_count") <= col("dst_neighbor_count")
    lower, higher = (
        when(is_ordered, col(a)).otherwise(col(b))
        for a, b in (("src", "dst"), ("dst", "src"))
    )
    adj_lists = store(
        join_endpoints(pairs, degrees)
        .groupBy(lower.alias("src"))
        .agg(collect_list(higher).alias("above"))
    )
    edges = skew_join(
        adj_lists.withColumn("dst", explode("above")),
        adj_lists.toDF("dst", "above_dst"),
        "dst",
    )
    triangles = edges.select(
        "src", "dst", explode(array_intersect("above", "above_dst")).alias("apex")
    )
    triangles_per_page = (
        triangles.select(explode(array("src", "dst", "apex")).alias("page_id"))
        .groupBy("page_id")
        .count()
    )
    triangle_count = coalesce("count", lit(0))
    degree = col("neighbor_count").cast("double")
    clustering = when(
        degree > 1, 2 * triangle_count / (degree * (degree - 1))
    ).otherwise(0.0)
    return degrees.join(triangles_per_page, "page_id", "left").select(
        "page_id",
        "neighbor_count",
        triangle_count.alias("triangle_count"),
        clustering.alias("clustering"),
    )


def compute_core_numbers(links: DataFrame) -> DataFrame:
    """Compute each non-isolated page's core number: the largest k for which it belongs to the k-core.

    Each pass resolves ``CORES_PER_PASS`` values of k. The next pass runs on the subgraph induced by the
    pages that remain in all of those cores.
    """
    pass_results = []
    pairs = store(get_neighbor_pairs(links))
    while True:
        with adjacency(to_undirected(pairs), is_distinct=True) as graph:
            min_degree = graph.pages.agg(F.min("out_degree")).first()[0] or 0
            pass_results.append(store(_peel_cores(graph, min_degree)))
        remaining_pages = (
            pass_results[-1]
            .filter(col("core_number") == min_degree + CORES_PER_PASS)
            .select("page_id")
        )
        if remaining_pages.isEmpty():
            break
        pairs = store(join_endpoints(pairs, remaining_pages, "left_semi"))
    return (
        reduce(DataFrame.union, pass_results)
        .groupBy("page_id")
        .agg(
            F.max("neighbor_count").alias("neighbor_count"),
            F.max("core_number").cast("int").alias("core_number"),
        )
    )


def _peel_cores(graph: Adjacency, min_degree: int) -> DataFrame:
    """Compute core numbers starting from ``min_degree``, capped at ``min_degree + CORES_PER_PASS``.

    For each k, a page tracks its ``slack``: the number of neighbors it must lose to drop out of the k-core. It
    messages its neighbors only when it is removed, so later iterations touch few links.
    """
    k_values = min_degree + 1 + np.arange(CORES_PER_PASS)
    count_type = np.min_scalar_type(-graph.page_count - 1)

    def get_slack(pages: Arrays) -> np.ndarray:
        return (
            pages["slack"]
            if "slack" in pages
            else np.maximum(pages["degree"] - k_values + 1, 0).astype(count_type)
        )

    def get_removals(pages: Arrays) -> np.ndarray:
        if "left" not in pages:
            return (get_slack(pages) == 0).astype(count_type)
        removals = np.zeros(pages["slack"].shape, count_type)
        removals[pages["touched"]] = pages["left"]
        return removals

    def update_slack(pages: Arrays, decrements: np.ndarray) -> Arrays:
        slack = get_slack(pages).copy()
        touched = np.flatnonzero(decrements.any(axis=1))
        before = slack[touched]
        after = np.maximum(slack[touched] - decrements[touched], 0)
        slack[touched], removed = after, (before > 0) & (after == 0)
        return {
            "slack": slack,
            "touched": touched,
            "left": removed,
            "active": removed.any(axis=1),
        }

    def to_columns(pages: Arrays, state: Arrays) -> list[np.ndarray]:
        return [
            pages["page_id"],
            pages["degree"][:, 0],
            min_degree + (state["slack"] > 0).sum(axis=1),
        ]

    peel_step = Step(
        get_removals,
        update_slack,
        np.zeros(CORES_PER_PASS, count_type),
        remembered=["slack"],
    )
    blocks = BlockGraph(graph, peel_step.nothing.nbytes)
    pages = blocks.pack(graph.pages, degree=[col("out_degree")])
    state = blocks.settle(pages, [peel_step], BUSY_WAVES, QUIET_WAVES)
    return blocks.unpack(
        [pages, state],
        to_columns,
        "page_id bigint, neighbor_count bigint, core_number bigint",
    )
