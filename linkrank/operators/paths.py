"""Shortest paths from watched pages, using a single multi-source breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from linkrank.operators.links import drop_self_links
from linkrank.plans.adjacency import PAGE_STATE_BYTES, adjacency
from linkrank.plans.propagation import Propagation


def find_shortest_paths(links: DataFrame, watched_pages: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and the lowest ``previous_id`` for each ``watched_id`` and reachable page."""
    state = watched_pages.select(
        "page_id",
        col("page_id").alias("watched_id"),
        lit(0).alias("hops"),
        lit(None).cast("bigint").alias("previous_id"),
        lit(True).alias("active"),
    )
    aggregations = {"sender_hops": F.min("hops"), "sender": F.min("src")}
    is_unvisited = col("hops").isNull()
    updates = {
        "hops": coalesce("hops", col("sender_hops") + 1),
        "previous_id": when(is_unvisited, col("sender")).otherwise(col("previous_id")),
        "active": is_unvisited,
    }
    with adjacency(
        drop_self_links(links), state_bytes=PAGE_STATE_BYTES * watched_pages.count()
    ) as graph:
        visited = Propagation(graph, aggregations, updates, per=["watched_id"]).settle(
            state
        )
    return visited.select("watched_id", "page_id", "hops", "previous_id")
