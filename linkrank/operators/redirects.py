"""Resolve redirect chains and merge redirects into their final targets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from linkrank.operators.links import count_link_copies
from linkrank.operators.pagerank import link_pagerank
from linkrank.plans.lineage import store
from linkrank.plans.skew import join_endpoints, skew_join


def resolve_redirects(page_titles: DataFrame) -> DataFrame:
    """Return each redirect's ``page_id`` and ``final_target``, which is null if its chain leads to a cycle.

    Uses pointer jumping, so a chain of length n takes log2(n) iterations.
    Once an iteration resolves no new chains, all remaining chains lead to cycles.
    """
    redirects = page_titles.dropna(subset="redirect_to")
    pointers = store(
        redirects.select(
            "page_id", col("redirect_to").alias("target"), lit(False).alias("is_final")
        )
    )
    resolved_count = 0
    while True:
        next_hops = pointers.toDF("target", "next_target", "next_is_final")
        pointers = store(
            skew_join(pointers, next_hops, "target", "left").select(
                "page_id",
                coalesce("next_target", "target").alias("target"),
                coalesce("next_is_final", lit(True)).alias("is_final"),
            )
        )
        previous_count = resolved_count
        resolved_count = pointers.filter("is_final").count()
        if resolved_count == previous_count:
            return pointers.select(
                "page_id", when(col("is_final"), col("target")).alias("final_target")
            )


def rank_with_redirects_merged(links: DataFrame, resolved: DataFrame) -> DataFrame:
    """Compute damped PageRank and ``alias_count`` after remapping links to redirects to their final targets.

    Links from redirects and links into cyclic redirect chains are dropped.
    """
    joined = join_endpoints(
        store(count_link_copies(links)),
        resolved.withColumn("redirects", lit(True)),
        "left",
    )
    target = when(col("dst_redirects"), col("dst_final_target")).otherwise(col("dst"))
    merged = store(
        joined.filter(col("src_redirects").isNull())
        .select("src", target.alias("dst"), "copies")
        .dropna()
    )
    aliases = resolved.groupBy(col("final_target").alias("page_id")).count()
    alias_count = coalesce("count", lit(0)).alias("alias_count")
    return (
        link_pagerank(merged)
        .join(aliases, "page_id", "left")
        .select("page_id", "page_rank", alias_count)
    )
