"""Detect link farms: groups of pages that exist to inflate the rank of one target."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from linkrank.operators.links import simple_links
from linkrank.operators.seeded import review_labels
from linkrank.plans.adjacency import degrees
from linkrank.plans.lineage import store
from linkrank.plans.numbering import top_per_group
from linkrank.plans.skew import join_endpoints, skew_join


def detect_link_farms(
    links: DataFrame,
    page_reviews: DataFrame,
    min_boosters: int = 5,
    min_share: float = 0.1,
) -> DataFrame:
    """Return one row per farm member, with its ``role`` (target or booster) and the farm's detection metrics.

    A *booster* sends its target at least ``min_share`` of its rank and has no independent authority: most of
    its in-links, if any, come from the target or from pages that also link to the target. A *farm* is a target
    with at least ``min_boosters`` boosters, which account for at least half of its in-links, and at least half of
    which have such an internal in-link. Groups with more members labeled good than spam are excluded. A page that
    matches several farms is assigned to the largest, unless it is itself a target.

    ``booster_share`` is the fraction of the target's in-links that come from boosters; ``spam_pages`` and
    ``good_pages`` count the members with each review label.
    """
    links = store(simple_links(links))
    boosters = store(_find_boosters(links, store(degrees(links)), min_share))
    targets = boosters.select("target_id", col("target_id").alias("page_id")).distinct()
    members = boosters.unionByName(targets, allowMissingColumns=True)
    members = store(members.join(review_labels(page_reviews), "page_id", "left"))
    farms = (
        members.groupBy("target_id")
        .agg(
            count("inside_linkers").alias("booster_count"),
            (count("inside_linkers") / F.max("target_linkers")).alias("booster_share"),
            count_if(col("inside_linkers") > 0).alias("linked_boosters"),
            count_if(col("review_label") == "spam").alias("spam_pages"),
            count_if(col("review_label") == "good").alias("good_pages"),
        )
        .filter(col("booster_count") >= min_boosters)
        .filter(
            "booster_share >= 0.5 AND 2 * linked_boosters >= booster_count AND spam_pages >= good_pages"
        )
    )
    is_target = col("page_id") == col("target_id")
    priority_order = [is_target.desc(), desc("booster_count"), "target_id"]
    assignments = top_per_group(
        skew_join(members, farms, "target_id"), ["page_id"], priority_order, 1
    )
    role = when(is_target, "target").otherwise("booster").alias("role")
    return assignments.select(
        "target_id",
        "page_id",
        role,
        "review_label",
        "booster_count",
        "booster_share",
        "spam_pages",
        "good_pages",
    )


def _find_boosters(links: DataFrame, pages: DataFrame, min_share: float) -> DataFrame:
    candidates = store(
        join_endpoints(links, pages)
        .filter(col("src_out_degree") <= 1 / min_share)
        .select("src", "dst", "src_in_degree", "dst_in_degree")
        .toDF("page_id", "target_id", "linkers", "target_linkers")
    )
    # A page boosts at most 1 / min_share targets, which bounds the join fan-out for each of its in-links.
    two_hop_paths = store(
        skew_join(
            links.toDF("linker", "page_id"),
            candidates.select("page_id", "target_id"),
            "page_id",
        )
    )
    internal_sources = links.union(pages.select("page_id", "page_id")).toDF(
        "linker", "target_id"
    )
    internal_counts = (
        skew_join(two_hop_paths, internal_sources, ["linker", "target_id"], "left_semi")
        .groupBy("page_id", "target_id")
        .count()
    )
    return (
        candidates.join(internal_counts, ["page_id", "target_id"], "left")
        .withColumn("inside_linkers", coalesce("count", lit(0)))
        .filter("linkers = 0 OR 2 * inside_linkers > linkers")
        .select("target_id", "page_id", "inside_linkers", "target_linkers")
    )
