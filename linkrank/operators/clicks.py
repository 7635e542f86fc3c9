"""Click counts from a point-in-time match of readers' page transitions against the link graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, try_divide, when

from linkrank.operators.edits import edits_to_states, links_to_initial_states
from linkrank.operators.links import LINK_COLUMNS
from linkrank.plans.lineage import store
from linkrank.plans.numbering import forward_fill
from linkrank.plans.skew import skew_join
from linkrank.session import scoped_settings


def count_clicks_per_link(
    links: DataFrame, link_edits: DataFrame, page_visits: DataFrame
) -> DataFrame:
    """Count clicks for each page pair that is in ``links``, was ever added by an edit, or has a transition.

    A transition is a *click* if the link existed at that time, including edits with the same timestamp; the rest
    are ``unlinked_moves``. ``last_clicked_at`` and ``click_share``, the link's fraction of all clicks from its
    source, are null where there are no clicks. Visits delivered more than once are deduplicated.
    """
    transitions = page_visits.select(
        "from_page_id", "page_id", "visited_at", "visit_id"
    ).dropna(subset="from_page_id")
    transitions = (
        transitions.distinct()
        .drop("visit_id")
        .toDF(*LINK_COLUMNS, "at")
        .withColumn("is_move", lit(True))
    )
    timeline = (
        edits_to_states(link_edits)
        .withColumnRenamed("edited_at", "at")
        .unionByName(transitions, allowMissingColumns=True)
    )
    events_with_state = forward_fill(
        store(timeline), ["at", "is_move", "edit_id"], "is_live", within=LINK_COLUMNS
    )

    # Each join task holds its links twice, to deduplicate and to sort them, so double the partition count.
    spark = links.sparkSession
    partitions = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shuffle_settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, shuffle_settings):
        counts = store(
            _count_clicks(links, _count_transitions_per_link(events_with_state))
        )

    per_source = (
        counts.filter("click_count > 0")
        .groupBy("src")
        .agg(F.sum("click_count").alias("source_clicks"))
    )
    click_share = try_divide("click_count", "source_clicks").alias("click_share")
    return skew_join(counts, per_source, "src", "left").select(
        *counts.columns, click_share
    )


def _count_transitions_per_link(events_with_state: DataFrame) -> DataFrame:
    """Count transitions for each added or traversed link: in total, after an add, and before any edit."""
    is_move = col("is_move")
    is_live = col("is_live")
    is_after_add = is_move & is_live
    is_before_edits = is_move & is_live.isNull()
    return (
        events_with_state.filter(is_move | is_live)
        .groupBy(*LINK_COLUMNS)
        .agg(
            count_if(is_move).alias("moves"),
            count_if(is_after_add).alias("live_moves"),
            count_if(is_before_edits).alias("early_moves"),
            F.max(when(is_after_add, col("at"))).alias("last_live_at"),
            F.max(when(is_before_edits, col("at"))).alias("last_early_at"),
        )
    )


def _count_clicks(links: DataFrame, transition_counts: DataFrame) -> DataFrame:
    """Count clicks for links in either input. Transitions before any edit are clicks if the link is in ``links``."""
    initial_links = (
        links_to_initial_states(links)
        .dropna(subset="src")
        .select(*LINK_COLUMNS, col("is_live").alias("is_stored"))
    )
    is_stored = col("is_stored")
    click_count = col("live_moves") + when(is_stored, col("early_moves")).otherwise(0)
    return (
        initial_links.join(transition_counts, LINK_COLUMNS, "full")
        .fillna(0, ["moves", "live_moves", "early_moves"])
        .select(
            *LINK_COLUMNS,
            click_count.alias("click_count"),
            (col("moves") - click_count).alias("unlinked_moves"),
            greatest("last_live_at", when(is_stored, col("last_early_at"))).alias(
                "last_clicked_at"
            ),
        )
    )
