"""Sessionize page views and measure traffic on newly added links."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from linkrank.functions.time import HOUR, MINUTE, SECOND, bucket_index, micros_between
from linkrank.operators.links import LINK_COLUMNS

SESSION_GAP = 30 * MINUTE
USE_WINDOW_HOURS = 24


def _aggregate_spans(spans: DataFrame, group_key: Column | str) -> DataFrame:
    return (
        spans.groupBy("reader_id", group_key)
        .agg(
            F.min(struct("started_at", "first_visit_id", "entry_page_id")).alias(
                "first"
            ),
            F.max(struct("ended_at", "last_visit_id", "exit_page_id")).alias("last"),
            F.sum("visit_count").alias("visit_count"),
            F.sum("followed_links").alias("followed_links"),
        )
        .select("reader_id", "first.*", "last.*", "visit_count", "followed_links")
    )


def build_visit_spans(visits: DataFrame) -> DataFrame:
    """Pre-aggregate deduplicated visits by reader and 30-minute bucket; such visits always share a session.

    This caps each reader, even a crawler, at 48 rows per day, keeping the groups in :func:`merge_spans` small.
    """
    single_visit_spans = visits.select(
        "reader_id",
        *(col("visited_at").alias(name) for name in ("started_at", "ended_at")),
        *(col("visit_id").alias(name) for name in ("first_visit_id", "last_visit_id")),
        *(col("page_id").alias(name) for name in ("entry_page_id", "exit_page_id")),
        lit(1).alias("visit_count"),
        col("from_page_id").isNotNull().cast("int").alias("followed_links"),
    )
    return _aggregate_spans(single_visit_spans, bucket_index("started_at", SESSION_GAP))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each reader's spans or existing sessions that overlap or are at most 30 minutes apart."""
    window = Window.partitionBy("reader_id").orderBy("started_at", "first_visit_id")
    last_seen = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "after_gap", micros_between(last_seen, "started_at") > SESSION_GAP
    )
    return _aggregate_spans(
        flagged.withColumn("session_no", count_if("after_gap").over(window)),
        "session_no",
    )


def link_use(
    additions: DataFrame, clicks: DataFrame, hours: int = USE_WINDOW_HOURS
) -> DataFrame:
    """Add ``visit_count`` and ``first_visited_at`` for the ``hours`` hours following each link addition.

    ``additions`` has ``edit_id``, ``src``, ``dst`` and ``edited_at``; ``clicks`` has one row per visit with
    ``src``, ``dst`` and ``visited_at``. A direct range join would be quadratic on high-traffic links, so each
    window is split into a partial first hour, full clock hours, and a partial last hour.
    Full hours use hourly totals. Partial hours use per-second totals and running counts within a second,
    so no window partition sorts more than one second of a link's visits.
    """
    visits = clicks.select(*LINK_COLUMNS, col("visited_at").alias("at"), "visited_at")
    window_end = timestamp_micros(unix_micros("edited_at") + hours * HOUR)
    boundaries = additions.select(
        "*",
        stack(lit(2), "edited_at", lit(True), window_end, lit(False)).alias(
            "at", "opens"
        ),
    )
    time_buckets = {
        "hour": bucket_index("at", HOUR),
        "second": bucket_index("at", SECOND),
    }
    timeline = boundaries.unionByName(visits, allowMissingColumns=True).withColumns(
        time_buckets
    )
    visit_aggs = F.count("visited_at").alias("count"), F.min("visited_at").alias(
        "first"
    )
    by_second = timeline.groupBy(*LINK_COLUMNS, *time_buckets).agg(*visit_aggs)
    hour_window = Window.partitionBy(*LINK_COLUMNS, "hour").orderBy(desc("second"))
    rest_of_hour = hour_window.rowsBetween(Window.unboundedPreceding, -1)
    later_totals = by_second.select(
        *LINK_COLUMNS,
        "second",
        coalesce(F.sum("count").over(rest_of_hour), lit(0)).alias("later"),
        F.min("first").over(rest_of_hour).alias("next"),
    )

    # Sort by descending time, with visits first on ties, so each boundary counts the visits at or after it.
    second_window = Window.partitionBy(*LINK_COLUMNS, "second").orderBy(
        desc("at"), desc("visited_at")
    )
    rest_of_hour_cols = {
        "later": F.count("visited_at").over(second_window) + col("later"),
        "next": coalesce(F.min("visited_at").over(second_window), "next"),
    }
    boundary_stats = (
        timeline.join(later_totals, [*LINK_COLUMNS, "second"])
        .withColumns(rest_of_hour_cols)
        .dropna(subset="edit_id")
    )

    whole_hours = (
        Window.partitionBy(*LINK_COLUMNS).orderBy("hour").rangeBetween(1, hours - 1)
    )
    hourly = (
        by_second.groupBy(*LINK_COLUMNS, "hour")
        .agg(F.sum("count").alias("in_hour"), F.min("first").alias("first_in_hour"))
        .withColumn(
            "in_whole_hours", coalesce(F.sum("in_hour").over(whole_hours), lit(0))
        )
        .withColumn("first_in_whole_hours", F.min("first_in_hour").over(whole_hours))
    )

    is_start = col("opens")
    count = when(is_start, col("later") + col("in_whole_hours")).otherwise(
        col("in_hour") - col("later")
    )
    first_visit = when(is_start, coalesce("next", "first_in_whole_hours")).when(
        count > 0, col("first_in_hour")
    )
    return (
        boundary_stats.join(hourly, [*LINK_COLUMNS, "hour"])
        .groupBy(*additions.columns)
        .agg(
            F.sum(count).alias("visit_count"),
            F.min(first_visit).alias("first_visited_at"),
        )
    )
