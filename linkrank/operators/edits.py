"""Apply link edits to a stored graph, using last-write-wins ordered by ``edited_at`` and then ``edit_id``."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, struct, when

from linkrank.functions.ordering import score_desc_order
from linkrank.functions.time import utc_week_start
from linkrank.operators.convergence import compute_converged_pagerank
from linkrank.operators.links import LINK_COLUMNS
from linkrank.operators.pagerank import (
    MAX_RANKINGS,
    unpivot_ranks,
    compute_weighted_pagerank,
)
from linkrank.operators.report import REPORT_LENGTH, attach_titles
from linkrank.plans.lineage import checkpoint_reliably, store
from linkrank.plans.numbering import number_rows, top_per_group
from linkrank.sources.versions import KeyedTable

# Removed links are kept as tombstones, so that a late-arriving older edit cannot restore them.
LINK_TABLE_SCHEMA = (
    "src bigint, dst bigint, edited_at timestamp, edit_id bigint, is_live boolean"
)
RANK_TABLE_SCHEMA = "page_id bigint, page_rank double"


def is_valid_edit() -> Column:
    """Return a predicate for rows of the edit feed that add or remove a resolved link."""
    return coalesce(
        col("dst").isNotNull() & col("edit_kind").isin("add", "remove"), lit(False)
    )


def edits_to_states(link_edits: DataFrame) -> DataFrame:
    """Convert each valid edit to the link table row it would produce."""
    is_live = (col("edit_kind") == "add").alias("is_live")
    return link_edits.filter(is_valid_edit()).select(
        *LINK_COLUMNS, "edited_at", "edit_id", is_live
    )


def links_to_initial_states(links: DataFrame) -> DataFrame:
    """Convert each distinct link to a live link table row. Its null timestamp sorts before every edit."""
    null_edit_cols = {
        "edited_at": lit(None).cast("timestamp"),
        "edit_id": lit(None).cast("bigint"),
    }
    return (
        links.select(*LINK_COLUMNS)
        .distinct()
        .withColumns({**null_edit_cols, "is_live": lit(True)})
    )


def _state_struct() -> Column:
    return struct("edited_at", "edit_id", "is_live")


def last_states(states: DataFrame) -> DataFrame:
    """Return the latest row for each link."""
    return (
        states.groupBy(*LINK_COLUMNS)
        .agg(F.max(_state_struct()).alias("last"))
        .select(*LINK_COLUMNS, "last.*")
    )


def get_link_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table at ``path`` that stores each link's latest edit and whether the link exists."""
    return KeyedTable(spark, path, LINK_TABLE_SCHEMA, LINK_COLUMNS)


def filter_newer_states(table: KeyedTable, states: DataFrame) -> DataFrame:
    """Keep states newer than the table's and add ``was_live``. Expects ``states`` materialized, with one row per link."""
    existing = table.read(matching=states).select(
        *LINK_COLUMNS, _state_struct().alias("held")
    )
    newer = states.join(existing, LINK_COLUMNS, "left").filter(
        col("held").isNull() | (_state_struct() > col("held"))
    )
    return checkpoint_reliably(
        newer.select(
            *states.columns, col("held.is_live").eqNullSafe(True).alias("was_live")
        )
    )


def merge_edits(
    table: KeyedTable, link_edits: DataFrame, version: int | None = None
) -> None:
    """Upsert edits that are newer than the table's rows; duplicate or stale edits write nothing."""
    newer = filter_newer_states(
        table, checkpoint_reliably(last_states(edits_to_states(link_edits)))
    )
    if not newer.isEmpty():
        table.upsert(newer.drop("was_live"), version=version)


def filter_live_links(states: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` and ``last_edit_id`` for the live rows of a link table."""
    return states.filter("is_live").select(
        *LINK_COLUMNS, col("edit_id").alias("last_edit_id")
    )


def edited_links(links: DataFrame, link_edits: DataFrame) -> DataFrame:
    """Return the distinct links that exist after all edits, with their ``last_edit_id``."""
    latest_edits = last_states(edits_to_states(link_edits))
    return filter_live_links(
        links_to_initial_states(links)
        .join(latest_edits, LINK_COLUMNS, "left_anti")
        .unionByName(latest_edits)
    )


def build_validity_periods(links: DataFrame, link_edits: DataFrame) -> DataFrame:
    """Return one row per period in which a link existed; a null ``valid_from`` or ``valid_to`` means unbounded.

    Only edits that change a link's state count. Transitions alternate, so the n-th period lies between transitions
    2n - 1 and 2n. Both steps number rows using range partitioning, so a link may have any number of edits.
    """
    edits = edits_to_states(link_edits).distinct()
    initial_states = links_to_initial_states(links)
    edited_keys = (
        edits.select(*LINK_COLUMNS).distinct().withColumn("is_edited", lit(True))
    )
    initial_states = store(initial_states.join(edited_keys, LINK_COLUMNS, "left"))
    states = initial_states.filter("is_edited").drop("is_edited").unionByName(edits)
    history = number_rows(states, ["edited_at", "edit_id"], "step", within=LINK_COLUMNS)
    previous = history.select(
        *LINK_COLUMNS, (col("step") + 1).alias("step"), col("is_live").alias("was_live")
    )
    transitions = history.join(previous, [*LINK_COLUMNS, "step"], "left").filter(
        col("is_live") != coalesce("was_live", lit(False))
    )
    periods = (
        number_rows(transitions, ["step"], "flip_no", within=LINK_COLUMNS)
        .groupBy(*LINK_COLUMNS, ceil(col("flip_no") / 2).cast("int").alias("period_no"))
        .agg(
            F.max(when(col("is_live"), col("edited_at"))).alias("valid_from"),
            F.max(when(~col("is_live"), col("edited_at"))).alias("valid_to"),
        )
    )
    unedited = initial_states.filter(col("is_edited").isNull()).select(
        *LINK_COLUMNS, lit(1).alias("period_no")
    )
    return periods.unionByName(unedited, allowMissingColumns=True)


def compute_weekly_ranks(links: DataFrame, link_edits: DataFrame) -> DataFrame:
    """Return ``week_start``, ``page_id`` and damped ``page_rank`` as of the end of every UTC week with an edit.

    The weekly snapshots differ in few links, so they are ranked together over one link table that
    has a weight of 1 or 0 per week.
    """
    edits = edits_to_states(link_edits).withColumn(
        "week_start", utc_week_start("edited_at")
    )
    all_weeks = sorted(
        row.week_start for row in edits.select("week_start").distinct().collect()
    )
    results = [
        links.sparkSession.createDataFrame(
            [], "week_start date, page_id bigint, page_rank double"
        )
    ]
    for offset in range(0, len(all_weeks), MAX_RANKINGS):
        weeks = {
            f"week_{index}": week
            for index, week in enumerate(all_weeks[offset : offset + MAX_RANKINGS])
        }
        latest_state_cols = [
            F.max(when(col("week_start") <= week, _state_struct())).alias(name)
            for name, week in weeks.items()
        ]
        history = links_to_initial_states(links).join(
            edits.groupBy(*LINK_COLUMNS).agg(*latest_state_cols), LINK_COLUMNS, "full"
        )
        weights = [
            coalesce(f"{name}.is_live", "is_live", lit(False)).cast("int").alias(name)
            for name in weeks
        ]
        ranks = compute_weighted_pagerank(
            store(history.select(*LINK_COLUMNS, *weights)), list(weeks)
        )
        results.append(unpivot_ranks(ranks, weeks, "week_start", "date"))
    return reduce(DataFrame.unionByName, results)


def get_weekly_top_pages(
    links: DataFrame,
    link_edits: DataFrame,
    page_titles: DataFrame,
    k: int = REPORT_LENGTH,
) -> DataFrame:
    """Return the top ``k`` titled pages for each week in :func:`compute_weekly_ranks`."""
    top_pages = top_per_group(
        attach_titles(compute_weekly_ranks(links, link_edits), page_titles),
        ["week_start"],
        score_desc_order(),
        k,
    )
    return top_pages.select("week_start", "place", "page_id", "title", "page_rank")


def get_rank_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table at ``path`` that stores each page's rank."""
    return KeyedTable(spark, path, RANK_TABLE_SCHEMA, ["page_id"])


def refresh_ranks(table: KeyedTable, links: DataFrame, tolerance: float = 1e-3) -> None:
    """Update a rank table to within ``tolerance`` of the true ranks of ``links``, warm-starting from its current ranks.

    Changed and new pages are upserted, and pages no longer in the graph are deleted, in one step.
    """
    previous_ranks = table.read()
    ranks = compute_converged_pagerank(links, tolerance, previous_ranks).select(
        "page_id", "page_rank"
    )
    changed = ranks.join(previous_ranks, ["page_id", "page_rank"], "left_anti")
    table.upsert(changed, deleted=previous_ranks.join(ranks, "page_id", "left_anti"))
