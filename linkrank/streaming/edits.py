"""Streaming jobs that consume the ``link_edits`` feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    stack,
    window,
)

from linkrank.functions.time import HOUR, MINUTE, bucket_start, micros_between
from linkrank.operators import edits
from linkrank.operators.links import LINK_COLUMNS
from linkrank.operators.pagerank import link_pagerank
from linkrank.operators.report import top_titled
from linkrank.plans.lineage import checkpoint_reliably
from linkrank.sources.versions import KeyedTable, VersionedFolder
from linkrank.streaming.base import StreamJob, UpsertJob

LATENESS_THRESHOLD = 10 * MINUTE

ALERT_WINDOW, ALERT_SLIDE = "1 hour", "15 minutes"
MIN_ALERT_SOURCES = 10


class LinkChurn(UpsertJob):
    """Maintains hourly (UTC) counts of edits, distinct edited pages, and edits that arrived over ten minutes late."""

    name = "hourly_churn"
    schema = "hour_start timestamp, add_count bigint, remove_count bigint, edited_pages bigint, late_count bigint"
    key = ("hour_start",)

    def transform(self, link_edits: DataFrame) -> DataFrame:
        is_late = micros_between("edited_at", "received_at") > LATENESS_THRESHOLD
        # Structured Streaming does not support distinct aggregations. Instead, unpivot each edit into two rows,
        # one keyed by edit ID and one by source page, and deduplicate them before counting.
        unpivoted = stack(
            lit(2), "edit_kind", "edit_id", is_late, lit("page"), "src", lit(False)
        )
        return (
            link_edits.filter(edits.is_valid_edit())
            .select(
                bucket_start("edited_at", HOUR).alias("hour_start"),
                unpivoted.alias("kind", "id", "is_late"),
            )
            .dropDuplicates(["hour_start", "kind", "id"])
            .groupBy("hour_start")
            .agg(
                count_if(col("kind") == "add").alias("add_count"),
                count_if(col("kind") == "remove").alias("remove_count"),
                count_if(col("kind") == "page").alias("edited_pages"),
                count_if("is_late").alias("late_count"),
            )
        )


class LinkBombAlerts(UpsertJob):
    """Maintains one alert per page and one-hour sliding window in which ten or more other pages added a link to it."""

    name = "alerts"
    schema = "dst bigint, window_start timestamp, source_count bigint, first_added_at timestamp, last_added_at timestamp"
    key = ("dst", "window_start")

    def transform(self, link_edits: DataFrame) -> DataFrame:
        window_start = window("edited_at", ALERT_WINDOW, ALERT_SLIDE)["start"].alias(
            "window_start"
        )
        additions = link_edits.filter("edit_kind = 'add' AND dst <> src").select(
            "dst", window_start, "src", "edited_at"
        )
        # Any addition can update a window's min or max timestamp, but only distinct sources are counted.
        distinct_sources = additions.drop("edited_at").dropDuplicates()
        return (
            distinct_sources.unionByName(
                additions.drop("src"), allowMissingColumns=True
            )
            .groupBy(*self.key)
            .agg(
                count("src").alias("source_count"),
                F.min("edited_at").alias("first_added_at"),
                F.max("edited_at").alias("last_added_at"),
            )
            .filter(col("source_count") >= MIN_ALERT_SOURCES)
        )


class LiveInDegree(UpsertJob):
    """Maintains the in-degree of each page targeted by an edit, both in the stored ``links`` and after all edits.

    The stored links are loaded and counted once. Each micro-batch then looks up only the affected links and pages.
    """

    name = "in_degrees"
    schema = "page_id bigint, stored_linkers bigint, live_linkers bigint, last_edited_at timestamp"
    key = ("page_id",)

    def __init__(self, spark: SparkSession, folder: str, links: DataFrame):
        super().__init__(spark, folder)
        self._stored_links = links
        self._links = edits.get_link_table(spark, f"{folder}/current_links")
        self._stored_counts = KeyedTable(
            spark, f"{folder}/stored_counts", "page_id bigint, count bigint", self.key
        )

    def transform(self, link_edits: DataFrame) -> DataFrame:
        return edits.edits_to_states(link_edits)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        initial_states = edits.links_to_initial_states(self._stored_links)
        self._links.upsert(initial_states, version=0)
        self._stored_counts.upsert(
            initial_states.groupBy(col("dst").alias("page_id")).count(), version=0
        )

        newer_states = edits.filter_newer_states(
            self._links, checkpoint_reliably(edits.last_states(batch))
        )
        delta = F.sum(col("is_live").cast("int") - col("was_live").cast("int")).alias(
            "change"
        )
        page_deltas = checkpoint_reliably(
            newer_states.groupBy(col("dst").alias("page_id")).agg(
                delta, F.max("edited_at").alias("edited_at")
            )
        )
        stored_in_degree = coalesce("count", lit(0))
        in_degrees = (
            page_deltas.join(
                self._stored_counts.read(matching=page_deltas), "page_id", "left"
            )
            .join(self.table.read(matching=page_deltas), "page_id", "left")
            .select(
                "page_id",
                stored_in_degree.alias("stored_linkers"),
                (coalesce("live_linkers", stored_in_degree) + col("change")).alias(
                    "live_linkers"
                ),
                greatest("last_edited_at", "edited_at").alias("last_edited_at"),
            )
        )
        # Write the in-degrees first: once the links are committed, a replayed batch would detect no changes.
        self.table.upsert(in_degrees, version=batch_id)
        self._links.upsert(newer_states.drop("was_live"), version=batch_id + 1)


class TopTenRefresh(StreamJob):
    """Merges edits into ``current_links`` and publishes the top ten pages by damped PageRank after each micro-batch.

    Each report is written as a new version under ``reports``; previous versions are left unchanged.
    """

    def __init__(
        self, spark: SparkSession, folder: str, links: DataFrame, page_titles: DataFrame
    ):
        super().__init__(spark, folder)
        self.links = edits.get_link_table(spark, f"{folder}/current_links")
        self.reports = VersionedFolder(spark, f"{folder}/reports")
        self._stored_links = links
        self._page_titles = page_titles

    def transform(self, link_edits: DataFrame) -> DataFrame:
        return link_edits.filter(edits.is_valid_edit())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.links.upsert(edits.links_to_initial_states(self._stored_links), version=0)
        edits.merge_edits(self.links, batch, version=batch_id + 1)
        if self.reports.latest() < batch_id:
            self.reports.write(
                self._top_ten(edits.filter_live_links(self.links.read())), batch_id
            )

    def result(self) -> DataFrame:
        """Return the latest report, or the top ten of the stored graph if no edits have arrived yet."""
        return (
            self.reports.read()
            if self.reports.latest() >= 0
            else self._top_ten(self._stored_links.distinct())
        )

    def _top_ten(self, links: DataFrame) -> DataFrame:
        return top_titled(
            link_pagerank(
                checkpoint_reliably(links.select(*LINK_COLUMNS)), in_blocks=True
            ),
            self._page_titles,
        )
