"""Streaming jobs that consume the ``page_visits`` feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkrank.operators.links import LINK_COLUMNS
from linkrank.operators.visits import merge_spans, link_use, build_visit_spans
from linkrank.plans.lineage import checkpoint_reliably
from linkrank.sources.versions import KeyedTable
from linkrank.streaming.base import UpsertJob


class SurfSessions(UpsertJob):
    """Sessionizes visits per known reader. Late visits may extend or merge sessions; superseded rows are deleted."""

    name = "sessions"
    schema = (
        "reader_id bigint, started_at timestamp, ended_at timestamp, visit_count bigint, followed_links bigint, "
        "entry_page_id bigint, exit_page_id bigint, first_visit_id bigint, last_visit_id bigint"
    )
    key = ("reader_id", "started_at")
    lookup = ("reader_id",)

    def transform(self, page_visits: DataFrame) -> DataFrame:
        return page_visits.dropna(subset="reader_id").dropDuplicates(["visit_id"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        existing_sessions = checkpoint_reliably(self.table.read(matching=batch))
        merged_sessions = checkpoint_reliably(
            merge_spans(existing_sessions.unionByName(build_visit_spans(batch)))
        )
        changed = merged_sessions.join(
            existing_sessions, [*self.key, "visit_count"], "left_anti"
        )
        superseded = existing_sessions.join(
            merged_sessions, list(self.key), "left_anti"
        )
        self.table.upsert(changed, superseded, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("first_visit_id", "last_visit_id")


class NewLinkUsage(UpsertJob):
    """Counts the clicks on each link within 24 hours of its addition. Consumes the edit and visit feeds.

    Either side of the join may arrive first, so both are persisted and each micro-batch recomputes the affected links.
    """

    name = "link_use"
    schema = "edit_id bigint, src bigint, dst bigint, edited_at timestamp, visit_count bigint, first_visited_at timestamp"
    key = ("src", "dst", "edit_id")
    lookup = ("src", "dst")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        click_schema = "src bigint, dst bigint, visit_id bigint, visited_at timestamp"
        self._moves = KeyedTable(
            spark,
            f"{folder}/moves",
            click_schema,
            [*LINK_COLUMNS, "visit_id"],
            LINK_COLUMNS,
        )

    def transform(self, link_edits: DataFrame, page_visits: DataFrame) -> DataFrame:
        additions = link_edits.filter(col("edit_kind") == "add").select(
            *LINK_COLUMNS, "edit_id", "edited_at"
        )
        clicks = page_visits.select(
            col("from_page_id").alias("src"),
            col("page_id").alias("dst"),
            "visit_id",
            "visited_at",
        )
        return additions.unionByName(clicks, allowMissingColumns=True).dropna(
            subset=LINK_COLUMNS
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._moves.upsert(
            batch.select(*LINK_COLUMNS, "visit_id", "visited_at").dropna().distinct(),
            version=batch_id,
        )
        new_additions = batch.select(*LINK_COLUMNS, "edit_id", "edited_at").dropna()
        additions = (
            self.table.read(matching=batch)
            .select(*new_additions.columns)
            .union(new_additions)
            .distinct()
        )
        self.table.upsert(
            link_use(
                checkpoint_reliably(additions),
                checkpoint_reliably(self._moves.read(matching=batch)),
            ),
            version=batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("edited_at")
