"""Streaming job that consumes the ``recrawl_lines`` feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from linkrank.operators.recrawl import latest_fetches, parse_fetches, unusable_fetches
from linkrank.streaming.base import UpsertJob


class RecrawlUpsert(UpsertJob):
    """Maintains the latest link list for each fetched page; an out-of-order fetch never overwrites a newer one.

    Failed or malformed fetches are quarantined as Parquet under ``unusable_fetches``.
    """

    name = "latest_lines"
    schema = "src bigint, fetch_id bigint, fetched_at timestamp, is_gone boolean, dsts array<bigint>, fetch_count bigint"
    key = ("src",)

    def transform(self, recrawl_lines: DataFrame) -> DataFrame:
        return latest_fetches(parse_fetches(recrawl_lines))

    def writers(self, recrawl_lines: DataFrame) -> dict[str, DataStreamWriter]:
        rejected = unusable_fetches(parse_fetches(recrawl_lines))
        quarantine_writer = rejected.writeStream.format("parquet").option(
            "path", f"{self.folder}/unusable_fetches"
        )
        return {**super().writers(recrawl_lines), "quarantine": quarantine_writer}
