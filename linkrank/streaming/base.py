"""Base classes for streaming jobs: output directory, checkpointing and idempotent micro-batch handling.

The jobs set no watermark because late data must never be dropped. Their state therefore grows
with the feed, which is why the recommended session settings use the RocksDB state store.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linkrank.plans.lineage import checkpoint_reliably, scratch_scope
from linkrank.sources.versions import KeyedTable


class StreamJob(ABC):
    """Maintains a result under ``folder``. A new instance with the same ``folder`` resumes from its checkpoint.

    Each table version is derived from the batch ID and written once, which gives exactly-once results
    when a micro-batch is replayed after a failure.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *feeds: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose new or updated rows are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self, *feeds: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with trigger interval ``every`` (e.g. "1 minute"), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(*feeds).items()
        ]

    def catch_up(self, *feeds: DataFrame) -> None:
        """Process all currently available data, then stop."""
        queries = self.start(*feeds)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def writers(self, *feeds: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by sink name."""
        return {
            "result": self.transform(*feeds)
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
        }

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # Materializing the batch commits its streaming state, even on a replay where the table writes are skipped.
        with scratch_scope():
            self.apply(checkpoint_reliably(batch), batch_id)


class UpsertJob(StreamJob):
    """A streaming job that maintains one keyed table, by default by upserting each micro-batch."""

    name: str
    schema: str
    key: tuple[str, ...]
    lookup: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/{self.name}", self.schema, self.key, self.lookup
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, version=batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
