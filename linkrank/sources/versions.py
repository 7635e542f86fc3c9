"""Versioned tables stored as numbered Parquet directories.

Nothing is overwritten, renamed or deleted. Each write attempt uses its own directory, which is
committed only once Spark writes its ``_SUCCESS`` marker. An interrupted write therefore leaves the
previous version readable, even on object stores. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct

from linkrank.plans.skew import salted_join, sample_hot_keys
from linkrank.sources.folders import list_child_names, exists

VERSION_FOLDER = re.compile(r"(\d+)-(full|changes)-[0-9a-f]+")

# A keyed table is compacted into a full snapshot once it has this many live versions.
MAX_LIVE_VERSIONS = 16

BUCKETS = 1 << 20

# Above this many buckets, data skipping is ineffective and a lookup falls back to a full scan.
MAX_LOOKUP_BUCKETS = 2_000

# Maximum rows per Parquet page, the unit a lookup can skip using the page index.
PAGE_ROWS = 2_000


class Version(NamedTuple):
    """A committed version: either a full snapshot or a delta against the previous version."""

    number: int
    is_full: bool
    path: str


class VersionedFolder:
    """A directory of numbered table versions, each written at most once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def history(self, up_to: int | None = None) -> list[Version]:
        """Return the committed versions, newest first, back to and including the latest full snapshot."""
        matches = filter(
            None, map(VERSION_FOLDER.fullmatch, list_child_names(self.spark, self.path))
        )
        attempts = [
            Version(int(match[1]), match[2] == "full", f"{self.path}/{match[0]}")
            for match in matches
        ]
        committed = []
        for version in sorted(attempts, reverse=True):
            if (up_to is None or version.number <= up_to) and exists(
                self.spark, f"{version.path}/_SUCCESS"
            ):
                committed.append(version)
                if version.is_full:
                    break
        return committed

    def latest(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((version.number for version in self.history()), default=-1)

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the versions in :meth:`history`. If there are no deltas, this is just the latest snapshot."""
        paths = [version.path for version in self.history(up_to)]
        if not paths:
            raise FileNotFoundError(f"{self.path} holds no finished version.")
        return self.spark.read.parquet(*paths)

    def write(
        self, rows: DataFrame, number: int | None = None, is_full: bool = True
    ) -> None:
        """Write version ``number`` (by default the next), unless it or a later version is already committed."""
        latest = self.latest()
        number = latest + 1 if number is None else number
        if number > latest:
            name = f"{number:08d}-{'full' if is_full else 'changes'}-{uuid.uuid4().hex[:12]}"
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
                f"{self.path}/{name}"
            )


class TableSet:
    """Versioned tables updated atomically. A version is committed once the last table in ``names`` is written."""

    def __init__(self, spark: SparkSession, path: str, names: Sequence[str]):
        self._tables = {
            name: VersionedFolder(spark, f"{path}/{name}") for name in names
        }
        self._last = self._tables[names[-1]]

    def read(self, name: str) -> DataFrame:
        """Read one table as of the latest version committed across all tables."""
        return self._tables[name].read(up_to=self._last.latest())

    def write(self, **rows: DataFrame) -> None:
        """Write the next version of every table."""
        number = max(table.latest() for table in self._tables.values()) + 1
        for name, table in self._tables.items():
            table.write(rows[name], number)


class KeyedTable:
    """A merge-on-read table with a unique, non-null key. Upserts write deltas; reads return the latest row per key.

    Every file is sorted by a hash bucket of the ``lookup`` columns, a subset of the key (by default the full key).
    A selective lookup then reads only the Parquet pages that contain the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        lookup: Sequence[str] = (),
    ):
        self.versions = VersionedFolder(spark, path)
        self.key = list(key)
        self.lookup = list(lookup or key)
        self._stored_schema = (
            f"{schema}, _deleted boolean, _version bigint, _bucket int"
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``matching`` on the lookup columns."""
        history = self.versions.history()
        lookup_keys = (
            matching.select(*self.lookup) if matching is not None and history else None
        )
        bucket_filter = (
            "true" if lookup_keys is None else self._bucket_filter(lookup_keys)
        )
        rows = self._scan(history[-1:]).filter(bucket_filter)
        if len(history) > 1:
            rows = self._apply(self._scan(history[:-1]).filter(bucket_filter), rows)
        if lookup_keys is not None:
            hot_keys = None
            # The full key is unique, but a join on a partial key may be skewed.
            if self.lookup != self.key:
                hot_keys = sample_hot_keys(
                    self._scan(history).filter(bucket_filter).select(*self.lookup)
                )
            rows = salted_join(
                rows, lookup_keys.distinct(), self.lookup, "left_semi", hot_keys
            ).select(*rows.columns)
        return rows.drop("_deleted", "_version", "_bucket")

    def upsert(
        self,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Atomically upsert ``rows`` and delete the keys in ``deleted``.

        Keys must be unique across both inputs. Writing an already committed ``version`` is a no-op, which makes
        replaying a micro-batch idempotent.
        """
        history = self.versions.history()
        if version is None:
            version = history[0].number + 1 if history else 0
        changes = rows.withColumn("_deleted", lit(False))
        if deleted is not None and history:
            tombstones = deleted.select(*self.key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumns(
            {"_version": lit(version).cast("bigint"), "_bucket": self._bucket()}
        )
        should_compact = len(history) >= MAX_LIVE_VERSIONS
        if should_compact:
            changes = self._apply(
                self._scan(history[:-1]).unionByName(changes), self._scan(history[-1:])
            )
        self.versions.write(
            changes.sortWithinPartitions("_bucket"),
            version,
            is_full=should_compact or not history,
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.lookup), lit(BUCKETS))

    def _bucket_filter(self, lookup_keys: DataFrame) -> str:
        buckets = [
            str(row[0])
            for row in lookup_keys.select(self._bucket())
            .distinct()
            .take(MAX_LOOKUP_BUCKETS + 1)
        ]
        if len(buckets) > MAX_LOOKUP_BUCKETS:
            return "true"
        # Legacy files written before bucketing have no _bucket column and must be read in full.
        return f"_bucket IN ({', '.join(buckets) or -1}) OR _bucket IS NULL"

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        return self.versions.spark.read.schema(self._stored_schema).parquet(
            *(version.path for version in versions)
        )

    def _apply(self, changes: DataFrame, snapshot: DataFrame) -> DataFrame:
        """Merge ``changes`` into ``snapshot``, aggregating only the changes so small deltas avoid a full shuffle."""
        values = struct(*(name for name in changes.columns if name not in self.key))
        latest_changes = (
            changes.groupBy(*self.key)
            .agg(max_by(values, "_version").alias("_row"))
            .select(*self.key, "_row.*")
        )
        unchanged = snapshot.join(
            changes.select(*self.key), self.key, "left_anti"
        ).select(*snapshot.columns)
        return unchanged.unionByName(latest_changes.filter(~col("_deleted")))
