"""Recrawl updates to a link dump. The latest fetch per page, by ``fetched_at`` then ``fetch_id``, takes precedence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    lit,
    struct,
    unix_micros,
    when,
)

from linkrank.functions.ordering import score_desc_order
from linkrank.functions.sets import fingerprint
from linkrank.functions.time import HOUR
from linkrank.plans.lineage import store
from linkrank.plans.numbering import number_rows
from linkrank.plans.skew import skew_join
from linkrank.sources.dump import parse_lines
from linkrank.sources.versions import VersionedFolder


def parse_fetches(recrawl_lines: DataFrame) -> DataFrame:
    """Add ``src``, ``dsts`` and ``fault``, which is null for a valid line whose outcome is ``ok`` or ``gone``."""
    fault = when(col("outcome").isin("ok", "gone"), col("fault")).otherwise(
        "bad_outcome"
    )
    return parse_lines(recrawl_lines).withColumn("fault", fault)


def unusable_fetches(fetches: DataFrame) -> DataFrame:
    """Return the fetches that failed validation, without the parsed ``src`` and ``dsts`` columns."""
    return fetches.filter(col("fault").isNotNull()).drop("src", "dsts")


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest valid fetch and the number of distinct valid fetches for each source.

    ``dsts`` is empty if ``is_gone`` is true. Accepts parsed fetches as a batch or streaming DataFrame.
    """
    is_gone = col("outcome") == "gone"
    dsts = when(is_gone, array()).otherwise(col("dsts"))
    latest_fetch = F.max(struct("fetched_at", "fetch_id", "is_gone", "dsts"))
    return (
        fetches.filter(col("fault").isNull())
        .select(
            "src",
            "fetch_id",
            "fetched_at",
            is_gone.alias("is_gone"),
            dsts.alias("dsts"),
        )
        .dropDuplicates(["fetch_id"])
        .groupBy("src")
        .agg(latest_fetch.alias("last"), count("*").alias("fetch_count"))
        .select(
            "src",
            "last.fetch_id",
            "last.fetched_at",
            "last.is_gone",
            "last.dsts",
            "fetch_count",
        )
    )


def load_line_table(table: VersionedFolder, lines: DataFrame) -> None:
    """Write a dump's lines as the initial version of a line table, unless it is already initialized."""
    fetch_defaults = {
        "fetch_id": lit(None).cast("bigint"),
        "fetched_at": lit(None).cast("timestamp"),
        "is_gone": lit(False),
    }
    table.write(lines.select("src", "dsts").withColumns(fetch_defaults), number=0)


def merge_fetches(table: VersionedFolder, fetches: DataFrame) -> None:
    """Upsert fetches into a new version of a line table. A newer fetch replaces all lines for its source.

    Deleted pages keep a tombstone row so that a late-arriving older fetch cannot restore them.
    """
    current = table.read()
    merged_fetches = current.dropna(subset="fetch_id").select(
        "src", struct("fetched_at", "fetch_id").alias("held")
    )
    is_newer = col("held").isNull() | (struct("fetched_at", "fetch_id") > col("held"))
    updates = store(
        latest_fetches(fetches)
        .join(merged_fetches, "src", "left")
        .filter(is_newer)
        .select(*current.columns)
    )
    if not updates.isEmpty():
        table.write(
            skew_join(current, updates.select("src"), "src", "left_anti").unionByName(
                updates
            )
        )


def read_current_lines(table: VersionedFolder) -> DataFrame:
    """Return ``src``, ``dsts`` and ``fetch_id`` (null for lines from the dump), excluding deleted pages."""
    return table.read().filter(~col("is_gone")).select("src", "dsts", "fetch_id")


def build_fetch_schedule(
    lines: DataFrame, ranks: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return every ranked, non-deleted page with its ``fetch_priority`` and queue position (``place``).

    Priority is the product of rank, hours since the last fetch, and the estimated change probability,
    ``(change_count + 1) / (fetch_count + 2)``. Age is measured as of the latest valid fetch of any page.
    Pages that were never fetched default to the earliest valid fetch time.
    """
    valid_fetches = fetches.filter(col("fault").isNull()).withColumn(
        "micros", unix_micros("fetched_at")
    )
    earliest, latest = (
        micros or 0
        for micros in valid_fetches.agg(F.min("micros"), F.max("micros")).first()
    )
    history = (
        latest_fetches(fetches)
        .join(_count_changes(lines, valid_fetches), "src")
        .withColumnRenamed("src", "page_id")
    )
    age = (latest - coalesce(unix_micros("fetched_at"), lit(earliest))) / HOUR
    pages = (
        ranks.join(history, "page_id", "left")
        .fillna({"is_gone": False, "fetch_count": 0, "change_count": 0})
        .filter(~col("is_gone"))
        .select(
            "page_id",
            "page_rank",
            "fetch_count",
            "change_count",
            age.alias("age_hours"),
        )
        .withColumn(
            "fetch_priority",
            expr("page_rank * age_hours * (change_count + 1) / (fetch_count + 2)"),
        )
    )
    return number_rows(store(pages), score_desc_order("fetch_priority"), "place")


def _count_changes(lines: DataFrame, fetches: DataFrame) -> DataFrame:
    """Count the fetches that changed each source's destination set, comparing the first fetch with the dump."""
    sources = fetches.select("src").distinct()
    version_key = ["src", "fetched_at", "fetch_id"]
    snapshots = fetches.select(
        *version_key, when(col("outcome") == "ok", col("dsts")).alias("dsts")
    )
    for baseline in (skew_join(lines, sources, "src", "left_semi"), sources):
        snapshots = snapshots.unionByName(baseline, allowMissingColumns=True)
    # Append a null to every set so that empty sets also produce a row.
    exploded_dst = explode_outer(array_append("dsts", lit(None).cast("bigint"))).alias(
        "dst"
    )
    hashes = (
        snapshots.select(*version_key, exploded_dst)
        .distinct()
        .groupBy(*version_key)
        .agg(fingerprint("dst").alias("found"))
    )
    versions = number_rows(hashes, version_key[1:], "step", within=["src"])
    previous = versions.select(
        "src", (col("step") + 1).alias("step"), col("found").alias("found_before")
    )
    change_count = count_if(col("found") != col("found_before")).alias("change_count")
    return versions.join(previous, ["src", "step"]).groupBy("src").agg(change_count)
