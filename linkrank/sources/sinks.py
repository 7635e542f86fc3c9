"""Writers for Parquet tables and text files. All of them fail rather than overwrite existing output."""

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from linkrank.functions.lines import report_line
from linkrank.plans.lineage import new_scratch_path
from linkrank.session import scoped_settings
from linkrank.sources.folders import exists

# Part file numbers are padded to five digits, so file names sort in partition order only up to this limit.
MAX_ORDERED_FILES = 100_000


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path in the session's shared scratch directory."""
    return output_dir or new_scratch_path(spark, "output")


def new_output_paths(
    spark: SparkSession, output_dir: str | None, *names: str
) -> list[str]:
    """Return a job's output paths, failing fast if any of them already exists."""
    base_dir = resolve_output_folder(spark, output_dir)
    paths = [f"{base_dir}/{name}" for name in names]
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"Output {path} already exists.")
    return paths


def new_quarantine_partition(
    output_dir: str, table_name: str = "malformed_lines"
) -> str:
    """Return a unique ``run`` partition path in the quarantine table, so that reruns never collide."""
    return f"{output_dir}/{table_name}/run={time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def quarantine_new_rows(df: DataFrame, output_dir: str, table_name: str) -> None:
    """Append the rows of ``df`` not yet in the quarantine table, preserving duplicates (``EXCEPT ALL``)."""
    spark = df.sparkSession
    table_path = f"{output_dir}/{table_name}"
    if exists(spark, table_path):
        df = df.exceptAll(
            spark.read.schema(df.schema).parquet(table_path).select(*df.columns)
        )
        if df.isEmpty():
            return
    write_table(df, new_quarantine_partition(output_dir, table_name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return it as read back from ``path``."""
    df.write.parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(
    df: DataFrame, line_col: Column | str, order_by: Sequence[Column | str], path: str
) -> None:
    """Write one text line per row, globally sorted by ``order_by`` when the part files are read in name order."""
    spark = df.sparkSession
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_ORDERED_FILES
    )
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
        df.orderBy(*order_by).select(line_col).write.mode("errorifexists").text(path)


def write_ranking(ranking: DataFrame, path: str) -> None:
    """Write ``(title, page_rank)`` lines sorted by ``place``."""
    write_lines(ranking, report_line("title", "page_rank"), ["place"], path)
