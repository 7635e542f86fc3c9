"""Text file readers that add a line number and byte offset to each row.

Lines end in LF, CRLF or CR, and the last line may be unterminated. *File order* is by file name, then by
position in the file. Spark reads a file in splits and packs them into tasks by size, so positions
are computed per split and then offset by the cumulative totals of the preceding splits.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    shiftright,
    split,
    url_decode,
    when,
)

from linkrank.plans.lineage import checkpoint_reliably, store
from linkrank.plans.numbering import sum_preceding
from linkrank.plans.skew import broadcast_if_small

SPLIT = ["file_name", "file_path", "split_start"]
BYTE_ORDER_MARK_SIZE = 3

# A run is a block of 2 ** RUN_BITS consecutive lines.
RUN_BITS = 7


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path`` as ``file_name``, ``byte_offset``, ``line_no`` (1-based) and ``line_text``."""
    return locate_lines(store(scan_splits(spark, path))).select(
        "file_name", "byte_offset", "line_no", "line_text"
    )


def scan_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_text`` with its split metadata. Materialize the result before passing it to :func:`locate_lines`."""
    # Spark splits on LF only here. Each line keeps its terminator so that its length equals the bytes consumed.
    terminated = concat("value", lit("\n"))
    has_lone_cr = col("value").contains("\r") & col("value").rlike(r"\r(?!\z)")
    lines = spark.read.text(path, lineSep="\n").select(
        url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split_start"),
        explode(
            when(has_lone_cr, split(terminated, r"(?<=\r)(?!\n)")).otherwise(
                array(terminated)
            )
        ).alias("line"),
    )
    return lines.select(
        *SPLIT,
        "file_size",
        monotonically_increasing_id().alias("position"),
        octet_length("line").alias("line_bytes"),
        regexp_replace("line", r"[\r\n]", "").alias("line_text"),
    )


def locate_matching_lines(scanned: DataFrame, predicate: Column) -> DataFrame:
    """Return matching lines with their ``byte_offset``. Each run with no match is shuffled as one aggregate row."""
    lines = scanned.withColumn("run", shiftright("position", RUN_BITS))
    matched_runs = broadcast_if_small(lines.filter(predicate).select("run").distinct())
    unmatched_totals = (
        lines.join(matched_runs, "run", "left_anti")
        .groupBy(*SPLIT, "file_size", "run")
        .agg(
            F.min("position").alias("position"), F.sum("line_bytes").alias("line_bytes")
        )
    )
    condensed = lines.join(matched_runs, "run", "left_semi").unionByName(
        unmatched_totals, allowMissingColumns=True
    )
    return (
        locate_lines(checkpoint_reliably(condensed))
        .filter(predicate)
        .drop("run", "line_no")
    )


def locate_lines(scanned: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``byte_offset``. Column pruning skips whichever is not selected downstream."""
    split_stats = scanned.groupBy(*SPLIT).agg(
        count("*").alias("lines"),
        F.sum("line_bytes").alias("bytes"),
        F.min("position").alias("first_position"),
        F.max("file_size").alias("file_size"),
    )
    # The reader silently strips a byte order mark (BOM), so infer it from the file size minus the total line bytes.
    missing_bytes = col("file_size") - F.sum("bytes").over(
        Window.partitionBy("file_path")
    )
    bom_size = when(
        missing_bytes.between(BYTE_ORDER_MARK_SIZE - 1, BYTE_ORDER_MARK_SIZE),
        BYTE_ORDER_MARK_SIZE,
    ).otherwise(0)
    split_offsets = split_stats.select(
        *SPLIT,
        (sum_preceding("lines", [], SPLIT) - col("first_position") + 1).alias(
            "line_shift"
        ),
        (sum_preceding("bytes", ["file_path"], ["split_start"]) + bom_size).alias(
            "byte_shift"
        ),
    )
    return scanned.join(split_offsets, SPLIT, "left").withColumns(
        {
            "line_no": col("position") + col("line_shift"),
            "byte_offset": sum_preceding("line_bytes", SPLIT, ["position"])
            + col("byte_shift"),
        }
    )
