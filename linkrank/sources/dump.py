"""Readers for link dumps stored as text files or as tables with one row per line.

A dump is parsed into two tables. *Lines* (``src``, ``dsts``) preserve the original order, duplicates,
self-links and empty lists, and lines with the same source are not merged. *Titles* (``page_id``, ``title``)
use their line number in file order as the ID, counting blank lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from linkrank.functions.lines import (
    parse_destination_ids,
    malformed_reason,
    parse_source_id,
)
from linkrank.plans.lineage import store
from linkrank.plans.numbering import number_rows
from linkrank.sources.sinks import write_table
from linkrank.sources.tables import read_table
from linkrank.sources.text import (
    locate_lines,
    locate_matching_lines,
    read_lines,
    scan_splits,
)

FILE_ORDER = ["file_name", "byte_offset"]


class MalformedLinkError(ValueError):
    """Raised in strict mode when a line does not match the format ``source: destination ...``."""


def parse_lines(df: DataFrame) -> DataFrame:
    """Parse ``line_text`` and add ``src``, ``dsts`` and ``fault`` (null for a well-formed line)."""
    parsed = df.withColumns(
        {
            "src": parse_source_id("line_text"),
            "dsts": parse_destination_ids("line_text"),
        }
    )
    return parsed.withColumn("fault", malformed_reason("line_text"))


def parse_and_materialize(df: DataFrame) -> DataFrame:
    """Materialize the result of :func:`parse_lines`, retaining ``line_text`` only for malformed lines."""
    malformed_text = when(col("fault").isNotNull(), col("line_text"))
    return store(parse_lines(df).withColumn("line_text", malformed_text))


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    """Return the well-formed lines as ``file_name``, ``byte_offset``, ``src``, ``dsts``."""
    return parsed.filter(col("fault").isNull()).select(
        "file_name", "byte_offset", "src", "dsts"
    )


def filter_malformed(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines as ``file_name``, ``byte_offset``, ``line_text``, ``fault``."""
    return parsed.filter(col("fault").isNotNull()).select(
        "file_name", "byte_offset", "line_text", "fault"
    )


def read_links(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read the link files under ``path`` and return their well-formed lines.

    Malformed lines are written to a table at ``quarantine_path``. If it is omitted, the read is strict
    and raises :class:`MalformedLinkError` for the first malformed line.
    """
    parsed = parse_and_materialize(scan_splits(spark, path))
    is_malformed = col("fault").isNotNull()
    if quarantine_path is not None:
        write_table(
            filter_malformed(locate_matching_lines(parsed, is_malformed)),
            quarantine_path,
        )
    elif not parsed.filter(is_malformed).isEmpty():
        first = (
            filter_malformed(locate_matching_lines(parsed, is_malformed))
            .drop("line_text")
            .orderBy(*FILE_ORDER)
            .first()
        )
        raise MalformedLinkError(
            f"{first.file_name}, byte {first.byte_offset}: {first.fault}"
        )
    return filter_well_formed(locate_lines(parsed))


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    """Read the title files under ``path``, using the line number as ``page_id``."""
    return read_lines(spark, path).select(
        col("line_no").alias("page_id"), col("line_text").alias("title")
    )


def read_parsed_dump(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read and parse all rows of ``link_lines``. Malformed rows are also written to ``quarantine_path``, if set."""
    parsed = parse_and_materialize(read_table(spark, data_dir, "link_lines"))
    if quarantine_path is not None:
        write_table(filter_malformed(parsed), quarantine_path)
    return parsed


def read_dump_lines(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Return ``src`` and ``dsts`` for the well-formed rows of :func:`read_parsed_dump`."""
    return filter_well_formed(
        read_parsed_dump(spark, data_dir, quarantine_path)
    ).select("src", "dsts")


def scan_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as :func:`read_dump_lines` without materializing them, for single-pass jobs."""
    return filter_well_formed(
        parse_lines(read_table(spark, data_dir, "link_lines"))
    ).select("src", "dsts")


def get_leading_lines(
    link_lines: DataFrame, min_count: int, lookahead: int = 1_000
) -> DataFrame:
    """Return a superset of the first ``min_count`` well-formed lines in file order, usually without a full scan.

    The cutoff for the first ``lookahead`` lines is computed from the position columns alone. The whole table
    is parsed only if too few of those lines are well-formed.
    """
    cutoff = (
        link_lines.select(*FILE_ORDER)
        .orderBy(*FILE_ORDER)
        .offset(lookahead - 1)
        .first()
    )
    if cutoff is not None:
        in_last_file = (col("file_name") == cutoff.file_name) & (
            col("byte_offset") <= cutoff.byte_offset
        )
        leading = filter_well_formed(
            parse_lines(
                link_lines.filter((col("file_name") < cutoff.file_name) | in_last_file)
            )
        )
        if leading.count() >= min_count:
            return leading
    return filter_well_formed(parse_lines(link_lines))


def read_dump_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read titles from the ``title_lines`` table, assigning ``page_id`` in file order."""
    lines = read_table(spark, data_dir, "title_lines")
    return number_rows(lines, FILE_ORDER, "page_id").select("page_id", "title")
