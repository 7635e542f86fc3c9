"""Jobs that read a dump's raw text files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, lit

from linkrank.operators.pagerank import (
    DAMPING,
    ITERATIONS,
    get_variant_dampings,
    rank_lines,
)
from linkrank.operators.report import REPORT_LENGTH, format_ranking, top_titled
from linkrank.plans.lineage import checkpoint_reliably
from linkrank.plans.numbering import sum_preceding
from linkrank.sources.dump import read_links, read_titles
from linkrank.sources.folders import exists
from linkrank.sources.sinks import (
    new_output_paths,
    new_quarantine_partition,
    write_ranking,
    write_table,
)
from linkrank.sources.text import read_lines

VARIANTS = tuple(get_variant_dampings())


def write_reports(
    spark: SparkSession,
    links_path: str,
    titles_path: str,
    output_dir: str,
    variants: Sequence[str] = VARIANTS,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    k: int = REPORT_LENGTH,
    strict: bool = False,
) -> DataFrame:
    """Run PageRank on a dump and write each variant's top ``k`` titles to ``top<k><variant>``.

    Nothing is written if any of those directories already exists. Malformed link lines are quarantined in
    ``malformed_lines``, or fail the job if ``strict`` is set. Returns ``variant``, ``place``, ``page_id``,
    ``title``, ``page_rank`` and ``report_line``. All variants are computed in a single iteration loop.
    """
    if iterations < 0 or k < 0 or not 0 <= damping <= 1:
        raise ValueError(
            "Iterations and report length cannot be negative, and damping must lie between 0 and 1."
        )
    dampings = {variant: get_variant_dampings(damping)[variant] for variant in variants}
    output_paths = new_output_paths(
        spark, output_dir, *(f"top{k}{variant}" for variant in dampings)
    )
    titles = read_titles(spark, titles_path)
    lines = read_links(
        spark, links_path, None if strict else new_quarantine_partition(output_dir)
    )
    ranks = rank_lines(lines.select("src", "dsts"), dampings, iterations)
    reports = []
    for variant, output_path in zip(dampings, output_paths, strict=True):
        variant_ranks = ranks.select(
            "page_id", col(variant).alias("page_rank")
        ).dropna()
        top_pages = checkpoint_reliably(top_titled(variant_ranks, titles, k))
        write_ranking(top_pages, output_path)
        reports.append(
            format_ranking(top_pages).select(lit(variant).alias("variant"), "*")
        )
    return reduce(DataFrame.union, reports)


def load_links(
    spark: SparkSession, links_path: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load link files into the ``links`` table. With ``strict``, a malformed line fails the job before the write."""
    [table_path] = new_output_paths(spark, output_dir, "links")
    return write_table(
        read_links(
            spark, links_path, None if strict else new_quarantine_partition(output_dir)
        ),
        table_path,
    )


def load_titles(spark: SparkSession, titles_path: str, output_dir: str) -> DataFrame:
    """Load title files into the ``titles`` table, using the line number as the page id."""
    [table_path] = new_output_paths(spark, output_dir, "titles")
    return write_table(read_titles(spark, titles_path), table_path)


def import_dump_files(
    spark: SparkSession, links_path: str, titles_path: str, output_dir: str
) -> DataFrame:
    """Ingest a dump's text files as is into the ``link_lines`` and ``title_lines`` tables in a new directory.

    The other dump jobs can then use that directory as their ``data_dir``. Returns one row per non-empty file,
    with its ``line_count``, ``first_line_no``, ``last_offset`` and ``line_checksum``, the sum of its lines' CRC-32.
    """
    if exists(spark, output_dir):
        raise FileExistsError(f"Output {output_dir} already exists.")
    inputs = [
        ("links", read_lines(spark, links_path), "link_lines", "line_text"),
        ("titles", read_lines(spark, titles_path), "title_lines", "title"),
    ]
    stats_per_input = []
    for file_kind, lines, table_name, text_column in inputs:
        raw_lines = lines.select(
            "file_name", "byte_offset", col("line_text").alias(text_column)
        )
        files = write_table(raw_lines, f"{output_dir}/{table_name}.parquet").groupBy(
            lit(file_kind).alias("file_kind"), "file_name"
        )
        checksum = F.sum(crc32(text_column)).alias("line_checksum")
        size_aggs = count("*").alias("line_count"), F.max("byte_offset").alias(
            "last_offset"
        )
        stats_per_input.append(files.agg(*size_aggs, checksum))
    files = reduce(DataFrame.union, stats_per_input)
    first_line_no = (
        sum_preceding("line_count", ["file_kind"], ["file_name"]) + 1
    ).alias("first_line_no")
    return files.select(
        "file_kind",
        "file_name",
        "line_count",
        first_line_no,
        "last_offset",
        "line_checksum",
    )
