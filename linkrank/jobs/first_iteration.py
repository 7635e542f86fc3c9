"""Jobs that expose each stage of a dump's first damped PageRank iteration, to trace how a rank is computed.

The reporting jobs at the end use the ranks after that single iteration as a quick preview of a new dump.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from linkrank.operators import report, steps
from linkrank.sources import sinks
from linkrank.sources.dump import read_dump_lines, read_dump_titles, scan_dump_lines
from linkrank.sources.text import read_lines


def _attach_initial_ranks(lines: DataFrame) -> DataFrame:
    return steps.attach_ranks(
        lines, steps.initialize_ranks(lines, steps.count_pages(lines))
    )


def _compute_contributions(lines: DataFrame) -> DataFrame:
    return steps.scatter_rank(steps.drop_dangling(_attach_initial_ranks(lines)))


def _sum_contributions_per_page(lines: DataFrame) -> DataFrame:
    return steps.fill_missing_pages(
        steps.graph_pages(lines), steps.sum_contributions(_compute_contributions(lines))
    )


def count_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with ``page_count``, the number of well-formed lines (N in the PageRank formula)."""
    return scan_dump_lines(spark, data_dir).agg(count("*").alias("page_count"))


def drop_dangling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines with no destinations, since they contribute no rank."""
    return steps.drop_dangling(scan_dump_lines(spark, data_dir))


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial rank of each source page."""
    lines = read_dump_lines(spark, data_dir)
    return steps.initialize_ranks(lines, steps.count_pages(lines))


def attach_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line with the initial rank of its source page."""
    return _attach_initial_ranks(read_dump_lines(spark, data_dir))


def scatter_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's rank contribution to its destination."""
    return _compute_contributions(read_dump_lines(spark, data_dir))


def sum_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the rank contributions by destination page."""
    return steps.sum_contributions(scatter_rank(spark, data_dir))


def fill_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total contribution to every page, defaulting to 0 for pages with no incoming links."""
    return _sum_contributions_per_page(read_dump_lines(spark, data_dir))


def apply_taxation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's damped rank after one iteration."""
    lines = read_dump_lines(spark, data_dir)
    return steps.apply_taxation(
        _sum_contributions_per_page(lines), steps.count_pages(lines)
    )


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titled pages with their rank after one iteration."""
    titled_ranks = report.attach_titles(
        apply_taxation(spark, data_dir), read_dump_titles(spark, data_dir)
    )
    return titled_ranks.select("page_id", "title", "page_rank")


def sort_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titled pages sorted by descending rank after one iteration."""
    return report.sort_by_rank(attach_titles(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titled pages after one iteration."""
    return report.top_k(attach_titles(spark, data_dir))


def format_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a report line for each titled page after one iteration."""
    return report.format_ranking(attach_titles(spark, data_dir))


def write_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all report lines after one iteration to ``first_ranking``, then read them back and return them."""
    output_path = f"{sinks.resolve_output_folder(spark, output_dir)}/first_ranking"
    sinks.write_ranking(
        report.with_rank_positions(attach_titles(spark, data_dir)), output_path
    )
    return read_lines(spark, output_path).select(
        col("line_no").alias("place"), col("line_text").alias("report_line")
    )
