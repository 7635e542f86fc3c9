"""Build sorted, formatted reports from page ranks and titles."""

from pyspark.sql import DataFrame

from linkrank.functions.lines import format_preview_line, report_line
from linkrank.functions.ordering import score_desc_order
from linkrank.plans.numbering import take_top_rows, number_rows

REPORT_LENGTH = 10
PREVIEW_LENGTH = 5


def attach_titles(ranks: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``title``, dropping untitled pages to exclude them from the ranking. Empty titles are kept."""
    return ranks.join(titles.select("page_id", "title").dropna(), "page_id")


def sort_by_rank(ranks: DataFrame) -> DataFrame:
    """Sort by descending rank, rounded to nine significant digits, breaking ties by ascending ``page_id``."""
    return ranks.orderBy(*score_desc_order())


def top_k(ranks: DataFrame, k: int = REPORT_LENGTH) -> DataFrame:
    """Return up to ``k`` top rows in :func:`sort_by_rank` order, with their position as ``place``."""
    return take_top_rows(ranks, score_desc_order(), k)


def top_titled(
    ranks: DataFrame, titles: DataFrame, k: int = REPORT_LENGTH
) -> DataFrame:
    """Return ``place``, ``page_id``, ``title`` and ``page_rank`` for the top ``k`` titled pages."""
    return top_k(
        attach_titles(ranks, titles).select("page_id", "title", "page_rank"), k
    )


def with_rank_positions(ranks: DataFrame) -> DataFrame:
    """Add each row's ranking position as ``place``, with no row limit."""
    return number_rows(ranks, score_desc_order(), "place")


def format_ranking(ranking: DataFrame) -> DataFrame:
    """Add ``report_line``, formatted as ``(title, page_rank)``."""
    return ranking.withColumn("report_line", report_line("title", "page_rank"))


def preview_links(lines: DataFrame, limit: int = PREVIEW_LENGTH) -> DataFrame:
    """Return ``place`` and ``preview`` for the first ``limit`` lines by ``file_name`` and ``byte_offset``."""
    first_lines = take_top_rows(lines, ["file_name", "byte_offset"], limit)
    return first_lines.select(
        "place", format_preview_line("src", "dsts").alias("preview")
    )
