"""Standalone DataFrame transformations that make up a PageRank iteration.

Example of one damped iteration over dump lines::

    n = count_pages(lines)
    ranked = attach_ranks(drop_dangling(lines), initialize_ranks(lines, n))
    contributions = fill_missing_pages(graph_pages(lines), sum_contributions(scatter_rank(ranked)))
    ranks = apply_taxation(contributions, n)
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, coalesce, col, explode, lit, size

from linkrank.plans.skew import skew_join

# Probability that a reader follows a link instead of teleporting to a random page.
DAMPING = 0.85


def count_pages(lines: DataFrame) -> int:
    """Return N, the denominator for initial ranks and teleport probabilities. Counts lines, not distinct pages."""
    return lines.count()


def one_in(count: int) -> Column:
    """Return ``1 / count`` as a literal column, or 0.0 if ``count`` is zero (there are no pages to rank)."""
    return lit(1.0 / count if count else 0.0)


def graph_pages(lines: DataFrame) -> DataFrame:
    """Return the ``page_id`` of every distinct source and destination."""
    return lines.select(
        explode(array_prepend("dsts", col("src"))).alias("page_id")
    ).distinct()


def initialize_ranks(lines: DataFrame, page_count: int) -> DataFrame:
    """Return the initial ``page_rank`` of each source: 1/N for each of its lines."""
    return lines.groupBy(col("src").alias("page_id")).agg(
        (F.count("*") * one_in(page_count)).alias("page_rank")
    )


def drop_dangling(lines: DataFrame) -> DataFrame:
    """Drop lines with no destinations. Their rank is lost rather than redistributed."""
    return lines.filter(size("dsts") > 0)


def attach_ranks(lines: DataFrame, ranks: DataFrame) -> DataFrame:
    """Join each line to its source's full rank, dropping lines whose source has no rank."""
    return skew_join(lines, ranks.withColumnRenamed("page_id", "src"), "src")


def scatter_rank(
    ranked_lines: DataFrame, contribution_cols: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per link, with its destination as ``page_id`` and the given ``contribution_cols``.

    The default is a ``contribution`` column that splits the line's ``page_rank`` evenly across its links.
    """
    contribution_cols = contribution_cols or [
        (col("page_rank") / size("dsts")).alias("contribution")
    ]
    return ranked_lines.select(explode("dsts").alias("page_id"), *contribution_cols)


def sum_contributions(df: DataFrame) -> DataFrame:
    """Sum each contribution column by ``page_id``. Partial aggregation shuffles one row per task for a hot key."""
    return df.groupBy("page_id").agg(
        *(F.sum(name).alias(name) for name in df.columns if name != "page_id")
    )


def fill_missing_pages(
    pages: DataFrame, contributions: DataFrame, missing: float | None = 0.0
) -> DataFrame:
    """Left join ``pages`` to ``contributions``, filling null contributions with ``missing`` unless it is None."""
    joined = pages.join(contributions, "page_id", "left")
    if missing is None:
        return joined
    return joined.fillna(
        missing, [name for name in contributions.columns if name != "page_id"]
    )


def damped_rank(contribution_col: str, damping: float, teleport_prob: Column) -> Column:
    """Return a page's damped rank from its total incoming contribution and its teleport probability."""
    return (
        damping * coalesce(contribution_col, lit(0.0)) + (1.0 - damping) * teleport_prob
    )


def apply_taxation(
    contributions: DataFrame, page_count: int, damping: float = DAMPING
) -> DataFrame:
    """Compute ``page_rank = damping * contribution + (1 - damping) / N`` for each page."""
    return contributions.select(
        "page_id",
        damped_rank("contribution", damping, one_in(page_count)).alias("page_rank"),
    )
