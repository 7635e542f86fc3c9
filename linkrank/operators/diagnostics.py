"""Diagnostics for a dump's ranks: convergence, top contributors and distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    try_divide,
    when,
)

from linkrank.functions.ordering import score_desc_order
from linkrank.operators.pagerank import (
    DAMPING,
    ITERATIONS,
    unpivot_ranks,
    get_variant_dampings,
    unpivot_variants,
    line_loop,
    rank_lines,
)
from linkrank.operators.report import REPORT_LENGTH, attach_titles
from linkrank.plans.lineage import checkpoint_reliably
from linkrank.plans.numbering import number_rows, top_per_group

SWEEP_DAMPING_PERCENTS = (50, 70, 85, 95)


def trace_convergence(
    lines: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return the ranked page count, total rank, dead-end rank and total change per variant and iteration."""
    variants = get_variant_dampings(damping)
    # One placeholder row per iteration leaves the sums unchanged, but keeps the trace complete for an empty dump.
    history = lines.sparkSession.range(1, iterations + 1).select(
        col("id").cast("int").alias("round_no")
    )
    with line_loop(lines, variants) as loop:
        ranks = loop.start()
        for iteration in range(1, iterations + 1):
            previous = ranks.select(
                "page_id",
                struct(*variants).alias("earlier"),
                lit(iteration).alias("round_no"),
            )
            ranks = loop.advance(ranks, 1)
            history = history.unionByName(
                ranks.join(previous.hint("shuffle_hash"), "page_id"),
                allowMissingColumns=True,
            )
        totals = checkpoint_reliably(
            history.groupBy("round_no").agg(
                *(_summarize_variant(variant).alias(variant) for variant in variants)
            )
        )
    by_iteration = totals.unpivot("round_no", list(variants), "variant", "summary")
    return by_iteration.select("variant", "round_no", "summary.*")


def _summarize_variant(variant: str) -> Column:
    rank = coalesce(variant, lit(0.0))
    previous_rank = coalesce(f"earlier.{variant}", lit(0.0))
    return struct(
        count(variant).alias("ranked_pages"),
        F.sum(rank).alias("total_rank"),
        F.sum(when(col("out_degree") > 0, 0.0).otherwise(rank)).alias("dead_end_rank"),
        F.sum(F.abs(rank - previous_rank)).alias("total_change"),
    )


def compare_variants(ranks: DataFrame) -> DataFrame:
    """Return each page's rank and place under ``ideal`` and ``taxation``, and the places gained by damping."""
    ranked = number_rows(
        unpivot_variants(ranks), score_desc_order(), "place", within=["variant"]
    )
    pivoted = (
        ranked.groupBy("page_id")
        .pivot("variant", list(get_variant_dampings()))
        .agg(F.max("page_rank").alias("rank"), F.max("place").alias("place"))
    )
    places_gained = (col("ideal_place") - col("taxation_place")).alias("places_gained")
    return pivoted.select(
        "page_id",
        "ideal_rank",
        "taxation_rank",
        "ideal_place",
        "taxation_place",
        places_gained,
    )


def compute_rank_concentration(ranks: DataFrame) -> DataFrame:
    """Compute the rank share of the top 1% of pages and the Gini coefficient for each rank column.

    The sum of pairwise differences is derived from the sort positions, which avoids a cross join.
    """
    ranked = number_rows(
        unpivot_variants(ranks),
        [desc("page_rank"), "page_id"],
        "place",
        ["variant"],
        "pages",
    )
    rank = col("page_rank")
    place = col("place")
    page_count = col("pages")
    return ranked.groupBy("variant").agg(
        count("*").alias("ranked_pages"),
        F.sum(rank).alias("total_rank"),
        try_divide(
            F.sum(when((place - 1) * 100 < page_count, rank)), F.sum(rank)
        ).alias("top_percent_share"),
        try_divide(
            F.sum((page_count + 1 - 2 * place) * rank), count("*") * F.sum(rank)
        ).alias("gini"),
    )


def run_damping_sweep(
    lines: DataFrame,
    titles: DataFrame,
    damping_percents: Sequence[int] = SWEEP_DAMPING_PERCENTS,
    k: int = REPORT_LENGTH,
) -> DataFrame:
    """Return the top ``k`` titled pages for each damping factor, all computed in one loop."""
    percent_by_column = {f"rank_{percent}": percent for percent in damping_percents}
    ranks = rank_lines(
        lines, {name: percent / 100 for name, percent in percent_by_column.items()}
    )
    titled = attach_titles(
        unpivot_ranks(ranks, percent_by_column, "damping_percent", "int"), titles
    )
    top_pages = top_per_group(titled, ["damping_percent"], score_desc_order(), k)
    return top_pages.select("damping_percent", "place", "page_id", "title", "page_rank")


def find_top_contributors(
    lines: DataFrame, k: int = 3, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return each destination's top ``k`` sources by rank contributed in the last iteration, before damping."""
    with line_loop(lines, {"page_rank": damping}) as loop:
        contributions = loop.sent(loop.run(iterations - 1), "src")
        per_source = contributions.groupBy("page_id", "src").agg(
            F.sum("page_rank").alias("contribution")
        )
        totals = contributions.groupBy("page_id").agg(
            F.sum("page_rank").alias("received")
        )
        top_sources = top_per_group(
            per_source, ["page_id"], score_desc_order("contribution", "src"), k
        )
        share = try_divide("contribution", "received").alias("received_share")
        return checkpoint_reliably(
            top_sources.join(totals, "page_id").select(
                "page_id", "place", "src", "contribution", share
            )
        )
