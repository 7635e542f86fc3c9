"""Estimate the top pages, stopping early once the remaining iterations would barely change them.

Each iteration shrinks the rank changes by the damping factor, so extrapolating the latest changes as a
geometric series shows how much the ranks may still change. This is a strict bound on the total change;
for the largest single change, which is what matters here, it is only an estimate and gets a safety margin.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, try_divide

from linkrank.operators.pagerank import (
    DAMPING,
    ITERATIONS,
    RankLoop,
    build_unweighted_ranking,
    join_rank_states,
)
from linkrank.plans.adjacency import adjacency
from linkrank.plans.numbering import take_top_rows

# Iterations between error checks. An even number, because link farms make ranks oscillate.
CHECK_INTERVAL = 8

SAFETY_MARGIN = 1.25


def estimate_top_pages(
    links: DataFrame,
    k: int = 100,
    relative_error: float = 0.1,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``page_id``, ``estimated_rank`` and ``place`` for the top ``k`` pages after ``iterations`` iterations.

    Stops early once no top-k page can still change by ``relative_error`` of its rank, and no other page by that
    fraction of the k-th rank. With an error of 0 the estimates are exact.
    """
    rank_order = [desc("page_rank"), "page_id"]
    with adjacency(links) as graph:
        loop = RankLoop(
            graph, graph.pages, [build_unweighted_ranking(graph, damping=damping)]
        )
        num_checks = max(iterations // CHECK_INTERVAL - 1, 0)
        ranks = loop.run(iterations - num_checks * CHECK_INTERVAL)
        for remaining_checks in reversed(range(num_checks)):
            previous_ranks, ranks = ranks, loop.advance(ranks, CHECK_INTERVAL)
            tail_factor = sum(
                damping ** (CHECK_INTERVAL * i) for i in range(1, remaining_checks + 1)
            )
            cutoff_rank = (
                ranks.orderBy(*rank_order).limit(k).agg(F.min("page_rank")).scalar()
            )
            relative_change = try_divide(
                F.abs(col("now") - col("earlier")), greatest("now", cutoff_rank)
            )
            changes = join_rank_states(earlier=previous_ranks, now=ranks).select(
                relative_change.alias("change")
            )
            if (
                tail_factor
                and SAFETY_MARGIN
                * tail_factor
                * (changes.agg(F.max("change")).first()[0] or 0)
                < relative_error
            ):
                break
    return take_top_rows(ranks, rank_order, k).select(
        "page_id", col("page_rank").alias("estimated_rank"), "place"
    )
