"""PageRank that runs to a convergence tolerance instead of a fixed number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from linkrank.operators.pagerank import (
    CHECKPOINT_INTERVAL,
    DAMPING,
    pack_rankings,
    build_unweighted_ranking,
    build_rank_step,
)
from linkrank.plans.adjacency import adjacency
from linkrank.plans.blocks import Arrays, BlockGraph
from linkrank.plans.lineage import store

MAX_ITERATIONS = 500


class ConvergenceError(RuntimeError):
    """Raised when the ranks do not converge within the iteration limit."""


def compute_converged_pagerank(
    links: DataFrame,
    tolerance: float,
    initial_ranks: DataFrame | None = None,
    damping: float = DAMPING,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Solve ``rank = damping * received + (1 - damping) / N`` to a relative ``tolerance`` on every page.

    ``initial_ranks`` warm-starts the iteration and has no other effect. Returns ``page_id``,
    ``page_rank`` and ``rounds_run``, or raises :class:`ConvergenceError`.

    The stopping criterion guarantees the error bound. Let *inflow* be the rank that one stride of iterations
    accumulates from zero. The true ranks are the inflow plus everything it propagates in later strides, and the
    remaining error is the last stride's change plus everything that propagates. Propagation is monotone, so if no
    page changed by more than ``tolerance`` times its inflow, no rank's relative error exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("Ranks are only sure to settle for a damping below 1.")
    stride = max(min(CHECKPOINT_INTERVAL, max_iterations), 1)
    with adjacency(links) as graph:
        pages, ranking = graph.pages, build_unweighted_ranking(graph, damping=damping)
        if initial_ranks is not None:
            warm_start = initial_ranks.groupBy("page_id").agg(
                F.sum("page_rank").alias("earlier")
            )
            pages = pages.join(warm_start, "page_id", "left")
            ranking = ranking._replace(start=coalesce("earlier", ranking.start))
        rankings = [ranking, ranking._replace(name="inflow", start=lit(0.0))]
        blocks = BlockGraph(graph, 8 * len(rankings), [ranking.link_weight()])
        previous = packed = pack_rankings(blocks, pages, rankings)
        current = first = store(
            blocks.plan(packed, None, [build_rank_step(rankings)] * stride)
        )
        iterations_run, steps = stride, [build_rank_step([ranking])] * stride
        while _exceeds_tolerance(blocks, [previous, current, first], tolerance):
            if iterations_run + stride > max_iterations:
                raise ConvergenceError(
                    f"Ranks are not yet within {tolerance} of the solution after {iterations_run} iterations."
                )
            previous, current, iterations_run = (
                current,
                store(blocks.plan(packed, current, steps)),
                iterations_run + stride,
            )
        schema = "page_id bigint, page_rank double"
        ranks = store(
            blocks.unpack(
                [packed, current],
                lambda block, final: [block["page_id"], final["rank"][:, 0]],
                schema,
            )
        )
    return ranks.withColumn("rounds_run", lit(iterations_run))


def _exceeds_tolerance(
    blocks: BlockGraph, states: list[DataFrame], tolerance: float
) -> bool:
    def block_exceeds_tolerance(
        previous: Arrays, current: Arrays, first: Arrays
    ) -> list:
        change = abs(current["rank"][:, 0] - previous["rank"][:, 0])
        inflow = first["rank"][:, 1]
        return [(change > tolerance * inflow).any(keepdims=True)]

    return any(
        block.is_moving
        for block in blocks.unpack(
            states, block_exceeds_tolerance, "is_moving boolean"
        ).collect()
    )


def compute_normalized_pagerank(
    links: DataFrame,
    tolerance: float = 1e-4,
    damping: float = DAMPING,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Compute PageRank as a probability: dead-end rank is redistributed uniformly, and ranks sum to 1.

    Dead-end rank is distributed like the random jumps, so it only scales the solution. The loop
    therefore needs no global sum; its result is rescaled once.
    """
    # Rescaling can double a relative error.
    ranks = compute_converged_pagerank(
        links, tolerance / (2 + tolerance), None, damping, max_iterations
    )
    total = ranks.agg(F.sum("page_rank")).first()[0] or 1.0
    return ranks.withColumn("page_rank", col("page_rank") / total)
