"""PageRank with a fixed number of iterations, for dump lines and for link tables.

Unlike in the textbook algorithm, rank on dangling pages is lost and nothing is normalized, so ranks
need not sum to 1. Duplicate links and self-links count like any other. The *ideal* variant is undamped,
and a page that receives no contributions has no rank at all. The *taxation* variant is damped, and gives every
source or destination at least ``(1 - damping) / N``.
"""

import copy
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from linkrank.operators import steps
from linkrank.operators.steps import DAMPING, one_in
from linkrank.plans.adjacency import Adjacency, adjacency
from linkrank.plans.blocks import Arrays, BlockGraph, Step, get_max_row_bytes
from linkrank.plans.lineage import LoopStateStore, checkpoint_reliably, store

ITERATIONS = 25

# Maximum number of iterations to recompute after losing an executor.
CHECKPOINT_INTERVAL = 9

# Maximum number of rankings per loop; wider rows disable code generation.
MAX_RANKINGS = 16

# Number of power series terms accumulated per page before they are materialized.
TERMS_PER_TABLE = 5


class RankingSpec(NamedTuple):
    """Specification of one rank vector, added to the page table as column ``name``.

    ``start`` is a page's initial rank and ``jump`` its teleport probability. ``share`` is the fraction of
    its source's rank that a link contributes, multiplied by the link's ``weight``, which uses link columns only.
    A ``damping`` of None selects the ideal variant.
    """

    name: str
    start: Column
    share: Column
    damping: float | None
    jump: Column
    weight: Column | None = None

    def check(self) -> None:
        """Raise ``ValueError`` if the damping factor is outside [0, 1]."""
        if self.damping is not None and not 0 <= self.damping <= 1:
            raise ValueError(f"Damping must lie between 0 and 1, not {self.damping}.")

    def link_weight(self) -> Column:
        """Return the total weight of all ``copies`` of a link."""
        return (
            col("copies")
            if self.weight is None
            else self.weight.cast("double") * col("copies")
        )

    def after_receiving(self) -> Column:
        """Compute a page's rank from column ``name``, which holds its summed contributions, or null for none."""
        return (
            col(self.name)
            if self.damping is None
            else steps.damped_rank(self.name, self.damping, self.jump)
        )

    def carried(self, rank: Column) -> Column:
        """Return the contribution of one adjacency list entry, given its source's ``rank``."""
        return (rank * self.share * self.link_weight()).alias(self.name)


class RankLoop:
    """Power iteration for several rankings of one graph, which share every join and shuffle.

    Between checkpoints the state holds only each page's summed contributions. Its rank is derived from those
    when computing outgoing contributions, so an iteration needs one join, and the page table is joined only at the end.
    Without ``per_page``, the adjacency lists omit the page table's columns, so ``share`` and ``jump`` cannot use them.
    """

    def __init__(
        self,
        graph: Adjacency,
        pages: DataFrame,
        rankings: Sequence[RankingSpec],
        per_page: bool = True,
    ):
        for ranking in rankings:
            ranking.check()
        self._graph = graph.with_source_columns(pages) if per_page else graph
        self.pages = pages
        self.rankings = rankings

    def only(self, name: str) -> "RankLoop":
        """Return a copy of this loop restricted to the ranking ``name``."""
        loop = copy.copy(self)
        loop.rankings = [ranking for ranking in self.rankings if ranking.name == name]
        return loop

    def start(self) -> DataFrame:
        """Return the page table with the initial ranks."""
        return self.pages.withColumns(
            {ranking.name: ranking.start for ranking in self.rankings}
        )

    def sent(self, ranks: DataFrame, *link_columns: str) -> DataFrame:
        """Return each link's contribution to ``page_id`` in the next iteration."""
        state = ranks.select("page_id", *(ranking.name for ranking in self.rankings))
        contributions = [
            ranking.carried(col(ranking.name)) for ranking in self.rankings
        ]
        return steps.scatter_rank(
            self._graph.attach(state), [*link_columns, *contributions]
        )

    def plan(self, ranks: DataFrame, iterations: int) -> DataFrame:
        """Build the lazy plan for one or more further iterations."""
        contributions = [
            ranking.carried(ranking.after_receiving()) for ranking in self.rankings
        ]
        received = steps.sum_contributions(self.sent(ranks))
        for _ in range(iterations - 1):
            received = steps.sum_contributions(
                steps.scatter_rank(self._graph.attach(received, "right"), contributions)
            )
        filled = steps.fill_missing_pages(
            self.pages, received.hint("shuffle_hash"), missing=None
        )
        return filled.withColumns(
            {ranking.name: ranking.after_receiving() for ranking in self.rankings}
        )

    def advance(self, ranks: DataFrame, iterations: int) -> DataFrame:
        """Run ``iterations`` further iterations and return their checkpointed result."""
        for batch_size in _split_iterations(iterations):
            ranks = checkpoint_reliably(self.plan(ranks, batch_size))
        return ranks

    def run(self, iterations: int = ITERATIONS) -> DataFrame:
        """Run the loop from the initial ranks."""
        return self.advance(self.start(), iterations)


def _split_iterations(
    iterations: int, batch_size: int = CHECKPOINT_INTERVAL
) -> list[int]:
    if iterations < 0:
        raise ValueError(f"The number of iterations cannot be {iterations}.")
    return [
        min(batch_size, iterations - offset)
        for offset in range(0, iterations, batch_size)
    ]


def pack_rankings(
    blocks: BlockGraph, pages: DataFrame, rankings: Sequence[RankingSpec]
) -> DataFrame:
    """Pack the page table into blocks, with each ranking's initial ``rank``, ``share`` and ``jump``."""
    for ranking in rankings:
        ranking.check()
    return blocks.pack(
        pages,
        rank=[ranking.start.cast("double") for ranking in rankings],
        share=[ranking.share for ranking in rankings],
        jump=[ranking.jump for ranking in rankings],
    )


def build_rank_step(rankings: Sequence[RankingSpec]) -> Step:
    """Build one iteration of damped ``rankings``, which must be all the packed rankings or a prefix of them."""
    damping = np.array([ranking.damping for ranking in rankings], float)
    width = len(rankings)

    def apply_damping(pages: Arrays, received: np.ndarray) -> Arrays:
        return {"rank": damping * received + (1 - damping) * pages["jump"][:, :width]}

    return Step(
        lambda pages: pages["rank"][:, :width] * pages["share"][:, :width],
        apply_damping,
        np.zeros(width),
    )


def compute_damped_ranks(
    graph: Adjacency,
    pages: DataFrame,
    rankings: Sequence[RankingSpec],
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Add a column for each damped ranking to ``pages``, which has one row per distinct link endpoint.

    The result matches that of a :class:`RankLoop`. Since no intermediate iteration is needed as a table, ranks
    are exchanged between blocks of pages, which shuffles far fewer bytes. On a large graph, rankings that share
    their link weights run in sequential batches, which keeps the block count low.
    """
    weight_specs = (
        rankings[:1]
        if all(ranking.weight is rankings[0].weight for ranking in rankings)
        else rankings
    )
    width = (
        len(rankings)
        if len(weight_specs) > 1
        else max(1, min(len(rankings), get_max_row_bytes(graph) // 8))
    )
    blocks = BlockGraph(
        graph, 8 * width, [ranking.link_weight() for ranking in weight_specs]
    )
    states = []
    for offset in range(0, len(rankings), width):
        ranking_batch = rankings[offset : offset + width]
        packed = pack_rankings(blocks, pages, ranking_batch)
        state_store = LoopStateStore()
        state = None
        for step_count in _split_iterations(iterations):
            state = state_store.store(
                blocks.plan(
                    packed, state, [build_rank_step(ranking_batch)] * step_count
                )
            )
        states.append(packed if state is None else state)

    def build_columns(block: Arrays, *final_states: Arrays) -> list[np.ndarray]:
        return [
            block["page_id"],
            *(rank for final_state in final_states for rank in final_state["rank"].T),
        ]

    ranks = blocks.unpack(
        [packed, *states], build_columns, _build_rank_schema(rankings)
    )
    return checkpoint_reliably(
        pages.join(ranks.hint("shuffle_hash"), "page_id", "left")
    )


def compute_ranks_by_damping(
    graph: Adjacency,
    ranking: RankingSpec,
    dampings: Mapping[str, float],
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return ``page_id`` and a column per entry of ``dampings``, holding ``ranking`` with that damping factor.

    After n iterations with damping d, a rank is ``d ** n`` times the initial ranks after n undamped iterations,
    plus ``(1 - d) * d ** k`` times the teleport vector after k undamped iterations, for each k below n. So only the
    teleport vector and the initial ranks are propagated, regardless of the number of damping factors.
    """
    rankings = [
        ranking._replace(name=name, damping=damping)
        for name, damping in dampings.items()
    ]
    for spec in rankings:
        spec.check()
    series = (
        [ranking]
        if ranking.start is ranking.jump
        else [ranking._replace(start=ranking.jump), ranking]
    )
    damping = np.array(list(dampings.values()), float)

    def append_term(pages: Arrays, received: np.ndarray) -> Arrays:
        return {
            "rank": received,
            "terms": np.hstack([pages.get("terms", received[:, :0]), received[:, :1]]),
        }

    def build_columns(pages: Arrays, *states: Arrays) -> list[np.ndarray]:
        terms = [
            pages["rank"][:, 0],
            *(term for state in states for term in state["terms"].T),
        ]
        teleport_sum = sum(
            np.outer(damping**power, term) for power, term in enumerate(terms[:-1])
        )
        initial_rank_term = np.outer(
            damping**iterations, (pages, *states)[-1]["rank"][:, -1]
        )
        return [
            pages["page_id"],
            *(initial_rank_term + (1 - damping[:, None]) * teleport_sum),
        ]

    first_step = Step(
        lambda pages: pages["rank"] * pages["share"], append_term, np.zeros(len(series))
    )
    next_step = first_step._replace(remembered=["terms"])
    blocks = BlockGraph(
        graph,
        8 * len(series),
        [ranking.link_weight()],
        8 * (iterations + 3 * len(dampings)),
    )
    packed = pack_rankings(blocks, graph.pages, series)
    states = [None]
    for step_count in _split_iterations(iterations, TERMS_PER_TABLE):
        states.append(
            store(
                blocks.plan(
                    packed, states[-1], [first_step, *[next_step] * (step_count - 1)]
                )
            )
        )
    return store(
        blocks.unpack(
            [packed, *states[1:]], build_columns, _build_rank_schema(rankings)
        )
    )


def _build_rank_schema(rankings: Sequence[RankingSpec]) -> str:
    return ", ".join(
        ["page_id bigint", *(f"`{ranking.name}` double" for ranking in rankings)]
    )


def get_variant_dampings(damping: float = DAMPING) -> dict[str, float | None]:
    """Return the damping factors of the ideal and taxation variants, keyed by name."""
    return {"ideal": None, "taxation": damping}


@contextmanager
def line_loop(
    lines: DataFrame, dampings: Mapping[str, float | None]
) -> Iterator[RankLoop]:
    """Yield a :class:`RankLoop` over dump lines, with one ranking per entry of ``dampings``.

    N is the number of lines. Lines that share a source are not merged: each distributes the source's full rank.
    """
    ranking = _build_line_ranking(lines)
    rankings = [
        ranking._replace(name=name, damping=damping)
        for name, damping in dampings.items()
    ]
    with adjacency(_with_line_lengths(lines)) as graph:
        yield RankLoop(graph, graph.pages, rankings, per_page=False)


def _build_line_ranking(lines: DataFrame) -> RankingSpec:
    uniform_rank = one_in(steps.count_pages(lines))
    initial_rank = when(col("list_count") > 0, col("list_count") * uniform_rank)
    return RankingSpec(
        "page_rank",
        initial_rank,
        lit(1.0),
        None,
        uniform_rank,
        weight=1 / col("line_length"),
    )


def _with_line_lengths(lines: DataFrame) -> DataFrame:
    return lines.select("src", size("dsts").alias("line_length"), "dsts")


def rank_lines(
    lines: DataFrame, dampings: Mapping[str, float | None], iterations: int = ITERATIONS
) -> DataFrame:
    """Return the ``page_id`` of every source or destination, and one rank column per entry of ``dampings``."""
    if len(dampings) > 1 and None not in dampings.values() and iterations:
        with adjacency(_with_line_lengths(lines)) as graph:
            return compute_ranks_by_damping(
                graph, _build_line_ranking(lines), dampings, iterations
            )
    with line_loop(lines, dampings) as loop:
        return loop.run(iterations).select("page_id", *dampings)


def ideal_pagerank(
    lines: DataFrame, iterations: int = ITERATIONS, in_blocks: bool = False
) -> DataFrame:
    """Compute undamped ``page_rank`` for the pages that still have rank at the end; the result may be empty.

    See :func:`link_pagerank` for ``in_blocks``.
    """
    if not in_blocks:
        return rank_lines(lines, {"page_rank": None}, iterations).dropna()
    with adjacency(_with_line_lengths(lines)) as graph:
        ranks = compute_damped_ranks(
            graph,
            graph.pages,
            [_build_line_ranking(lines)._replace(damping=1.0)],
            iterations,
        )
    return ranks.select("page_id", "page_rank").filter("page_rank > 0")


def taxation_pagerank(
    lines: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute damped ``page_rank`` for every source or destination."""
    return rank_lines(lines, {"page_rank": damping}, iterations).dropna()


def join_rank_states(**states: DataFrame) -> DataFrame:
    """Join states of one loop, aliasing each ``page_rank`` to its keyword. Their checkpoints are co-partitioned."""
    ranks = [
        state.select("page_id", col("page_rank").alias(name))
        for name, state in states.items()
    ]
    return reduce(
        lambda left, right: left.join(right.hint("shuffle_hash"), "page_id"), ranks
    )


def unpivot_ranks(
    ranks: DataFrame, labels: Mapping[str, Any], label_name: str, label_type: str
) -> DataFrame:
    """Unpivot rank columns into rows of ``page_id``, the column's label and ``page_rank``, dropping nulls."""
    entries = [
        struct(
            lit(label).cast(label_type).alias(label_name), col(name).alias("page_rank")
        )
        for name, label in labels.items()
    ]
    return ranks.select("page_id", inline(array(*entries))).dropna()


def unpivot_variants(ranks: DataFrame) -> DataFrame:
    """Unpivot columns ``ideal`` and ``taxation`` into rows of ``page_id``, ``variant`` and ``page_rank``."""
    return unpivot_ranks(
        ranks,
        {variant: variant for variant in get_variant_dampings()},
        "variant",
        "string",
    )


def equal_share() -> Column:
    """Return the ``share`` of a link whose source splits its rank equally over all its links."""
    return try_divide(lit(1), "out_degree")


def build_unweighted_ranking(
    graph: Adjacency, name: str = "page_rank", damping: float = DAMPING
) -> RankingSpec:
    """Build the damped ranking for a link table, treating it as a dump with one line per source."""
    uniform_rank = one_in(graph.source_count)
    return RankingSpec(name, uniform_rank, equal_share(), damping, uniform_rank)


def link_pagerank(
    links: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    in_blocks: bool = False,
) -> DataFrame:
    """Return ``page_id``, ``out_degree``, ``in_degree`` and damped ``page_rank`` for every link endpoint.

    ``in_blocks`` gives the same ranks for far fewer shuffled bytes, but runs Python in every iteration's tasks.
    """
    with adjacency(links) as graph:
        rankings = [build_unweighted_ranking(graph, damping=damping)]
        if in_blocks:
            return compute_damped_ranks(graph, graph.pages, rankings, iterations)
        return RankLoop(graph, graph.pages, rankings).run(iterations)


def compute_weighted_pagerank(
    links: DataFrame,
    weight_columns: Sequence[str],
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute damped PageRank for each of ``weight_columns``, splitting a source's rank in proportion to the weight.

    A link with weight zero is not part of that column's graph. The result has ``page_id`` and a rank
    column named after each weight, null for the pages outside its graph.
    """
    endpoints = links.select(
        posexplode(array("src", "dst")).alias("end", "page_id"), *weight_columns
    )
    totals = endpoints.groupBy("page_id").agg(
        *(
            F.sum(when(col("end") == 0, col(name))).alias(f"{name}_out")
            for name in weight_columns
        ),
        *((F.max(name) > 0).alias(f"{name}_present") for name in weight_columns),
    )
    with adjacency(links.select("src", "dst", *weight_columns)) as graph:
        pages = store(totals)
        source_counts = pages.agg(
            *(count_if(col(f"{name}_out") > 0) for name in weight_columns)
        ).first()
        rankings = [
            RankingSpec(
                f"{name}_rank",
                uniform_rank,
                try_divide(lit(1.0), f"{name}_out"),
                damping,
                uniform_rank,
                col(name),
            )
            for name, uniform_rank in zip(
                weight_columns, map(one_in, source_counts), strict=True
            )
        ]
        ranks = compute_damped_ranks(graph, pages, rankings, iterations)
    return ranks.select(
        "page_id",
        *(
            when(col(f"{name}_present"), col(f"{name}_rank")).alias(name)
            for name in weight_columns
        ),
    )
