"""Estimate how many pages lie within a given distance, using one HyperLogLog sketch per page.

A page's sketch of the pages that reach it in h hops is the union of its in-neighbors' sketches for h - 1
(Boldi and Vigna, "In-core computation of geometric centralities with HyperBall", 2013). This takes a few
passes over the links, whereas exact answers would need a search from every page.

Spark's built-in sketches shuffle one row per link. When that would use too much disk, sketches are exchanged between
blocks of pages instead, compressed together. Both kinds have the same registers and standard error, but their
estimates differ, and only the built-in ones are exact up to a few dozen pages.
"""

import math
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from linkrank.operators.links import drop_self_links
from linkrank.plans.adjacency import PAGE_STATE_BYTES, adjacency
from linkrank.plans.blocks import Arrays, BlockGraph, Step
from linkrank.plans.lineage import store
from linkrank.plans.propagation import Propagation
from linkrank.session import scoped_settings

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of registers shuffled per hop when using built-in sketches.
MAX_BUILT_IN_REGISTERS = 2**30

# Number of sketches a task merges in memory before falling back to sort-based aggregation; Spark's default is 128.
SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 100_000}

# Number of hashes inserted per page. A register collision between two pages then loses only a fraction of one
# count, which rounding restores.
HASHES_PER_PAGE = 2

# Above this many registers per hop, sketches are split into parts of at least NARROWEST_PART registers.
MAX_REGISTERS_PER_HOP = 2**33
NARROWEST_PART = 128

# Number of hops whose messages are on disk at once, while most sketches are changing and while few are.
BUSY_HOPS, QUIET_HOPS = 2, 8

SKETCHES_AT_ONCE = 512


def _exceeds_register_limit(links: DataFrame, precision: int) -> bool:
    return drop_self_links(links).count() * 2**precision > MAX_BUILT_IN_REGISTERS


@contextmanager
def _open_sketch_propagation(
    links: DataFrame, precision: int
) -> Iterator[tuple[Propagation, DataFrame]]:
    """Yield the propagation and its initial state. ``gain`` estimates the other pages exactly ``hops`` links upstream.

    A sketch has ``2 ** precision`` registers, for a standard error of ``1.04 / sqrt(2 ** precision)``;
    small counts are close to exact.
    """
    aggregations = {"heard": hll_union_agg("sketch"), "distance": F.max("hops") + 1}
    sketch = when(col("distance").isNull(), col("sketch")).otherwise(
        hll_union("sketch", "heard")
    )
    gain = greatest(hll_sketch_estimate(sketch) - col("reach"), lit(0))
    updates = {
        "sketch": sketch,
        "hops": col("distance"),
        "gain": gain,
        "reach": col("reach") + gain,
        "centrality": col("centrality") + gain / coalesce("distance", lit(1)),
        "active": gain > 0,
    }
    with (
        adjacency(
            drop_self_links(links), state_bytes=PAGE_STATE_BYTES + 2**precision
        ) as graph,
        scoped_settings(links.sparkSession, SKETCH_SETTINGS),
    ):
        sketches = graph.pages.groupBy("page_id").agg(
            hll_sketch_agg("page_id", precision).alias("sketch")
        )
        state = sketches.selectExpr(
            "*",
            "0 AS hops",
            "0L AS gain",
            "1L AS reach",
            "0D AS centrality",
            "true AS active",
        )
        yield Propagation(graph, aggregations, updates), state


def _init_sketches(hashes: np.ndarray, num_registers: int) -> np.ndarray:
    """Create one sketch per page, containing only that page. Each of its hashes uses a separate register range."""
    registers_per_hash = num_registers // HASHES_PER_PAGE
    hashes = hashes.view(np.uint64)
    registers = (hashes % np.uint64(registers_per_hash)).astype(
        np.int64
    ) + registers_per_hash * np.arange(HASHES_PER_PAGE)
    leading_zeros = 43 - np.frexp((hashes >> np.uint64(21)).astype(np.float64))[1]
    sketches = np.zeros((len(hashes), num_registers), np.uint8)
    np.put_along_axis(sketches, registers, leading_zeros + 1, axis=1)
    return sketches


def _estimate_cardinalities(sketches: np.ndarray) -> np.ndarray:
    """Estimate the number of pages in each sketch.

    See Ertl, "New cardinality estimation algorithms for HyperLogLog sketches", 2017.
    """
    size = sketches.shape[1]
    zero_counts = (sketches == 0).sum(axis=1)
    correction = sum(
        (zero_counts / size) ** (2**power) * 2 ** (power - 1)
        for power in range(1, size.bit_length() + 5)
    )
    harmonic_sum = (0.5 ** np.arange(64)).take(sketches).sum(axis=1) + size * correction
    return np.rint(
        size**2 / (2 * math.log(2) * harmonic_sum * HASHES_PER_PAGE)
    ).astype(np.int64)


def _build_hop_step(
    num_registers: int, part: int, accumulate: Callable, max_hops: float
) -> Step:
    """Build one hop for sketches with ``num_registers`` registers, which count the pages of one ``part``."""

    def get_sketches(pages: Arrays) -> np.ndarray:
        if "sketches" in pages:
            return pages["sketches"]
        return _init_sketches(pages["hashes"], num_registers) * (pages["part"] == part)

    def get_active_sketches(pages: Arrays) -> np.ndarray:
        return (
            get_sketches(pages) * pages["active"][:, None]
            if "active" in pages
            else get_sketches(pages)
        )

    def merge_sketches(pages: Arrays, received: np.ndarray) -> Arrays:
        current = get_sketches(pages)
        reach = pages.get("reach", (pages["part"][:, 0] == part).astype(np.int64))
        active = (received > current).any(axis=1)
        gain = np.zeros_like(reach)
        sketches = np.maximum(received, current, out=received)
        for rows in np.array_split(
            np.flatnonzero(active), active.sum() // SKETCHES_AT_ONCE + 1
        ):
            gain[rows] = np.maximum(
                _estimate_cardinalities(sketches[rows]) - reach[rows], 0
            )
        hops = pages.get("hops", np.zeros(1, np.int64)) + 1
        acc = accumulate(pages.get("notes"), gain, hops[0])
        if hops[0] >= max_hops:
            return {"notes": acc}
        return {
            "sketches": sketches,
            "reach": reach + gain,
            "hops": hops,
            "notes": acc,
            "active": active,
        }

    return Step(
        get_active_sketches,
        merge_sketches,
        np.zeros(num_registers, np.uint8),
        np.maximum,
        ["sketches", "reach", "hops", "notes"],
    )


def _propagate_sketches(
    links: DataFrame,
    precision: int,
    accumulate: Callable,
    build_columns: Callable,
    schema: str,
    max_hops: float = math.inf,
) -> DataFrame:
    """Propagate sketches hop by hop, then materialize ``build_columns`` of each block's page ids and accumulators.

    ``accumulate`` computes a block's new accumulator (``notes``) from its previous one (initially None), ``gain``
    and ``hops``. ``gain`` estimates, for each page, the other pages exactly ``hops`` links upstream. A sketch has
    ``2 ** precision`` registers, for a standard error of ``1.04 / sqrt(2 ** precision)``; counts of a few pages are
    close to exact.

    Registers are independent, so on a large graph they are split into parts that run sequentially. Each part counts
    the pages that hash to it and passes its own final accumulator to ``build_columns``. Their sum has the same
    standard error. A finished part retains only its accumulator, so only one part's sketches are on disk at a time.
    """
    if not 4 <= precision <= 21:
        raise ValueError(f"The precision must lie between 4 and 21, not {precision}.")

    def unpack_block(pages: Arrays, *states: Arrays) -> list[np.ndarray]:
        return build_columns(pages["page_id"], [state["notes"] for state in states])

    hashes = [xxhash64("page_id", lit(seed)) for seed in range(HASHES_PER_PAGE)]
    with adjacency(drop_self_links(links)) as graph:
        num_registers = 2**precision
        while (
            num_registers > NARROWEST_PART
            and num_registers * graph.link_count > MAX_REGISTERS_PER_HOP
        ):
            num_registers //= 2
        blocks = BlockGraph(graph, num_registers)
        num_parts = 2**precision // num_registers
        pages = blocks.pack(
            graph.pages, hashes=hashes, part=[pmod(F.hash("page_id"), num_parts)]
        )
        steps = [
            _build_hop_step(num_registers, part, accumulate, max_hops)
            for part in range(num_parts)
        ]
        states = [
            blocks.settle(
                pages, [step], BUSY_HOPS, QUIET_HOPS, max(max_hops, 1), ["notes"]
            )
            for step in steps
        ]
        return store(blocks.unpack([pages, *states], unpack_block, schema))


def _estimate_supporters_in_blocks(
    links: DataFrame, max_hops: int, precision: int
) -> DataFrame:
    def accumulate(gains: np.ndarray | None, gain: np.ndarray, _: int) -> np.ndarray:
        return np.column_stack([gain] if gains is None else [gains, gain])

    def build_columns(
        page_ids: np.ndarray, parts: list[np.ndarray]
    ) -> list[np.ndarray]:
        hops = np.arange(1, max_hops + 1, dtype=np.int32)
        cumulative_counts = sum(
            gains.cumsum(axis=1).take(hops - 1, axis=1, mode="clip") for gains in parts
        )
        return [
            np.repeat(page_ids, len(hops)),
            np.tile(hops, len(page_ids)),
            cumulative_counts.ravel(),
        ]

    return _propagate_sketches(
        links,
        precision,
        accumulate,
        build_columns,
        "page_id bigint, hops int, supporters bigint",
        max_hops,
    )


def _estimate_centrality_in_blocks(links: DataFrame, precision: int) -> DataFrame:
    def accumulate(
        centrality: np.ndarray | None, gain: np.ndarray, hops: int
    ) -> np.ndarray:
        return gain / hops + (0 if centrality is None else centrality)

    def build_columns(
        page_ids: np.ndarray, parts: list[np.ndarray]
    ) -> list[np.ndarray]:
        return [page_ids, sum(parts)]

    return _propagate_sketches(
        links, precision, accumulate, build_columns, "page_id bigint, centrality double"
    )


def _estimate_gains_in_blocks(links: DataFrame, precision: int) -> DataFrame:
    def accumulate(totals: np.ndarray | None, gain: np.ndarray, _: int) -> np.ndarray:
        return np.append([] if totals is None else totals, gain.sum(dtype=np.float64))

    def build_columns(_: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
        parts = [np.trim_zeros(totals, "b") for totals in parts]
        return [
            np.concatenate(
                [np.arange(len(totals), dtype=np.int32) + 1 for totals in parts]
            ),
            np.concatenate(parts),
        ]

    return _propagate_sketches(
        links, precision, accumulate, build_columns, "hops int, gain double"
    )


def supporter_counts(
    links: DataFrame, max_hops: int = 4, precision: int = 9
) -> DataFrame:
    """Estimate how many other pages reach each page within each number of ``hops`` up to ``max_hops``."""
    if _exceeds_register_limit(links, precision):
        return _estimate_supporters_in_blocks(links, max_hops, precision)
    with _open_sketch_propagation(links, precision) as (propagation, state):
        levels = propagation.levels(state, ["hops", "gain"], pause_after=max_hops)
    gains = reduce(DataFrame.union, levels, state.select("page_id", "hops", "gain"))
    cumulative_counts = [
        F.sum(when(col("hops") <= hops, col("gain"))) for hops in range(1, max_hops + 1)
    ]
    counts = (
        gains.groupBy("page_id")
        .agg(array(*cumulative_counts).alias("within"))
        .select("page_id", posexplode("within"))
    )
    return counts.selectExpr("page_id", "pos + 1 AS hops", "col AS supporters")


def harmonic_centrality(links: DataFrame, precision: int = 10) -> DataFrame:
    """Estimate each page's sum of 1 / distance over all other pages that reach it."""
    if _exceeds_register_limit(links, precision):
        return _estimate_centrality_in_blocks(links, precision)
    with _open_sketch_propagation(links, precision) as (propagation, state):
        return propagation.settle(state).select("page_id", "centrality")


def distance_distribution(
    links: DataFrame, precision: int = 9, effective_share: float = 0.9
) -> DataFrame:
    """Estimate the number of ordered pairs within each number of ``hops``, and flag the effective diameter.

    The effective diameter is the smallest distance that covers ``effective_share`` of all reachable pairs.
    """
    if _exceeds_register_limit(links, precision):
        gains = _estimate_gains_in_blocks(links, precision)
    else:
        with _open_sketch_propagation(links, precision) as (propagation, state):
            gains = reduce(DataFrame.union, propagation.levels(state, ["hops", "gain"]))
    histogram = gains.groupBy("hops").agg(
        F.sum(col("gain").cast("double")).alias("gained")
    )
    # Only one row per distance remains, so the unpartitioned windows are small.
    pair_count = F.sum("gained").over(Window.orderBy("hops"))
    threshold = effective_share * F.sum("gained").over(Window.partitionBy())
    crosses_threshold = (pair_count >= threshold) & (
        pair_count - col("gained") < threshold
    )
    return histogram.select(
        "hops",
        pair_count.alias("pair_count"),
        crosses_threshold.alias("is_effective_diameter"),
    )
