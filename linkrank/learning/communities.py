"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008)."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode

from linkrank.functions.hashing import id_hashes
from linkrank.operators.components import find_weak_components
from linkrank.operators.links import reverse_links, to_undirected
from linkrank.plans.adjacency import Adjacency, adjacency
from linkrank.plans.blocks import Arrays, Block, BlockGraph, Packet, packets_to_rows
from linkrank.plans.lineage import store
from linkrank.plans.linkers import (
    hub_ids,
    iter_hub_inlink_rows,
    attach_endpoint_labels,
    iter_inlink_rows,
    build_source_packets,
)
from linkrank.plans.skew import join_endpoints, rows_per_piece, skew_join

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# On average, a page skips one in this many sweeps. If all pages moved at once, neighbors would keep
# swapping communities.
SKIP_MOVE_INTERVAL = 4


def find_communities(pairs: DataFrame, min_gain: float = 0.003) -> DataFrame:
    """Detect communities from materialized neighbor pairs.

    At each level, pages repeatedly move to the neighboring community with the highest modularity gain;
    the communities then become the pages of the next level. Both sweeps and levels stop once the gain falls
    below ``min_gain``. Finally, disconnected communities are split into their connected components, which
    can only increase modularity.

    Returns ``page_id``, ``community_id`` (the community's lowest page id) and ``community_size``.
    """
    total_degree = max(2 * pairs.count(), 1)
    with adjacency(to_undirected(pairs), is_distinct=True) as graph:
        base_level = level = LouvainLevel(
            graph, graph.pages.selectExpr("page_id", "out_degree AS degree")
        )
        assignments, gain = level.move_pages(total_degree, min_gain)
        membership = assignments.select("page_id", "community")
        while gain >= min_gain:
            community_pairs = level.merged_pairs()
            with adjacency(
                community_pairs.union(reverse_links(community_pairs)), is_distinct=True
            ) as coarse_graph:
                level = LouvainLevel(
                    coarse_graph,
                    assignments.groupBy("community")
                    .agg(F.sum("degree"))
                    .toDF("page_id", "degree"),
                )
                assignments, gain = level.move_pages(total_degree, min_gain)
            parent_mapping = assignments.select("page_id", "community").toDF(
                "community", "larger"
            )
            membership = store(
                skew_join(membership, parent_mapping, "community").selectExpr(
                    "page_id", "larger AS community"
                )
            )
        inner_pairs = base_level.inner_pairs(membership)
    components = find_weak_components(
        membership.select("page_id"), inner_pairs, in_blocks=True
    )
    return components.toDF("page_id", "community_id", "community_size")


class LouvainLevel:
    """One Louvain level: pages with their ``degree``, and links partitioned into blocks once and never reshuffled.

    A sweep shuffles each page's community and that community's *volume*, the sum of its degrees. From these, each
    block computes *candidates* (sent as ``ties`` packets): rows of page id, candidate community, its volume, and
    the page's link count into it. A hub's candidates are partitioned across all blocks by community, and each block
    sends back only its best candidate and the row for the hub's current community.
    """

    def __init__(self, graph: Adjacency, degrees: DataFrame):
        self._blocks = BlockGraph(
            graph, 32, [col("copies")], hub_links=rows_per_piece(degrees.sparkSession)
        )
        self._pages = self._blocks.pack(degrees, degree=[col("degree")])
        self._has_hubs = graph.has_hubs
        self._best = None

    def move_pages(self, total_degree: int, min_gain: float) -> tuple[DataFrame, float]:
        """Run local-move sweeps until modularity improves by less than ``min_gain``.

        Returns ``page_id``, ``degree`` and ``community`` from the best sweep, and its gain over singleton communities.
        """
        state, history = None, []
        while len(history) < 2 or history[-1][0] - history[-2][0] >= min_gain:
            state = store(self._sweep(state, len(history), total_degree))
            score = (
                packets_to_rows(state, lambda block: [block["fit"]], "fit double")
                .agg(F.sum("fit"))
                .first()[0]
            )
            history.append(((score or 0) / total_degree, state))
        best_score, self._best = max(history, key=lambda sweep: sweep[0])
        assignments = self._blocks.unpack(
            [self._pages, self._best],
            lambda pages, best_state: [
                pages["page_id"],
                pages["degree"][:, 0],
                best_state["community"],
            ],
            "page_id bigint, degree bigint, community bigint",
        )
        return store(assignments), best_score - history[0][0]

    def merged_pairs(self) -> DataFrame:
        """Return the pairs of linked communities after :meth:`move_pages`, with their link count as ``copies``."""
        links = attach_endpoint_labels(
            self._blocks,
            self._pages,
            self._best,
            lambda pages: pages["community"][:, None],
            ["id"],
        )
        inter_community_links = links.toDF("src", "dst", "copies").filter("src < dst")
        return store(
            inter_community_links.groupBy("src", "dst").agg(
                F.sum("copies").alias("copies")
            )
        )

    def inner_pairs(self, membership: DataFrame) -> DataFrame:
        """Return the neighbor pairs whose pages have the same ``community`` in ``membership``."""
        pages = self._blocks.pack(
            membership, labels=[col("page_id").cast("bigint"), col("community")]
        )
        links = attach_endpoint_labels(
            self._blocks,
            pages,
            None,
            lambda pages: pages["labels"],
            ["id", "community"],
        )
        intra_community_links = links.filter(
            "src_community = dst_community AND src_id < dst_id"
        )
        return store(
            intra_community_links.select("src_id", "dst_id").toDF("src", "dst")
        )

    def _sweep(
        self, state: DataFrame | None, sweep_index: int, total_degree: int
    ) -> DataFrame:
        """Apply the moves proposed in ``state``, then recompute each page's ``best`` community."""
        exchange = partial(self._blocks.exchange, self._pages)
        state = exchange(state, partial(_apply_moves, sweep_index), with_routes=False)
        state = exchange(
            exchange(state, _sum_volumes, with_routes=False), _send_candidates
        )
        state = exchange(state, partial(_select_communities, total_degree))
        for hub_step in (
            (_shortlist_hub_candidates, _select_hub_communities)
            if self._has_hubs
            else ()
        ):
            state = exchange(state, partial(hub_step, total_degree), with_routes=False)
        return state


def _apply_moves(sweep: int, block: Block) -> Iterator[Packet]:
    """Apply the proposed moves and send each partial volume to the block that owns the community's id."""
    community = block.pages["page_id"]
    if block.state:
        skip_move = id_hashes(block.pages["page_id"], sweep) % SKIP_MOVE_INTERVAL == 0
        community = np.where(skip_move, block.state["community"], block.state["best"])
    volumes = _sum_by_key(np.column_stack([community, block.pages["degree"]]), keys=1)
    yield from block.addressed("volumes", volumes, volumes[:, 0])
    yield block.name, "state", 0, {"community": community}


def _sum_volumes(block: Block) -> Iterator[Packet]:
    if partial_volumes := {
        peer: payload["rows"] for peer, payload in block.opened("volumes")
    }:
        volumes = _sum_by_key(np.vstack(list(partial_volumes.values())), keys=1)
        communities = volumes[:, 0].copy()
        for peer, rows in partial_volumes.items():
            yield peer, "volumes", block.name, {
                "rows": volumes[np.searchsorted(communities, rows[:, 0])]
            }
    yield block.name, "state", 0, block.state


def _send_candidates(block: Block) -> Iterator[Packet]:
    volumes = _sum_by_key(_gathered(block, "volumes"), keys=1)
    page_communities = volumes[np.searchsorted(volumes[:, 0], block.state["community"])]
    yield from build_source_packets(block, page_communities)
    yield block.name, "state", 0, {"offers": page_communities}


def _select_communities(total_degree: int, block: Block) -> Iterator[Packet]:
    page_ids = block.pages["page_id"]
    page_communities = block.state["offers"]
    pages = {
        "page_id": page_ids,
        "degree": block.pages["degree"][:, 0],
        "community": page_communities[:, 0],
    }
    no_move_candidates = np.column_stack(
        [page_ids, page_communities, np.zeros_like(page_ids)]
    )
    is_hub = np.isin(page_ids, hub_ids(block))
    best_communities = page_communities[:, 0].copy()
    score = np.zeros(1)
    hub_candidates = [
        no_move_candidates[is_hub],
        *iter_hub_inlink_rows(block, page_communities),
    ]
    for links in iter_inlink_rows(block):
        page_indices = np.searchsorted(page_ids, links[:, 0])
        hub_candidates.append(links[is_hub[page_indices]])
        is_linked = (np.bincount(page_indices, minlength=len(page_ids)) > 0) & ~is_hub
        candidates = _sum_by_key(
            np.vstack([links[~is_hub[page_indices]], no_move_candidates[is_linked]])
        )
        is_selected, _, batch_score = _find_best_candidates(
            candidates, pages, total_degree
        )
        best_communities[is_linked], score = (
            candidates[is_selected, 1],
            score + batch_score,
        )
    candidates = _sum_by_key(np.vstack(hub_candidates))
    yield from block.addressed("ties", candidates, candidates[:, 1])
    for peer in block.names if is_hub.any() else ():
        yield peer, "hubs", block.name, {
            "rows": np.column_stack([column[is_hub] for column in pages.values()])
        }
    yield block.name, "state", 0, {
        "community": page_communities[:, 0],
        "best": best_communities,
        "fit": score,
    }


def _shortlist_hub_candidates(total_degree: int, block: Block) -> Iterator[Packet]:
    if block.parts["ties"]:
        candidates = _sum_by_key(_gathered(block, "ties"))
        hubs = _sum_by_key(_gathered(block, "hubs"), keys=1)
        is_selected, is_current, _ = _find_best_candidates(
            candidates,
            dict(zip(("page_id", "degree", "community"), hubs.T)),
            total_degree,
        )
        yield from block.addressed(
            "ties",
            candidates[is_selected | is_current],
            candidates[is_selected | is_current, 0],
        )
    if block.state:
        yield block.name, "state", 0, block.state


def _select_hub_communities(total_degree: int, block: Block) -> Iterator[Packet]:
    page_ids = block.pages["page_id"]
    state = block.state
    if block.parts["ties"]:
        pages = {
            "page_id": page_ids,
            "degree": block.pages["degree"][:, 0],
            "community": state["community"],
        }
        candidates = _sum_by_key(_gathered(block, "ties"))
        best_communities = state["best"].copy()
        is_selected, _, score = _find_best_candidates(candidates, pages, total_degree)
        best_communities[np.searchsorted(page_ids, candidates[is_selected, 0])] = (
            candidates[is_selected, 1]
        )
        state = state | {"best": best_communities, "fit": state["fit"] + score}
    yield block.name, "state", 0, state


def _find_best_candidates(
    candidates: np.ndarray, pages: Arrays, total_degree: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return row masks for each page's best candidate and current community, and the total current score.

    A candidate's score is the page's link count into that community minus the count expected by chance. The total
    (stored as ``fit``) sums the scores of the current communities; over all pages, it is modularity up to a constant.
    """
    page_ids, community, volume, link_count = candidates.T
    group_starts = _run_starts(candidates[:, :1])
    group_sizes = np.diff(group_starts, append=len(candidates))
    page_indices = np.repeat(
        np.searchsorted(pages["page_id"], page_ids[group_starts]), group_sizes
    )
    degree = pages["degree"][page_indices]
    is_current = community == pages["community"][page_indices]
    neg_score = degree * ((volume - degree * is_current) / total_degree) - link_count
    is_best = neg_score == np.repeat(
        np.minimum.reduceat(neg_score, group_starts), group_sizes
    )
    tiebreakers = np.where(is_best, id_hashes(community), np.iinfo(np.int64).max)
    return (
        is_best
        & (
            tiebreakers
            == np.repeat(np.minimum.reduceat(tiebreakers, group_starts), group_sizes)
        ),
        is_current,
        -neg_score[is_current].sum(),
    )


def _gathered(block: Block, part: str) -> np.ndarray:
    return np.vstack([payload["rows"] for _, payload in block.opened(part)])


def _sum_by_key(rows: np.ndarray, keys: int = 2) -> np.ndarray:
    """Group by the first ``keys`` columns and sum the last column, returning rows sorted by key."""
    rows = rows.take(np.lexsort(rows.T[keys - 1 :: -1]), axis=0)
    group_starts = _run_starts(rows[:, :keys])
    aggregated = rows.take(group_starts, axis=0)
    aggregated[:, -1] = np.add.reduceat(rows[:, -1], group_starts)
    return aggregated


def _run_starts(keys: np.ndarray) -> np.ndarray:
    is_first = np.arange(len(keys)) == 0
    for key in keys.T:
        is_first[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_first)


def modularity(communities: DataFrame, pairs: DataFrame) -> float | None:
    """Return the fraction of neighbor pairs within communities minus the fraction expected by chance."""
    pair_count = max(pairs.count(), 1)
    endpoints = join_endpoints(
        pairs, communities.select("page_id", "community_id")
    ).select(
        explode(array("src_community_id", "dst_community_id")).alias("community_id"),
        (col("src_community_id") == col("dst_community_id")).alias("is_inside"),
    )
    term = (
        count_if("is_inside") / (2 * pair_count) - (count("*") / (2 * pair_count)) ** 2
    )
    return (
        endpoints.groupBy("community_id")
        .agg(term.alias("term"))
        .agg(F.sum("term"))
        .first()[0]
    )
