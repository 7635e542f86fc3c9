"""Weakly and strongly connected components.

Both use label propagation, with hashes of the page ids as *labels*. For 64-bit integers the hash is
injective, so a label identifies its page; and unlike ids, labels are not ordered along a path.

In a large graph most links connect pages that are a few hops apart. Such pages can first be merged on the block
graph, where a hop is cheap, which leaves a small graph for the loops that traverse paths of any length.
"""

import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)

from linkrank.operators.links import (
    drop_self_links,
    to_bidirectional,
    simple_links,
    to_undirected,
)
from linkrank.plans.adjacency import adjacency, degrees
from linkrank.plans.blocks import Arrays, BlockGraph, Step
from linkrank.plans.lineage import store
from linkrank.plans.linkers import attach_endpoint_labels
from linkrank.plans.propagation import Propagation, has_converged, received
from linkrank.plans.skew import join_endpoints, skew_join

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum hops used to coarsen the graph, and the number of hops between convergence checks.
NEARBY_HOPS, NEARBY_STRIDE = 12, 6

# If labels have not converged after this many iterations, contract the graph instead of propagating further.
CONTRACT_AFTER = 25

LOWEST_LABEL = -(2**63)


def find_weak_components(
    pages: DataFrame, links: DataFrame, in_blocks: bool = False
) -> DataFrame:
    """Return each ``page_id`` in ``pages`` with the minimum id and size of its weakly connected component.

    ``in_blocks`` gives the same result with far less shuffle, but runs Python in the tasks of the first hops.
    """
    if not in_blocks:
        return _with_singleton_components(pages, _label_weak_components(links))
    leaders, coarse_links = _coarsen_graph(links, ["around", "around"])
    groups = find_non_singleton_components(coarse_links.drop("copies")).select(
        "page_id", "component_id"
    )
    return _with_singleton_components(pages, _expand_leader_groups(leaders, groups))


def find_non_singleton_components(links: DataFrame) -> DataFrame:
    """Like :func:`find_weak_components`, but only for pages that have a neighbor."""
    return _assign_component_ids(_label_weak_components(links))


def find_strong_components(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``page_id`` in ``pages`` with the minimum id and size of its strongly connected component."""
    leaders, coarse_links = _coarsen_graph(links, ["upstream", "downstream"])
    return _with_singleton_components(
        pages, _expand_leader_groups(leaders, _label_strong_components(coarse_links))
    )


def build_condensation(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return :func:`find_strong_components` for all link endpoints, and the links between those components.

    The second DataFrame has component ids as ``src`` and ``dst``, and the number of links from one to the other as
    ``copies``. Links within a component become its self-link.
    """
    leaders, coarse_links = _coarsen_graph(links, ["upstream", "downstream"])
    components = store(
        _assign_component_ids(
            _expand_leader_groups(leaders, _label_strong_components(coarse_links))
        )
    )
    by_pair = join_endpoints(coarse_links, components.drop("component_size")).groupBy(
        "src_component_id", "dst_component_id"
    )
    return components, store(by_pair.agg(F.sum("copies")).toDF("src", "dst", "copies"))


def _coarsen_graph(
    links: DataFrame, label_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``page_id`` and ``leader`` for every link endpoint, and the links between leaders with their ``copies``.

    The maximum id propagates forward under the first of ``label_keys`` and backward under the second. A page
    that gets the same id in both directions takes it as its leader; any other page is its own leader. Ids are
    compared so that the best-connected page is the maximum. Links between pages with the same leader become self-links.
    """

    def get_labels(pages: Arrays, key: str) -> np.ndarray:
        return pages.get(key, pages["page_id"][:, None])

    def build_step(key: str, backward: bool) -> Step:
        # The two columns of `due` flag whether a page still has a label to send forward and backward, respectively.
        same_key_mask = np.array([other == key for other in label_keys])
        opposite_mask = np.array([backward, not backward])

        def send(pages: Arrays) -> np.ndarray:
            is_pending = pages["due"][:, [int(backward)]] if "due" in pages else True
            return (get_labels(pages, key) ^ ~pivot_id).view(np.uint64) * is_pending

        def update(pages: Arrays, incoming: np.ndarray) -> Arrays:
            labels = {name: get_labels(pages, name) for name in label_keys}
            is_higher = incoming > (labels[key] ^ ~pivot_id).view(np.uint64)
            pending = pages.get("due", True) & opposite_mask | is_higher & same_key_mask
            labels[key] = np.where(
                is_higher, incoming.view(np.int64) ^ ~pivot_id, labels[key]
            )
            return labels | {"due": pending, "active": pending[:, 0] | pending[:, 1]}

        return Step(
            send,
            update,
            np.zeros(1, np.uint64),
            np.maximum,
            [*label_keys, "due"],
            backward,
            is_weighed=False,
        )

    def select_leader(pages: Arrays) -> np.ndarray:
        return np.where(
            pages[label_keys[0]] == pages[label_keys[1]],
            pages[label_keys[0]],
            pages["page_id"][:, None],
        )

    with adjacency(links) as graph:
        pivot_id = (
            graph.pages.agg(
                max_by("page_id", least("in_degree", "out_degree"))
            ).first()[0]
            or 0
        )
        blocks = BlockGraph(graph, 8, [col("copies")])
        pages = blocks.pack(graph.pages)
        steps = [
            build_step(label_keys[0], backward=False),
            build_step(label_keys[1], backward=True),
        ]
        state = blocks.settle(pages, steps, NEARBY_STRIDE, NEARBY_STRIDE, NEARBY_HOPS)
        leaders = blocks.unpack(
            [pages, state],
            lambda block, final: [block["page_id"], *select_leader(block | final).T],
            "page_id bigint, leader bigint",
        )
        leader_links = attach_endpoint_labels(
            blocks, pages, state, select_leader, ["leader"]
        ).toDF("src", "dst", "copies")
        return store(leaders), store(
            leader_links.groupBy("src", "dst").agg(F.sum("copies").alias("copies"))
        )


def _expand_leader_groups(leaders: DataFrame, groups: DataFrame) -> DataFrame:
    """Map each ``page_id`` to its leader's ``group``. A leader missing from ``groups`` forms its own group."""
    joined = skew_join(leaders, groups.toDF("leader", "group"), "leader", "left")
    return store(joined.select("page_id", coalesce("group", "leader").alias("group")))


def _label_weak_components(links: DataFrame) -> DataFrame:
    """Return ``page_id`` and ``group`` for pages that have a neighbor; connected pages share a group.

    Each page takes the minimum label in its neighborhood. If long paths delay convergence, pages with the same
    label are contracted into one and the much smaller graph is labeled recursively, so the depth is logarithmic.
    """
    aggregations = {"lowest": F.min("group")}
    updates = {
        "group": least("group", "lowest"),
        "active": col("lowest") < col("group"),
    }
    with adjacency(to_undirected(links)) as graph:
        label = _initial_label(graph.pages, lowest_for_most="out_degree")
        state = graph.pages.select(
            "page_id", label.alias("group"), lit(True).alias("active")
        )
        state = Propagation(graph, aggregations, updates).settle(
            state, pause_after=CONTRACT_AFTER
        )
    groups = state.select("page_id", "group")
    if has_converged(state):
        return groups
    contracted = simple_links(
        join_endpoints(links, groups)
        .select("src_group", "dst_group")
        .toDF("src", "dst")
    )
    merged = find_non_singleton_components(store(contracted)).select(
        col("page_id").alias("group"), "component_id"
    )
    regrouped = skew_join(groups, merged, "group", "left")
    return store(
        regrouped.select("page_id", coalesce("component_id", "group").alias("group"))
    )


def _label_strong_components(links: DataFrame) -> DataFrame:
    """Return ``page_id`` and ``group`` for pages on a cycle; mutually reachable pages share a group.

    Labels propagate slowly along a *chain*, a path of pages with in-degree and out-degree 1, so each chain is
    first contracted to one page. A chain with no outgoing link is an isolated cycle and forms its own group.
    """
    links = store(simple_links(links))
    chain_pages = store(
        degrees(links).filter("in_degree = 1 AND out_degree = 1").select("page_id")
    )
    chains = find_non_singleton_components(
        store(join_endpoints(links, chain_pages, "left_semi"))
    )
    chains = store(chains.select("page_id", col("component_id").alias("chain")))
    endpoints = (
        coalesce(f"{endpoint}_chain", endpoint).alias(endpoint)
        for endpoint in ("src", "dst")
    )
    contracted = store(
        drop_self_links(join_endpoints(links, chains, "left").select(*endpoints))
    )

    cycles = (
        _assign_component_ids(_label_strong_components_uncontracted(contracted))
        .filter("component_size > 1")
        .select("page_id", "component_id")
    )
    source_pages = contracted.selectExpr("src AS page_id").distinct()
    isolated_cycles = chains.filter("page_id = chain").join(
        source_pages, "page_id", "left_anti"
    )
    groups = store(cycles.union(isolated_cycles)).toDF("chain", "group")
    chain_members = skew_join(
        chains.filter("page_id <> chain"), groups, "chain"
    ).select("page_id", "group")
    return store(chain_members.union(groups))


def _label_strong_components_uncontracted(links: DataFrame) -> DataFrame:
    """Like :func:`_label_strong_components`, without contraction; a page on no cycle may appear as a singleton.

    Each pass finds the minimum upstream and downstream label of every page. If the two are equal, the
    page lies on a cycle through that label's page. Any other cycle contains only pages that share both
    labels, so all other links are dropped before the next pass.
    """
    pass_results = []
    is_resolved = col("upstream") == col("downstream")
    while True:
        labels = store(_propagate_min_labels(links))
        group = struct(lit(len(pass_results)).alias("pass_no"), "upstream")
        pass_results.append(
            labels.filter(is_resolved).select("page_id", group.alias("group"))
        )
        unresolved = labels.filter(~is_resolved).select(
            "page_id", struct("upstream", "downstream").alias("labels")
        )
        links = store(
            simple_links(
                join_endpoints(links, unresolved).filter("src_labels = dst_labels")
            )
        )
        if links.isEmpty():
            return reduce(DataFrame.union, pass_results)


def _propagate_min_labels(links: DataFrame) -> DataFrame:
    """Return the minimum ``upstream`` and ``downstream`` labels, excluding pages trimmed for being on no cycle.

    Trimming runs in the same loop: a page with no in-links or no out-links left is removed and notifies its neighbors.
    """
    direction_filters = {"upstream": col("forward"), "downstream": ~col("forward")}
    aggregations, updates = {}, {}
    for direction, condition in direction_filters.items():
        aggregations[f"{direction}_heard"] = F.min(
            when(condition & ~col("is_trimmed"), col(direction))
        )
        aggregations[f"{direction}_lost"] = received(
            (condition & col("is_trimmed")).cast("int")
        )
        updates[direction] = least(direction, f"{direction}_heard")
        updates[f"{direction}_links"] = col(f"{direction}_links") - col(
            f"{direction}_lost"
        )
    updates["is_trimmed"] = (
        least(updates["upstream_links"], updates["downstream_links"]) == 0
    )
    label_decreased = expr("upstream_heard < upstream OR downstream_heard < downstream")
    updates["active"] = ~col("is_trimmed") & (updates["is_trimmed"] | label_decreased)

    with adjacency(to_bidirectional(links)) as graph:
        link_count = size("dsts") * col("copies")
        pages = graph.lists.groupBy(col("src").alias("page_id")).agg(
            *(
                F.sum(when(condition, 0).otherwise(link_count)).alias(
                    f"{direction}_links"
                )
                for direction, condition in direction_filters.items()
            )
        )
        min_degree = least("upstream_links", "downstream_links")
        label = _initial_label(pages, lowest_for_most=min_degree)
        is_trimmed = min_degree == 0
        state = pages.withColumns(
            {
                **dict.fromkeys(direction_filters, label),
                "is_trimmed": is_trimmed,
                "active": lit(True),
            }
        )
        state = Propagation(graph, aggregations, updates).settle(state)
    return state.filter(~col("is_trimmed")).select("page_id", *direction_filters)


def _initial_label(pages: DataFrame, lowest_for_most: Column | str) -> Column:
    """Build a label column that is lowest for the best-connected page, so a giant component converges early."""
    page_hash = xxhash64("page_id")
    pivot_hash = pages.agg(max_by(page_hash, lowest_for_most)).first()[0] or 0
    return page_hash.bitwiseXOR(lit(pivot_hash ^ LOWEST_LABEL).cast("bigint"))


def _assign_component_ids(groups: DataFrame) -> DataFrame:
    components = groups.groupBy("group").agg(
        F.min("page_id").alias("component_id"), count("*").alias("component_size")
    )
    return skew_join(groups, components, "group").drop("group")


def _with_singleton_components(pages: DataFrame, groups: DataFrame) -> DataFrame:
    return (
        pages.distinct()
        .join(_assign_component_ids(groups), "page_id", "left")
        .select(
            "page_id",
            coalesce("component_id", "page_id").alias("component_id"),
            coalesce("component_size", lit(1)).alias("component_size"),
        )
    )
