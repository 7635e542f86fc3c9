"""Per-link access to a :class:`BlockGraph`, for computations whose rows cannot be pre-aggregated.

Each link is processed in the block of one endpoint, which receives the other endpoint's row of integers.
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from linkrank.plans.blocks import Arrays, Block, BlockGraph, Packet, packets_to_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of a block's links to materialize in memory at once.
LINKS_PER_SLICE = 250_000


def attach_endpoint_labels(
    blocks: BlockGraph,
    pages: DataFrame,
    state: DataFrame | None,
    get_labels: Callable[[Arrays], np.ndarray],
    label_names: Sequence[str],
) -> DataFrame:
    """Return each link's endpoint labels as ``src_<name>`` and ``dst_<name>``, and its weight as ``copies``.

    This is equivalent to a join on both endpoints, but shuffles only the labels.
    """

    def send_labels(block: Block) -> Iterator[Packet]:
        rows = get_labels(block.pages | block.state)
        yield from build_source_packets(block, rows)
        for peer, route in block.opened("in"):
            messages, targets, _ = _decode_incoming_route(route)
            required_targets = targets[messages >= route["source_messages"]]
            yield peer, "targets", block.name, {
                "rows": _lookup_local_rows(block, rows, required_targets)
            }
        yield block.name, "state", 0, {"rows": rows}

    def join_labels(block: Block) -> Iterator[Packet]:
        for peer, route in block.opened("in"):
            targets, messages, weights = _decode_source_assigned_links(route)
            labels = block.parts["sources"][peer]()["rows"][
                messages
            ], _lookup_local_rows(block, block.state["rows"], targets)
            yield block.name, "links", peer, {
                "rows": np.column_stack([*labels, weights])
            }
        for peer, route in block.opened("out"):
            sources, messages, weights = _decode_target_assigned_links(route)
            labels = (
                _lookup_local_rows(block, block.state["rows"], sources),
                block.parts["targets"][peer]()["rows"][messages],
            )
            yield block.name, "links", peer, {
                "rows": np.column_stack([*labels, weights])
            }

    schema = ", ".join(
        [
            *(
                f"{endpoint}_{name} bigint"
                for endpoint in ("src", "dst")
                for name in label_names
            ),
            "copies bigint",
        ]
    )
    link_packets = blocks.exchange(
        pages, blocks.exchange(pages, state, send_labels), join_labels
    )
    return packets_to_rows(link_packets, lambda links: links["rows"].T, schema)


def build_source_packets(block: Block, rows: np.ndarray) -> Iterator[Packet]:
    """Yield packets of the source pages' ``rows`` for :func:`iter_inlink_rows` to read in the next exchange."""
    for peer, route in block.opened("out"):
        sources = np.cumsum(route["id_gaps"])[
            route["inputs"][: route["source_messages"][0]]
        ]
        yield peer, "sources", block.name, {
            "rows": _lookup_local_rows(block, rows, sources)
        }


def iter_inlink_rows(block: Block) -> Iterator[np.ndarray]:
    """Yield the target id, source row and weight of a block's incoming links, batched by target id range.

    Excludes the links that :func:`iter_hub_inlink_rows` yields in their source blocks.
    """
    routes = [
        (*_decode_source_assigned_links(route), block.parts["sources"][peer]()["rows"])
        for peer, route in block.opened("in")
    ]
    page_ids = block.pages["page_id"]
    link_count = sum(len(targets) for targets, *_ in routes)
    for ids in (
        np.array_split(page_ids, min(len(page_ids), link_count // LINKS_PER_SLICE + 1))
        if routes
        else ()
    ):
        chunks = []
        for targets, messages, weights, rows in routes:
            link_slice = slice(
                np.searchsorted(targets, ids[0]),
                np.searchsorted(targets, ids[-1], "right"),
            )
            chunks.append(
                np.column_stack(
                    [
                        targets[link_slice],
                        rows.take(messages[link_slice], axis=0),
                        weights[link_slice],
                    ]
                )
            )
        yield np.vstack(chunks)


def iter_hub_inlink_rows(block: Block, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Like :func:`iter_inlink_rows`, but for links to hubs, which are processed in the source block using its ``rows``."""
    for _, route in block.opened("out"):
        sources, messages, weights = _decode_target_assigned_links(route)
        yield np.column_stack(
            [
                route["hub_ids"][messages],
                _lookup_local_rows(block, rows, sources),
                weights,
            ]
        )


def hub_ids(block: Block) -> np.ndarray:
    """Return the ids of this block's hubs: pages with incoming links that are processed in the source blocks."""
    return np.unique(
        np.concatenate(
            [
                np.zeros(0, np.int64),
                *(route["hub_ids"] for _, route in block.opened("in")),
            ]
        )
    )


def _lookup_local_rows(
    block: Block, rows: np.ndarray, page_ids: np.ndarray
) -> np.ndarray:
    return rows.take(np.searchsorted(block.pages["page_id"], page_ids), axis=0)


def _get_route_weights(route: Arrays) -> np.ndarray:
    return (
        route["weights"][:, 0]
        if "weights" in route
        else np.ones(len(route["inputs"]), np.uint8)
    )


def _decode_incoming_route(route: Arrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        route["inputs"],
        np.cumsum(route["id_gaps"])[np.cumsum(route["output_gaps"])],
        _get_route_weights(route),
    )


def _decode_source_assigned_links(
    incoming_route: Arrays,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    messages, targets, weights = _decode_incoming_route(incoming_route)
    by_source = messages < incoming_route["source_messages"]
    return targets[by_source], messages[by_source], weights[by_source]


def _decode_target_assigned_links(
    outgoing_route: Arrays,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offset = outgoing_route["source_messages"][0]
    sources = np.cumsum(outgoing_route["id_gaps"])[outgoing_route["inputs"][offset:]]
    return (
        sources,
        np.cumsum(outgoing_route["output_gaps"])[offset:] - offset,
        _get_route_weights(outgoing_route)[offset:],
    )
