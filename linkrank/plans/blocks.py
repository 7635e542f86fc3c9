"""Message passing over a block-partitioned graph, with one vector per page held in NumPy arrays.

Pages are hash-partitioned into blocks. For each pair of blocks, a precomputed routing table assigns every link to
a *message*: either a source's row, which the receiver fans out to its targets, or the pre-aggregated rows for one
target. This needs fewer messages than either kind alone, and spreads the links of high-degree pages over all blocks.

Each iteration is one shuffle of compressed arrays. Messages omit page ids and all-zero rows.
"""

import math
import pickle
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from linkrank.functions.hashing import id_hashes
from linkrank.plans.adjacency import (
    MAX_STATE_BYTES_PER_PARTITION,
    Adjacency,
    choose_partition_count,
)
from linkrank.plans.lineage import LoopStateStore, checkpoint_reliably

# Pickle this module by value so that executors can run the NumPy steps without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Memory limits per task, which holds the rows of one block's pages and at most one message per incoming link.
MAX_PAGE_BYTES_PER_BLOCK = 64 * 2**20
MAX_LINK_BYTES_PER_BLOCK = 512 * 2**20

# Number of links that a task sorts at once when building routing tables.
LINKS_PER_TASK = 2_000_000

# Number of links that a task buffers before compressing and shuffling them to the tasks that build routing tables.
LINKS_PER_BATCH = 1_000_000

# Rounds of degree-one reduction in the vertex cover heuristic; few links remain unassigned afterwards.
VERTEX_COVER_ROUNDS = 4

PACKET_SCHEMA = "block bigint, part string, peer bigint, active bigint, data binary"

Arrays = dict[str, np.ndarray]

# Destination block, part (the packet type), peer block and payload.
Packet = tuple[int, str, int, Arrays]


class Block:
    """One task's data: its ``pages``, their ``state``, and a lazy deserializer per packet, keyed by part and peer."""

    def __init__(self, packets: pa.Table, names: np.ndarray):
        self.name = packets["block"][0].as_py()
        self.names = names
        self.parts = defaultdict(dict)
        for part, peer, data in zip(
            packets["part"].to_pylist(), packets["peer"].to_pylist(), packets["data"]
        ):
            self.parts[part][peer] = partial(_deserialize_arrays, data)
        self.pages = {
            name: array
            for _, arrays in self.opened("pages")
            for name, array in arrays.items()
        }
        self.state = self.parts["state"].get(0, dict)()

    def opened(self, part: str) -> Iterator[tuple[int, Arrays]]:
        """Yield the peer and the deserialized arrays of each packet in ``part``, ordered by peer."""
        return ((peer, self.parts[part][peer]()) for peer in sorted(self.parts[part]))

    def addressed(
        self, part: str, rows: np.ndarray, page_ids: np.ndarray
    ) -> Iterator[Packet]:
        """Partition ``rows`` by page id and yield one packet per destination block."""
        for block_index, indices in _group_indices(
            id_hashes(page_ids) % len(self.names)
        ):
            yield self.names[block_index], part, self.name, {"rows": rows[indices]}


BlockTask = Callable[[Block], Iterable[Packet]]


class Step(NamedTuple):
    """One message-passing iteration. Its callbacks receive a block as named arrays, sorted by ``page_id``.

    ``send`` returns one row per page, shaped like the zero vector ``nothing``. A page's incoming rows are reduced
    with ``combine``, and ``update`` computes the new state from the result. Only the arrays named in ``remembered``
    carry over from the previous state to ``update``. A ``backward`` step sends along reversed links. Link weights
    are applied only if ``is_weighed`` is set.
    """

    send: Callable[[Arrays], np.ndarray]
    update: Callable[[Arrays, np.ndarray], Arrays]
    nothing: np.ndarray
    combine: np.ufunc = np.add
    remembered: Sequence[str] = ()
    backward: bool = False
    is_weighed: bool = True


class BlockGraph:
    """The links of an open ``graph``, partitioned into blocks sized for rows of ``row_bytes``.

    Each link scales the row it carries by ``weights``: either one weight for the whole row or one per element.
    ``result_bytes`` is the memory per page that :meth:`unpack` needs, if that is much larger than a row. With
    ``hub_links``, rows are pre-aggregated only for *hubs*: pages with more than that many links from one block.
    """

    def __init__(
        self,
        graph: Adjacency,
        row_bytes: int,
        weights: Sequence[Column] = (),
        result_bytes: int = 0,
        hub_links: int | None = None,
    ):
        spark = graph.pages.sparkSession
        num_tasks = math.ceil(graph.link_count / LINKS_PER_TASK)
        self._count = max(
            choose_partition_count(spark, graph.link_count),
            math.isqrt(num_tasks),
            math.ceil(graph.page_count * result_bytes / MAX_STATE_BYTES_PER_PARTITION),
            math.ceil(graph.page_count * row_bytes / MAX_PAGE_BYTES_PER_BLOCK),
            math.ceil(graph.link_count * row_bytes / MAX_LINK_BYTES_PER_BLOCK),
        )
        # Choose block ids that hash to distinct partitions, so that each block gets its own task.
        id_pool = spark.range(40 * self._count, numPartitions=1).select(
            pmod(F.hash("id"), self._count), "id"
        )
        self._names = np.array(sorted(dict(id_pool.collect()).values()), np.int64)
        links = graph.single_links().select(
            col("src").cast("bigint"),
            col("dst").cast("bigint"),
            *(weight.alias(f"weight_{i}") for i, weight in enumerate(weights)),
        )
        names = self._names
        num_shards = max(1, math.ceil(num_tasks / self._count))
        packets = self._dealt(
            links.mapInArrow(
                lambda batches: _partition_links(batches, names, num_shards),
                PACKET_SCHEMA,
            )
        )
        routes = packets.groupBy("block", "peer").applyInArrow(
            lambda rows: _serialize_packets(
                _build_route_packets(rows, names, hub_links)
            ),
            PACKET_SCHEMA,
        )
        self._routes = checkpoint_reliably(self._dealt(routes))

    def pack(self, pages: DataFrame, **matrices: Sequence[Column]) -> DataFrame:
        """Pack ``pages``, one row per distinct link endpoint, into blocks of ``page_id`` and a matrix per column list."""
        aliases = {
            name: [f"{name}_{i}" for i in range(len(columns))]
            for name, columns in matrices.items()
        }
        matrix_columns = [
            column.alias(aliases[name][i])
            for name in matrices
            for i, column in enumerate(matrices[name])
        ]

        def pack_block(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("page_id")
            arrays = {
                "page_id": rows["page_id"].to_numpy(),
                **{name: _to_matrix(rows, aliases[name]) for name in aliases},
            }
            return _serialize_packets([(rows["block"][0].as_py(), "pages", 0, arrays)])

        page_id = col("page_id").cast("bigint")
        rows = self._dealt(
            pages.select(
                self._block_of("page_id").alias("block"), page_id, *matrix_columns
            )
        )
        return checkpoint_reliably(
            self._dealt(rows.groupBy("block").applyInArrow(pack_block, PACKET_SCHEMA))
        )

    def extended(self, pages: DataFrame, *tables: DataFrame) -> DataFrame:
        """Extend the packed ``pages`` with the arrays from ``tables``, which are packed rows or stored states."""
        extra_dfs = (
            df.withColumns({"part": lit("pages"), "peer": lit(-1 - i)})
            for i, df in enumerate(tables)
        )
        return pages.union(
            checkpoint_reliably(
                self._dealt(reduce(DataFrame.union, extra_dfs).to(pages.schema))
            )
        )

    def exchange(
        self,
        pages: DataFrame,
        packets: DataFrame | None,
        task: BlockTask,
        with_routes: bool = True,
    ) -> DataFrame:
        """Shuffle ``packets`` to their blocks and run ``task`` on each block to produce the next packets."""
        static_df = pages.union(self._routes) if with_routes else pages
        input_df = (
            static_df if packets is None else static_df.union(self._dealt(packets))
        )
        names = self._names
        return input_df.groupBy("block").applyInArrow(
            lambda rows: _serialize_packets(task(Block(rows, names))),
            self._routes.schema,
        )

    def plan(
        self, pages: DataFrame, state: DataFrame | None, steps: Sequence[Step]
    ) -> DataFrame:
        """Build the lazy plan for the state after ``steps``. State arrays shadow same-named arrays in ``pages``."""
        for previous_step, next_step in zip(
            [None, *steps], [*steps, None], strict=True
        ):
            state = self.exchange(
                pages, state, _build_superstep(previous_step, next_step)
            )
        return state

    def settle(
        self,
        pages: DataFrame,
        steps: Sequence[Step],
        initial_interval: int,
        max_interval: int,
        limit: float = math.inf,
        output_arrays: Sequence[str] = (),
    ) -> DataFrame:
        """Repeat ``steps`` until no page is ``active``, at most ``limit`` times, and materialize the state.

        The state is materialized every ``initial_interval`` repetitions, which frees their shuffle files. As fewer
        pages remain active, the interval grows up to ``max_interval``. If ``output_arrays`` is given, only those
        arrays stay on disk.
        """
        state_store = LoopStateStore()
        state = None
        interval = initial_interval
        peak_active = 0
        while limit > 0:
            interval = min(interval, limit)
            state = state_store.store(self.plan(pages, state, [*steps] * interval))
            limit = limit - interval
            if not limit or not (active_count := state.agg(F.sum("active")).first()[0]):
                break
            peak_active = max(peak_active, active_count)
            interval = min(max_interval, initial_interval * peak_active // active_count)

        def select_outputs(block: Block) -> Iterator[Packet]:
            yield block.name, "state", 0, {
                name: block.state[name] for name in output_arrays
            }

        if state is None:
            return pages
        return (
            state_store.store(
                self.exchange(pages, state, select_outputs, with_routes=False)
            )
            if output_arrays
            else state
        )

    def unpack(
        self,
        tables: Sequence[DataFrame],
        get_columns: Callable[..., Iterable],
        schema: str,
    ) -> DataFrame:
        """Unpack blocks into rows, calling ``get_columns`` once per block with its arrays from each of ``tables``."""
        names = StructType.fromDDL(schema).names

        def unpack_block(packets: pa.Table) -> pa.Table:
            return pa.table(
                list(
                    get_columns(
                        *map(_deserialize_arrays, packets.sort_by("peer")["data"])
                    )
                ),
                names,
            )

        packets = reduce(
            DataFrame.union,
            (df.withColumn("peer", lit(i)) for i, df in enumerate(tables)),
        )
        return self._dealt(packets).groupBy("block").applyInArrow(unpack_block, schema)

    def _block_of(self, id_column: str) -> Column:
        return get(
            lit(self._names),
            pmod(xxhash64(col(id_column).cast("bigint")), self._count).cast("int"),
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._count, "block")


def get_max_row_bytes(graph: Adjacency) -> int:
    """Return the largest ``row_bytes`` that needs no extra blocks, which would increase the message count."""
    num_blocks = choose_partition_count(graph.pages.sparkSession, graph.link_count)
    page_limit = num_blocks * MAX_PAGE_BYTES_PER_BLOCK // max(graph.page_count, 1)
    return min(
        page_limit, num_blocks * MAX_LINK_BYTES_PER_BLOCK // max(graph.link_count, 1)
    )


def packets_to_rows(
    packets: DataFrame, get_columns: Callable[[Arrays], Iterable], schema: str
) -> DataFrame:
    """Convert packets to rows without a shuffle by applying ``get_columns`` to each packet's arrays."""
    names = StructType.fromDDL(schema).names

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["data"]:
                yield pa.record_batch(
                    list(get_columns(_deserialize_arrays(data))), names
                )

    return packets.select("data").mapInArrow(unpack_batches, schema)


def _to_matrix(table: pa.Table, names: Sequence[str]) -> np.ndarray:
    return np.column_stack(
        [
            table[name].fill_null(pa.scalar(0).cast(table[name].type)).to_numpy()
            for name in names
        ]
    )


def _packed(arrays: Arrays) -> bytes:
    """Serialize and compress ``arrays``. Multi-byte values are byte-shuffled first to group similar bytes."""
    fields = []
    for name, original in arrays.items():
        can_downcast = (
            original.dtype.kind == "i" and original.size and original.min() >= 0
        )
        array = (
            original.astype(np.min_scalar_type(original.max()))
            if can_downcast
            else original
        )
        data = np.ascontiguousarray(array).reshape(-1).view(np.uint8)
        if array.itemsize > 1 and array.size:
            data = data.reshape(len(array), -1).T.ravel()
        compressed = pa.compress(data, "zstd", asbytes=True)
        fields.append(
            (
                name,
                original.dtype.str,
                array.dtype.str,
                array.shape,
                array.nbytes,
                compressed,
            )
        )
    return pickle.dumps(fields)


def _deserialize_arrays(packed: pa.Scalar) -> Arrays:
    arrays = {}
    for name, dtype, packed_dtype, shape, size, compressed in pickle.loads(
        packed.as_buffer()
    ):
        data = np.frombuffer(
            pa.decompress(compressed, size, "zstd", asbytes=True), np.uint8
        )
        if np.dtype(packed_dtype).itemsize > 1 and size:
            byte_planes = data.reshape(-1, shape[0])
            data = (
                np.stack(byte_planes, axis=1)
                if len(byte_planes) <= 8
                else byte_planes.T
            ).ravel()
        arrays[name] = data.view(packed_dtype).reshape(shape).astype(dtype, copy=False)
    return arrays


def _serialize_packets(packets: Iterable[Packet]) -> pa.Table:
    return pa.Table.from_pylist(
        [
            dict(
                block=block,
                part=part,
                peer=peer,
                active=int(np.sum(arrays.get("active", 0))),
                data=_packed(arrays),
            )
            for block, part, peer, arrays in packets
        ],
        pa.schema(
            dict(
                block=pa.int64(),
                part=pa.string(),
                peer=pa.int64(),
                active=pa.int64(),
                data=pa.binary(),
            )
        ),
    )


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order. Keys must be small non-negative integers."""
    counts = np.bincount(keys)
    order = np.argsort(keys.astype(np.min_scalar_type(len(counts))), kind="stable")
    return (
        (key, indices)
        for key, indices in enumerate(np.split(order, np.cumsum(counts)))
        if len(indices)
    )


def _partition_links(
    batches: Iterator[pa.RecordBatch], names: np.ndarray, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition links into packets by source block, split into ``num_shards`` shards by target block."""
    batches = iter(batches)
    for first_batch in batches:
        buffered = [first_batch]
        link_count = len(first_batch)
        while (
            link_count < LINKS_PER_BATCH and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            link_count += len(batch)
        links = pa.Table.from_batches(buffered)
        order = np.argsort(links["src"].to_numpy())
        weight_columns = links.column_names[2:]
        src = links["src"].to_numpy()[order]
        dst = links["dst"].to_numpy()[order]
        weights = (
            _to_matrix(links, weight_columns)[order]
            if weight_columns
            else np.ones((link_count, 1), np.uint8)
        )
        packets = []
        for key, indices in _group_indices(
            id_hashes(src) % len(names) * num_shards
            + id_hashes(dst) % len(names) % num_shards
        ):
            arrays = {
                "src_gaps": np.diff(src[indices], prepend=0),
                "dst": dst[indices],
                "weights": weights[indices],
            }
            packets.append(
                (names[key // num_shards], "links", key % num_shards, arrays)
            )
        yield from _serialize_packets(packets).to_batches()


def _build_route_packets(
    packets: pa.Table, names: np.ndarray, hub_links: int | None
) -> Iterator[Packet]:
    source_block = packets["block"][0].as_py()
    payloads = [_deserialize_arrays(data) for data in packets["data"]]
    src = np.concatenate([np.cumsum(payload.pop("src_gaps")) for payload in payloads])
    dst, weights = (
        np.concatenate([payload.pop(name) for payload in payloads])
        for name in ("dst", "weights")
    )
    for block_index, indices in _group_indices(id_hashes(dst) % len(names)):
        outgoing, incoming = _routes(
            src[indices], dst[indices], weights[indices], hub_links
        )
        yield source_block, "out", names[block_index], outgoing
        yield names[block_index], "in", source_block, incoming


def _routes(
    src: np.ndarray, dst: np.ndarray, weights: np.ndarray, hub_links: int | None
) -> tuple[Arrays, Arrays]:
    """Build the source-to-message and message-to-target routing tables for the links between two blocks.

    The first ``source_messages`` messages each carry a source's row; the rest each aggregate the rows for one target.
    """
    source_ids, sources = np.unique(src, return_inverse=True)
    target_ids, targets = np.unique(dst, return_inverse=True)
    by_source = (
        _assign_links_to_source(sources, targets)
        if hub_links is None
        else np.bincount(targets)[targets] <= hub_links
    )
    endpoints, first_links, messages = np.unique(
        np.where(by_source, ~sources, targets), return_index=True, return_inverse=True
    )

    def build_route(
        ids: np.ndarray,
        inputs: np.ndarray,
        outputs: np.ndarray,
        is_weighted: np.ndarray,
    ) -> Arrays:
        indices = np.concatenate(
            [np.flatnonzero(is_weighted), first_links[~is_weighted[first_links]]]
        )
        indices = indices[np.lexsort((inputs[indices], outputs[indices]))]
        factors = np.where(is_weighted[indices, None], weights[indices], 1)
        return {
            "source_messages": (endpoints < 0).sum(keepdims=True),
            **(
                {}
                if hub_links is None
                else {"hub_ids": target_ids[endpoints[endpoints >= 0]]}
            ),
            "id_gaps": np.diff(ids, prepend=0),
            "inputs": inputs[indices].astype(np.int32),
            "output_gaps": np.diff(outputs[indices], prepend=0).astype(np.int32),
            **({} if (factors == 1).all() else {"weights": factors}),
        }

    return build_route(source_ids, sources, messages, ~by_source), build_route(
        target_ids, messages, targets, by_source
    )


def _assign_links_to_source(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return a mask of the links assigned to their source's message rather than their target's.

    Approximates a minimum vertex cover to reduce the message count. If one endpoint of a link has degree one,
    choosing the other endpoint is never worse (the Karp-Sipser rule).
    """

    def get_degrees(endpoints: np.ndarray) -> np.ndarray:
        return np.bincount(endpoints)[endpoints]

    by_source = np.zeros(len(sources), bool)
    remaining = np.arange(len(sources))
    for candidates, neighbors in [
        (targets, sources),
        (sources, targets),
    ] * VERTEX_COVER_ROUNDS:
        is_covered = np.isin(
            candidates[remaining],
            candidates[remaining][get_degrees(neighbors[remaining]) == 1],
        )
        by_source[remaining[is_covered]] = candidates is sources
        remaining = remaining[~is_covered]
    by_source[remaining] = get_degrees(sources[remaining]) > get_degrees(
        targets[remaining]
    )
    return by_source


def _build_superstep(previous_step: Step | None, next_step: Step | None) -> BlockTask:
    """Build the block task between two shuffles, which receives one step's messages and sends the next step's."""

    def run_superstep(block: Block) -> Iterator[Packet]:
        pages, state = block.pages, block.state
        if previous_step:
            routes = block.parts["out" if previous_step.backward else "in"]
            state = previous_step.update(
                pages | state,
                _aggregate_messages(
                    pages["page_id"], block.parts["mail"], routes, previous_step
                ),
            )
        if next_step:
            rows = next_step.send(pages | state)
            senders = np.flatnonzero(rows.any(axis=1))
            sender_ids = pages["page_id"][senders]
            rows = rows.take(senders, axis=0)
            for peer, route in (
                block.opened("in" if next_step.backward else "out")
                if len(senders)
                else ()
            ):
                indices, messages = _apply_route(
                    route,
                    _lookup_indices(np.cumsum(route["id_gaps"]), sender_ids),
                    rows,
                    next_step,
                )
                if len(indices):
                    yield peer, "mail", block.name, {
                        "gaps": np.diff(indices, prepend=0).astype(np.int32),
                        "rows": messages,
                    }
            state = {
                name: state[name] for name in next_step.remembered if name in state
            }
        yield block.name, "state", 0, state

    return run_superstep


def _lookup_indices(ids: np.ndarray, reference_ids: np.ndarray) -> np.ndarray:
    """Return the index of each of ``ids`` in ``reference_ids``, or -1 if it is missing.

    Both arrays must be sorted. The shorter one is looked up in the longer one.
    """
    if len(ids) <= len(reference_ids):
        indices = np.searchsorted(reference_ids, ids)
        return np.where(reference_ids.take(indices, mode="clip") == ids, indices, -1)
    indices = np.full(len(ids), -1)
    reverse_indices = _lookup_indices(reference_ids, ids)
    indices[reverse_indices[reverse_indices >= 0]] = np.flatnonzero(
        reverse_indices >= 0
    )
    return indices


def _aggregate_messages(
    page_ids: np.ndarray, packets: dict, routes: dict, step: Step
) -> np.ndarray:
    aggregated = np.zeros((len(page_ids), len(step.nothing)), step.nothing.dtype)
    for peer in sorted(packets):
        payload, route = packets[peer](), routes[peer]()
        row_indices = np.full(len(route["inputs"]), -1)
        row_indices[np.cumsum(payload["gaps"])] = np.arange(len(payload["gaps"]))
        targets, rows = _apply_route(route, row_indices, payload["rows"], step)
        page_indices = np.searchsorted(page_ids, np.cumsum(route["id_gaps"])[targets])
        aggregated[page_indices] = step.combine(
            rows, aggregated.take(page_indices, axis=0), out=rows
        )
    return aggregated


def _apply_route(
    route: Arrays, row_indices: np.ndarray, rows: np.ndarray, step: Step
) -> tuple[np.ndarray, np.ndarray]:
    """Return the route outputs that receive data, and the combined row for each.

    ``row_indices`` maps each input to its index in ``rows``, or to -1 if it has no row.
    """
    inputs = route["inputs"]
    outputs = np.cumsum(route["output_gaps"])
    if step.backward:
        inputs, outputs = outputs, inputs
    active_entries = np.flatnonzero(row_indices[inputs] >= 0)
    if step.backward:
        active_entries = active_entries[
            np.argsort(outputs[active_entries], kind="stable")
        ]
    rows = rows.take(row_indices[inputs[active_entries]], axis=0)
    outputs = outputs[active_entries]
    if step.is_weighed and "weights" in route:
        rows *= route["weights"][active_entries]
    group_starts = np.flatnonzero(np.diff(outputs, prepend=-1))
    if rows.shape[1] == 1:
        return (
            outputs[group_starts],
            step.combine.reduceat(rows[:, 0], group_starts)[:, None],
        )
    # For wide rows, a pairwise tree reduction within each group is much faster than `reduceat`.
    group_sizes = np.diff(group_starts, append=len(outputs))
    indices, stride = np.arange(len(outputs)), 1
    offsets = indices - np.repeat(group_starts, group_sizes)
    lengths = np.repeat(group_sizes, group_sizes)
    while len(
        indices := indices[
            (offsets[indices] & stride == 0)
            & (offsets[indices] + stride < lengths[indices])
        ]
    ):
        merged = rows.take(indices, axis=0)
        rows[indices] = step.combine(
            merged, rows.take(indices + stride, axis=0), out=merged
        )
        stride *= 2
    return outputs[group_starts], rows.take(group_starts, axis=0)
