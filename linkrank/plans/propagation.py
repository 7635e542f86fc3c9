"""Propagate page state along links until convergence."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    when,
)

from linkrank.plans.adjacency import Adjacency, adjacency
from linkrank.plans.lineage import checkpoint_reliably

# Number of iterations between checkpoints. Convergence is checked at each checkpoint.
CHECKPOINT_INTERVAL = 5


class Propagation:
    """A Pregel-style iterative join and aggregation over a state table with ``page_id`` and ``active`` columns.

    In each iteration, active pages send their rows along their links, together with the link's columns. ``gather``
    defines named aggregates over a page's incoming rows. ``update`` computes new state columns from those
    aggregates and the page's previous state, which is null if it had none; a null ``active`` is treated as false.
    The ``per`` columns identify independent propagations over the same graph.

    Only the frontier is shuffled. At each checkpoint, page state is upserted into a snapshot that stays
    partitioned, so later messages look up inactive pages with a local join. Between checkpoints, each updated page
    sends its state to itself, which keeps the plan linear so that the whole interval runs as one job.
    """

    def __init__(
        self,
        graph: Adjacency,
        gather: Mapping[str, Column],
        update: Mapping[str, Column],
        per: Sequence[str] = (),
    ):
        self._graph = graph
        self._key = ["page_id", *per]
        self._gather = [aggregate.alias(name) for name, aggregate in gather.items()]
        self._gathered = list(gather)
        update = {**update, "active": coalesce(update["active"], lit(False))}
        self._update = {name: value.alias(name) for name, value in update.items()}
        targets = coalesce(when(col("active"), col("dsts")), array())
        self._receivers = posexplode(array_prepend(targets, col("page_id"))).alias(
            "slot", "page_id"
        )

    def step(self, updates: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
        """Build the plan for one iteration: the new state of the pages in ``updates`` and of those they message."""
        state_columns = [name for name in updates.columns if name not in self._key]
        messages = self._graph.attach(updates, "left").select(
            self._receivers, expr("* EXCEPT (page_id, dsts)")
        )
        message_columns = [
            name for name in messages.columns if name not in ("slot", *self._key)
        ]
        rows = (
            messages.selectExpr(
                *self._key,
                *(
                    f"IF(slot = 0, {name}, NULL) AS own_{name}"
                    for name in state_columns
                ),
                *(f"IF(slot > 0, {name}, NULL) AS {name}" for name in message_columns),
            )
            .groupBy(*self._key)
            .agg(
                *(expr(f"max(own_{name}) AS {name}") for name in state_columns),
                *self._gather,
            )
        )
        if snapshot is not None:
            saved_state = snapshot.selectExpr(
                *self._key, *(f"{name} AS resting_{name}" for name in state_columns)
            )
            restored_columns = (
                f"IF(active IS NULL, resting_{name}, {name}) AS {name}"
                for name in state_columns
            )
            rows = rows.hint("shuffle_hash").join(saved_state, self._key, "left")
            rows = rows.selectExpr(*self._key, *restored_columns, *self._gathered)
        return rows.select(
            *self._key, *(self._update.get(name, name) for name in state_columns)
        )

    def settle(self, state: DataFrame, pause_after: float = math.inf) -> DataFrame:
        """Iterate until no page is active, at most ``pause_after`` times, and return the full checkpointed state."""
        snapshot = None
        while True:
            updates = state
            interval = min(CHECKPOINT_INTERVAL, pause_after)
            for _ in range(interval):
                updates = self.step(updates, snapshot)
            updates = checkpoint_reliably(updates)
            pause_after = pause_after - interval
            state = updates.filter("active")
            snapshot = self._put_to_rest(updates, snapshot)
            if not pause_after or has_converged(updates):
                return snapshot

    def levels(
        self, state: DataFrame, columns: Sequence[str], pause_after: float = math.inf
    ) -> list[DataFrame]:
        """Iterate like :meth:`settle` and return the checkpointed frontier after each iteration, with ``columns``."""
        snapshot, levels = None, []
        while len(levels) < pause_after:
            if levels and len(levels) % CHECKPOINT_INTERVAL == 0:
                if has_converged(state):
                    break
                state, snapshot = state.filter("active"), self._put_to_rest(
                    state, snapshot
                )
            state = checkpoint_reliably(self.step(state, snapshot))
            levels.append(state.filter("active").select(*self._key, *columns))
        return levels

    def _put_to_rest(self, updates: DataFrame, snapshot: DataFrame | None) -> DataFrame:
        if snapshot is None:
            return updates
        return checkpoint_reliably(
            snapshot.join(
                updates.hint("shuffle_hash"), self._key, "left_anti"
            ).unionByName(updates)
        )


def has_converged(state: DataFrame) -> bool:
    """Return True if no page is active."""
    return state.filter("active").isEmpty()


def received(amount: Column) -> Column:
    """Sum ``amount`` over incoming links from active pages, defaulting to 0. For use in ``gather``."""
    return coalesce(F.sum(amount * col("copies")), lit(0))


def compute_path_sums(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate ``amount`` from ``seeds`` along every path of a DAG, multiplying by each link's ``weight``.

    Returns ``page_id`` and ``arrived``, the total that the page received over paths of at least one link.
    """
    state = seeds.select(
        "page_id", "amount", lit(0.0).alias("arrived"), lit(True).alias("active")
    )
    gather = {"inflow": received(col("amount") * col("weight"))}
    inflow = col("inflow")
    update = {
        "amount": inflow,
        "arrived": coalesce("arrived", lit(0.0)) + inflow,
        "active": inflow > 0,
    }
    with adjacency(links) as graph:
        return (
            Propagation(graph, gather, update)
            .settle(state)
            .select("page_id", "arrived")
        )
