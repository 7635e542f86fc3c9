"""Hub and authority scores (Kleinberg, "Authoritative sources in a hyperlinked environment", 1999)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linkrank.operators.links import simple_links
from linkrank.operators.pagerank import ITERATIONS
from linkrank.plans.adjacency import adjacency
from linkrank.plans.blocks import Arrays, BlockGraph, Step
from linkrank.plans.lineage import LoopStateStore, store

# An iteration multiplies a score by at most the number of links, so five iterations cannot overflow a double.
RESCALE_INTERVAL = 5


def compute_hits_scores(links: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute ``hub_score`` and ``authority_score`` over the distinct links between pages, each scaled to a maximum of 1.

    Scaling commutes with the sums, so the global maximum is computed only at checkpoints.
    """
    if iterations < 1:
        raise ValueError("Authority scores need at least one iteration.")

    def extract_scores(pages: Arrays, state: Arrays) -> list[np.ndarray]:
        return [pages["page_id"], state["hub"][:, 0], state["authority"][:, 0]]

    score_cols = ("hub_score", "authority_score")
    schema = "page_id bigint, hub_score double, authority_score double"
    with adjacency(store(simple_links(links))) as graph:
        blocks, state_store, state, max_scores = (
            BlockGraph(graph, 8),
            LoopStateStore(),
            None,
            [1.0, 1.0],
        )
        pages = blocks.pack(graph.pages, hub=[lit(1.0)])
        for iterations_run in range(0, iterations, RESCALE_INTERVAL):
            unscaled_steps = _build_hits_steps(1.0) * (
                min(RESCALE_INTERVAL, iterations - iterations_run) - 1
            )
            state = state_store.store(
                blocks.plan(
                    pages, state, _build_hits_steps(max_scores[0]) + unscaled_steps
                )
            )
            scores = blocks.unpack([pages, state], extract_scores, schema)
            max_scores = [
                score or 1.0 for score in scores.agg(*map(F.max, score_cols)).first()
            ]
        return store(
            scores.withColumns(
                {
                    name: col(name) / max_score
                    for name, max_score in zip(score_cols, max_scores, strict=True)
                }
            )
        )


def _build_hits_steps(scale: float) -> list[Step]:
    """Build one HITS iteration: compute authorities from hub scores divided by ``scale``, then hubs from authorities."""
    forward = Step(
        lambda pages: pages["hub"] / scale,
        lambda _, total: {"authority": total},
        np.zeros(1),
    )
    backward = Step(
        lambda pages: pages["authority"],
        lambda pages, total: {"hub": total, "authority": pages["authority"]},
        np.zeros(1),
        remembered=["authority"],
        backward=True,
    )
    return [forward, backward]
