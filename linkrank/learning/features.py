"""Per-page link graph features for linear models."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
)

from linkrank.operators.links import drop_self_links, get_link_endpoints, reverse_links
from linkrank.operators.pagerank import link_pagerank
from linkrank.plans.adjacency import adjacency
from linkrank.plans.blocks import Arrays, BlockGraph, Step
from linkrank.plans.lineage import store

FEATURES = (
    "log_rank",
    "log_rank_squared",
    "log_in_degree",
    "log_out_degree",
    "log_out_degree_squared",
    "mutual_share",
    "linker_log_in_degree",
    "linker_log_out_degree",
    "linker_mutual_share",
    "target_log_in_degree",
    "target_ring_size",
)


def page_features(links: DataFrame) -> DataFrame:
    """Return ``page_id`` and the ``FEATURES`` columns for every link endpoint, ignoring self-links.

    Features include a page's own rank and degrees, plus aggregates over its in-neighbors (``linker_*``) and
    out-neighbors (``target_*``). A page's *ring* is the set of pages it has reciprocal links with; link farm
    targets have large rings.
    """
    pairs = store(
        drop_self_links(links)
        .select(
            least("src", "dst").alias("src"),
            greatest("src", "dst").alias("dst"),
            expr("src < dst AS rises"),
        )
        .groupBy("src", "dst")
        .agg(bool_or("rises").alias("rises"), bool_or(~col("rises")).alias("falls"))
    )
    links = (
        pairs.filter("rises")
        .union(reverse_links(pairs.filter("falls")))
        .select("src", "dst")
    )
    ranks = link_pagerank(links, in_blocks=True)
    mutual_counts = (
        get_link_endpoints(pairs.filter("rises AND falls"))
        .groupBy("page_id")
        .agg(count("*").alias("ring"))
    )
    mutual_count = coalesce("ring", lit(0))
    mutual_share = mutual_count / (col("in_degree") + col("out_degree") - mutual_count)
    base_features = ranks.join(mutual_counts, "page_id", "left").withColumns(
        {
            "log_rank": log1p(col("page_rank") * ranks.count()),
            "log_in_degree": log1p("in_degree"),
            "log_out_degree": log1p("out_degree"),
            "mutual_share": mutual_share,
            "ring_size": mutual_share * log(greatest(mutual_count, lit(1))),
        }
    )
    squared_columns = {
        f"{name}_squared": col(name) ** 2 for name in ("log_rank", "log_out_degree")
    }
    return (
        _add_neighbor_features(links, base_features)
        .withColumns(squared_columns)
        .select("page_id", *FEATURES)
    )


def _add_neighbor_features(links: DataFrame, base_features: DataFrame) -> DataFrame:
    """Combine ``base_features`` with in- and out-neighbor aggregates, computed by message passing between blocks."""
    averaged_columns = ["log_in_degree", "log_out_degree", "mutual_share"]
    column_groups = {
        "linker": averaged_columns,
        "target": ["log_in_degree"],
        "ring": ["ring_size"],
        "rank": ["log_rank"],
        "degrees": ["in_degree", "out_degree"],
    }

    def build_step(name: str, combine: np.ufunc, backward: bool) -> Step:
        identity = np.zeros(len(column_groups[name]))
        return Step(
            lambda pages: pages[name],
            lambda _, agg: {"heard": agg},
            identity,
            combine,
            backward=backward,
        )

    def build_columns(
        pages: Arrays, in_sums: Arrays, out_sums: Arrays, ring_maxima: Arrays
    ) -> list[np.ndarray]:
        in_degree, out_degree = np.maximum(pages["degrees"], 1).T
        aggregates = [
            *in_sums["heard"].T / in_degree,
            *out_sums["heard"].T / out_degree,
            *ring_maxima["heard"].T,
        ]
        return [pages["page_id"], *pages["rank"].T, *pages["linker"].T, *aggregates]

    steps = [
        build_step("linker", np.add, False),
        build_step("target", np.add, True),
        build_step("ring", np.maximum, True),
    ]
    neighbor_columns = [
        *(f"linker_{name}" for name in averaged_columns),
        "target_log_in_degree",
        "target_ring_size",
    ]
    schema = ", ".join(
        [
            "page_id bigint",
            *(
                f"{name} double"
                for name in ("log_rank", *averaged_columns, *neighbor_columns)
            ),
        ]
    )
    with adjacency(links, is_distinct=True) as graph:
        blocks = BlockGraph(
            graph, 8 * len(averaged_columns), result_bytes=16 * len(FEATURES)
        )
        pages = blocks.pack(
            base_features,
            **{name: list(map(col, names)) for name, names in column_groups.items()},
        )
        return store(
            blocks.unpack(
                [pages, *(blocks.plan(pages, None, [step]) for step in steps)],
                build_columns,
                schema,
            )
        )
