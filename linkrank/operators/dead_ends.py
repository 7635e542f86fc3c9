"""Undamped PageRank that avoids rank leakage by excluding dead ends while ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from linkrank.operators.links import count_link_copies, reverse_links
from linkrank.operators.pagerank import ITERATIONS, link_pagerank
from linkrank.plans.adjacency import adjacency
from linkrank.plans.lineage import store
from linkrank.plans.propagation import Propagation, compute_path_sums, received
from linkrank.plans.skew import join_endpoints


def compute_removal_rounds(links: DataFrame) -> DataFrame:
    """Return each page's ``out_degree`` and the round in which it is removed as a dead end (null if never)."""
    aggregations = {
        "links_lost": received(lit(1)),
        "last_wave": F.max("removed_in_wave"),
    }
    remaining_links = col("links_left") - col("links_lost")
    is_new_dead_end = (remaining_links == 0) & (col("links_lost") > 0)
    removal_round = when(is_new_dead_end, col("last_wave") + 1).otherwise(
        col("removed_in_wave")
    )
    updates = {
        "links_left": remaining_links,
        "removed_in_wave": removal_round,
        "active": is_new_dead_end,
    }
    with adjacency(reverse_links(links)) as reversed_graph:
        out_degree = col("in_degree")
        state = reversed_graph.pages.select(
            "page_id",
            out_degree.alias("out_degree"),
            out_degree.alias("links_left"),
            when(out_degree == 0, 1).alias("removed_in_wave"),
            (out_degree == 0).alias("active"),
        )
        return (
            Propagation(reversed_graph, aggregations, updates)
            .settle(state)
            .select("page_id", "out_degree", "removed_in_wave")
        )


def rank_without_dead_ends(links: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Remove dead ends iteratively, rank the remaining pages undamped, then propagate rank to the removed pages."""
    links = store(count_link_copies(links))
    removal_rounds = compute_removal_rounds(links)
    annotated_links = store(
        join_endpoints(links, removal_rounds).select(
            *links.columns, "src_out_degree", "dst_removed_in_wave"
        )
    )
    is_core_link = col("dst_removed_in_wave").isNull()
    core_ranks = link_pagerank(
        annotated_links.filter(is_core_link).select(*links.columns),
        iterations,
        damping=1.0,
    )
    core_ranks = core_ranks.select("page_id", "page_rank")
    # Links into removed pages form a DAG, so a single propagation replaces restoring them round by round.
    removed_links = annotated_links.filter(~is_core_link).select(
        *links.columns, (1 / col("src_out_degree")).alias("weight")
    )
    restored = compute_path_sums(
        removed_links, core_ranks.withColumnRenamed("page_rank", "amount")
    )
    return (
        removal_rounds.join(core_ranks, "page_id", "left")
        .join(restored, "page_id", "left")
        .select(
            "page_id",
            "removed_in_wave",
            coalesce("page_rank", "arrived", lit(0.0)).alias("page_rank"),
        )
    )
