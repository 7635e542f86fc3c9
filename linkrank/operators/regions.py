"""Bow-tie decomposition and spider trap detection for the link graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from linkrank.operators.components import build_condensation
from linkrank.operators.links import drop_self_links, to_bidirectional
from linkrank.plans.adjacency import adjacency
from linkrank.plans.propagation import Propagation
from linkrank.plans.skew import skew_join


def classify_bow_tie_regions(links: DataFrame) -> DataFrame:
    """Assign each page a ``bow_tie_region`` relative to the largest strongly connected component (SCC).

    The regions (Broder et al., 2000) are core, in (reaches the core), out (reachable from the core), tube (on a
    path from in to out), tendril (otherwise connected) and disconnected. Ties for the core go to the lowest id.
    All pages in an SCC share a region, so reachability is computed on the condensation graph.
    """
    components, component_links = build_condensation(
        drop_self_links(links).select("src", "dst")
    )
    largest_first = struct(-col("component_size"), "component_id")
    core_id = components.agg(min_by("component_id", largest_first)).first()[0]
    pages = components.select(
        "page_id",
        "component_id",
        col("component_id").eqNullSafe(core_id).alias("in_core"),
    )
    flags = _compute_reachability_flags(
        component_links, pages.filter("in_core AND page_id = component_id")
    )
    region = (
        when(col("in_core"), "core")
        .when(col("to_core"), "in")
        .when(col("from_core"), "out")
        .when(col("from_in") & col("to_out"), "tube")
        .when(col("connected"), "tendril")
        .otherwise("disconnected")
    )
    flagged = skew_join(
        pages,
        flags.withColumnRenamed("page_id", "component_id"),
        "component_id",
        "left",
    )
    return flagged.select("page_id", region.alias("bow_tie_region"))


def _compute_reachability_flags(links: DataFrame, core: DataFrame) -> DataFrame:
    """Compute all five reachability flags in a single propagation seeded from the core."""
    forward = col("forward")
    backward = ~col("forward")
    flag_rules = {
        "from_core": forward & col("from_core"),
        "to_core": backward & col("to_core"),
        "from_in": forward & (col("from_in") | col("to_core")),
        "to_out": backward & (col("to_out") | col("from_core")),
        "connected": col("connected"),
    }
    gather = {f"heard_{flag}": count_if(rule) > 0 for flag, rule in flag_rules.items()}
    current_flags = {flag: col(flag).eqNullSafe(True) for flag in flag_rules}
    update = {flag: current_flags[flag] | col(f"heard_{flag}") for flag in flag_rules}
    update["active"] = greatest(
        *(col(f"heard_{flag}") & ~current_flags[flag] for flag in flag_rules)
    )
    state = core.select(
        "page_id", *(lit(True).alias(flag) for flag in [*flag_rules, "active"])
    )
    with adjacency(to_bidirectional(links)) as graph:
        return Propagation(graph, gather, update).settle(state)


def find_spider_traps(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return strongly connected components with internal links but no outgoing links, and their total rank."""
    components, component_links = build_condensation(links.select("src", "dst"))
    endpoints = component_links.select(
        posexplode(array("src", "dst")).alias("end", "trap_id"),
        (col("src") != col("dst")).alias("crosses"),
        "copies",
    )
    is_cross_component = col("crosses")
    is_source = col("end") == 0
    link_counts = endpoints.groupBy("trap_id").agg(
        _count_links_where(~is_cross_component).alias("inner_links"),
        _count_links_where(is_cross_component & is_source).alias("leaving_links"),
        _count_links_where(is_cross_component & ~is_source).alias("entering_links"),
    )
    component_totals = (
        components.join(ranks, "page_id", "left")
        .groupBy(col("component_id").alias("trap_id"))
        .agg(
            count("*").alias("page_count"),
            coalesce(F.sum("page_rank"), lit(0.0)).alias("trapped_rank"),
        )
    )
    traps = link_counts.filter("inner_links > 0 AND leaving_links = 0").join(
        component_totals, "trap_id"
    )
    return traps.select("trap_id", "page_count", "entering_links", "trapped_rank")


def _count_links_where(condition: Column) -> Column:
    return F.sum(when(condition, col("copies")).otherwise(0))
