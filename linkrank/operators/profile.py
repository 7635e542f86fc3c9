"""Profiling and data quality checks for a dump before it is ranked."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    stack,
    when,
)

from linkrank.functions.text import is_blank
from linkrank.operators.links import explode_links
from linkrank.operators.steps import graph_pages
from linkrank.plans.numbering import sum_preceding
from linkrank.plans.skew import skew_join


def validate_files(parsed_lines: DataFrame) -> DataFrame:
    """Report each file's parse error counts by kind, its first bad offset, and whether it is ``accepted``."""
    error = col("fault")
    return parsed_lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        *(
            count_if(error == kind).alias(f"{kind}_lines")
            for kind in ("blank", "bad_source", "bad_destination")
        ),
        F.min(when(error.isNotNull(), col("byte_offset"))).alias("first_bad_offset"),
        (count(error) == 0).alias("accepted"),
    )


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def compute_page_degrees(lines: DataFrame) -> DataFrame:
    """Count the lines, out-links, in-links, self-links, and distinct inbound and mutual neighbors of each page."""
    src, dst = col("src"), col("dst")
    # Group both directions of a pair under one key to detect mutual links without a self-join.
    pairs = (
        explode_links(lines)
        .groupBy(least(src, dst).alias("low"), greatest(src, dst).alias("high"))
        .agg(count_if(src <= dst).alias("up"), count_if(src > dst).alias("down"))
    )
    endpoint_counts = pairs.select(
        stack(lit(2), "low", "up", "down", "high", "down", "up").alias(
            "page_id", "sent", "received"
        ),
        (col("low") != col("high")).alias("is_other"),
    )
    line_sources = lines.select(src.alias("page_id"), lit(True).alias("is_line"))
    is_in_neighbor = col("is_other") & (col("received") > 0)
    return (
        endpoint_counts.unionByName(line_sources, allowMissingColumns=True)
        .groupBy("page_id")
        .agg(
            count("is_line").alias("line_count"),
            _sum_or_zero("sent").alias("out_degree"),
            _sum_or_zero("received").alias("in_degree"),
            count_if(is_in_neighbor).alias("distinct_linkers"),
            count_if(is_in_neighbor & (col("sent") > 0)).alias("mutual_pages"),
            _sum_or_zero(when(~col("is_other"), col("sent"))).alias("self_links"),
        )
    )


def graph_profile(lines: DataFrame, malformed_lines: int = 0) -> DataFrame:
    """Return one row counting a dump's pages, its links, and the anomalies that affect its ranks."""
    is_source = col("line_count") > 0
    distinct_links = _sum_or_zero("distinct_linkers") + count_if(col("self_links") > 0)
    return compute_page_degrees(lines).agg(
        _sum_or_zero("line_count").alias("line_count"),
        lit(malformed_lines).cast("bigint").alias("malformed_lines"),
        count_if(is_source).alias("source_count"),
        count("*").alias("page_count"),
        _sum_or_zero("out_degree").alias("link_count"),
        count_if(is_source & (col("out_degree") == 0)).alias("dead_end_sources"),
        count_if(~is_source).alias("destination_only_pages"),
        count_if(col("in_degree") == 0).alias("unlinked_sources"),
        count_if(col("line_count") > 1).alias("repeated_sources"),
        _sum_or_zero("self_links").alias("self_links"),
        (_sum_or_zero("out_degree") - distinct_links).alias("repeated_links"),
    )


def compute_degree_distribution(lines: DataFrame) -> DataFrame:
    """Count pages per ``direction`` and ``degree``, along with the fraction that have at least that degree."""
    endpoints = lines.select("src", "dsts", size("dsts").alias("links")).select(
        posexplode(array_prepend("dsts", col("src"))).alias("slot", "page_id"), "links"
    )
    degrees = endpoints.groupBy("page_id").agg(
        count_if(col("slot") > 0).alias("in"),
        _sum_or_zero(when(col("slot") == 0, col("links"))).alias("out"),
    )
    histogram = (
        degrees.unpivot([], ["in", "out"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(count("*").alias("page_count"))
    )
    # L links allow at most sqrt(2 L) + 1 distinct degrees, so these windows stay small.
    total_pages = F.sum("page_count").over(Window.partitionBy("direction"))
    lower_degree_pages = sum_preceding("page_count", ["direction"], ["degree"])
    return histogram.withColumn(
        "share_at_least", (total_pages - lower_degree_pages) / total_pages
    )


def audit_titles(lines: DataFrame, titles: DataFrame) -> DataFrame:
    """Return one row per page and ``finding``: untitled, unused_title, blank_title or repeated_title."""
    duplicate_titles = (
        titles.filter(~is_blank("title"))
        .groupBy("title")
        .count()
        .filter(col("count") > 1)
    )
    pages = graph_pages(lines).withColumn("in_graph", lit(True))
    checks = {
        "untitled": col("title").isNull(),
        "unused_title": col("in_graph").isNull(),
        "blank_title": is_blank("title"),
        "repeated_title": col("count").isNotNull(),
    }
    findings = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    joined = skew_join(titles, duplicate_titles, "title", "left").join(
        pages, "page_id", "full"
    )
    return joined.select("page_id", explode(findings).alias("finding"), "title")


def find_heavy_hitters(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find destinations that receive at least ``min_support`` of all links, without shuffling all destinations.

    A frequent-items summary yields at most ``2 / min_support`` candidates, with no false negatives.
    A second scan counts those exactly, and all other links as one group.
    """
    links = explode_links(lines)
    candidates = links.stat.freqItems(["dst"], min_support / 2).select(
        explode("dst_freqItems").alias("candidate")
    )
    counts = (
        links.join(broadcast(candidates), col("dst") == col("candidate"), "left")
        .groupBy(col("candidate").alias("dst"))
        .agg(count("*").alias("estimated_links"))
        .withColumn(
            "share",
            col("estimated_links")
            / F.sum("estimated_links").over(Window.partitionBy()),
        )
    )
    return counts.filter(col("dst").isNotNull() & (col("share") >= min_support)).drop(
        "share"
    )
