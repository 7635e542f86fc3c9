"""Rewrite dumps and map a dump's line-number ids to the ids of the stored graph.

The text format stores a page's links as one string, so the two operators that write link lines end by
collecting each page's destinations. Everything before that step is partitioned by link.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    flatten,
    floor,
    lit,
    nullif,
    sort_array,
    stack,
    translate,
    try_divide,
    when,
)

from linkrank.functions.lines import format_link_line
from linkrank.operators.links import get_link_endpoints, explode_links
from linkrank.plans.lineage import store
from linkrank.plans.numbering import number_rows
from linkrank.plans.skew import join_endpoints, skew_join

BACKLINK_BLOCK_SIZE = 1_000


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Return ``src`` and ``line_text`` for every page, with distinct destinations in ascending order and no self-links."""
    links = lines.select("src", explode_outer("dsts").alias("dst"))
    # A row with a null destination is a placeholder for the page itself, so that dead ends get a line too.
    entries = links.select(
        stack(lit(2), "src", nullif(col("dst"), col("src")), "dst", lit(None)).alias(
            "src", "dst"
        )
    )
    adjacency_lists = (
        entries.dropna(subset="src")
        .distinct()
        .groupBy("src")
        .agg(collect_list("dst").alias("dsts"))
    )
    return adjacency_lists.select(
        "src", format_link_line("src", sort_array("dsts")).alias("line_text")
    )


def to_dump(page_links: DataFrame, page_titles: DataFrame) -> DataFrame:
    """Assign each page a ``dump_id`` in title order, along with its single-line ``title`` and ``line_text``."""
    one_line_title = coalesce(translate(F.max("title"), "\r\n", "  "), lit(""))
    titled = (
        get_link_endpoints(page_links)
        .distinct()
        .unionByName(page_titles.select("page_id", "title"), allowMissingColumns=True)
        .groupBy("page_id")
        .agg(one_line_title.alias("title"))
    )
    pages = number_rows(titled, ["title", "page_id"], "dump_id")
    links = store(
        page_links.dropna(subset="dst")
        .groupBy("src", "dst")
        .agg(count("*").cast("int").alias("copies"))
    )
    adjacency_lists = (
        skew_join(links, pages.select(col("page_id").alias("dst"), "dump_id"), "dst")
        .groupBy(col("src").alias("page_id"))
        .agg(flatten(collect_list(array_repeat("dump_id", "copies"))).alias("dsts"))
    )
    line = format_link_line("dump_id", sort_array("dsts")).alias("line_text")
    return pages.join(adjacency_lists, "page_id", "left").select(
        "page_id", "dump_id", "title", line
    )


def build_backlink_blocks(
    lines: DataFrame, block_size: int = BACKLINK_BLOCK_SIZE
) -> DataFrame:
    """Return each destination's distinct sources in ascending order, chunked into rows of ``block_size`` ids."""
    numbered = number_rows(
        explode_links(lines).distinct(), ["src"], "source_no", ["dst"], "source_count"
    )
    block_no = (
        (floor((col("source_no") - 1) / block_size) + 1).cast("int").alias("block_no")
    )
    blocks = numbered.groupBy("dst", block_no, "source_count").agg(
        sort_array(collect_list("src")).alias("srcs")
    )
    return blocks.select("dst", "block_no", "srcs", "source_count")


def _join_on_title(dump_titles: DataFrame, page_titles: DataFrame) -> DataFrame:
    """Return the titles found in both tables; ``dump_id`` and ``page_id`` are only valid where ``is_unique``."""
    dump_counts = dump_titles.groupBy("title").agg(
        count("*").alias("dumped"), F.min("page_id").alias("dump_id")
    )
    stored_counts = page_titles.groupBy("title").agg(
        count("*").alias("stored"), F.min("page_id").alias("page_id")
    )
    is_unique = (col("dumped") == 1) & (col("stored") == 1)
    return dump_counts.join(stored_counts, "title").select(
        "title", "dump_id", "page_id", is_unique.alias("is_unique")
    )


def match_ids_by_title(dump_titles: DataFrame, page_titles: DataFrame) -> DataFrame:
    """Return the ``dump_id`` and stored ``page_id`` of every title that occurs exactly once in each table."""
    return (
        _join_on_title(dump_titles, page_titles)
        .filter("is_unique")
        .select("dump_id", "page_id")
    )


def crosswalk(dump_titles: DataFrame, page_titles: DataFrame) -> DataFrame:
    """Return every dump title with its ``match_state`` (new, matched or ambiguous) and, if matched, ``page_id``."""
    shared_titles = _join_on_title(dump_titles, page_titles).drop("dump_id")
    is_unique = col("is_unique")
    return skew_join(
        dump_titles.withColumnRenamed("page_id", "dump_id"),
        shared_titles,
        "title",
        "left",
    ).select(
        "dump_id",
        "title",
        when(is_unique.isNull(), "new")
        .when(is_unique, "matched")
        .otherwise("ambiguous")
        .alias("match_state"),
        when(is_unique, col("page_id")).alias("page_id"),
    )


def diff_links(
    lines: DataFrame, stored_links: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return links between matched pages that are only in the dump (added) or only in the stored graph (removed)."""
    matches = store(matches)
    id_mapping = matches.select(
        col("dump_id").alias("page_id"), col("page_id").alias("stored")
    )
    new_links = join_endpoints(
        store(explode_links(lines).distinct()), id_mapping
    ).select("src_stored", "dst_stored", lit(True))
    old_links = stored_links.select("src", "dst", lit(False).alias("is_new"))
    combined = (
        old_links.union(new_links)
        .groupBy("src", "dst")
        .agg(F.min("is_new").alias("only_new"), F.max("is_new").alias("is_new"))
    )
    change_kind = when(col("is_new"), "added").otherwise("removed").alias("change_kind")
    changes = store(
        combined.filter(col("only_new") | ~col("is_new")).select(
            "src", "dst", change_kind
        )
    )
    # Filter out unmatched endpoints last, so only the changed links need to be joined.
    return join_endpoints(changes, matches.select("page_id"), "left_semi").select(
        "src", "dst", "change_kind"
    )


def compare_ranks(
    old_ranks: DataFrame, new_ranks: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return ``old_rank`` (by stored id) and ``new_rank`` (by dump id) for every matched page that has both."""
    old = old_ranks.select("page_id", col("page_rank").alias("old_rank"))
    new = new_ranks.select(
        col("page_id").alias("dump_id"), col("page_rank").alias("new_rank")
    )
    joined = (
        matches.join(new, "dump_id")
        .join(old, "page_id")
        .select("page_id", "dump_id", "old_rank", "new_rank")
    )
    return joined.withColumn("rank_ratio", try_divide("new_rank", "old_rank"))
