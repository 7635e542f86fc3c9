"""Jobs that convert dumps or compare the latest dump with the stored graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, when

from linkrank.operators import dumps, identity, steps
from linkrank.operators.links import get_link_endpoints, explode_links
from linkrank.operators.pagerank import link_pagerank, taxation_pagerank
from linkrank.plans.lineage import store
from linkrank.plans.skew import join_endpoints
from linkrank.sources.dump import read_dump_lines, read_dump_titles
from linkrank.sources.sinks import (
    new_output_paths,
    resolve_output_folder,
    new_quarantine_partition,
    write_lines,
    write_table,
)
from linkrank.sources.tables import read_table, read_stored_links
from linkrank.sources.versions import TableSet

STORE_TABLES = ("links", "retired_pages", "pages")


def normalize_link_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one normalized text line per page to ``normalized_links``, so duplicate lines cannot inflate rank."""
    output_root = resolve_output_folder(spark, output_dir)
    [output_path] = new_output_paths(spark, output_root, "normalized_links")
    lines = store(
        dumps.normalize_lines(
            read_dump_lines(spark, data_dir, new_quarantine_partition(output_root))
        )
    )
    write_lines(lines, "line_text", ["src"], output_path)
    return lines


def export_link_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored graph as text to the ``titles`` and ``links`` directories, using line numbers as ids."""
    titles_path, links_path = new_output_paths(spark, output_dir, "titles", "links")
    pages = store(
        dumps.to_dump(
            read_table(spark, data_dir, "page_links"),
            read_table(spark, data_dir, "page_titles"),
        )
    )
    write_lines(pages, "title", ["dump_id"], titles_path)
    write_lines(pages, "line_text", ["dump_id"], links_path)
    return pages


def backlink_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each page's incoming links to the ``backlinks`` table, sorted to enable file skipping on lookups."""
    [table_path] = new_output_paths(spark, output_dir, "backlinks")
    return write_table(
        dumps.build_backlink_blocks(read_dump_lines(spark, data_dir)).orderBy(
            "dst", "block_no"
        ),
        table_path,
    )


def dump_id_crosswalk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map the dump's line-number ids to stored page ids by title and write the ``crosswalk`` table."""
    [table_path] = new_output_paths(spark, output_dir, "crosswalk")
    return write_table(
        dumps.crosswalk(
            read_dump_titles(spark, data_dir),
            read_table(spark, data_dir, "page_titles"),
        ),
        table_path,
    )


def dump_link_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links added or removed in the dump relative to the stored graph."""
    return dumps.diff_links(
        read_dump_lines(spark, data_dir),
        read_stored_links(spark, data_dir),
        _match_page_ids(spark, data_dir),
    )


def rank_change_between_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's damped rank between the stored graph and the dump."""
    old_ranks = link_pagerank(read_stored_links(spark, data_dir))
    new_ranks = taxation_pagerank(read_dump_lines(spark, data_dir))
    return dumps.compare_ranks(old_ranks, new_ranks, _match_page_ids(spark, data_dir))


def load_dump_into_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the dump as the new stored graph, preserving the ids of pages matched by title or by links.

    Writes a new :class:`TableSet` version containing ``pages``, ``links`` and ``retired_pages`` (stored
    pages with no match). Returns each dump page's ``match_kind``, previous ``stored_id`` and ``link_count``.
    """
    output_root = resolve_output_folder(spark, output_dir)
    lines = read_dump_lines(spark, data_dir, new_quarantine_partition(output_root))
    titles = read_dump_titles(spark, data_dir)
    page_links, page_titles = (
        read_table(spark, data_dir, name) for name in ("page_links", "page_titles")
    )
    stored_pages = store(
        get_link_endpoints(page_links).union(page_titles.select("page_id")).distinct()
    )

    title_matches = store(dumps.match_ids_by_title(titles, page_titles))
    labelled_matches = title_matches.withColumn("match_kind", lit("title"))
    link_counts = lines.groupBy(col("src").alias("page_id")).agg(
        F.sum(size("dsts")).alias("link_count")
    )
    dump_pages = (
        steps.graph_pages(lines)
        .join(link_counts, "page_id", "left")
        .join(titles, "page_id", "full")
    )
    dump_pages = dump_pages.withColumnRenamed("page_id", "dump_id").join(
        labelled_matches, "dump_id", "left"
    )
    dump_pages = store(dump_pages.fillna({"link_count": 0}))

    # Most pages match by title, so link-based matching only processes the unmatched pages and their links.
    unmatched_dump = store(dump_pages.filter("page_id IS NULL").drop("page_id"))
    unmatched_stored = store(stored_pages.join(title_matches, "page_id", "left_anti"))
    link_matches = identity.match_ids_by_links(
        explode_links(lines),
        read_stored_links(spark, data_dir),
        title_matches,
        unmatched_dump.select("dump_id"),
        unmatched_stored,
    )
    match_kind = when(col("page_id").isNotNull(), "links").when(
        col("match_kind").isNull(), "new"
    )
    remaining_pages = unmatched_dump.join(link_matches, "dump_id", "left").withColumn(
        "match_kind", match_kind
    )
    remaining_pages = store(remaining_pages.filter("match_kind IN ('links', 'new')"))

    new_ids = identity.assign_unused_ids(
        remaining_pages.filter("match_kind = 'new'"), stored_pages
    ).toDF("dump_id", "fresh_id")
    resolved_pages = remaining_pages.join(new_ids, "dump_id", "left").withColumn(
        "page_id", coalesce("page_id", "fresh_id")
    )
    pages = store(
        dump_pages.filter("match_kind = 'title'").unionByName(
            resolved_pages.drop("fresh_id")
        )
    )
    links = join_endpoints(
        explode_links(lines),
        pages.select("dump_id", "page_id").toDF("page_id", "stored"),
    )
    TableSet(spark, output_root, STORE_TABLES).write(
        links=links.select("src_stored", "dst_stored").toDF("src", "dst"),
        retired_pages=unmatched_stored.join(remaining_pages, "page_id", "left_anti"),
        pages=pages.select("page_id", "dump_id", "title"),
    )
    stored_id = when(col("match_kind") != "new", col("page_id")).alias("stored_id")
    return pages.select("dump_id", "match_kind", stored_id, "link_count")


def _match_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.match_ids_by_title(
        read_dump_titles(spark, data_dir), read_table(spark, data_dir, "page_titles")
    )
