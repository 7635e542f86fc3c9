"""Jobs that update stored links and ranks from recrawls and edits."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import clicks, edits, recrawl
from linkrank.operators.pagerank import link_pagerank, taxation_pagerank
from linkrank.plans.lineage import store
from linkrank.sources.dump import read_dump_lines
from linkrank.sources.sinks import (
    new_output_paths,
    resolve_output_folder,
    new_quarantine_partition,
    quarantine_new_rows,
    write_table,
)
from linkrank.sources.tables import read_table, read_stored_links
from linkrank.sources.versions import VersionedFolder


def merge_recrawled_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge recrawled link lists into the ``lines`` table, initializing it from the dump on the first run.

    Idempotent: rerunning with the same fetches changes nothing.
    """
    output_root = resolve_output_folder(spark, output_dir)
    table = VersionedFolder(spark, f"{output_root}/lines")
    if table.latest() < 0:
        recrawl.load_line_table(
            table,
            read_dump_lines(spark, data_dir, new_quarantine_partition(output_root)),
        )
    fetches = store(recrawl.parse_fetches(read_table(spark, data_dir, "recrawl_lines")))
    quarantine_new_rows(
        recrawl.unusable_fetches(fetches), output_root, "unusable_fetches"
    )
    recrawl.merge_fetches(table, fetches)
    return recrawl.read_current_lines(table)


def apply_link_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge link edits into the ``current_links`` table, initializing it from the stored graph on the first run.

    Idempotent: rerunning with the same edits changes nothing.
    """
    output_root = resolve_output_folder(spark, output_dir)
    table = edits.get_link_table(spark, f"{output_root}/current_links")
    table.upsert(
        edits.links_to_initial_states(read_stored_links(spark, data_dir)), version=0
    )
    link_edits = read_table(spark, data_dir, "link_edits")
    quarantine_new_rows(
        link_edits.filter(~edits.is_valid_edit()), output_root, "unusable_edits"
    )
    edits.merge_edits(table, link_edits)
    return edits.filter_live_links(table.read())


def link_validity_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each link's validity periods to the ``link_history`` table, for point-in-time queries of the graph."""
    [table_path] = new_output_paths(spark, output_dir, "link_history")
    periods = edits.build_validity_periods(
        read_stored_links(spark, data_dir), read_table(spark, data_dir, "link_edits")
    )
    return write_table(periods, table_path)


def refresh_rank_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the ``ranks`` table for the edited graph, initializing it from the unedited graph on the first run."""
    links = read_stored_links(spark, data_dir)
    table = edits.get_rank_table(
        spark, f"{resolve_output_folder(spark, output_dir)}/ranks"
    )
    if table.versions.latest() < 0:
        table.upsert(
            link_pagerank(store(links.distinct()), in_blocks=True).select(
                "page_id", "page_rank"
            )
        )
    edited_links = edits.edited_links(links, read_table(spark, data_dir, "link_edits"))
    edits.refresh_ranks(table, store(edited_links.select("src", "dst")))
    return table.read()


def weekly_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top ten pages by damped PageRank as of the end of each week that has edits."""
    link_edits, page_titles = (
        read_table(spark, data_dir, name) for name in ("link_edits", "page_titles")
    )
    return edits.get_weekly_top_pages(
        read_stored_links(spark, data_dir), link_edits, page_titles
    )


def link_clickstream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write clicks per link to the ``clickstream`` table, including unused links and transitions without a link."""
    [table_path] = new_output_paths(spark, output_dir, "clickstream")
    link_edits, page_visits = (
        read_table(spark, data_dir, name) for name in ("link_edits", "page_visits")
    )
    return write_table(
        clicks.count_clicks_per_link(
            read_stored_links(spark, data_dir), link_edits, page_visits
        ),
        table_path,
    )


def recrawl_schedule(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``schedule`` table, which prioritizes the dump's pages for recrawl by rank, age and change rate."""
    [table_path] = new_output_paths(spark, output_dir, "schedule")
    lines = read_dump_lines(spark, data_dir)
    fetches = store(recrawl.parse_fetches(read_table(spark, data_dir, "recrawl_lines")))
    return write_table(
        recrawl.build_fetch_schedule(lines, taxation_pagerank(lines), fetches),
        table_path,
    )
