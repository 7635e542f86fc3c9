"""Jobs that validate and profile the latest dump before a long ranking run."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import profile, report
from linkrank.sources.dump import (
    read_dump_lines,
    read_dump_titles,
    get_leading_lines,
    filter_malformed,
    read_parsed_dump,
    filter_well_formed,
)
from linkrank.sources.sinks import resolve_output_folder, new_quarantine_partition
from linkrank.sources.tables import read_table


def preview_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the parsed values of the first five well-formed lines, in file order."""
    return report.preview_links(
        get_leading_lines(
            read_table(spark, data_dir, "link_lines"), report.PREVIEW_LENGTH
        )
    )


def validate_link_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which link files strict mode would reject and why, and quarantine bad lines in ``malformed_lines``."""
    quarantine_path = new_quarantine_partition(resolve_output_folder(spark, output_dir))
    return profile.validate_files(read_parsed_dump(spark, data_dir, quarantine_path))


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dump's pages and links, and the anomalies that affect its ranks."""
    parsed_lines = read_parsed_dump(spark, data_dir)
    return profile.graph_profile(
        filter_well_formed(parsed_lines), filter_malformed(parsed_lines).count()
    )


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's incoming, outgoing and mutual links to identify orphans, dead ends and hubs."""
    return profile.compute_page_degrees(read_dump_lines(spark, data_dir)).drop(
        "self_links"
    )


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions of the dump's pages."""
    return profile.compute_degree_distribution(read_dump_lines(spark, data_dir))


def title_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mismatches between the link and title files, since reports omit untitled pages."""
    return profile.audit_titles(
        read_dump_lines(spark, data_dir), read_dump_titles(spark, data_dir)
    )


def approx_heavy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: destinations that receive at least 0.1 percent of all links."""
    return profile.find_heavy_hitters(read_dump_lines(spark, data_dir))
