"""Jobs that compute and analyze PageRank for the latest dump (the ``link_lines`` and ``title_lines`` tables)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from linkrank.operators import diagnostics, pagerank, regions, report
from linkrank.operators.links import explode_links
from linkrank.operators.resumable import ResumableRun
from linkrank.sources.dump import read_dump_lines, read_dump_titles
from linkrank.sources.sinks import (
    new_output_paths,
    resolve_output_folder,
    write_ranking,
    write_table,
)


def ideal_pagerank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write undamped ranks to the ``ideal_ranks`` table, omitting pages that no longer receive any rank."""
    [table_path] = new_output_paths(spark, output_dir, "ideal_ranks")
    return write_table(
        pagerank.ideal_pagerank(read_dump_lines(spark, data_dir)), table_path
    )


def taxation_pagerank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the damped rank of every page to the ``taxation_ranks`` table."""
    [table_path] = new_output_paths(spark, output_dir, "taxation_ranks")
    return write_table(
        pagerank.taxation_pagerank(read_dump_lines(spark, data_dir)), table_path
    )


def full_ranking_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all titled pages as text to the ``full_ranking`` directory, ordered by descending damped rank."""
    [output_path] = new_output_paths(spark, output_dir, "full_ranking")
    ranks = pagerank.taxation_pagerank(read_dump_lines(spark, data_dir))
    ranking = report.with_rank_positions(
        report.attach_titles(ranks, read_dump_titles(spark, data_dir))
    )
    write_ranking(ranking, output_path)
    return ranking.select("page_id", "title", "page_rank", "place")


def resume_rank_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_budget: int = 35,
) -> DataFrame:
    """Compute both variants in two runs, the second resuming from only the input and the first run's checkpoint.

    The first run stops after ``first_budget`` iterations; ``rounds_after_restart`` counts those run after resuming.
    """
    run_dir = f"{resolve_output_folder(spark, output_dir)}/rank_run"
    lines = read_dump_lines(spark, data_dir)
    ResumableRun(spark, run_dir).work(lines, first_budget)
    resumed_run = ResumableRun(spark, run_dir)
    iterations_by_variant = resumed_run.work(lines)
    iterations_map = create_map(
        *(lit(item) for entry in iterations_by_variant.items() for item in entry)
    )
    return resumed_run.ranks().withColumn(
        "rounds_after_restart", iterations_map[col("variant")]
    )


def rank_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-iteration convergence metrics for both variants, including the rank held by dead ends."""
    return diagnostics.trace_convergence(read_dump_lines(spark, data_dir))


def variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's rank and position between the undamped and damped variants."""
    return diagnostics.compare_variants(
        pagerank.rank_lines(
            read_dump_lines(spark, data_dir), pagerank.get_variant_dampings()
        )
    )


def rank_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how unevenly rank is distributed across pages for each variant."""
    return diagnostics.compute_rank_concentration(
        pagerank.rank_lines(
            read_dump_lines(spark, data_dir), pagerank.get_variant_dampings()
        )
    )


def damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten titled pages for damping factors of 0.5, 0.7, 0.85 and 0.95."""
    return diagnostics.run_damping_sweep(
        read_dump_lines(spark, data_dir), read_dump_titles(spark, data_dir)
    )


def rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three source pages that contribute most to each page's damped rank."""
    return diagnostics.find_top_contributors(read_dump_lines(spark, data_dir))


def spider_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spider traps (closed groups of pages that accumulate undamped rank) and the total rank of each."""
    lines = read_dump_lines(spark, data_dir)
    return regions.find_spider_traps(
        explode_links(lines), pagerank.ideal_pagerank(lines, in_blocks=True)
    )
