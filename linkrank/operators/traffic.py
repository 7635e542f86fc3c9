"""Weight, evaluate and tune PageRank using observed page traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    greatest,
    inline,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
)

from linkrank.functions.ordering import score_desc_order, rounded_sort_key
from linkrank.operators.links import count_link_copies
from linkrank.operators.pagerank import (
    build_unweighted_ranking,
    compute_ranks_by_damping,
    compute_weighted_pagerank,
)
from linkrank.plans.adjacency import adjacency
from linkrank.plans.lineage import store
from linkrank.plans.numbering import number_rows
from linkrank.plans.skew import skew_join

CANDIDATE_DAMPING_PERCENTS = tuple(range(50, 100, 5))


def count_page_views(page_visits: DataFrame) -> DataFrame:
    """Return ``visit_count`` for each visited page, deduplicating by ``visit_id``."""
    return page_visits.groupBy("page_id").agg(
        count_distinct("visit_id").alias("visit_count")
    )


def with_visit_counts(pages: DataFrame, page_visits: DataFrame) -> DataFrame:
    """Add ``visit_count``, defaulting to 0 for pages with no visits."""
    return pages.join(count_page_views(page_visits), "page_id", "left").fillna(
        0, "visit_count"
    )


def compute_traffic_weighted_pagerank(
    links: DataFrame, page_visits: DataFrame
) -> DataFrame:
    """Compute damped PageRank, weighting each link by its row count plus its click count."""
    click_counts = (
        page_visits.dropna(subset="from_page_id")
        .groupBy(col("from_page_id").alias("src"), col("page_id").alias("dst"))
        .agg(count_distinct("visit_id").alias("visits"))
    )
    weight = col("copies") + coalesce("visits", lit(0))
    weighted = (
        count_link_copies(links)
        .join(click_counts, ["src", "dst"], "left")
        .select("src", "dst", weight.alias("traffic"))
    )
    return compute_weighted_pagerank(store(weighted), ["traffic"]).withColumnRenamed(
        "traffic", "page_rank"
    )


def compute_traffic_agreement(
    ranks: DataFrame, page_visits: DataFrame, top: int = 100
) -> DataFrame:
    """Compare ``page_rank`` and ``in_degree`` with views by Spearman correlation and overlap of the ``top`` pages."""
    scores = ["page_rank", "in_degree"]
    measures = with_visit_counts(ranks, page_visits).withColumn(
        "page_rank", rounded_sort_key("page_rank")
    )
    unpivoted = measures.unpivot(
        "page_id", [*scores, "visit_count"], "measure", "value"
    )
    numbered = store(
        number_rows(unpivoted, [desc("value"), "page_id"], "place", within=["measure"])
    )
    midranks = numbered.groupBy("measure", "value").agg(
        ((F.min("place") + F.max("place")) / 2).alias("position")
    )
    pages = (
        skew_join(numbered, midranks, ["measure", "value"])
        .groupBy("page_id")
        .pivot("measure", [*scores, "visit_count"])
        .agg(F.max("position").alias("position"), F.max("place").alias("place"))
    )
    return _aggregate_to_rows(
        pages, [_agreement_metrics(score, top) for score in scores]
    )


def _agreement_metrics(score: str, top: int) -> Column:
    score_col = f"{score}_position"
    views_col = "visit_count_position"
    # Unlike `corr`, this returns null instead of raising an error when either column is constant.
    spearman = try_divide(
        covar_pop(score_col, views_col), stddev_pop(score_col) * stddev_pop(views_col)
    )
    return struct(
        lit(score).alias("score_name"),
        count("*").alias("page_count"),
        spearman.alias("spearman"),
        count_if(greatest(f"{score}_place", "visit_count_place") <= top)
        .cast("int")
        .alias("top_overlap"),
    )


def fit_damping(
    links: DataFrame,
    page_visits: DataFrame,
    percents: Sequence[int] = CANDIDATE_DAMPING_PERCENTS,
) -> DataFrame:
    """Score each damping factor by the mean log-likelihood of the visits, assuming traffic is proportional to rank."""
    rank_cols = {percent: f"rank_{percent}" for percent in percents}
    with adjacency(links) as graph:
        ranks = compute_ranks_by_damping(
            graph,
            build_unweighted_ranking(graph),
            {name: percent / 100 for percent, name in rank_cols.items()},
        )
    metrics = [
        _log_likelihood_metrics(percent, name) for percent, name in rank_cols.items()
    ]
    likelihoods = _aggregate_to_rows(
        with_visit_counts(ranks, page_visits), metrics
    ).dropna()
    row_number = F.row_number().over(
        Window.orderBy(*score_desc_order("mean_log_likelihood", "damping_percent"))
    )
    return likelihoods.withColumn("is_best", row_number == 1)


def _log_likelihood_metrics(percent: int, rank_col: str) -> Column:
    mean_log_rank = try_divide(
        F.sum(col("visit_count") * log(rank_col)), F.sum("visit_count")
    )
    mean_log_likelihood = mean_log_rank - log(F.sum(rank_col))
    return struct(
        lit(percent).alias("damping_percent"),
        mean_log_likelihood.alias("mean_log_likelihood"),
    )


def _aggregate_to_rows(pages: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Aggregate ``pages`` in a single pass, returning one row per struct in ``agg_structs``."""
    return pages.agg(array(*agg_structs).alias("rows")).select(inline("rows"))
