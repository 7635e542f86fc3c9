"""Jobs that combine the stored graph's damped PageRank with titles, anchors, topics and visits."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import search, topics, traffic
from linkrank.operators.pagerank import link_pagerank
from linkrank.sources.tables import read_table, read_stored_links


def _compute_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_pagerank(read_stored_links(spark, data_dir))


def _match_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.match_titles(
        read_table(spark, data_dir, "page_titles"),
        read_table(spark, data_dir, "search_terms"),
    )


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return the ten highest-ranked pages whose title contains every search word."""
    return search.get_top_matches(
        _match_search_terms(spark, data_dir).join(
            _compute_ranks(spark, data_dir), "page_id"
        )
    )


def keyword_subgraph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return the top ten pages by PageRank on the subgraph induced by its matches."""
    return search.get_top_matches(
        search.rank_within_matches(
            read_stored_links(spark, data_dir), _match_search_terms(spark, data_dir)
        )
    )


def rank_weighted_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's top three anchor texts by incoming rank contribution."""
    return search.find_top_anchors(
        read_table(spark, data_dir, "page_links"), _compute_ranks(spark, data_dir)
    )


def topic_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-ranked titled pages in each topic."""
    page_topics, page_titles = (
        read_table(spark, data_dir, name) for name in ("page_topics", "page_titles")
    )
    return topics.topic_leaders(
        _compute_ranks(spark, data_dir), page_topics, page_titles
    )


def topic_rank_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rank flow by source topic and destination topic."""
    page_topics = read_table(spark, data_dir, "page_topics")
    return topics.topic_flow(
        read_stored_links(spark, data_dir), _compute_ranks(spark, data_dir), page_topics
    )


def rank_traffic_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare PageRank and in-degree as predictors of page views."""
    return traffic.compute_traffic_agreement(
        _compute_ranks(spark, data_dir), read_table(spark, data_dir, "page_visits")
    )


def fit_damping_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the damping factor, from 50 to 95 percent, that maximizes the likelihood of the observed page views."""
    return traffic.fit_damping(
        read_stored_links(spark, data_dir), read_table(spark, data_dir, "page_visits")
    )
