"""Search operators: title matching, ranking within matches, and anchor text weighting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_if,
    explode,
    get,
    size,
    struct,
)

from linkrank.functions.ordering import score_desc_order
from linkrank.functions.text import normalize_anchor, words
from linkrank.operators.pagerank import (
    DAMPING,
    ITERATIONS,
    RankingSpec,
    RankLoop,
    equal_share,
)
from linkrank.operators.report import REPORT_LENGTH
from linkrank.plans.adjacency import adjacency
from linkrank.plans.lineage import store
from linkrank.plans.numbering import top_per_group
from linkrank.plans.skew import skew_join


def match_titles(page_titles: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Return ``term_id``, ``page_id`` and ``title`` for titles that contain every word of a search term.

    Candidates come from an equi-join on one word of the term and are then filtered on the remaining words.
    """
    terms = search_terms.select("term_id", words("term_text").alias("term_words"))
    titles = page_titles.select("page_id", "title", words("title").alias("title_words"))
    exploded_titles = titles.withColumn("word", explode("title_words"))
    return (
        skew_join(
            exploded_titles, terms.withColumn("word", get("term_words", 0)), "word"
        )
        .filter(size(array_except("term_words", "title_words")) == 0)
        .select("term_id", "page_id", "title")
    )


def get_top_matches(ranked_matches: DataFrame, k: int = REPORT_LENGTH) -> DataFrame:
    """Return the top ``k`` matches for each term by ``page_rank``."""
    top_matches = top_per_group(ranked_matches, ["term_id"], score_desc_order(), k)
    return top_matches.select("term_id", "place", "page_id", "title", "page_rank")


def rank_within_matches(
    links: DataFrame,
    matches: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Add damped ``page_rank`` computed on the subgraph induced by each term's matches, dropping isolated pages.

    All subgraphs are ranked in one loop, as a single graph whose vertices are (term, page) pairs.
    """
    matches = store(matches)
    match_keys = matches.select("term_id", "page_id")
    outgoing_links = skew_join(links, match_keys.toDF("term_id", "src"), "src")
    subgraph_links = outgoing_links.groupBy("term_id", "src", "dst").agg(
        count("*").alias("copies")
    )
    subgraph_links = skew_join(
        store(subgraph_links),
        match_keys.toDF("term_id", "dst"),
        ["term_id", "dst"],
        "left_semi",
    )
    endpoints = [
        struct("term_id", col(endpoint).alias("page_id")).alias(endpoint)
        for endpoint in ("src", "dst")
    ]
    with adjacency(store(subgraph_links.select(*endpoints, "copies"))) as graph:
        pages = graph.pages.withColumn("term_id", col("page_id.term_id"))
        source_counts = pages.groupBy("term_id").agg(
            count_if(col("out_degree") > 0).alias("sources")
        )
        pages = store(skew_join(pages, source_counts, "term_id"))
        uniform = 1 / col("sources")
        ranks = RankLoop(
            graph,
            pages,
            [RankingSpec("page_rank", uniform, equal_share(), damping, uniform)],
        ).run(iterations)
    return matches.join(ranks.select("page_id.*", "page_rank"), ["term_id", "page_id"])


def compute_rank_per_link(ranks: DataFrame) -> DataFrame:
    """Return ``src`` and its per-link rank contribution (``carried``), from ``page_rank`` and ``out_degree``."""
    sources = ranks.filter(col("out_degree") > 0)
    return sources.select(
        col("page_id").alias("src"), (col("page_rank") * equal_share()).alias("carried")
    )


def find_top_anchors(page_links: DataFrame, ranks: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` normalized anchor texts for each destination by total rank contribution."""
    anchors = page_links.select(
        "src",
        col("dst").alias("page_id"),
        normalize_anchor("anchor_text").alias("anchor"),
    )
    anchor_counts = store(
        anchors.dropna()
        .filter(col("anchor") != "")
        .groupBy("src", "page_id", "anchor")
        .count()
    )
    weights = (
        skew_join(anchor_counts, compute_rank_per_link(ranks), "src")
        .groupBy("page_id", "anchor")
        .agg(F.sum(col("carried") * col("count")).alias("anchor_weight"))
    )
    top_anchors = top_per_group(
        weights, ["page_id"], score_desc_order("anchor_weight", "anchor"), k
    )
    return top_anchors.select("page_id", "place", "anchor", "anchor_weight")
