"""Detect mirrors: pages with near-duplicate sets of destinations."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from linkrank.functions.sets import fingerprint, jaccard
from linkrank.operators.links import simple_links
from linkrank.plans.lineage import store
from linkrank.plans.numbering import number_rows
from linkrank.plans.skew import SELF_JOIN_FAN_OUT, skew_join

SIZED_PAIR_COLUMNS = ["first", "second", "first_size", "second_size"]


def find_mirror_pairs(
    links: DataFrame, min_similarity: float = 0.8, min_links: int = 10
) -> DataFrame:
    """Find all page pairs with at least ``min_links`` destinations each and at least ``min_similarity`` (Jaccard).

    Exact duplicates are compared once, through their lowest id. The remaining pages are compared only if they share
    one of their rarest destinations, which every similar pair must (prefix filtering; Bayardo, Ma and
    Srikant, 2007). Frequent destinations therefore generate no candidates, and no pair is missed.
    """
    links = store(simple_links(links))
    duplicates = store(find_exact_duplicates(links, min_links))
    canonical_pages = duplicates.filter(col("src") == col("original")).select(
        "src", "size"
    )
    threshold = Fraction(str(min_similarity))
    similar = find_similar_sets(
        store(skew_join(links, canonical_pages, "src")),
        threshold,
        col("first") < col("second"),
    )
    identical = canonical_pages.select("src", "src", "size", lit(1.0))

    first, second = (
        duplicates.select("original", "src").toDF(side, f"{side}_copy")
        for side in ("first", "second")
    )
    first_expanded = store(skew_join(first, store(similar.union(identical)), "first"))
    return (
        skew_join(second, first_expanded, "second", fan_out=SELF_JOIN_FAN_OUT)
        .filter("first <> second OR first_copy < second_copy")
        .select(
            least("first_copy", "second_copy").alias("page_id"),
            greatest("first_copy", "second_copy").alias("mirror_id"),
            "shared_links",
            "similarity",
        )
    )


def find_exact_duplicates(links: DataFrame, min_links: int) -> DataFrame:
    """Return each ``src`` with at least ``min_links`` links, its ``size`` and its ``original``.

    ``original`` is the lowest id with the same destinations.
    """
    dst_sets = links.groupBy("src").agg(
        count("*").alias("size"), fingerprint("dst").alias("fingerprint")
    )
    dst_sets = store(dst_sets.filter(col("size") >= min_links))
    canonical_pages = dst_sets.groupBy("fingerprint", "size").agg(
        F.min("src").alias("original")
    )
    return skew_join(dst_sets, canonical_pages, ["fingerprint", "size"]).drop(
        "fingerprint"
    )


def find_similar_sets(
    links: DataFrame, threshold: Fraction, pair_filter: Column
) -> DataFrame:
    """Return ``first``, ``second``, ``shared_links`` and ``similarity`` for pairs meeting the Jaccard ``threshold``.

    ``links`` must include each source's ``size``. ``pair_filter`` selects which pairs of ``first`` and ``second``
    to compare.
    """
    first, second = (
        links.select(col("src").alias(side), "dst") for side in ("first", "second")
    )
    similarity = jaccard("shared_links", "first_size", "second_size").alias(
        "similarity"
    )
    return (
        skew_join(
            first,
            store(_generate_candidate_pairs(links, threshold, pair_filter)),
            "first",
        )
        .join(second, ["second", "dst"])
        .groupBy(*SIZED_PAIR_COLUMNS)
        .agg(count("*").alias("shared_links"))
        .filter(_meets_jaccard_threshold(col("shared_links"), threshold))
        .select("first", "second", "shared_links", similarity)
    )


def _generate_candidate_pairs(
    links: DataFrame, threshold: Fraction, pair_filter: Column
) -> DataFrame:
    """Generate candidate pairs by prefix filtering, with destinations ordered by ascending frequency.

    A pair must share a destination early enough in that order that it can still meet ``threshold``.
    """
    dst_counts = links.groupBy("dst").agg(count("*").alias("popularity"))
    ordered = number_rows(
        skew_join(links, dst_counts, "dst"),
        ["popularity", "dst"],
        "position",
        within=["src"],
    )
    with_remaining = ordered.select(
        "dst", "src", "size", (col("size") - col("position") + 1).alias("left")
    )
    prefixes = store(
        with_remaining.filter(_ratio_at_least(col("left"), threshold, col("size")))
    )
    first, second = (
        prefixes.toDF("dst", side, f"{side}_size", f"{side}_left")
        for side in ("first", "second")
    )
    return (
        skew_join(first, second, "dst", fan_out=SELF_JOIN_FAN_OUT)
        .filter(
            pair_filter
            & _meets_jaccard_threshold(least("first_left", "second_left"), threshold)
        )
        .select(*SIZED_PAIR_COLUMNS)
        .distinct()
    )


def _meets_jaccard_threshold(overlap: Column, threshold: Fraction) -> Column:
    return _ratio_at_least(
        overlap, threshold, col("first_size") + col("second_size") - overlap
    )


def _ratio_at_least(
    numerator: Column, threshold: Fraction, denominator: Column
) -> Column:
    """Compare using integer arithmetic, so that a pair exactly on the threshold is not lost to rounding."""
    return numerator * threshold.denominator >= denominator * threshold.numerator
