"""Related pages by co-citation: pages are similar when the same pages (their linkers) link to them."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    stack,
    when,
)

from linkrank.functions.sets import fingerprint, jaccard
from linkrank.operators.links import LINK_COLUMNS, drop_self_links, simple_links
from linkrank.plans.lineage import store
from linkrank.plans.numbering import top_per_group
from linkrank.plans.skew import SELF_JOIN_FAN_OUT, join_endpoints, skew_join
from linkrank.session import scoped_settings

# A linker whose out-degree exceeds this is a hub. Its destinations are never paired exhaustively.
HUB_LINKS = 100

# Maximum hubs per page whose combinations are enumerated; under its remaining hubs the page is compared directly.
MAX_COMBINED_HUBS = 16

# Number of pairs that one task aggregates or sorts in memory, at up to 200 bytes each.
PAIRS_PER_TASK = 500_000

LEANEST_FIRST = ["linkers", "page_id"]


def find_cocited_pages(
    links: DataFrame, k: int = 5, hub_links: int = HUB_LINKS
) -> DataFrame:
    """Return each page's top ``k`` matches by Jaccard similarity of linkers, among pages sharing at least two.

    The result is exact. Pairs that share an ordinary (non-hub) linker are counted directly, then their shared
    hubs are added. Pairs that share only hubs could be quadratic in number, but few can reach the top ``k``.
    """
    citations = CitationIndex(links, hub_links)
    top_hub_pairs = citations.best_pairs_by_hubs(k).select(
        least(*LINK_COLUMNS), greatest(*LINK_COLUMNS), lit(0)
    )
    pairs = store(citations.pairs_by_ordinary_linkers())
    may_share_hub = col("may_share_hub")
    hub_pairs = (
        pairs.filter(may_share_hub)
        .select(*LINK_COLUMNS, "ordinary")
        .union(top_hub_pairs)
    )
    hub_pairs = store(
        hub_pairs.groupBy(*LINK_COLUMNS).agg(F.sum("ordinary").alias("ordinary"))
    )

    # Every pair is ranked twice, once for each of its pages.
    with scoped_settings(
        links.sparkSession, _get_shuffle_settings(links.sparkSession, 2 * pairs.count())
    ):
        with_hub_counts = citations.with_shared_hubs(hub_pairs)
        non_hub_pairs = citations.with_linkers(pairs.filter(~may_share_hub)).withColumn(
            "shared_hubs", lit(0)
        )
        scored = (
            with_hub_counts.unionByName(non_hub_pairs, allowMissingColumns=True)
            .withColumn("shared_linkers", col("ordinary") + col("shared_hubs"))
            .filter(col("shared_linkers") > 1)
            .select(
                stack(lit(2), "src", "dst", "dst", "src").alias(
                    "page_id", "related_id"
                ),
                "shared_linkers",
                jaccard("shared_linkers", "src_linkers", "dst_linkers").alias(
                    "similarity"
                ),
            )
        )
        top_k = top_per_group(
            scored, ["page_id"], [desc("similarity"), "related_id"], k
        )
        return store(
            top_k.select(
                "page_id", "place", "related_id", "shared_linkers", "similarity"
            )
        )


def _get_shuffle_settings(spark: SparkSession, pair_count: int) -> dict[str, str | int]:
    """Return settings that size shuffles by pair count; AQE coalescing by compressed size would overload tasks."""
    partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(pair_count / PAIRS_PER_TASK),
    )
    return {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


class CitationIndex:
    """Index of each page's linkers, split into ordinary linkers and hubs. No row collects a page's full hub list."""

    def __init__(self, links: DataFrame, hub_links: int):
        links = store(simple_links(links)).toDF("linker", "page_id")
        with_degree = store(
            skew_join(
                links, links.groupBy("linker").agg(count("*").alias("reach")), "linker"
            )
        )
        self._ordinary = with_degree.filter(col("reach") <= hub_links).drop("reach")
        self._by_hubs = with_degree.filter(col("reach") > hub_links)
        hub_sets = self._by_hubs.groupBy("page_id").agg(
            count("*").alias("hubs"),
            fingerprint("linker").alias("hub_set"),
            expr("bit_or(shiftleft(1L, hash(linker) & 63))").alias("bits"),
        )
        cited = (
            links.groupBy("page_id")
            .agg(count("*").alias("linkers"))
            .filter(col("linkers") > 1)
        )
        self._pages = store(
            cited.join(hub_sets, "page_id", "left").fillna(0, ["hubs", "bits"])
        )

    def pairs_by_ordinary_linkers(self) -> DataFrame:
        """Count shared ``ordinary`` linkers per pair, keeping pairs that have at least two or ``may_share_hub``."""
        cited = store(
            skew_join(self._ordinary, self._pages.select("page_id", "bits"), "page_id")
        )
        out_degrees = cited.groupBy("linker").count()
        spark = cited.sparkSession
        pair_count = (
            out_degrees.agg(F.sum(col("count") * (col("count") - 1) / 2)).first()[0]
            or 0
        )
        # The self-join produces far more pairs than input links, so size the partitions by pair count.
        partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(pair_count / PAIRS_PER_TASK),
        )
        cited = cited.repartition(partitions, "linker")
        left, right = (
            cited.withColumnsRenamed({"page_id": end, "bits": f"{end}_bits"})
            for end in LINK_COLUMNS
        )
        may_share_hub = col("src_bits").bitwiseAND(col("dst_bits")) != 0
        return (
            left.join(right, "linker")
            .filter(col("src") < col("dst"))
            .select(*LINK_COLUMNS, may_share_hub.alias("may_share_hub"))
            .repartition(partitions, *LINK_COLUMNS)
            .groupBy(*LINK_COLUMNS, "may_share_hub")
            .agg(count("*").alias("ordinary"))
            .filter((col("ordinary") > 1) | col("may_share_hub"))
        )

    def best_pairs_by_hubs(self, k: int) -> DataFrame:
        """Return the pairs that can reach a page's top ``k`` on shared hubs alone.

        Among candidates that share the same number of hubs with a page, fewer linkers mean higher similarity.
        Keeping ``k`` of them is therefore enough, plus one in case the page itself is included. Pages with the
        same hub set have the same candidates.
        """
        scored = self.with_shared_hubs(store(self.hub_candidates(k))).filter(
            col("shared_hubs") > 1
        )
        top_matches = top_per_group(
            scored, ["src_hub_set", "shared_hubs"], ["dst_linkers", "dst"], k + 1
        )
        pages = (
            self._pages.filter(col("hubs") > 1)
            .select("page_id", "hub_set")
            .toDF("src", "src_hub_set")
        )
        return drop_self_links(
            skew_join(
                pages,
                top_matches.select("src_hub_set", "dst"),
                "src_hub_set",
                fan_out=k,
            )
        )

    def hub_candidates(self, k: int) -> DataFrame:
        """Pair one representative ``src`` per hub set with candidates ``dst`` that include its best matches by hubs.

        Each such match is among the ``k + 1`` pages with the fewest linkers for the hub combination the two share.
        A page is therefore indexed by every combination of its largest hubs, as long as that is cheaper than
        comparing it with all pages of the next hub, and is joined only to the top pages of each combination.
        """
        candidates = top_per_group(
            self._pages.filter(col("hubs") > 1), ["hub_set"], LEANEST_FIRST, k + 1
        )
        candidates = candidates.select(
            *LEANEST_FIRST, (col("place") == 1).alias("asks")
        )
        postings = store(skew_join(self._by_hubs, candidates, "page_id"))
        largest_hubs = top_per_group(
            postings, ["page_id"], [desc("reach"), "linker"], MAX_COMBINED_HUBS
        )
        combined = store(
            largest_hubs.filter(
                (k + 1) * (F.pow(2, col("place") - 1) - 1) < col("reach")
            )
        )

        masks = sequence(lit(1), F.pow(2, size("hubs")).cast("int") - 1)
        combination = F.filter(
            "hubs", lambda _, position: getbit("mask", position) == 1
        )
        indexed = store(
            combined.groupBy(*candidates.columns)
            .agg(sort_array(collect_list("linker")).alias("hubs"))
            .withColumn("mask", explode(masks))
            .filter(bit_count("mask") > 1)
            .select(*candidates.columns, combination.alias("combination"))
        )
        top_pages = top_per_group(indexed, ["combination"], LEANEST_FIRST, k + 1)
        top_pages = top_pages.selectExpr("combination", "page_id AS dst")
        indexed_pairs = skew_join(
            indexed.filter("asks"), top_pages, "combination", fan_out=k
        ).selectExpr("page_id AS src", "dst")

        uncombined = postings.join(combined, ["page_id", "linker"], "left_anti")
        other_postings = uncombined.select("linker", "page_id", "asks").toDF(
            "linker", "other", "other_asks"
        )
        bidirectional = stack(
            lit(2), "page_id", "other", "asks", "other", "page_id", "other_asks"
        ).alias(*LINK_COLUMNS, "asks")
        direct_pairs = (
            skew_join(postings, other_postings, "linker", fan_out=SELF_JOIN_FAN_OUT)
            .select(bidirectional)
            .filter("asks")
        )
        return indexed_pairs.union(direct_pairs.select(*LINK_COLUMNS)).distinct()

    def with_linkers(self, pairs: DataFrame) -> DataFrame:
        """Add both pages' linker counts as ``src_linkers`` and ``dst_linkers``."""
        return join_endpoints(pairs, self._pages.select("page_id", "linkers"))

    def with_shared_hubs(self, pairs: DataFrame) -> DataFrame:
        """Add both pages' columns, and count ``shared_hubs`` by looking up the hubs of the page that has fewer."""
        enriched = store(join_endpoints(pairs, self._pages))
        should_swap = col("src_hubs") > col("dst_hubs")
        smaller, larger = (
            when(should_swap, col(a)).otherwise(col(b))
            for a, b in (LINK_COLUMNS[::-1], LINK_COLUMNS)
        )
        probes = enriched.filter("src_bits & dst_bits <> 0").select(
            *LINK_COLUMNS, smaller.alias("page_id"), larger.alias("other")
        )
        hubs = self._by_hubs.select("linker", "page_id")
        candidate_hubs = store(skew_join(probes, hubs, "page_id").drop("page_id"))
        matched_hubs = skew_join(
            candidate_hubs,
            hubs.toDF("linker", "other"),
            ["linker", "other"],
            "left_semi",
        )
        shared_counts = matched_hubs.groupBy(*LINK_COLUMNS).agg(
            count("*").alias("shared_hubs")
        )
        return enriched.join(shared_counts, LINK_COLUMNS, "left").fillna(
            0, ["shared_hubs"]
        )
