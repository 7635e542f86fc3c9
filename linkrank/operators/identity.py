"""Match a dump's pages to the stored graph, so that they keep their ids when the dump replaces it.

A title that is unique on each side identifies its page. The other pages (renamed, untitled or ambiguous)
are matched by their *signature*: the set of links to and from pages already matched by title.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, stack, struct

from linkrank.operators.links import to_bidirectional
from linkrank.operators.mirrors import find_exact_duplicates, find_similar_sets
from linkrank.plans.lineage import store
from linkrank.plans.numbering import number_rows, top_per_group
from linkrank.plans.skew import broadcast_if_small, skew_join

MIN_SHARED_LINKS = 3
MIN_SIMILARITY = Fraction(1, 2)
MAX_PAGE_ID = 2**63 - 1


def match_ids_by_links(
    dump_links: DataFrame,
    stored_links: DataFrame,
    title_matches: DataFrame,
    unmatched_dump: DataFrame,
    unmatched_stored: DataFrame,
) -> DataFrame:
    """Return ``dump_id`` and ``page_id`` for the mutual best matches among pages not in ``title_matches``.

    ``unmatched_dump`` and ``unmatched_stored`` are materialized tables of those pages' ids. Candidates need at least
    three shared signature elements and a Jaccard similarity of at least 0.5. Ties go to the lower id, so among pages
    with the same signature only the lowest id is compared.
    """
    incident_links = _get_incident_links(
        dump_links, unmatched_dump, is_stored=False
    ).union(_get_incident_links(stored_links, unmatched_stored, is_stored=True))
    is_dump_to_stored = ~col("first.is_stored") & col("second.is_stored")
    candidates = store(
        find_similar_sets(
            store(_build_signatures(store(incident_links), title_matches)),
            MIN_SIMILARITY,
            is_dump_to_stored,
        )
        .filter(col("shared_links") >= MIN_SHARED_LINKS)
        .selectExpr("first.id AS dump_id", "second.id AS page_id", "similarity")
    )
    id_columns = ["dump_id", "page_id"]
    best_per_dump_id, best_per_stored_id = (
        top_per_group(
            candidates, [group_key], [desc("similarity"), tiebreaker], 1
        ).select(*id_columns)
        for group_key, tiebreaker in (id_columns, id_columns[::-1])
    )
    return best_per_dump_id.intersect(best_per_stored_id)


def assign_unused_ids(new_pages: DataFrame, stored_pages: DataFrame) -> DataFrame:
    """Assign each ``dump_id`` a unique ``page_id`` above the stored maximum, or fill gaps if that would overflow."""
    numbered = number_rows(new_pages.select("dump_id"), ["dump_id"], "number")
    new_count = numbered.count()
    stored_count, max_stored_id = stored_pages.agg(
        count("*"), coalesce(F.max("page_id"), lit(0))
    ).first()
    if max_stored_id + new_count <= MAX_PAGE_ID:
        return numbered.select(
            "dump_id", (col("number") + max_stored_id).alias("page_id")
        )
    candidate_ids = new_pages.sparkSession.range(stored_count + new_count).toDF(
        "page_id"
    )
    unused_ids = candidate_ids.join(stored_pages, "page_id", "left_anti")
    return numbered.join(
        number_rows(unused_ids, ["page_id"], "number"), "number"
    ).select("dump_id", "page_id")


def _get_incident_links(
    links: DataFrame, pages: DataFrame, is_stored: bool
) -> DataFrame:
    """Return one side's links from and to ``pages``, with that page as ``src``, in a single scan."""
    incident_links = to_bidirectional(links).join(
        broadcast_if_small(pages.toDF("src")), "src", "left_semi"
    )
    return incident_links.withColumn("is_stored", lit(is_stored))


def _build_signatures(incident_links: DataFrame, title_matches: DataFrame) -> DataFrame:
    """Build each side's distinct signatures, as links from ``src`` to each element, with their ``size``."""
    ids_by_side = stack(lit(2), lit(False), "dump_id", lit(True), "page_id").alias(
        "is_stored", "dst"
    )
    id_lookup = title_matches.dropna().select(
        ids_by_side, col("page_id").alias("dst_stored_id")
    )
    page_key = struct("is_stored", col("src").alias("id"))
    elements = store(
        skew_join(incident_links, id_lookup, ["is_stored", "dst"])
        .select(page_key.alias("src"), struct("forward", "dst_stored_id").alias("dst"))
        .distinct()
    )
    # Deduplicate within each side only: pages on different sides are not duplicates, even with equal signatures.
    tagged_elements = elements.withColumn("dst", struct("src.is_stored", "dst"))
    canonical_pages = (
        find_exact_duplicates(tagged_elements, MIN_SHARED_LINKS)
        .filter("src = original")
        .select("src", "size")
    )
    return skew_join(elements, canonical_pages, "src")
