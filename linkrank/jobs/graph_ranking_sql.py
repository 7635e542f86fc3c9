"""DuckDB SQL equivalents of the graph ranking jobs that have a single exact result."""

from linkrank.jobs.common_sql import (
    LINKS_CTES,
    RANKS_CTES,
    SIMPLE_LINKS_CTES,
    pagerank_iteration_ctes,
    link_rank_ctes,
    place,
    build_query,
)


def _seeded_rank_ctes(seeds_query: str) -> str:
    """Build the CTEs for ``seeded``, a PageRank that teleports only to seed pages present in the graph.

    ``seeds_query`` must select the ranking group and the seed page, as ``g, page_id``.
    """
    teleport_ctes = f"""
landing AS (
  SELECT *, 1 / count(*) OVER (PARTITION BY g) AS chance
  FROM (SELECT DISTINCT * FROM ({seeds_query}) s(g, page_id)) SEMI JOIN graph_pages USING (page_id)
  WHERE g IS NOT NULL),
rankings AS (SELECT DISTINCT g FROM landing),"""
    return teleport_ctes + pagerank_iteration_ctes(
        "seeded",
        "SELECT g, src, dst, 1 / out_degree FROM links, rankings",
        """SELECT g, page_id, coalesce(chance, 0), 0.85::DOUBLE, 0.15 * coalesce(chance, 0)
           FROM (FROM graph_pages, rankings) LEFT JOIN landing USING (g, page_id)""",
    )


_SPAM_CTE = "spam AS (SELECT page_id FROM page_reviews WHERE verdict = 'spam')"

EDGE_LIST_PAGERANK = build_query(
    RANKS_CTES,
    select="SELECT page_id, title, page_rank FROM ranks LEFT JOIN page_titles USING (page_id)",
)

TOPIC_SENSITIVE_PAGERANK = build_query(
    LINKS_CTES,
    _seeded_rank_ctes("SELECT topic, page_id FROM page_topics"),
    select="SELECT g AS topic, page_id, page_rank AS topic_rank FROM seeded WHERE page_rank > 0",
)

PERSONALIZED_PAGERANK = build_query(
    LINKS_CTES,
    _seeded_rank_ctes("SELECT page_id, page_id FROM watched_pages"),
    select=f"""
SELECT g AS watched_id, {place(per="g")}::INT AS place, page_id, page_rank AS personal_rank
FROM seeded WHERE page_rank > 0 AND page_id <> g QUALIFY place <= 20""",
)

TRAFFIC_WEIGHTED_PAGERANK = build_query(
    link_rank_ctes(
        "ranks",
        """SELECT 0, src, dst, count(*) + (SELECT count(DISTINCT visit_id) FROM page_visits
                                           WHERE from_page_id = src AND page_id = dst)
           FROM page_links WHERE dst IS NOT NULL GROUP BY src, dst""",
    ),
    select="SELECT page_id, page_rank FROM ranks",
)

TRUST_RANK_SPAM_MASS = build_query(
    LINKS_CTES,
    RANKS_CTES,
    _SPAM_CTE,
    _seeded_rank_ctes(
        "SELECT 0, page_id FROM page_reviews ANTI JOIN spam USING (page_id) WHERE verdict = 'good'"
    ),
    select="""
SELECT page_id, r.page_rank, coalesce(s.page_rank, 0) AS trust_rank, 1 - trust_rank / r.page_rank AS spam_mass
FROM ranks r LEFT JOIN seeded s USING (page_id)""",
)

RANK_WITHOUT_SPAM_LINKS = build_query(
    RANKS_CTES,
    _SPAM_CTE,
    pagerank_iteration_ctes(
        "clean", "FROM ranks_shares ANTI JOIN spam ON page_id = src", "FROM ranks_pages"
    ),
    select="""
SELECT page_id, page_id IN (FROM spam) AS is_spam, r.page_rank, c.page_rank AS clean_rank,
       clean_rank / r.page_rank AS kept_share
FROM ranks r JOIN clean c USING (page_id)""",
)

REDIRECT_MERGED_PAGERANK = build_query(
    """
redirects AS (SELECT page_id, redirect_to FROM page_titles WHERE redirect_to IS NOT NULL),
chains(origin, target) AS (
  FROM redirects UNION SELECT origin, redirect_to FROM chains JOIN redirects ON page_id = target),
finals AS (FROM chains ANTI JOIN redirects ON page_id = target),
merged AS (
  FROM (SELECT src, coalesce(target, dst) AS dst FROM page_links LEFT JOIN finals ON origin = dst)
  WHERE src NOT IN (SELECT page_id FROM redirects) AND dst NOT IN (SELECT page_id FROM redirects))""",
    link_rank_ctes("ranks", "SELECT 0, src, dst, 1 FROM merged WHERE dst IS NOT NULL"),
    select="SELECT page_id, page_rank, (SELECT count(*) FROM finals WHERE target = page_id) AS alias_count FROM ranks",
)

HUBS_AND_AUTHORITIES = build_query(
    SIMPLE_LINKS_CTES,
    """
passes AS MATERIALIZED (
  SELECT 0 AS parity, src, dst FROM simple_links UNION ALL SELECT 1, dst, src FROM simple_links),
scores(half, page_id, score) AS (
  SELECT DISTINCT 0, src, 1::DOUBLE FROM simple_links
  UNION ALL
  SELECT half + 1, dst, sum(score) / max(sum(score)) OVER ()
  FROM scores JOIN passes ON src = page_id AND parity = half % 2 WHERE half < 50 GROUP BY half, dst)""",
    select="""
SELECT page_id, max(if(half = 50, score, 0)) AS hub_score, max(if(half = 49, score, 0)) AS authority_score
FROM scores GROUP BY page_id""",
)
