"""DuckDB SQL equivalents of the graph structure jobs that can be computed in SQL at a reasonable cost."""

from linkrank.jobs.common_sql import SIMPLE_LINKS_CTES, build_query

WEAK_COMPONENTS = build_query(
    SIMPLE_LINKS_CTES,
    """
known AS (SELECT page_id FROM page_titles UNION SELECT unnest([src, dst]) FROM page_links),
labeled(page_id, component_id) USING KEY (page_id) AS (
  SELECT page_id, page_id FROM known WHERE page_id IS NOT NULL
  UNION ALL
  SELECT dst, min(l.component_id)
  FROM labeled l JOIN neighbors ON src = l.page_id JOIN recurring.labeled held ON held.page_id = dst
  WHERE l.component_id < held.component_id GROUP BY dst)""",
    select="SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labeled",
)

SHORTEST_CLICK_PATHS = build_query(
    SIMPLE_LINKS_CTES,
    """
reached(watched_id, page_id, hops, previous_id) USING KEY (watched_id, page_id) AS (
  SELECT page_id, page_id, 0, NULL::BIGINT FROM watched_pages
  UNION ALL
  SELECT r.watched_id, dst, r.hops + 1, min(src)
  FROM reached r JOIN simple_links ON src = r.page_id
  ANTI JOIN recurring.reached seen ON seen.watched_id = r.watched_id AND seen.page_id = dst
  GROUP BY r.watched_id, dst, r.hops)""",
    select="SELECT * FROM reached",
)

TRIANGLE_CLUSTERING = build_query(
    SIMPLE_LINKS_CTES,
    """
pairs AS MATERIALIZED (FROM neighbors WHERE src < dst),
corners AS (
  SELECT unnest([a.src, a.dst, b.dst]) AS page_id
  FROM pairs a JOIN pairs b ON b.src = a.dst JOIN pairs c ON c.src = a.src AND c.dst = b.dst)""",
    select="""
SELECT src AS page_id, count(*) AS neighbor_count,
       (SELECT count(*) FROM corners c WHERE c.page_id = src) AS triangle_count,
       (SELECT 2 * count(*) FROM corners c WHERE c.page_id = src) / greatest(count(*) * (count(*) - 1), 1)
         AS clustering
FROM neighbors GROUP BY src""",
)

COCITED_PAGES = build_query(
    SIMPLE_LINKS_CTES,
    "cited AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY dst) AS linkers FROM simple_links)",
    select="""
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY similarity DESC, related_id)::INT AS place,
       related_id, shared_linkers, similarity
FROM (SELECT a.dst AS page_id, b.dst AS related_id, count(*) AS shared_linkers,
             count(*) / (a.linkers + b.linkers - count(*)) AS similarity
      FROM cited a JOIN cited b ON a.src = b.src AND a.dst <> b.dst
      GROUP BY a.dst, b.dst, a.linkers, b.linkers HAVING count(*) > 1)
QUALIFY place <= 5""",
)

MIRROR_PAGE_PAIRS = build_query(
    SIMPLE_LINKS_CTES,
    "sized AS (SELECT *, count(*) OVER (PARTITION BY src) AS size FROM simple_links QUALIFY size >= 10)",
    select="""
SELECT a.src AS page_id, b.src AS mirror_id, count(*) AS shared_links,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b
  ON a.dst = b.dst AND a.src < b.src AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
GROUP BY a.src, b.src, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))""",
)
