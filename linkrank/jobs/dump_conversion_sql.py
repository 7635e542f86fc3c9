"""DuckDB reference queries for the dump conversion jobs."""

from linkrank.jobs.common_sql import (
    DUMP_CTES,
    RANKS_CTES,
    TAXATION_RANK_CTES,
    TITLES_CTE,
    build_query,
)

_MATCHES_CTE = """
matches AS MATERIALIZED (
  SELECT d.page_id AS dump_id, s.page_id
  FROM (FROM titles QUALIFY count(*) OVER (PARTITION BY title) = 1) d
  JOIN (FROM page_titles QUALIFY count(*) OVER (PARTITION BY title) = 1) s USING (title))"""

NORMALIZE_LINK_DUMP = build_query(
    DUMP_CTES,
    select="""
SELECT page_id AS src, page_id || ':' || coalesce(string_agg(' ' || dst, '' ORDER BY dst), '') AS line_text
FROM dump_pages LEFT JOIN (SELECT DISTINCT src AS page_id, dst FROM dump_links WHERE src <> dst) USING (page_id)
GROUP BY page_id""",
)

EXPORT_LINK_DUMP = build_query(
    r"""
numbered AS MATERIALIZED (
  SELECT page_id, row_number() OVER (ORDER BY title, page_id) AS dump_id, title
  FROM (SELECT page_id, regexp_replace(coalesce(title, ''), '[\r\n]', ' ', 'g') AS title
        FROM (SELECT DISTINCT unnest([src, dst]) AS page_id FROM page_links) FULL JOIN page_titles USING (page_id)
        WHERE page_id IS NOT NULL))""",
    select="""
SELECT s.page_id, s.dump_id, s.title,
       s.dump_id || ':' || coalesce(string_agg(' ' || d.dump_id, '' ORDER BY d.dump_id), '') AS line_text
FROM numbered s LEFT JOIN page_links ON src = s.page_id LEFT JOIN numbered d ON dst = d.page_id
GROUP BY s.page_id, s.dump_id, s.title""",
)

BACKLINK_INDEX = build_query(
    DUMP_CTES,
    select="""
SELECT dst, block_no, list(src ORDER BY src) AS srcs, source_count
FROM (SELECT *, ((row_number() OVER (PARTITION BY dst ORDER BY src) + 999) // 1000)::INT AS block_no,
             count(*) OVER (PARTITION BY dst) AS source_count
      FROM (SELECT DISTINCT src, dst FROM dump_links))
GROUP BY dst, block_no, source_count""",
)

DUMP_ID_CROSSWALK = build_query(
    TITLES_CTE,
    _MATCHES_CTE,
    select="""
SELECT t.page_id AS dump_id, title,
       CASE WHEN m.page_id IS NOT NULL THEN 'matched'
            WHEN title IN (SELECT title FROM page_titles) THEN 'ambiguous' ELSE 'new' END AS match_state,
       m.page_id
FROM titles t LEFT JOIN matches m ON m.dump_id = t.page_id""",
)

DUMP_LINK_DIFF = build_query(
    DUMP_CTES,
    TITLES_CTE,
    _MATCHES_CTE,
    """
old_links AS (
  SELECT src, dst FROM page_links JOIN matches s ON s.page_id = src JOIN matches d ON d.page_id = dst),
new_links(src, dst) AS (
  SELECT s.page_id, d.page_id FROM dump_links JOIN matches s ON s.dump_id = src JOIN matches d ON d.dump_id = dst)""",
    select="""
SELECT *, 'added' AS change_kind FROM (FROM new_links EXCEPT FROM old_links)
UNION ALL SELECT *, 'removed' FROM (FROM old_links EXCEPT FROM new_links)""",
)

RANK_CHANGE_BETWEEN_DUMPS = build_query(
    DUMP_CTES,
    TITLES_CTE,
    _MATCHES_CTE,
    TAXATION_RANK_CTES,
    RANKS_CTES,
    select="""
SELECT m.page_id, dump_id, o.page_rank AS old_rank, n.page_rank AS new_rank, new_rank / old_rank AS rank_ratio
FROM matches m JOIN ranks o ON o.page_id = m.page_id JOIN dump_ranks n ON n.page_id = dump_id""",
)

LOAD_DUMP_INTO_STORE = build_query(
    DUMP_CTES,
    TITLES_CTE,
    _MATCHES_CTE,
    """
known(side, id, stored_id) AS (SELECT 'dump', * FROM matches UNION ALL SELECT 'store', page_id, page_id FROM matches),
sides(side, src, dst) AS (SELECT 'dump', src, dst FROM dump_links UNION SELECT 'store', src, dst FROM page_links),
ties(side, id, forward, other) AS (
  SELECT side, src, true, dst FROM sides UNION SELECT side, dst, false, src FROM sides),
signatures AS MATERIALIZED (
  SELECT t.side, t.id, forward, stored_id, count(*) OVER (PARTITION BY t.side, t.id) AS size
  FROM (FROM ties ANTI JOIN known USING (side, id)) t JOIN known k ON k.side = t.side AND k.id = other
  WHERE t.id IS NOT NULL),
candidates AS (
  SELECT d.id AS dump_id, s.id AS stored_id, count(*) / (d.size + s.size - count(*)) AS similarity
  FROM (FROM signatures WHERE side = 'dump') d JOIN (FROM signatures WHERE side = 'store') s USING (forward, stored_id)
  GROUP BY d.id, s.id, d.size, s.size HAVING count(*) >= 3 AND similarity >= 0.5),
all_matches(dump_id, stored_id, match_kind) AS (
  SELECT *, 'title' FROM matches
  UNION ALL
  SELECT dump_id, stored_id, 'links' FROM candidates
  QUALIFY row_number() OVER (PARTITION BY dump_id ORDER BY similarity DESC, stored_id) = 1
      AND row_number() OVER (PARTITION BY stored_id ORDER BY similarity DESC, dump_id) = 1)""",
    select="""
SELECT dump_id, coalesce(match_kind, 'new') AS match_kind, stored_id, coalesce(link_count, 0) AS link_count
FROM (SELECT page_id AS dump_id FROM dump_pages UNION SELECT page_id FROM titles)
LEFT JOIN all_matches USING (dump_id)
LEFT JOIN (SELECT src AS dump_id, count(*) AS link_count FROM dump_links GROUP BY src) USING (dump_id)""",
)
