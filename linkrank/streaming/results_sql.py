"""DuckDB reference queries for the expected result of each streaming job after processing its entire feed."""

from linkrank.jobs.common_sql import (
    EDITS_CTES,
    LATEST_FETCHES_CTES,
    link_rank_ctes,
    place,
    build_query,
)

RECRAWL_UPSERT = build_query(
    LATEST_FETCHES_CTES,
    select="""
SELECT src, fetch_id, fetched_at, outcome = 'gone' AS is_gone, if(is_gone, [], dsts) AS dsts, fetch_count
FROM latest_fetches""",
)

TOP_TEN_REFRESH = build_query(
    EDITS_CTES,
    link_rank_ctes("ranks", "SELECT 0, src, dst, 1 FROM edited"),
    select=f"""
SELECT {place()}::INT AS place, page_id, title, page_rank
FROM ranks JOIN page_titles USING (page_id) WHERE title IS NOT NULL QUALIFY place <= 10""",
)

LIVE_IN_DEGREE = build_query(
    EDITS_CTES,
    select="""
SELECT dst AS page_id,
       (SELECT count(*) FROM stored WHERE stored.dst = edits.dst) AS stored_linkers,
       (SELECT count(*) FROM edited WHERE edited.dst = edits.dst) AS live_linkers,
       max(edited_at) AS last_edited_at
FROM edits GROUP BY dst""",
)

LINK_CHURN = build_query(
    EDITS_CTES,
    select="""
SELECT to_timestamp(floor(epoch(edited_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (edit_kind = 'add') AS add_count,
       count(*) FILTER (edit_kind = 'remove') AS remove_count,
       count(DISTINCT src) AS edited_pages,
       count(*) FILTER (received_at > edited_at + INTERVAL 10 MINUTE) AS late_count
FROM edits GROUP BY hour_start""",
)

LINK_BOMB_ALERTS = """
SELECT dst, to_timestamp((floor(epoch(edited_at) / 900) - quarters) * 900) AS window_start,
       count(DISTINCT src) AS source_count, min(edited_at) AS first_added_at, max(edited_at) AS last_added_at
FROM link_edits, range(4) r(quarters)
WHERE edit_kind = 'add' AND dst <> src
GROUP BY dst, window_start HAVING source_count >= 10"""

SURF_SESSIONS = build_query(
    """
marked AS (
  SELECT *, visited_at - INTERVAL 30 MINUTE
              > lag(visited_at) OVER (PARTITION BY reader_id ORDER BY visited_at, visit_id) AS after_gap
  FROM (SELECT DISTINCT * FROM page_visits WHERE reader_id IS NOT NULL)),
numbered AS (
  SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY reader_id ORDER BY visited_at, visit_id) AS session_no
  FROM marked)""",
    select="""
SELECT reader_id, min(visited_at) AS started_at, max(visited_at) AS ended_at, count(*) AS visit_count,
       count(from_page_id) AS followed_links,
       first(page_id ORDER BY visited_at, visit_id) AS entry_page_id,
       last(page_id ORDER BY visited_at, visit_id) AS exit_page_id
FROM numbered GROUP BY reader_id, session_no""",
)

NEW_LINK_USE = """
SELECT edit_id, src, dst, count(DISTINCT visit_id) AS visit_count, min(visited_at) AS first_visited_at
FROM link_edits LEFT JOIN page_visits
  ON from_page_id = src AND page_id = dst AND visited_at >= edited_at AND visited_at < edited_at + INTERVAL 24 HOUR
WHERE edit_kind = 'add' AND dst IS NOT NULL
GROUP BY edit_id, src, dst"""
