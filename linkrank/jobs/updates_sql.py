"""DuckDB SQL equivalents of the update jobs."""

from linkrank.jobs.common_sql import (
    DUMP_CTES,
    EDITS_CTES,
    LATEST_FETCHES_CTES,
    TAXATION_RANK_CTES,
    link_rank_ctes,
    place,
    build_query,
)

MERGE_RECRAWLED_LINES = build_query(
    DUMP_CTES,
    LATEST_FETCHES_CTES,
    select="""
SELECT src, dsts, fetch_id FROM latest_fetches WHERE outcome = 'ok'
UNION ALL SELECT src, dsts, NULL FROM lines ANTI JOIN latest_fetches USING (src)""",
)

APPLY_LINK_EDITS = build_query(EDITS_CTES, select="SELECT * FROM edited")

LINK_VALIDITY_HISTORY = build_query(
    EDITS_CTES,
    """
flips AS (
  FROM (SELECT src, dst, edited_at, edit_id, edit_kind FROM edits
        UNION ALL SELECT src, dst, NULL, NULL, 'add' FROM stored)
  QUALIFY edit_kind <> lag(edit_kind, 1, 'remove')
                       OVER (PARTITION BY src, dst ORDER BY edited_at NULLS FIRST, edit_id))""",
    select="""
SELECT src, dst, (count(*) FILTER (edit_kind = 'add') OVER replay)::INT AS period_no,
       edited_at AS valid_from, lead(edited_at) OVER replay AS valid_to
FROM flips WINDOW replay AS (PARTITION BY src, dst ORDER BY edited_at NULLS FIRST, edit_id)
QUALIFY edit_kind = 'add'""",
)

WEEKLY_TOP_TEN = build_query(
    EDITS_CTES,
    """
dated AS (SELECT *, date_trunc('week', make_timestamp(epoch_us(edited_at)))::DATE AS week FROM edits),
weeks AS (SELECT DISTINCT week AS week_start FROM dated),
last_states AS (
  SELECT DISTINCT ON (week_start, src, dst) *
  FROM (SELECT week_start, src, dst, edited_at, edit_id, edit_kind FROM weeks JOIN dated ON week <= week_start
        UNION ALL SELECT week_start, src, dst, NULL, NULL, 'add' FROM weeks, stored)
  ORDER BY edited_at DESC NULLS LAST, edit_id DESC)""",
    link_rank_ctes(
        "ranks",
        "SELECT week_start, src, dst, 1 FROM last_states WHERE edit_kind = 'add'",
    ),
    select=f"""
SELECT g AS week_start, {place(per="g")}::INT AS place, page_id, title, page_rank
FROM ranks JOIN page_titles USING (page_id) WHERE title IS NOT NULL QUALIFY place <= 10""",
)

LINK_CLICKSTREAM = build_query(
    EDITS_CTES,
    """
moves AS (
  SELECT m.src, m.dst, visited_at,
         coalesce(last(edit_kind ORDER BY edited_at, edit_id) = 'add', count(s.src) > 0) AS is_click
  FROM (SELECT visit_id, from_page_id AS src, page_id AS dst, visited_at FROM page_visits WHERE src IS NOT NULL) m
  LEFT JOIN stored s ON s.src = m.src AND s.dst = m.dst
  LEFT JOIN edits e ON e.src = m.src AND e.dst = m.dst AND edited_at <= visited_at
  GROUP BY visit_id, m.src, m.dst, visited_at),
pairs AS (FROM stored UNION SELECT src, dst FROM edits WHERE edit_kind = 'add' UNION SELECT src, dst FROM moves),
counts AS (
  SELECT src, dst, count(*) FILTER (is_click) AS click_count, count(*) FILTER (NOT is_click) AS unlinked_moves,
         max(visited_at) FILTER (is_click) AS last_clicked_at
  FROM pairs LEFT JOIN moves USING (src, dst) GROUP BY src, dst)""",
    select="SELECT *, click_count / nullif(sum(click_count) OVER (PARTITION BY src), 0) AS click_share FROM counts",
)

RECRAWL_SCHEDULE = build_query(
    DUMP_CTES,
    TAXATION_RANK_CTES,
    LATEST_FETCHES_CTES,
    """
usable AS MATERIALIZED (
  SELECT DISTINCT src, fetch_id, epoch_us(fetched_at) AS micros,
         if(outcome = 'ok', list_sort(list_distinct(dsts)), []) AS found
  FROM fetches WHERE fault IS NULL AND outcome IN ('ok', 'gone')),
compared AS (
  SELECT src, micros,
         found <> coalesce(lag(found) OVER (PARTITION BY src ORDER BY micros, fetch_id), dumped, []) AS is_change
  FROM usable LEFT JOIN (SELECT src, list_sort(list(DISTINCT dst)) AS dumped FROM dump_links GROUP BY src) USING (src)),
queued AS (
  SELECT page_id, page_rank, count(src) AS fetch_count, count(*) FILTER (is_change) AS change_count,
         coalesce((latest - coalesce(max(micros), earliest)) / 3.6e9, 0) AS age_hours
  FROM dump_ranks LEFT JOIN compared ON src = page_id,
       (SELECT min(micros) AS earliest, max(micros) AS latest FROM usable)
  WHERE page_id NOT IN (SELECT src FROM latest_fetches WHERE outcome = 'gone')
  GROUP BY page_id, page_rank, earliest, latest)""",
    select=f"""
SELECT *, {place("fetch_priority")} AS place
FROM (SELECT *, page_rank * age_hours * (change_count + 1) / (fetch_count + 2) AS fetch_priority FROM queued)""",
)
