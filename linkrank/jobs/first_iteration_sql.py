"""DuckDB SQL equivalents of each stage of the first PageRank iteration."""

from linkrank.jobs.common_sql import (
    DUMP_CTES,
    TITLES_CTE,
    place,
    report_line,
    build_query,
)

_STAGE_CTES = f"""
n AS (SELECT count(*) AS page_count FROM lines),
first_ranks AS (SELECT page_id, line_count / page_count AS page_rank FROM dump_pages, n WHERE line_count > 0),
ranked_lines AS (SELECT src, dsts, page_rank FROM lines JOIN first_ranks ON src = page_id),
sent AS (SELECT unnest(dsts) AS page_id, page_rank / len(dsts) AS contribution FROM ranked_lines),
summed AS (SELECT page_id, sum(contribution) AS contribution FROM sent GROUP BY page_id),
filled AS (
  SELECT page_id, coalesce(contribution, 0) AS contribution FROM dump_pages LEFT JOIN summed USING (page_id)),
taxed AS (SELECT page_id, 0.85 * contribution + 0.15 / page_count AS page_rank FROM filled, n),
titled AS (SELECT page_id, title, page_rank FROM taxed JOIN titles USING (page_id)),
placed AS (SELECT {place()} AS place, *, {report_line()} AS report_line FROM titled)"""


def _build_stage_query(select: str) -> str:
    return build_query(DUMP_CTES, TITLES_CTE, _STAGE_CTES, select=select)


COUNT_PAGES = _build_stage_query("SELECT * FROM n")
DROP_DANGLING = _build_stage_query("SELECT src, dsts FROM lines WHERE len(dsts) > 0")
INITIAL_RANKS = _build_stage_query("SELECT * FROM first_ranks")
ATTACH_RANKS = _build_stage_query("SELECT * FROM ranked_lines")
SCATTER_RANK = _build_stage_query("SELECT * FROM sent")
SUM_CONTRIBUTIONS = _build_stage_query("SELECT * FROM summed")
FILL_MISSING_PAGES = _build_stage_query("SELECT * FROM filled")
APPLY_TAXATION = _build_stage_query("SELECT * FROM taxed")
ATTACH_TITLES = _build_stage_query("SELECT * FROM titled")
SORT_BY_RANK = _build_stage_query(
    "SELECT page_id, title, page_rank FROM placed ORDER BY place"
)
TOP_K = _build_stage_query(
    "SELECT place::INT AS place, page_id, title, page_rank FROM placed WHERE place <= 10"
)
FORMAT_RANKING = _build_stage_query("SELECT * EXCLUDE (place) FROM placed")
WRITE_RANKING = _build_stage_query("SELECT place, report_line FROM placed")
