"""DuckDB SQL equivalents of the text file jobs, reading the files' lines from ``link_lines`` and ``title_lines``."""

from linkrank.jobs.common_sql import (
    BOTH_VARIANTS_CTES,
    DUMP_CTES,
    IDEAL_RANK_CTES,
    TAXATION_RANK_CTES,
    TITLES_CTE,
    place,
    report_line,
    build_query,
)

_REPORTS_CTE = f"""
reports AS (
  SELECT g AS variant, {place(per="g")}::INT AS place, page_id, title, page_rank, {report_line()} AS report_line
  FROM dump_ranks JOIN titles USING (page_id) QUALIFY place <= 10)"""

RANK_REPORT = build_query(
    DUMP_CTES,
    TITLES_CTE,
    BOTH_VARIANTS_CTES,
    _REPORTS_CTE,
    select="SELECT * FROM reports",
)
IDEAL_TOP_TEN = build_query(
    DUMP_CTES,
    TITLES_CTE,
    IDEAL_RANK_CTES,
    _REPORTS_CTE,
    select="SELECT * EXCLUDE (variant) FROM reports",
)
TAXATION_TOP_TEN = build_query(
    DUMP_CTES,
    TITLES_CTE,
    TAXATION_RANK_CTES,
    _REPORTS_CTE,
    select="SELECT * EXCLUDE (variant) FROM reports",
)

READ_LINES = """
SELECT file_name, byte_offset, row_number() OVER (ORDER BY file_name, byte_offset) AS line_no, line_text
FROM link_lines"""
READ_LINKS = build_query(DUMP_CTES, select="SELECT * FROM lines")
READ_TITLES = build_query(TITLES_CTE, select="SELECT * FROM titles")

# Omits `line_checksum` because DuckDB has no CRC-32 function.
IMPORTED_FILES = """
SELECT file_kind, file_name, count(*) AS line_count,
       (sum(count(*)) OVER (PARTITION BY file_kind ORDER BY file_name) - count(*) + 1)::BIGINT AS first_line_no,
       (sum(strlen(line) + 1) - strlen(max_by(line, byte_offset)) - 1)::BIGINT AS last_offset
FROM (SELECT 'links' AS file_kind, file_name, byte_offset, line_text AS line FROM link_lines
      UNION ALL SELECT 'titles', file_name, byte_offset, title FROM title_lines)
GROUP BY file_kind, file_name"""
