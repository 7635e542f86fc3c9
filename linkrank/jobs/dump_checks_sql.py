"""DuckDB reference queries for the dump validation and profiling jobs."""

from linkrank.jobs.common_sql import DUMP_CTES, TITLES_CTE, build_query

_DEGREES_CTES = """
pairs AS MATERIALIZED (SELECT DISTINCT src, dst FROM dump_links WHERE src <> dst),
degrees AS (
  SELECT page_id, line_count,
         (SELECT count(*) FROM dump_links WHERE src = page_id) AS out_degree,
         (SELECT count(*) FROM dump_links WHERE dst = page_id) AS in_degree,
         (SELECT count(*) FROM pairs WHERE dst = page_id) AS distinct_linkers,
         (SELECT count(*) FROM (FROM pairs INTERSECT SELECT dst, src FROM pairs) WHERE src = page_id)
           AS mutual_pages
  FROM dump_pages)"""

PREVIEW_LINKS = build_query(
    DUMP_CTES,
    select="""
SELECT row_number() OVER (ORDER BY file_name, byte_offset)::INT AS place,
       'PageID ' || src || ' links: ' || dsts::VARCHAR AS preview
FROM lines QUALIFY place <= 5""",
)

VALIDATE_LINK_FILES = build_query(
    DUMP_CTES,
    select="""
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (fault = 'blank') AS blank_lines,
       count(*) FILTER (fault = 'bad_source') AS bad_source_lines,
       count(*) FILTER (fault = 'bad_destination') AS bad_destination_lines,
       min(byte_offset) FILTER (fault IS NOT NULL) AS first_bad_offset,
       count(fault) = 0 AS accepted
FROM parsed GROUP BY file_name""",
)

GRAPH_PROFILE = build_query(
    DUMP_CTES,
    _DEGREES_CTES,
    select="""
SELECT (SELECT count(*) FROM lines) AS line_count,
       (SELECT count(fault) FROM parsed) AS malformed_lines,
       (SELECT count(DISTINCT src) FROM lines) AS source_count,
       count(*) AS page_count,
       (SELECT count(*) FROM dump_links) AS link_count,
       count(*) FILTER (d.line_count > 0 AND out_degree = 0) AS dead_end_sources,
       count(*) FILTER (d.line_count = 0) AS destination_only_pages,
       count(*) FILTER (in_degree = 0) AS unlinked_sources,
       count(*) FILTER (d.line_count > 1) AS repeated_sources,
       (SELECT count(*) FROM dump_links WHERE src = dst) AS self_links,
       (SELECT count(*) - count(DISTINCT (src, dst)) FROM dump_links) AS repeated_links
FROM degrees d""",
)

PAGE_DEGREES = build_query(DUMP_CTES, _DEGREES_CTES, select="SELECT * FROM degrees")

DEGREE_DISTRIBUTION = build_query(
    DUMP_CTES,
    _DEGREES_CTES,
    select="""
SELECT direction, degree, count(*) AS page_count,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) / (SELECT count(*) FROM dump_pages)
         AS share_at_least
FROM (SELECT unnest(['in', 'out']) AS direction, unnest([in_degree, out_degree]) AS degree FROM degrees)
GROUP BY direction, degree""",
)

TITLE_COVERAGE_AUDIT = build_query(
    DUMP_CTES,
    TITLES_CTE,
    r"blank AS (FROM titles WHERE regexp_full_match(title, '[ \t-\r]*'))",
    select="""
SELECT page_id, 'untitled' AS finding, NULL::VARCHAR AS title FROM dump_pages ANTI JOIN titles USING (page_id)
UNION ALL SELECT page_id, 'unused_title', title FROM titles ANTI JOIN dump_pages USING (page_id)
UNION ALL SELECT page_id, 'blank_title', title FROM blank
UNION ALL SELECT page_id, 'repeated_title', title FROM titles ANTI JOIN blank USING (page_id)
          QUALIFY count(*) OVER (PARTITION BY title) > 1""",
)

APPROX_HEAVY_TARGETS = build_query(
    DUMP_CTES,
    select="""
SELECT dst, count(*) AS estimated_links FROM dump_links
GROUP BY dst HAVING 1000 * count(*) >= (SELECT count(*) FROM dump_links)""",
)
