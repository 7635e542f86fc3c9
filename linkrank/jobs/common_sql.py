"""Shared common table expressions (CTEs) and helpers for the jobs' DuckDB reference queries."""


def build_query(*ctes: str, select: str) -> str:
    """Build a query from CTEs and a final ``select``."""
    return "WITH RECURSIVE " + ",".join(ctes) + "\n" + select.strip()


def round_score_sql(score: str) -> str:
    """Return SQL that rounds ``score`` to nine significant digits."""
    return f"printf('%.8e', {score})::DOUBLE"


def place(score: str = "page_rank", tie_break: str = "page_id", per: str = "") -> str:
    """Return SQL for the row number by descending rounded score, partitioned by the ``per`` columns."""
    partition_clause = f"PARTITION BY {per} " if per else ""
    return f"row_number() OVER ({partition_clause}ORDER BY {round_score_sql(score)} DESC, {tie_break})"


def report_line(rank: str = "page_rank") -> str:
    """Return SQL that formats ``(title, rank)``, using scientific notation for ranks < 0.001 or >= 10,000,000."""
    digits = f"trim(replace(split_part({rank}::VARCHAR, 'e', 1), '.', ''), '0')"
    exponent = f"split_part(printf('%.16e', {rank}), 'e', 2)::INT"
    scientific = f"{digits}[1] || '.' || coalesce(nullif({digits}[2:], ''), '0') || 'E' || {exponent}"
    formatted_rank = f"CASE WHEN {rank} < 0.001 OR {rank} >= 1e7 THEN {scientific} ELSE {rank}::VARCHAR END"
    return f"'(' || title || ', ' || {formatted_rank} || ')'"


def parsed(name: str, table: str) -> str:
    """Build CTEs that parse ``line_text`` in ``table``, adding ``src``, ``dsts`` and ``fault`` columns."""
    return rf"""
{name}_tokens AS (
  SELECT *,
         regexp_extract(split_part(line_text, ':', 1), '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS source,
         regexp_extract_all(split_part(line_text, ':', 2), '[^ \t-\r]+') AS tokens
  FROM {table}),
{name} AS MATERIALIZED (
  SELECT * EXCLUDE (source, tokens),
         try_cast(source AS BIGINT) AS src,
         [try_cast(regexp_extract(token, '^[+-]?[0-9]+$') AS BIGINT) FOR token IN tokens] AS dsts,
         CASE WHEN line_text IS NULL OR regexp_full_match(line_text, '[ \t-\r]*') THEN 'blank'
              WHEN src IS NULL THEN 'bad_source'
              WHEN list_count(dsts) < len(tokens) THEN 'bad_destination' END AS fault
  FROM {name}_tokens)"""


def pagerank_iteration_ctes(name: str, shares_sql: str, pages_sql: str) -> str:
    """Build the CTEs for 25 PageRank iterations.

    ``<name>(g, page_id, page_rank)`` holds the final ranks and ``<name>_trace`` holds every iteration ``i``.
    ``g`` identifies each independent ranking. ``shares_sql`` selects ``g, src, dst, share`` and ``pages_sql`` selects
    ``g, page_id, start, damping, base``. A page with a null base is ranked only if it receives a contribution.
    """
    return f"""
{name}_shares(g, src, dst, share) AS MATERIALIZED ({shares_sql}),
{name}_pages(g, page_id, start, damping, base) AS MATERIALIZED ({pages_sql}),
{name}_trace(i, g, page_id, page_rank) AS (
  SELECT 0, g, page_id, start::DOUBLE FROM {name}_pages
  UNION ALL
  SELECT i + 1, g, page_id,
         CASE WHEN base IS NULL THEN sum(amount) ELSE damping * coalesce(sum(amount), 0) + base END
  FROM (SELECT i, r.g, dst AS page_id, page_rank * share AS amount
        FROM {name}_trace r JOIN {name}_shares s ON r.g = s.g AND r.page_id = s.src
        UNION ALL
        SELECT i, g, page_id, NULL FROM {name}_trace)
  JOIN {name}_pages USING (g, page_id)
  WHERE i < 25
  GROUP BY i, g, page_id, damping, base),
{name} AS MATERIALIZED (
  SELECT g, page_id, page_rank FROM {name}_trace WHERE i = 25 AND page_rank IS NOT NULL)"""


def dump_rank_ctes(variants_sql: str) -> str:
    """Build ``dump_ranks`` for the (name, damping) ``VALUES`` rows in ``variants_sql``. Requires ``DUMP_CTES``."""
    return f"variants(g, damping) AS (VALUES {variants_sql})," + pagerank_iteration_ctes(
        "dump_ranks",
        "SELECT g, src, dst, 1 / line_length FROM dump_links, variants",
        """SELECT g, page_id, line_count / n, damping::DOUBLE, (1 - damping::DOUBLE) / n
           FROM dump_pages, variants, (SELECT count(*) AS n FROM lines)""",
    )


def link_rank_ctes(name: str, links_sql: str, damping: str = "0.85") -> str:
    """Build the damped PageRank CTE ``name`` for the graphs that ``links_sql`` selects as ``g, src, dst, weight``."""
    return (
        f"{name}_links(g, src, dst, weight) AS MATERIALIZED ({links_sql}),"
        + pagerank_iteration_ctes(
            name,
            f"SELECT g, src, dst, weight / sum(weight) OVER (PARTITION BY g, src) FROM {name}_links",
            f"""SELECT g, page_id, 1 / n, ({damping})::DOUBLE, (1 - ({damping})::DOUBLE) / n
            FROM (SELECT DISTINCT g, unnest([src, dst]) AS page_id FROM {name}_links)
            JOIN (SELECT g, count(DISTINCT src) AS n FROM {name}_links GROUP BY g) USING (g)""",
        )
    )


DUMP_CTES = parsed("parsed", "link_lines") + """,
lines AS MATERIALIZED (SELECT file_name, byte_offset, src, dsts FROM parsed WHERE fault IS NULL),
dump_links AS MATERIALIZED (SELECT src, unnest(dsts) AS dst, len(dsts) AS line_length FROM lines),
dump_pages AS MATERIALIZED (
  SELECT page_id, count(line) AS line_count
  FROM (SELECT src AS page_id, 1 AS line FROM lines UNION ALL SELECT dst, NULL FROM dump_links)
  GROUP BY page_id)"""

TITLES_CTE = """
titles AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY file_name, byte_offset) AS page_id, title FROM title_lines)"""

IDEAL_RANK_CTES = dump_rank_ctes("('ideal', NULL)")
TAXATION_RANK_CTES = dump_rank_ctes("('taxation', 0.85)")
BOTH_VARIANTS_CTES = dump_rank_ctes("('ideal', NULL), ('taxation', 0.85)")

LINKS_CTES = """
links AS MATERIALIZED (
  SELECT *, count(*) OVER (PARTITION BY src) AS out_degree FROM page_links WHERE dst IS NOT NULL),
graph_pages AS MATERIALIZED (SELECT DISTINCT unnest([src, dst]) AS page_id FROM links)"""

RANKS_CTES = link_rank_ctes(
    "ranks", "SELECT 0, src, dst, 1 FROM page_links WHERE dst IS NOT NULL"
)

SIMPLE_LINKS_CTES = """
simple_links AS MATERIALIZED (SELECT DISTINCT src, dst FROM page_links WHERE src <> dst),
neighbors AS MATERIALIZED (SELECT src, dst FROM simple_links UNION SELECT dst, src FROM simple_links)"""

EDITS_CTES = """
edits AS MATERIALIZED (
  SELECT DISTINCT * FROM link_edits WHERE dst IS NOT NULL AND edit_kind IN ('add', 'remove')),
stored AS MATERIALIZED (SELECT DISTINCT src, dst FROM page_links WHERE dst IS NOT NULL),
edited AS MATERIALIZED (
  SELECT src, dst, edit_id AS last_edit_id
  FROM stored
  FULL JOIN (SELECT DISTINCT ON (src, dst) * FROM edits ORDER BY edited_at DESC, edit_id DESC) USING (src, dst)
  WHERE edit_kind IS DISTINCT FROM 'remove')"""

LATEST_FETCHES_CTES = (
    parsed("fetches", "recrawl_lines")
    + """,
latest_fetches AS (
  SELECT *, count(DISTINCT fetch_id) OVER (PARTITION BY src) AS fetch_count
  FROM fetches WHERE fault IS NULL AND outcome IN ('ok', 'gone')
  QUALIFY row_number() OVER (PARTITION BY src ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""
)
