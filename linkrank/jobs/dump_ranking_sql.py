"""DuckDB reference queries for the dump ranking jobs."""

from linkrank.jobs.common_sql import (
    BOTH_VARIANTS_CTES,
    DUMP_CTES,
    IDEAL_RANK_CTES,
    TAXATION_RANK_CTES,
    TITLES_CTE,
    dump_rank_ctes,
    place,
    build_query,
)

IDEAL_PAGERANK = build_query(
    DUMP_CTES, IDEAL_RANK_CTES, select="SELECT page_id, page_rank FROM dump_ranks"
)

TAXATION_PAGERANK = build_query(
    DUMP_CTES, TAXATION_RANK_CTES, select="SELECT page_id, page_rank FROM dump_ranks"
)

FULL_RANKING_EXPORT = build_query(
    DUMP_CTES,
    TITLES_CTE,
    TAXATION_RANK_CTES,
    select=f"SELECT page_id, title, page_rank, {place()} AS place FROM dump_ranks JOIN titles USING (page_id)",
)

RESUME_RANK_RUN = build_query(
    DUMP_CTES,
    BOTH_VARIANTS_CTES,
    select="""
SELECT g AS variant, page_id, page_rank, if(g = 'ideal', 0, 15) AS rounds_after_restart FROM dump_ranks""",
)

RANK_CONVERGENCE_TRACE = build_query(
    DUMP_CTES,
    BOTH_VARIANTS_CTES,
    select="""
SELECT g AS variant, i::INT AS round_no, count(page_rank) AS ranked_pages,
       coalesce(sum(page_rank), 0) AS total_rank,
       coalesce(sum(page_rank) FILTER (src IS NULL), 0) AS dead_end_rank,
       sum(abs(coalesce(page_rank, 0) - coalesce(earlier, 0))) AS total_change
FROM (FROM variants, range(1, 26) r(i))
LEFT JOIN dump_ranks_trace USING (g, i)
LEFT JOIN (SELECT g, i + 1 AS i, page_id, page_rank AS earlier FROM dump_ranks_trace) USING (g, i, page_id)
LEFT JOIN (SELECT DISTINCT src FROM dump_links) ON src = page_id
GROUP BY g, i""",
)

VARIANT_COMPARISON = build_query(
    DUMP_CTES,
    BOTH_VARIANTS_CTES,
    f"placed AS (SELECT *, {place(per='g')} AS place FROM dump_ranks)",
    select="""
SELECT t.page_id, i.page_rank AS ideal_rank, t.page_rank AS taxation_rank,
       i.place AS ideal_place, t.place AS taxation_place, i.place - t.place AS places_gained
FROM placed t LEFT JOIN placed i ON i.page_id = t.page_id AND i.g = 'ideal'
WHERE t.g = 'taxation'""",
)

RANK_CONCENTRATION = build_query(
    DUMP_CTES,
    BOTH_VARIANTS_CTES,
    select="""
SELECT g AS variant, n AS ranked_pages, sum(page_rank) AS total_rank,
       sum(page_rank) FILTER (place <= ceil(n / 100)) / total_rank AS top_percent_share,
       sum(rank_so_far - place * page_rank) / (n * total_rank) AS gini
FROM (SELECT *, count(*) OVER (PARTITION BY g) AS n, row_number() OVER down AS place,
             sum(page_rank) OVER down AS rank_so_far
      FROM dump_ranks WINDOW down AS (PARTITION BY g ORDER BY page_rank DESC, page_id))
GROUP BY g, n""",
)

DAMPING_SWEEP = build_query(
    DUMP_CTES,
    TITLES_CTE,
    dump_rank_ctes("(50, 0.5), (70, 0.7), (85, 0.85), (95, 0.95)"),
    select=f"""
SELECT g AS damping_percent, {place(per="g")}::INT AS place, page_id, title, page_rank
FROM dump_ranks JOIN titles USING (page_id) QUALIFY place <= 10""",
)

RANK_CONTRIBUTORS = build_query(
    DUMP_CTES,
    TAXATION_RANK_CTES,
    select=f"""
SELECT dst AS page_id, {place("contribution", "src", "dst")}::INT AS place, src, contribution,
       contribution / sum(contribution) OVER (PARTITION BY dst) AS received_share
FROM (SELECT dst, src, sum(page_rank / line_length) AS contribution
      FROM dump_links JOIN dump_ranks_trace ON page_id = src AND i = 24 GROUP BY dst, src)
QUALIFY place <= 3""",
)
