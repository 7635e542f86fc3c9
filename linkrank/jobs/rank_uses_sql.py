"""DuckDB SQL equivalents of the search, topic and traffic jobs."""

from linkrank.jobs.common_sql import (
    LINKS_CTES,
    RANKS_CTES,
    link_rank_ctes,
    place,
    round_score_sql,
    build_query,
)

_MATCHES_CTE = r"""
matches AS MATERIALIZED (
  SELECT term_id, page_id, title
  FROM (SELECT *, [lower(w) FOR w IN regexp_extract_all(term_text, '[\pL\pN]+')] AS wanted FROM search_terms),
       (SELECT *, [lower(w) FOR w IN regexp_extract_all(title, '[\pL\pN]+')] AS words FROM page_titles)
  WHERE len(wanted) > 0 AND list_has_all(words, wanted))"""

_TAGS_CTE = (
    "tags AS (SELECT DISTINCT page_id, topic FROM page_topics WHERE topic IS NOT NULL)"
)

TITLE_SEARCH = build_query(
    RANKS_CTES,
    _MATCHES_CTE,
    select=f"""
SELECT term_id, {place(per="term_id")}::INT AS place, page_id, title, page_rank
FROM matches JOIN ranks USING (page_id) QUALIFY place <= 10""",
)

KEYWORD_SUBGRAPH_PAGERANK = build_query(
    _MATCHES_CTE,
    link_rank_ctes(
        "ranks",
        """SELECT s.term_id, src, dst, 1 FROM page_links
           JOIN matches s ON s.page_id = src JOIN matches d ON d.page_id = dst AND d.term_id = s.term_id""",
    ),
    select=f"""
SELECT term_id, {place(per="term_id")}::INT AS place, page_id, title, page_rank
FROM matches JOIN ranks USING (page_id) WHERE g = term_id QUALIFY place <= 10""",
)

RANK_WEIGHTED_ANCHORS = build_query(
    LINKS_CTES,
    RANKS_CTES,
    select=rf"""
SELECT dst AS page_id, {place("anchor_weight", "anchor", "dst")}::INT AS place, anchor, anchor_weight
FROM (SELECT dst, trim(regexp_replace(lower(anchor_text), '[ \t-\r]+', ' ', 'g'), ' ') AS anchor,
             sum(page_rank / out_degree) AS anchor_weight
      FROM links JOIN ranks ON page_id = src GROUP BY ALL)
WHERE anchor <> '' QUALIFY place <= 3""",
)

TOPIC_LEADERS = build_query(
    RANKS_CTES,
    _TAGS_CTE,
    select=f"""
SELECT topic, {place(per="topic")}::INT AS place, page_id, title, page_rank, topic_share
FROM (SELECT *, page_rank / sum(page_rank) OVER (PARTITION BY topic) AS topic_share
      FROM tags JOIN ranks USING (page_id))
JOIN page_titles USING (page_id) WHERE title IS NOT NULL QUALIFY place <= 10""",
)

TOPIC_RANK_FLOW = build_query(
    LINKS_CTES,
    RANKS_CTES,
    _TAGS_CTE,
    """
tagged AS (
  SELECT page_id, page_rank, coalesce(topic, '(none)') AS topic, count(*) OVER (PARTITION BY page_id) AS topics
  FROM ranks LEFT JOIN tags USING (page_id))""",
    select="""
SELECT s.topic AS from_topic, d.topic AS to_topic, count(*) AS link_count,
       sum(s.page_rank / out_degree / s.topics / d.topics) AS rank_flow
FROM links JOIN tagged s ON s.page_id = src JOIN tagged d ON d.page_id = dst GROUP BY ALL""",
)

RANK_TRAFFIC_AGREEMENT = build_query(
    LINKS_CTES,
    RANKS_CTES,
    f"""
measured AS (
  SELECT page_id, unnest(['page_rank', 'in_degree']) AS score_name,
         unnest([{round_score_sql("page_rank")}, (SELECT count(*) FROM links WHERE dst = r.page_id)]) AS score,
         (SELECT count(DISTINCT visit_id) FROM page_visits v WHERE v.page_id = r.page_id) AS visits
  FROM ranks r),
positioned AS (
  SELECT score_name,
         (rank() OVER by_score + count(*) OVER by_score) / 2 AS score_position,
         (rank() OVER by_visits + count(*) OVER by_visits) / 2 AS visit_position,
         row_number() OVER (PARTITION BY score_name ORDER BY score DESC, page_id) <= 100
           AND row_number() OVER (PARTITION BY score_name ORDER BY visits DESC, page_id) <= 100 AS in_both
  FROM measured
  WINDOW by_score AS (PARTITION BY score_name ORDER BY score),
         by_visits AS (PARTITION BY score_name ORDER BY visits))""",
    select="""
SELECT score_name, count(in_both) AS page_count, nullif(corr(score_position, visit_position), 'nan') AS spearman,
       (count(*) FILTER (in_both))::INT AS top_overlap
FROM (VALUES ('page_rank'), ('in_degree')) s(score_name) LEFT JOIN positioned USING (score_name)
GROUP BY score_name""",
)

FIT_DAMPING_FACTOR = build_query(
    LINKS_CTES,
    link_rank_ctes(
        "ranks",
        "SELECT g::INT, src, dst, 1 FROM links, range(50, 100, 5) r(g)",
        damping="g / 100",
    ),
    select=f"""
SELECT g AS damping_percent, mean_log_likelihood, {place("mean_log_likelihood", "g")} = 1 AS is_best
FROM (SELECT g, avg(ln(share)) AS mean_log_likelihood
      FROM (SELECT *, page_rank / sum(page_rank) OVER (PARTITION BY g) AS share FROM ranks)
      JOIN (SELECT DISTINCT visit_id, page_id FROM page_visits) USING (page_id) GROUP BY g)""",
)
