"""Small, hand-computed test cases for operators that are otherwise checked only against reference SQL."""

import math
from datetime import timedelta

import pytest

from linkrank.operators import (
    clicks,
    diagnostics,
    edits,
    hubs,
    paths,
    profile,
    recrawl,
    report,
    traffic,
)
from linkrank.sources.tables import SCHEMAS
from linkrank.streaming.edits import LinkBombAlerts, LinkChurn
from tests.awkward_site import MONDAY
from tests.frames import make_df, make_lines_df, make_links_df, collect_sorted_tuples

RANKS_SCHEMA = "page_id bigint, page_rank double"


def at(minutes):
    return MONDAY + timedelta(minutes=minutes)


def feed(spark, table_name, rows):
    """Build an event DataFrame with generated IDs. Each row's last value is its event and arrival time in minutes."""
    return make_df(
        spark,
        [
            (event_id, *row[:-1], at(row[-1]), at(row[-1]))
            for event_id, row in enumerate(rows)
        ],
        SCHEMAS[table_name],
    )


def collect_sorted_via_arrow(df):
    return sorted(tuple(row.values()) for row in df.toArrow().to_pylist())


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def ranks_are_sorted_best_first(spark):
    ranks_df = make_df(
        spark, [(4, 0.1), (3, 0.3 + 1e-15), (5, 0.5), (2, 0.3), (1, 0.0)], RANKS_SCHEMA
    ).repartition(3)
    assert [row.page_id for row in report.sort_by_rank(ranks_df).collect()] == [
        5,
        2,
        3,
        4,
        1,
    ]


def heavy_targets_outlast_many_light_ones(spark):
    """Heavy hitters remain in a 2,000-counter sketch after it processes about 50,000 infrequent targets."""
    lines_df = spark.range(0, 50_000, 1, 2).selectExpr(
        "id AS src", "array(if(id < 160, id div 60, id)) AS dsts"
    )
    assert collect_sorted_tuples(profile.find_heavy_hitters(lines_df)) == [
        (0, 60),
        (1, 60),
    ]


def hub_scores_follow_the_golden_ratio(spark):
    inverse_golden_ratio = (math.sqrt(5) - 1) / 2
    scores_df = hubs.compute_hits_scores(
        make_links_df(spark, [(1, 3), (1, 4), (2, 4), (2, 4), (3, 3)]), iterations=10
    )
    assert collect_sorted_tuples(scores_df) == approx_rows(
        (1, 1, 0), (2, inverse_golden_ratio, 0), (3, 0, inverse_golden_ratio), (4, 0, 1)
    )


def the_leader_follows_the_edits_of_each_week(spark):
    edits_df = feed(
        spark,
        "link_edits",
        [(3, 1, "add", 0), (3, 1, "remove", 10_080), (3, 2, "add", 10_081)],
    )
    titles_df = make_df(spark, [(1, "One"), (2, "Two")], "page_id bigint, title string")
    top_pages_df = edits.get_weekly_top_pages(
        make_links_df(spark, [(1, 2), (2, 1)]), edits_df, titles_df, k=1
    )
    assert collect_sorted_tuples(top_pages_df.select("week_start", "title")) == [
        (at(0).date(), "One"),
        (at(10_080).date(), "Two"),
    ]


def concentration_of_three_ranks(spark):
    rows = [(1, 1.0, 2.0), (2, 1.0, 2.0), (3, 4.0, None)]
    concentration_df = diagnostics.compute_rank_concentration(
        make_df(spark, rows, "page_id bigint, ideal double, taxation double")
    )
    assert collect_sorted_tuples(concentration_df) == approx_rows(
        ("ideal", 3, 6, 4 / 6, 12 / 36), ("taxation", 2, 4, 0.5, 0)
    )


def rank_agrees_with_views_and_degree_does_not(spark):
    ranks_df = make_df(
        spark,
        [(1, 0.5, 1), (2, 0.3, 1), (3, 0.2, 9)],
        f"{RANKS_SCHEMA}, in_degree bigint",
    )
    visits_df = feed(
        spark, "page_visits", [(None, page_id, None, 0) for page_id in (1, 1, 2, 404)]
    )
    expected = approx_rows(
        ("in_degree", 3, -math.sqrt(3) / 2, 0), ("page_rank", 3, 1, 1)
    )
    assert (
        collect_sorted_tuples(
            traffic.compute_traffic_agreement(ranks_df, visits_df, top=1)
        )
        == expected
    )


def damping_that_explains_the_views_best(spark):
    """With one link, the source-to-target rank ratio is 1 : (1 + damping), so 2 : 3 views imply a damping of 0.5."""
    visits_df = feed(
        spark, "page_visits", [(None, page_id, None, 0) for page_id in (1, 1, 2, 2, 2)]
    )
    fits_df = traffic.fit_damping(
        make_links_df(spark, [(1, 2)]), visits_df, percents=[25, 50, 75]
    )
    assert collect_sorted_tuples(fits_df.filter("is_best")) == approx_rows(
        (50, 0.4 * math.log(0.4) + 0.6 * math.log(0.6), True)
    )


def the_lowest_page_on_a_shortest_route_comes_before(spark):
    links_df = make_links_df(
        spark, [(9, 5), (9, 3), (5, 4), (3, 4), (4, 1), (1, 9), (1, 4), (7, 9)]
    )
    paths_df = paths.find_shortest_paths(
        links_df, make_df(spark, [(9,)], "page_id bigint")
    )
    assert collect_sorted_tuples(paths_df) == [
        (9, 1, 3, 4),
        (9, 3, 1, 9),
        (9, 4, 2, 3),
        (9, 5, 1, 9),
        (9, 9, 0, None),
    ]


def churn_counts_an_edit_once(spark):
    rows = [
        (1, 1, 2, "add", at(0), at(10)),
        (2, 1, 3, "remove", at(59), at(70)),
        (3, 4, 2, "add", at(60), at(60)),
    ]
    edits_df = make_df(
        spark,
        [*rows, rows[1], (4, 5, None, "add", at(0), at(0))],
        SCHEMAS["link_edits"],
    )
    assert collect_sorted_via_arrow(LinkChurn(spark, "unused").transform(edits_df)) == [
        (at(0), 1, 1, 1, 1),
        (at(60), 1, 0, 1, 0),
    ]


def an_alert_needs_ten_sources_within_an_hour(spark):
    """Only the window from minute 15 to 75 contains all ten additions. Page 2 has nine sources besides itself."""
    link_bomb_edits = [(src, 1, "add", 6 * src - 45) for src in range(10, 20)]
    edits_df = feed(
        spark,
        "link_edits",
        link_bomb_edits + [(src, 2, "add", 0) for src in [2, 10, *range(10, 19)]],
    )
    assert collect_sorted_via_arrow(
        LinkBombAlerts(spark, "unused").transform(edits_df)
    ) == [(1, at(15), 10, at(15), at(69))]


def a_move_is_a_click_only_while_its_link_exists(spark):
    edits_df = feed(
        spark,
        "link_edits",
        [(1, 2, "remove", 10), (1, 3, "add", 10), (8, 9, "remove", 0)],
    )
    visits_df = feed(
        spark,
        "page_visits",
        [(None, dst, 1, minute) for dst in (2, 3, 4) for minute in (9, 10, 11)],
    )
    counts_df = clicks.count_clicks_per_link(
        make_links_df(spark, [(1, 2), (5, 6)]), edits_df, visits_df.union(visits_df)
    )
    clicked_links = [(1, 2, 1, 2, at(9), 1 / 3), (1, 3, 2, 1, at(11), 2 / 3)]
    assert collect_sorted_via_arrow(counts_df) == [
        *clicked_links,
        (1, 4, 0, 3, None, 0),
        (5, 6, 0, 0, None, None),
    ]


def old_and_changing_pages_are_fetched_first(spark):
    fetch_rows = [
        ("ok", "1: 3 2 2", 0),
        ("ok", "1: 2", 60),
        ("gone", "3", 120),
        ("ok", "4: 1", 240),
        ("error", "2:", 999),
    ]
    fetches_df = recrawl.parse_fetches(feed(spark, "recrawl_lines", fetch_rows))
    ranks_df = make_df(spark, [(1, 0.4), (2, 0.1), (3, 0.3), (4, 0.2)], RANKS_SCHEMA)
    schedule_df = recrawl.build_fetch_schedule(
        make_lines_df(spark, [(1, [2]), (1, [3]), (1, [])]), ranks_df, fetches_df
    )
    assert collect_sorted_tuples(schedule_df) == approx_rows(
        (1, 0.4, 2, 1, 3, 0.6, 1), (2, 0.1, 0, 0, 4, 0.2, 2), (4, 0.2, 1, 1, 0, 0, 3)
    )


@pytest.mark.parametrize(
    "example",
    [
        ranks_are_sorted_best_first,
        heavy_targets_outlast_many_light_ones,
        hub_scores_follow_the_golden_ratio,
        the_leader_follows_the_edits_of_each_week,
        concentration_of_three_ranks,
        rank_agrees_with_views_and_degree_does_not,
        damping_that_explains_the_views_best,
        the_lowest_page_on_a_shortest_route_comes_before,
        churn_counts_an_edit_once,
        an_alert_needs_ten_sources_within_an_hour,
        a_move_is_a_click_only_while_its_link_exists,
        old_and_changing_pages_are_fetched_first,
    ],
)
def test_example(in_parallel, example):
    in_parallel(lambda spark, example: example(spark))
