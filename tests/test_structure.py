"""Tests comparing graph algorithms with brute-force reference implementations."""

import random
from itertools import combinations, pairwise

import pytest

from linkrank.operators import (
    betweenness,
    cocitation,
    cohesion,
    components,
    dumps,
    farms,
    forecast,
    mirrors,
    reach,
    regions,
)
from linkrank.operators.links import get_link_endpoints
from linkrank.operators.pagerank import link_pagerank
from linkrank.plans.adjacency import Adjacency
from linkrank.plans.propagation import Propagation
from tests import awkward_site, brute_force, expectations
from tests.frames import (
    collect_dicts,
    make_df,
    make_lines_df,
    make_links_df,
    links_in,
    collect_sorted_tuples,
)

EDGE_CASE_LINKS = awkward_site.links()


def count_calls(monkeypatch, target, name):
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(name) or original(*args)
    )
    return calls


def test_weak_components_contract_long_paths(spark, monkeypatch):
    monkeypatch.setattr(components, "CONTRACT_AFTER", 5)
    links = [*EDGE_CASE_LINKS, *pairwise(range(1_000, 1_400))]
    links_df = make_links_df(spark, links)
    components_df = components.find_weak_components(
        get_link_endpoints(links_df), links_df
    )
    assert dict(
        components_df.drop("component_size").collect()
    ) == brute_force.weak_components(links)


def test_strong_components_contract_cycles_and_chains(spark, monkeypatch):
    def make_path(*pages):
        return list(pairwise(pages))

    step_calls = count_calls(monkeypatch, Propagation, "step")
    links = make_path(*range(1_000, 1_400), 1_000) + make_path(
        1, 2, 1, *range(2_000, 2_200), 2, *range(3_000, 3_200)
    )
    links_df = make_links_df(spark, links)
    expectations.check_strong_components(
        collect_dicts(
            components.find_strong_components(get_link_endpoints(links_df), links_df)
        ),
        links,
    )
    assert len(step_calls) < 60


def test_top_page_estimate_uses_fewer_passes_than_exact_pagerank(
    spark, medium_tables, monkeypatch
):
    passes = count_calls(monkeypatch, Adjacency, "attach")
    links = links_in(medium_tables)
    expectations.check_top_pages(
        collect_dicts(forecast.estimate_top_pages(make_links_df(spark, links))), links
    )
    estimate_pass_count = len(passes)
    link_pagerank(make_links_df(spark, links))
    assert estimate_pass_count < 0.7 * (len(passes) - estimate_pass_count)


def test_bow_tie_core_is_lowest_id_in_acyclic_graph(spark):
    links = [(5, 2), (2, 3), (5, 4), (4, 3), (1, 1)]
    expectations.check_bow_tie(
        collect_dicts(regions.classify_bow_tie_regions(make_links_df(spark, links))),
        links,
    )


def test_core_numbers_across_multiple_passes(spark):
    links = [
        *EDGE_CASE_LINKS,
        (3, 100),
        *combinations(range(100, 104 + cohesion.CORES_PER_PASS), 2),
    ]
    expectations.check_core_numbers(
        collect_dicts(cohesion.compute_core_numbers(make_links_df(spark, links))), links
    )


def generate_overlapping_hub_links(page_count):
    """Generate links to each page from four of twenty hubs, so nearly every page has a distinct hub set."""
    rng = random.Random(5)
    return [
        (hub, page)
        for page in range(1_000, 1_000 + page_count)
        for hub in rng.sample(range(500, 520), 4)
    ]


@pytest.mark.parametrize("hub_links", [2, 20])
def test_cocitation_is_exact_regardless_of_hub_threshold(in_parallel, hub_links):
    in_parallel(check_cocitation)


def test_cocitation_candidate_count_is_bounded_regardless_of_hub_size(spark):
    """Each page shares a hub with 1,900 others, but is paired with at most six top candidates per hub combination."""
    candidates = cocitation.CitationIndex(
        make_links_df(spark, generate_overlapping_hub_links(3_000)), hub_links=100
    ).hub_candidates(k=5)
    assert candidates.groupBy("src").count().agg({"count": "max"}).first()[0] <= 11 * 6


def check_cocitation(spark, hub_links):
    links = [
        *EDGE_CASE_LINKS,
        *((hub, page) for hub in (200, 201, 202) for page in range(hub - 190, 140)),
    ]
    links += [
        *generate_overlapping_hub_links(220),
        *((hub, page) for hub in range(500, 520) for page in (2, 3)),
    ]
    backlinks = brute_force.build_adjacency(
        brute_force.to_simple_graph(brute_force.reverse_links(links))
    )
    matches = {}
    for a, b, shared_count, jaccard in brute_force.compute_pairwise_overlaps(backlinks):
        for page, other in ((a, b), (b, a)) if shared_count > 1 else ():
            matches.setdefault(page, []).append((other, shared_count, jaccard))
    expected = [
        (page, rank, *match)
        for page in sorted(matches)
        for rank, match in enumerate(
            sorted(matches[page], key=lambda match: (-match[2], match[0]))[:5], 1
        )
    ]
    assert (
        collect_sorted_tuples(
            cocitation.find_cocited_pages(make_links_df(spark, links), 5, hub_links)
        )
        == expected
    )


def test_finds_all_mirror_pairs_near_similarity_threshold(spark):
    rng = random.Random(3)
    links = [
        (src, dst)
        for src in range(100, 160)
        for dst in rng.sample(range(16), rng.randint(9, 16))
    ]
    eligible_pages = {
        src: dsts
        for src, dsts in brute_force.build_adjacency(links).items()
        if len(dsts) >= 10
    }
    expected = [
        pair
        for pair in brute_force.compute_pairwise_overlaps(eligible_pages)
        if pair[3] >= 0.8
    ]
    assert {0.8, 1.0} <= {pair[3] for pair in expected}
    assert (
        collect_sorted_tuples(mirrors.find_mirror_pairs(make_links_df(spark, links)))
        == expected
    )


def test_backlinks_are_split_into_blocks(spark):
    lines = make_lines_df(
        spark, [(src, [9, 9]) for src in (5, -1, 9, 3, 7)] + [(3, [4]), (4, [])]
    )
    expected = [(4, 1, [3], 1), (9, 1, [-1, 3], 5), (9, 2, [5, 7], 5), (9, 3, [9], 5)]
    assert (
        collect_sorted_tuples(dumps.build_backlink_blocks(lines, block_size=2))
        == expected
    )


def test_detects_synthetic_link_farms_unless_labeled_good(spark):
    def make_farm(target):
        boosters = range(target + 1, target + 9)
        booster_links = [
            link
            for page in boosters
            for link in ((page, target), (target, page), (page, 2))
        ]
        return [(3, target), *pairwise(boosters), *booster_links]

    organic_links = [(src, 700) for src in range(701, 720)]
    # Synthetic review verdicts.
    verdicts = make_df(
        spark,
        [(501, "spam"), (502, None), (601, "good")],
        "page_id bigint, verdict string",
    )
    farms_df = farms.detect_link_farms(
        make_links_df(
            spark,
            EDGE_CASE_LINKS
            + make_farm(400)
            + make_farm(500)
            + make_farm(600)
            + organic_links,
        ),
        verdicts,
    )
    expected = [
        (t, page, "target" if page == t else "booster")
        for t in (400, 500)
        for page in range(t, t + 9)
    ]
    assert (
        collect_sorted_tuples(
            farms_df.filter("target_id >= 400").select("target_id", "page_id", "role")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("estimate", "check"),
    [
        (betweenness.estimate_betweenness, expectations.check_betweenness),
        (reach.supporter_counts, expectations.check_supporters),
        (reach.harmonic_centrality, expectations.check_harmonic_centrality),
        (reach.distance_distribution, expectations.check_distance_distribution),
    ],
)
def test_estimates_are_within_error_bounds(in_parallel, small_tables, estimate, check):
    links = links_in(small_tables) + [
        (awkward_site.LOWEST, awkward_site.HIGHEST),
        (-5, -5),
    ]
    in_parallel(
        lambda spark, estimate, check: check(
            collect_dicts(estimate(make_links_df(spark, links))), links
        )
    )


def replicate_graph(links, num_copies):
    page_index = {page: i for i, page in enumerate(brute_force.get_pages(links))}
    return [
        (page_index[src] * num_copies + i, page_index[dst] * num_copies + i)
        for src, dst in links
        for i in range(num_copies)
    ]


def betweenness_on_many_islands(spark, links):
    """Check betweenness when a few sources in large components dominate the total, so one sample batch is not enough."""
    short_paths = [
        link
        for start in range(10**6, 10**6 + 3_000, 3)
        for link in pairwise(range(start, start + 3))
    ]
    links = replicate_graph(EDGE_CASE_LINKS, 6) + short_paths
    expectations.check_betweenness(
        collect_dicts(betweenness.estimate_betweenness(make_links_df(spark, links))),
        links,
    )


@pytest.mark.parametrize("check", [betweenness_on_many_islands])
def test_estimates_are_within_error_bounds_on_disconnected_graphs(
    in_parallel, small_tables, check
):
    in_parallel(lambda spark, check: check(spark, links_in(small_tables)))
