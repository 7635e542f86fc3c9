"""Assertions for results with no reference SQL. Each check takes the result rows, as dicts, and the input links."""

import random
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from tests import brute_force


def column_by_key(rows, column, key="page_id"):
    """Map each key to its value in ``column``, asserting that keys are unique."""
    values = {row[key]: row[column] for row in rows}
    assert len(values) == len(rows)
    return values


def group_rows(rows, key, order_by):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_by]):
        groups[row[key]].append(row)
    return groups


def some(items, max_size=400):
    """Return a deterministic sample of up to ``max_size`` items, for checks whose expected values are expensive."""
    return random.Random(0).sample(sorted(items), min(max_size, len(items)))


def share(outcomes):
    outcomes = list(outcomes)
    return sum(outcomes) / len(outcomes)


def check_normalized_ranks(rows, links):
    assert column_by_key(rows, "page_rank") == pytest.approx(
        brute_force.compute_normalized_ranks(links), rel=1e-4, abs=0
    )
    (iterations,) = {row["rounds_run"] for row in rows}
    assert iterations > 0


def check_dead_end_ranks(rows, links):
    expected = brute_force.compute_dead_end_ranks(links)
    assert column_by_key(rows, "removed_in_wave") == {
        page: wave for page, (wave, _) in expected.items()
    }
    ranks = {page: rank for page, (_, rank) in expected.items()}
    assert column_by_key(rows, "page_rank") == pytest.approx(ranks, rel=1e-9, abs=0)


def check_strong_components(rows, links):
    expected = {
        row["page_id"]: row["page_id"] for row in rows
    } | brute_force.find_strong_components(links)
    sizes = Counter(expected.values())
    assert column_by_key(rows, "component_id") == expected
    assert column_by_key(rows, "component_size") == {
        page: sizes[component] for page, component in expected.items()
    }


def check_bow_tie(rows, links):
    assert column_by_key(
        rows, "bow_tie_region"
    ) == brute_force.classify_bow_tie_regions(links)


def check_core_numbers(rows, links):
    assert column_by_key(rows, "core_number") == brute_force.compute_core_numbers(links)
    assert column_by_key(rows, "neighbor_count") == {
        p: len(neighbors)
        for p, neighbors in brute_force.build_neighbor_sets(links).items()
    }


def check_top_pages(rows, links):
    expected = brute_force.compute_link_ranks(links)
    estimates = column_by_key(rows, "estimated_rank")
    ranked_pages = sorted(estimates, key=lambda page: (-estimates[page], page))
    assert column_by_key(rows, "page_id", "place") == dict(enumerate(ranked_pages, 1))
    assert len(rows) == min(100, len(expected))
    assert estimates == pytest.approx(
        {page: expected[page] for page in estimates}, rel=0.1
    )
    cutoff = sorted(expected.values())[-len(rows)]
    assert {
        page for page, rank in expected.items() if rank > 1.2 * cutoff
    } <= estimates.keys()
    assert min(expected[page] for page in estimates) >= 0.8 * cutoff


def check_percentiles(rows, links):
    assert column_by_key(rows, "page_rank") == pytest.approx(
        brute_force.compute_link_ranks(links), rel=1e-9
    )
    sorted_pairs = sorted(
        (float(f"{row['page_rank']:.8e}"), row["rank_percentile"]) for row in rows
    )
    ranks, percentiles = zip(*sorted_pairs, strict=True)
    assert list(percentiles) == sorted(percentiles)
    assert len(set(sorted_pairs)) == len(set(ranks))
    assert percentiles == pytest.approx(
        [100 * bisect_left(ranks, rank) / len(ranks) for rank in ranks], abs=0.5
    )


def check_supporters(rows, links):
    expected_by_hops = brute_force.supporters(links)
    counts = {
        page: [row["supporters"] for row in group]
        for page, group in group_rows(rows, "page_id", "hops").items()
    }
    assert counts.keys() == expected_by_hops[0].keys()
    assert all(
        len(series) == 4 and series == sorted(series) and series[0] >= 0
        for series in counts.values()
    )
    assert all(
        counts[page] == [0] * 4
        for page, exact in expected_by_hops[-1].items()
        if not exact
    )
    for hops in range(1, 5):
        expected = expected_by_hops[min(hops, len(expected_by_hops) - 1)]
        assert (
            share(
                abs(counts[page][hops - 1] - exact) <= max(1, 0.2 * exact)
                for page, exact in expected.items()
            )
            >= 0.95
        )


def check_harmonic_centrality(rows, links):
    counts = brute_force.supporters(links)
    estimates = column_by_key(rows, "centrality")
    expected = {
        page: sum(
            (counts[hops][page] - counts[hops - 1][page]) / hops
            for hops in range(1, len(counts))
        )
        for page in counts[0]
    }
    assert estimates.keys() == expected.keys()
    assert all(estimates[page] == 0 for page, exact in expected.items() if not exact)
    assert (
        share(
            abs(estimates[page] - exact) <= 0.15 * exact
            for page, exact in expected.items()
            if exact
        )
        >= 0.95
    )


def check_distance_distribution(rows, links):
    totals = [sum(counts.values()) for counts in brute_force.supporters(links)]
    rows = sorted(rows, key=lambda row: row["hops"])
    assert [row["hops"] for row in rows] == list(range(1, len(rows) + 1))
    expected = [totals[min(row["hops"], len(totals) - 1)] for row in rows]
    estimates = [row["pair_count"] for row in rows]
    assert expected[-1] >= 0.99 * totals[-1]
    assert estimates == sorted(estimates) == pytest.approx(expected, rel=0.15)
    effective_diameter_row = next(
        row for row in rows if row["pair_count"] >= 0.9 * estimates[-1]
    )
    assert [row for row in rows if row["is_effective_diameter"]] == [
        effective_diameter_row
    ]


def check_betweenness(rows, links):
    expected = brute_force.betweenness(links)
    estimates = column_by_key(rows, "betweenness")
    assert estimates.keys() == expected.keys()
    assert all(
        abs(estimates[page] - exact) <= 0.01 + 0.15 * exact
        for page, exact in expected.items()
    )
    assert all(estimates[page] == 0 for page, exact in expected.items() if not exact)
    assert sum(estimates.values()) == pytest.approx(sum(expected.values()), rel=0.15)


def check_personalized_neighbors(rows, links):
    rows_by_page = group_rows(rows, "page_id", "place")
    walk = brute_force.RandomWalk(links)
    assert rows_by_page.keys() == {src for src, _ in brute_force.to_simple_graph(links)}
    is_accurate, is_complete = [], []
    for page in some(rows_by_page):
        assert rows_by_page[page] == sorted(
            rows_by_page[page],
            key=lambda row: (-row["estimated_score"], row["related_id"]),
        )
        expected, estimates = brute_force.compute_stopping_probabilities(
            walk, page
        ), column_by_key(rows_by_page[page], "estimated_score", "related_id")
        assert (
            len(estimates) <= 5
            and page not in estimates
            and all(expected[other] > 0 for other in estimates)
        )
        is_accurate += [
            abs(score - expected[other]) <= 0.01 + 0.2 * expected[other]
            for other, score in estimates.items()
        ]
        cutoff = (
            expected[rows_by_page[page][4]["related_id"]] if len(estimates) == 5 else 0
        )
        is_complete.append(
            all(
                expected[other] <= cutoff + 0.02
                for other in expected.keys() - estimates.keys() - {page}
            )
        )
    assert share(is_accurate) >= 0.9
    assert share(is_complete) >= 0.95


def check_communities(rows, links):
    communities = column_by_key(rows, "community_id")
    neighbors = brute_force.build_neighbor_sets(links)
    internal_links = [
        (src, dst)
        for src, dst in brute_force.to_simple_graph(links)
        if communities[src] == communities[dst]
    ]
    assert communities == {
        page: page for page in neighbors
    } | brute_force.weak_components(internal_links)
    sizes = Counter(communities.values())
    assert column_by_key(rows, "community_size") == {
        page: sizes[label] for page, label in communities.items()
    }
    assert brute_force.compute_modularity(links, communities) >= 0.35
