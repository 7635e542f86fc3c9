"""Compare block-partitioned graph operators, which avoid shuffling links, with reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import pmod

from linkrank.functions.hashing import id_hashes
from linkrank.learning import communities, features
from linkrank.operators import betweenness, cohesion, components, pagerank, regions
from linkrank.operators.links import (
    get_link_endpoints,
    explode_links,
    get_neighbor_pairs,
)
from linkrank.plans.adjacency import Adjacency, adjacency
from linkrank.plans.blocks import BlockGraph
from linkrank.plans.lineage import store
from linkrank.plans.linkers import attach_endpoint_labels
from linkrank.plans.skew import ROWS_PER_PIECE_SETTING
from linkrank.session import scoped_settings
from tests import awkward_site, brute_force, expectations
from tests.frames import (
    collect_dicts,
    make_df,
    make_lines_df,
    make_links_df,
    collect_sorted_tuples,
)

EDGE_CASE_LINKS = awkward_site.links()


@pytest.fixture
def joined_links(monkeypatch):
    """Record the graph's link count for each iteration that shuffles one row per link."""
    link_counts = []
    original_attach = Adjacency.attach
    monkeypatch.setattr(
        Adjacency,
        "attach",
        lambda graph, *args: link_counts.append(graph.link_count)
        or original_attach(graph, *args),
    )
    return link_counts


def generate_dense_scc_links():
    """Generate a strongly connected graph with 200 pages and 3,000 links."""
    rng, pages = random.Random(1), range(5_000, 5_200)
    return [(src, dst) for src in pages for dst in rng.sample(pages, 15)]


def test_id_hashes_match_spark_xxhash64(spark):
    ids = np.array([awkward_site.LOWEST, -1, 0, 7, 2**40, awkward_site.HIGHEST])
    hashed_df = make_df(spark, zip(ids.tolist()), "id bigint").selectExpr(
        "id", "xxhash64(id)", "xxhash64(id, 3)"
    )
    assert collect_sorted_tuples(hashed_df) == list(
        zip(ids, id_hashes(ids), id_hashes(ids, 3))
    )


@pytest.mark.parametrize("hub_links", [None, 2])
def test_every_link_is_labeled_once(spark, hub_links):
    with adjacency(make_links_df(spark, EDGE_CASE_LINKS)) as graph:
        blocks = BlockGraph(graph, 8, [pmod("dst", 3)], hub_links=hub_links)
        labeled_df = attach_endpoint_labels(
            blocks,
            blocks.pack(graph.pages),
            None,
            lambda pages: pages["page_id"][:, None],
            ["id"],
        )
        assert Counter(collect_sorted_tuples(labeled_df)) == Counter(
            (src, dst, dst % 3) for src, dst in EDGE_CASE_LINKS
        )


def test_weak_components_in_blocks_handle_long_paths(spark):
    links = [
        *EDGE_CASE_LINKS,
        *generate_dense_scc_links(),
        *pairwise(range(5_199, 5_300)),
    ]
    links_df = make_links_df(spark, links)
    components_df = components.find_weak_components(
        get_link_endpoints(links_df), links_df, in_blocks=True
    )
    assert dict(
        components_df.drop("component_size").collect()
    ) == brute_force.weak_components(links)


def test_communities_avoid_link_shuffles_and_are_independent_of_hub_splitting(
    spark, threads, joined_links
):
    cliques = [
        link
        for start in range(700, 780, 10)
        for link in combinations(range(start, start + 10), 2)
    ]
    links = [*EDGE_CASE_LINKS, *cliques, *((page, 3) for page in range(700, 780, 3))]

    def collect_communities(rows_per_split):
        session = spark.newSession()
        with scoped_settings(session, {ROWS_PER_PIECE_SETTING: rows_per_split}):
            communities_df = communities.find_communities(
                store(get_neighbor_pairs(make_links_df(session, links)))
            )
            return collect_dicts(communities_df.orderBy("page_id"))

    split_result, unsplit_result = threads.map(collect_communities, (2, 50_000))
    expectations.check_communities(unsplit_result, links)
    assert split_result == unsplit_result and not any(joined_links)


def test_spider_traps_are_found_and_ranked_without_shuffling_core_links(
    spark, joined_links
):
    adjacency_rows = [
        (src, sorted(dsts))
        for src, dsts in brute_force.build_adjacency(generate_dense_scc_links()).items()
    ]
    adjacency_rows += [
        (5_000, [1, 1, 3, 4]),
        (1, [2]),
        (2, [1, 1]),
        (3, [3]),
        (4, []),
        (9, [2, 5_001]),
    ]
    adjacency_df = make_lines_df(spark, adjacency_rows)
    traps = regions.find_spider_traps(
        explode_links(adjacency_df),
        pagerank.ideal_pagerank(adjacency_df, in_blocks=True),
    ).collect()
    assert {
        row[0]: pytest.approx(row[1:], rel=1e-9) for row in traps
    } == brute_force.spider_traps(adjacency_rows)
    assert len(traps) == 2 and max(joined_links) < 50


def test_bow_tie_traverses_condensed_graph(spark, joined_links):
    links = [
        *generate_dense_scc_links(),
        (1, 2),
        (2, 1),
        (2, 5_000),
        (5_001, 3),
        (3, 4),
        (4, 3),
        (1, 6),
        (6, 4),
        (2, 7),
        (8, 9),
    ]
    expectations.check_bow_tie(
        collect_dicts(regions.classify_bow_tie_regions(make_links_df(spark, links))),
        links,
    )
    assert max(joined_links) < 50


def test_rank_feature_is_computed_in_blocks(spark, joined_links):
    ranks = brute_force.compute_link_ranks(
        list(brute_force.to_simple_graph(EDGE_CASE_LINKS))
    )
    actual = dict(
        features.page_features(make_links_df(spark, EDGE_CASE_LINKS))
        .select("page_id", "log_rank")
        .collect()
    )
    assert actual == pytest.approx(
        {page: np.log1p(rank * len(ranks)) for page, rank in ranks.items()}, rel=1e-9
    )
    assert not joined_links


def test_strong_components_merge_short_cycles_first_and_still_find_long_ones(
    spark, joined_links
):
    long_path = [5_000, *range(100, 103 + 2 * components.NEARBY_HOPS), 5_001]
    links = [
        *generate_dense_scc_links(),
        *pairwise(long_path),
        (1, 5_000),
        (5_000, awkward_site.LOWEST),
    ]
    links_df = make_links_df(spark, links)
    expectations.check_strong_components(
        collect_dicts(
            components.find_strong_components(get_link_endpoints(links_df), links_df)
        ),
        links,
    )
    assert max(joined_links) < 100


def test_k_core_peeling_runs_in_blocks_for_any_number_of_iterations(
    spark, joined_links
):
    links = [
        *EDGE_CASE_LINKS,
        *generate_dense_scc_links(),
        *pairwise(range(5_199, 5_220)),
        *((3, page) for page in range(5_000, 5_200)),
    ]
    expectations.check_core_numbers(
        collect_dicts(cohesion.compute_core_numbers(make_links_df(spark, links))), links
    )
    assert not joined_links


def test_betweenness_joins_only_links_on_sampled_paths(spark, joined_links):
    """Shortest paths in a clique have no intermediate pages, so its links are traversed but never joined."""
    clique = [(src, dst) for src in range(100, 160) for dst in range(100, 160)]
    links = [*clique, *pairwise(range(9)), (2, -7), (-7, 4), (20, 21), (21, 20)]
    actual = dict(
        betweenness.estimate_betweenness(make_links_df(spark, links)).collect()
    )
    assert actual == pytest.approx(brute_force.betweenness(links))
    assert max(joined_links) < 100


def test_in_and_out_neighbor_features_propagate_between_blocks(spark, monkeypatch):
    steps, original_plan = [], BlockGraph.plan
    monkeypatch.setattr(
        BlockGraph, "plan", lambda *args: steps.extend(args[-1]) or original_plan(*args)
    )
    links = brute_force.to_simple_graph(EDGE_CASE_LINKS)
    features_by_page = {
        row["page_id"]: row
        for row in collect_dicts(
            features.page_features(make_links_df(spark, EDGE_CASE_LINKS))
        )
    }
    in_neighbors = {
        page: {src for src, dst in links if dst == page} for page in features_by_page
    }
    out_neighbors = {
        page: {dst for src, dst in links if src == page} for page in features_by_page
    }
    mutual_counts = {
        page: len(in_neighbors[page] & out_neighbors[page]) for page in features_by_page
    }

    def approx_mean(pages, feature):
        return pytest.approx(
            sum(features_by_page[page][feature] for page in pages) / max(len(pages), 1)
        )

    for page, row in features_by_page.items():
        assert row["mutual_share"] == mutual_counts[page] / len(
            in_neighbors[page] | out_neighbors[page]
        )
        for feature in ("log_in_degree", "log_out_degree", "mutual_share"):
            assert row[f"linker_{feature}"] == approx_mean(in_neighbors[page], feature)
        assert row["target_log_in_degree"] == approx_mean(
            out_neighbors[page], "log_in_degree"
        )
        ring_sizes = [
            features_by_page[target]["mutual_share"]
            * np.log(max(mutual_counts[target], 1))
            for target in out_neighbors[page]
        ]
        assert row["target_ring_size"] == pytest.approx(max(ring_sizes, default=0))
    assert sum(step.backward for step in steps) == 2
