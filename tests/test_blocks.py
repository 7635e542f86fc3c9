"""Tests that block-based loops bound their shuffle and scratch table sizes and match reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, pmod, spark_partition_id
from linkrank.operators import cocitation, convergence, hubs, pagerank, reach
from linkrank.plans.adjacency import adjacency
from linkrank.plans.blocks import BlockGraph, Step
from linkrank.plans.lineage import LoopStateStore, store
from linkrank.plans.skew import ROWS_PER_PIECE_SETTING
from linkrank.session import scoped_settings
from linkrank.sources.folders import exists
from linkrank.streaming.edits import TopTenRefresh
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


@pytest.fixture
def widths(monkeypatch):
    """Record the message width (values per page) of each BlockGraph step."""
    recorded_widths = []
    original_plan = BlockGraph.plan

    def plan_spy(blocks, pages, state, steps):
        recorded_widths.extend(len(step.nothing) for step in steps)
        return original_plan(blocks, pages, state, steps)

    monkeypatch.setattr(BlockGraph, "plan", plan_spy)
    return recorded_widths


@pytest.fixture
def block_sketches(monkeypatch):
    monkeypatch.setattr(reach, "MAX_BUILT_IN_REGISTERS", 0)


@pytest.mark.parametrize("backward", [False, True])
def test_step_computes_weighted_sum_over_links(spark, backward):
    expected = Counter()
    for src, dst in EDGE_CASE_LINKS:
        sender, receiver = (dst, src) if backward else (src, dst)
        expected[receiver] += sender % 5 * (dst % 3)
    step = Step(
        lambda pages: pages["row"],
        lambda _, total: {"row": total},
        np.zeros(2, np.int64),
        backward=backward,
    )
    with scoped_settings(spark, {ROWS_PER_PIECE_SETTING: 3}), adjacency(
        make_links_df(spark, EDGE_CASE_LINKS)
    ) as graph:
        blocks = BlockGraph(graph, 16, [pmod("dst", 3) * col("copies")])
        pages = blocks.pack(graph.pages, row=[pmod("page_id", 5), -pmod("page_id", 5)])
        tables = [pages, blocks.plan(pages, None, [step])]
        df = blocks.unpack(
            tables,
            lambda block, state: [block["page_id"], *state["row"].T],
            "id long, up long, down long",
        )
        assert collect_sorted_tuples(df) == [
            (page, expected[page], -expected[page])
            for page in brute_force.get_pages(EDGE_CASE_LINKS)
        ]


def test_loop_state_store_retains_only_latest_state(spark):
    state_store = LoopStateStore()
    unrelated_df = store(spark.range(3))
    first_state = state_store.store(unrelated_df)
    first_files = first_state.inputFiles()
    second_state = state_store.store(first_state)
    assert first_files and not any(exists(spark, path) for path in first_files)
    assert second_state.count() == unrelated_df.count() == 3


@pytest.mark.usefixtures("block_sketches")
def test_distance_distribution_aggregates_across_sketch_chunks(
    spark, monkeypatch, widths
):
    monkeypatch.setattr(reach, "MAX_REGISTERS_PER_HOP", 3 * 256)
    distribution_df = reach.distance_distribution(
        make_links_df(spark, pairwise(range(4)))
    )
    assert collect_sorted_tuples(distribution_df) == [
        (1, 3, False),
        (2, 5, False),
        (3, 6, True),
    ]
    assert set(widths) == {256}


@pytest.mark.usefixtures("block_sketches")
def test_centrality_is_within_error_bound_with_chunked_sketches(
    spark, monkeypatch, widths
):
    links = [(page, -1 - page % 40) for page in range(6_000)] + [
        (-page, -50 - page % 3) for page in range(1, 41)
    ]
    monkeypatch.setattr(reach, "MAX_REGISTERS_PER_HOP", 256 * len(links))
    expectations.check_harmonic_centrality(
        collect_dicts(reach.harmonic_centrality(make_links_df(spark, links))), links
    )
    assert set(widths) == {256}


@pytest.mark.usefixtures("block_sketches")
@pytest.mark.parametrize(
    ("estimate", "check"),
    [
        (reach.supporter_counts, expectations.check_supporters),
        (reach.harmonic_centrality, expectations.check_harmonic_centrality),
        (reach.distance_distribution, expectations.check_distance_distribution),
    ],
)
def test_block_sketches_are_within_error_bounds(spark, small_tables, estimate, check):
    links = links_in(small_tables) + [
        (awkward_site.LOWEST, awkward_site.HIGHEST),
        (-5, -5),
    ]
    check(collect_dicts(estimate(make_links_df(spark, links))), links)


@pytest.mark.usefixtures("block_sketches")
def test_sketches_are_not_stored_after_the_last_hop(spark, monkeypatch):
    links = [(page, -1 - page % 100) for page in range(20_000)]
    states = []
    settle = BlockGraph.settle
    monkeypatch.setattr(
        BlockGraph, "settle", lambda *args: states.append(settle(*args)) or states[-1]
    )
    counts = reach.supporter_counts(make_links_df(spark, links), max_hops=1)
    assert counts.agg(F.sum("supporters")).first()[0] == pytest.approx(
        len(links), rel=0.02
    )
    assert states[0].agg(F.sum(length("data"))).first()[0] < 2_000


def test_link_ranking_sends_one_value_per_page_for_all_damping_factors(spark, widths):
    with adjacency(make_links_df(spark, EDGE_CASE_LINKS)) as graph:
        dampings = {"none": 0.0, "half": 0.5, "usual": 0.85}
        ranks = pagerank.compute_ranks_by_damping(
            graph, pagerank.build_unweighted_ranking(graph), dampings, iterations=7
        )
    assert dict(ranks.select("page_id", "usual").collect()) == pytest.approx(
        brute_force.compute_link_ranks(EDGE_CASE_LINKS, 7), 1e-9
    )
    assert widths == [1] * 7


def test_block_pagerank_matches_brute_force(spark, widths):
    ranks = pagerank.link_pagerank(
        make_links_df(spark, EDGE_CASE_LINKS), 3, in_blocks=True
    ).select("page_id", "page_rank")
    assert dict(ranks.collect()) == pytest.approx(
        brute_force.compute_link_ranks(EDGE_CASE_LINKS, 3), rel=1e-9
    )
    assert widths == [1] * 3


def test_converged_pagerank_uses_block_graph(spark, widths):
    ranks = collect_sorted_tuples(
        convergence.compute_converged_pagerank(
            make_links_df(spark, [(1, 2), (2, 3)]), 1e-4, damping=0.5
        )
    )
    assert ranks == [(1, 0.25, 18), (2, 0.375, 18), (3, 0.4375, 18)]
    assert widths == [2] * 9 + [1] * 9


def test_top_ten_refresh_uses_block_graph(spark, tmp_path, widths):
    titles = make_df(spark, [(1, "Oak"), (2, "Ash")], "page_id bigint, title string")
    report = TopTenRefresh(
        spark, str(tmp_path), make_links_df(spark, [(1, 2)]), titles
    ).result()
    assert dict(report.select("title", "page_rank").collect()) == pytest.approx(
        {"Oak": 0.15, "Ash": 0.2775}
    )
    assert widths == [1] * pagerank.ITERATIONS


def test_weighted_pagerank_ranks_each_weight_column_independently(spark, widths):
    links = make_df(
        spark,
        [(1, 2, 1, 0), (1, 3, 3, 1)],
        "src bigint, dst bigint, early int, late int",
    )
    ranks = collect_sorted_tuples(
        pagerank.compute_weighted_pagerank(
            links, ["early", "late"], iterations=1, damping=0.5
        )
    )
    assert ranks == [(1, 0.5, 0.5), (2, 0.625, None), (3, 0.875, 1.0)]
    assert widths == [2]


def test_hub_and_authority_scores_share_block_layout(spark, widths):
    scores = collect_sorted_tuples(
        hubs.compute_hits_scores(
            make_links_df(spark, [(1, 3), (2, 3), (2, 4)]), iterations=2
        )
    )
    assert np.allclose(
        scores, [(1, 5 / 8, 0), (2, 1, 0), (3, 0, 1), (4, 0, 3 / 5)], rtol=1e-12, atol=0
    )
    assert widths == [1] * 4


def test_cocitation_counting_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(cocitation, "PAIRS_PER_TASK", 1_000)
    links = [
        (-src, src // 2 * 20 + page) for src in range(2, 202) for page in range(20)
    ]
    pairs = cocitation.CitationIndex(
        make_links_df(spark, links), hub_links=100
    ).pairs_by_ordinary_linkers()
    partition_sizes = [
        size for _, size in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100 * 190 and max(partition_sizes) <= 1_000


def test_cocitation_ranking_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(cocitation, "PAIRS_PER_TASK", 1_000)
    partition_sizes = []
    top_per_group = cocitation.top_per_group

    def top_per_group_spy(df, *args):
        if "similarity" in df.columns:
            partition_sizes.extend(
                size for _, size in df.groupBy(spark_partition_id()).count().collect()
            )
        return top_per_group(df, *args)

    monkeypatch.setattr(cocitation, "top_per_group", top_per_group_spy)
    links = [
        (-src, src // 2 * 20 + page) for src in range(2, 202) for page in range(20)
    ]
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            cocitation.find_cocited_pages(make_links_df(spark, links)).count()
            == 2_000 * 5
        )
    assert sum(partition_sizes) == 100 * 380 and max(partition_sizes) <= 2_000
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_cocitation_limits_hub_lookup_to_pairs_that_may_share_a_hub(spark, monkeypatch):
    """Page 1 is a hub. Null endpoints, duplicate links and self-links are ignored."""
    lookup_pairs = []
    with_shared_hubs = cocitation.CitationIndex.with_shared_hubs

    def with_shared_hubs_spy(citation_index, pairs):
        lookup_pairs.extend(collect_sorted_tuples(pairs.select("src", "dst")))
        return with_shared_hubs(citation_index, pairs)

    monkeypatch.setattr(
        cocitation.CitationIndex, "with_shared_hubs", with_shared_hubs_spy
    )
    links = [
        (1, 10),
        (1, 11),
        (1, 12),
        (2, 10),
        (2, 11),
        (3, 20),
        (3, 21),
        (4, 20),
        (4, 21),
    ]
    ignored_links = [(3, 20), (20, 20), (3, None), (4, None), (None, 20), (None, 21)]
    cocited_df = cocitation.find_cocited_pages(
        make_links_df(spark, links + ignored_links), hub_links=2
    )
    assert collect_sorted_tuples(cocited_df) == [
        (page, 1, other, 2, 1.0)
        for page, other in ((10, 11), (11, 10), (20, 21), (21, 20))
    ]
    assert lookup_pairs == [(10, 11)]
    assert cocitation.find_cocited_pages(make_links_df(spark, [])).isEmpty()


def test_line_ranking_sends_two_values_per_page_for_all_damping_factors(spark, widths):
    lines = [(1, [2, 3, 3]), (1, [1]), (2, [3, 9]), (3, [1]), (4, [])]
    dampings = {"none": 0, "half": 0.5, "all": 1}
    ranks = collect_dicts(
        pagerank.rank_lines(make_lines_df(spark, lines), dampings, iterations=3)
    )
    for name, damping in dampings.items():
        assert expectations.column_by_key(ranks, name) == pytest.approx(
            brute_force.compute_line_ranks(lines, damping, 3), rel=1e-9
        )
    assert widths == [2] * 3


@pytest.mark.usefixtures("block_sketches")
def test_completed_chunks_leave_no_sketches_on_disk(spark, monkeypatch):
    links = [(page, -1 - page % 100) for page in range(20_000)]
    states = []
    settle = BlockGraph.settle
    monkeypatch.setattr(reach, "MAX_REGISTERS_PER_HOP", 512 * len(links))
    monkeypatch.setattr(
        BlockGraph, "settle", lambda *args: states.append(settle(*args)) or states[-1]
    )
    centrality_df = reach.harmonic_centrality(make_links_df(spark, links))
    assert centrality_df.agg(F.sum("centrality")).first()[0] == pytest.approx(
        len(links), rel=0.02
    )
    assert [
        state.agg(F.sum(length("data"))).first()[0] < 2_000 for state in states
    ] == [True, True]
