"""Tests for the numerical correctness of the iterative PageRank algorithms."""

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from linkrank.operators import convergence, dead_ends, forecast, percentiles
from linkrank.operators.pagerank import (
    get_variant_dampings,
    ideal_pagerank,
    rank_lines,
    taxation_pagerank,
)
from linkrank.operators.redirects import resolve_redirects
from linkrank.operators.resumable import CheckpointMismatchError, ResumableRun
from tests import awkward_site, brute_force, expectations
from tests.frames import collect_dicts, make_df, make_lines_df, make_links_df, links_in

TRIANGLE = [(1, [2, 3]), (2, [3]), (3, [1])]

# Each case is (input lines, ideal ranks, taxation ranks). Ranks for pages 1, 2, ... were derived with exact fractions.
EXPECTED_RANKS = {
    "not yet settled": (
        TRIANGLE,
        [4915 / 12288, 4915 / 24576, 3277 / 8192],
        [0.387789442707, 0.214810513151, 0.397400044142],
    ),
    "dead end drains all": ([(1, [2]), (2, [])], [None, None], [0.075, 0.13875]),
    "destination without a line": (
        [(1, [2, 3]), (2, [1])],
        [1 / 8192, 1 / 16384, 1 / 16384],
        [0.217222531852, 0.167319576037, 0.167319576037],
    ),
    "unlinked page drops out": (
        [(1, [2]), (2, [1]), (3, [1])],
        [2 / 3, 1 / 3, None],
        [0.489120385293, 0.460879614707, 0.05],
    ),
    "self-link traps rank": (
        [(1, [2, 3]), (2, [1]), (3, [3])],
        [1 / 12288, 1 / 24576, 8191 / 8192],
        [0.144815021235, 0.111546384025, 0.743638594741],
    ),
    "repeated destination": (
        [(1, [2, 2, 3]), (2, [1]), (3, [1])],
        [2 / 3, 2 / 9, 1 / 9],
        [0.489120385293, 0.323919743138, 0.186959871569],
    ),
    "repeated source creates rank": (
        [(1, [2]), (1, [3]), (2, [1]), (3, [1])],
        [2048, 2048, 2048],
        [56.9573152407, 51.0928015479, 51.0928015479],
    ),
}


@pytest.mark.parametrize(
    ("lines", "ideal", "taxation"), EXPECTED_RANKS.values(), ids=EXPECTED_RANKS
)
def test_known_ranks(in_parallel, lines, ideal, taxation):
    def check(spark, lines, **expected_by_variant):
        ranks = rank_lines(make_lines_df(spark, lines), get_variant_dampings())
        for variant, expected_ranks in expected_by_variant.items():
            expected = {
                page: rank
                for page, rank in enumerate(expected_ranks, 1)
                if rank is not None
            }
            assert dict(
                ranks.select("page_id", variant).dropna().collect()
            ) == pytest.approx(expected, rel=1e-9)

    in_parallel(check)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    lines=st.lists(
        st.tuples(st.integers(-2, 5), st.lists(st.integers(-2, 7), max_size=4)),
        min_size=3,
        max_size=9,
    ),
    damping=st.floats(0, 1),
    iterations=st.integers(1, 4),
)
def test_rank_lines_matches_brute_force(spark, lines, damping, iterations):
    ranks = rank_lines(
        make_lines_df(spark, lines), get_variant_dampings(damping), iterations
    )
    for variant, variant_damping in get_variant_dampings(damping).items():
        expected = brute_force.compute_line_ranks(lines, variant_damping, iterations)
        assert dict(
            ranks.select("page_id", variant).dropna().collect()
        ) == pytest.approx(expected, rel=1e-9)


def test_empty_input_returns_no_ranks(spark):
    assert taxation_pagerank(make_lines_df(spark, []), iterations=2).isEmpty()


def test_zero_iterations_returns_initial_ranks(spark):
    ranks = ideal_pagerank(
        make_lines_df(spark, [(1, [9]), (1, []), (2, [1]), (3, [])]), iterations=0
    )
    assert dict(ranks.collect()) == {1: 0.5, 2: 0.25, 3: 0.25}


def test_rejects_damping_above_one(spark):
    with pytest.raises(ValueError, match="Damping"):
        taxation_pagerank(make_lines_df(spark, TRIANGLE), damping=85)


def test_raises_when_ranks_do_not_converge(spark):
    with pytest.raises(convergence.ConvergenceError):
        convergence.compute_normalized_pagerank(
            make_links_df(spark, awkward_site.links()), max_iterations=3
        )


def test_dead_end_removal_handles_fully_pruned_graph(spark):
    result = dead_ends.rank_without_dead_ends(
        make_links_df(spark, [(1, 2), (2, 3), (1, 3)]), iterations=1
    )
    assert sorted(result.collect()) == [(1, 3, 0.0), (2, 2, 0.0), (3, 1, 0.0)]


def test_top_page_estimates_are_within_tolerance(spark, small_tables):
    links = links_in(small_tables)
    expectations.check_top_pages(
        collect_dicts(forecast.estimate_top_pages(make_links_df(spark, links))), links
    )


def test_percentiles_are_within_half_a_point(spark, medium_tables):
    links = links_in(medium_tables)
    ranks = make_df(
        spark,
        brute_force.compute_link_ranks(links).items(),
        "page_id bigint, page_rank double",
    )
    expectations.check_percentiles(
        collect_dicts(percentiles.with_rank_percentiles(ranks)), links
    )


def test_long_redirect_chains_resolve_and_cycles_return_null(spark):
    chain = {page: page + 1 for page in range(100)}
    cycles = {200: 201, 201: 202, 202: 200, 203: 200, 204: 204}
    titles = make_df(
        spark,
        [*chain.items(), *cycles.items(), (300, None)],
        "page_id bigint, redirect_to bigint",
    )
    assert dict(resolve_redirects(titles).collect()) == dict.fromkeys(
        chain, 100
    ) | dict.fromkeys(cycles)


def test_interrupted_run_resumes_from_last_complete_checkpoint(spark, tmp_path):
    lines = make_lines_df(spark, TRIANGLE)
    assert ResumableRun(spark, str(tmp_path), iterations=4).work(lines, budget=5) == {
        "ideal": 4,
        "taxation": 1,
    }
    # Simulate a checkpoint that was interrupted before its completion marker was written.
    (tmp_path / "taxation/00000003-full-0bad").mkdir()
    (tmp_path / "taxation/00000003-full-0bad/part-0.parquet").write_bytes(b"PAR1")

    run = ResumableRun(spark, str(tmp_path), iterations=4)
    assert run.work(make_lines_df(spark, reversed(TRIANGLE))) == {
        "ideal": 0,
        "taxation": 3,
    }
    files = sorted(tmp_path.rglob("*"))
    assert run.work(lines) == {"ideal": 0, "taxation": 0}
    assert sorted(tmp_path.rglob("*")) == files
    ranks = dict(run.ranks().filter("variant = 'taxation'").drop("variant").collect())
    assert ranks == pytest.approx(
        brute_force.compute_line_ranks(TRIANGLE, 0.85, 4), rel=1e-9
    )

    with pytest.raises(CheckpointMismatchError):
        run.work(make_lines_df(spark, [(1, [2, 3]), (2, [3]), (3, [2])]))
    with pytest.raises(CheckpointMismatchError):
        ResumableRun(spark, str(tmp_path), iterations=4, damping=0.5).work(lines)
