"""Tests for jobs without reference SQL, using the edge-case tables with hot keys split into chunks."""

import pytest

from linkrank.jobs import dump_ranking, files_sql
from tests import awkward_site, brute_force, expectations
from tests.compare import run_sql


def check_exact_betweenness(rows, links):
    """Assert that betweenness matches brute force. The graph is small enough that every pair is sampled."""
    assert expectations.column_by_key(rows, "betweenness") == pytest.approx(
        brute_force.betweenness(links)
    )


def test_edge_case_graph_covers_all_bow_tie_regions():
    assert (
        len(set(brute_force.classify_bow_tie_regions(awkward_site.links()).values()))
        == 6
    )


def test_spider_traps(spark, awkward_tables):
    lines = [
        (row["src"], row["dsts"])
        for row in run_sql(files_sql.READ_LINKS, awkward_tables).to_pylist()
    ]
    traps = dump_ranking.spider_traps(spark, awkward_tables).collect()
    assert {
        row[0]: pytest.approx(row[1:], rel=1e-9) for row in traps
    } == brute_force.spider_traps(lines)
    assert len(traps) > 3
