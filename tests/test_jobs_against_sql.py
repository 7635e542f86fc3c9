"""Tests that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util

import pytest

from linkrank.jobs.__main__ import discover_jobs
from linkrank.session import scoped_settings
from tests.awkward_site import EDGE_CASE_SETTINGS
from tests.compare import assert_matches_sql


def get_job_sql(job):
    module = f"{job.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job.__name__.upper(), None
    )


SQL_JOBS = {name: job for name, job in discover_jobs().items() if get_job_sql(job)}


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql_on_edge_case_tables_with_hot_keys(
    in_parallel, awkward_tables, name
):
    def check(spark, name):
        with scoped_settings(spark, EDGE_CASE_SETTINGS):
            assert_matches_sql(
                SQL_JOBS[name](spark, awkward_tables),
                get_job_sql(SQL_JOBS[name]),
                awkward_tables,
            )

    in_parallel(check)


@pytest.mark.parametrize(
    "name",
    [
        "variant_comparison",
        "validate_link_files",
        "graph_profile",
        "dump_link_diff",
        "load_dump_into_store",
        "link_clickstream",
        "recrawl_schedule",
        "merge_recrawled_lines",
        "link_validity_history",
        "title_search",
        "rank_weighted_anchors",
    ],
)
def test_job_matches_sql_on_sample_tables(in_parallel, small_tables, name):
    def check(spark, name):
        assert_matches_sql(
            SQL_JOBS[name](spark, small_tables),
            get_job_sql(SQL_JOBS[name]),
            small_tables,
        )

    in_parallel(check)
