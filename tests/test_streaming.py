"""Tests that streaming jobs match the batch result regardless of arrival order or restarts."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from linkrank.session import scoped_settings
from linkrank.sources.tables import read_feed, read_table, read_stored_links
from linkrank.streaming import results_sql
from linkrank.streaming.edits import (
    LinkBombAlerts,
    LinkChurn,
    LiveInDegree,
    TopTenRefresh,
)
from linkrank.streaming.recrawl import RecrawlUpsert
from linkrank.streaming.visits import NewLinkUsage, SurfSessions
from tests import awkward_site
from tests.awkward_site import MONDAY
from tests.compare import assert_matches_sql
from tests.frames import collect_sorted_tuples

FEED_ROWS = awkward_site.tables()


@pytest.fixture
def run_with_a_crash(spark, tmp_path):
    """Run out-of-order feeds as two micro-batches. Crash between the second write and its commit, then restart."""

    def run(make_job, *feeds):
        def write_feed_files(part):
            for feed in feeds:
                (tmp_path / feed).mkdir(exist_ok=True)
                awkward_site.write_rows(
                    tmp_path / feed / f"{part}.parquet", feed, FEED_ROWS[feed][part::2]
                )

        def process_available(job):
            job.catch_up(
                *(
                    read_feed(spark, str(tmp_path / feed), feed, files_per_batch=1)
                    for feed in feeds
                )
            )
            return job

        def apply_then_fail(batch, batch_id):
            type(failing_job).apply(failing_job, batch, batch_id)
            assert batch_id == 0, "a crash made up for the test"

        write_feed_files(0)
        write_feed_files(1)
        failing_job = make_job(str(tmp_path / "job"))
        failing_job.apply = apply_then_fail
        with pytest.raises(StreamingQueryException, match="a crash made up"):
            process_available(failing_job)
        return process_available(make_job(str(tmp_path / "job")))

    with scoped_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    ):
        yield run


@pytest.mark.parametrize(
    ("job_type", "sql", "feeds"),
    [
        (LinkChurn, results_sql.LINK_CHURN, ["link_edits"]),
        (LinkBombAlerts, results_sql.LINK_BOMB_ALERTS, ["link_edits"]),
        (SurfSessions, results_sql.SURF_SESSIONS, ["page_visits"]),
        (NewLinkUsage, results_sql.NEW_LINK_USE, ["link_edits", "page_visits"]),
    ],
    ids=["churn", "alerts", "sessions", "link use"],
)
def test_stream_only_jobs_match_sql_after_restart(
    spark, awkward_tables, run_with_a_crash, job_type, sql, feeds
):
    job = run_with_a_crash(lambda folder: job_type(spark, folder), *feeds)
    assert not job.result().isEmpty()
    assert_matches_sql(job.result(), sql, awkward_tables)


def test_recrawl_upsert_quarantines_each_invalid_row_once(
    spark, awkward_tables, run_with_a_crash
):
    job = run_with_a_crash(lambda folder: RecrawlUpsert(spark, folder), "recrawl_lines")
    assert_matches_sql(job.result(), results_sql.RECRAWL_UPSERT, awkward_tables)
    quarantined_ids = sorted(
        row.fetch_id
        for row in spark.read.parquet(f"{job.folder}/unusable_fetches").collect()
    )
    input_ids = sorted(row[0] for row in FEED_ROWS["recrawl_lines"])
    assert quarantined_ids == [
        fetch_id for fetch_id in input_ids if fetch_id in quarantined_ids
    ]
    assert len(set(quarantined_ids)) + sum(
        row.fetch_count for row in job.result().collect()
    ) == len(set(input_ids))


def test_late_visit_merges_two_sessions_in_running_query(spark, tmp_path):
    def ingest_visits(*minutes):
        visits = [
            (minute, 1, minute, None, MONDAY + timedelta(minutes=minute), MONDAY)
            for minute in minutes
        ]
        # Stage the file outside the feed directory so the running query never reads a partial file.
        staged_path = tmp_path / f"{minutes[0]}.parquet"
        awkward_site.write_rows(staged_path, "page_visits", visits)
        (tmp_path / "feed" / staged_path.name).hardlink_to(staged_path)
        # The first call may return based on a file listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return collect_sorted_tuples(
            job.result().select("entry_page_id", "exit_page_id", "visit_count")
        )

    (tmp_path / "feed").mkdir()
    job = SurfSessions(spark, str(tmp_path / "job"))
    [query] = job.start(
        read_feed(spark, str(tmp_path / "feed"), "page_visits"),
        every="100 milliseconds",
    )
    try:
        assert ingest_visits(0, 60, 91) == [(0, 0, 1), (60, 60, 1), (91, 91, 1)]
        assert ingest_visits(30, 60) == [(0, 60, 3), (91, 91, 1)]
    finally:
        query.stop()


def test_live_in_degree(spark, awkward_tables, run_with_a_crash):
    links = read_stored_links(spark, awkward_tables)
    job = run_with_a_crash(
        lambda folder: LiveInDegree(spark, folder, links), "link_edits"
    )
    assert_matches_sql(job.result(), results_sql.LIVE_IN_DEGREE, awkward_tables)


def test_top_ten_is_published_once_per_batch(
    spark, awkward_tables, run_with_a_crash, tmp_path
):
    links = read_stored_links(spark, awkward_tables)
    titles = read_table(spark, awkward_tables, "page_titles")
    job = run_with_a_crash(
        lambda folder: TopTenRefresh(spark, folder, links, titles), "link_edits"
    )
    assert_matches_sql(job.result(), results_sql.TOP_TEN_REFRESH, awkward_tables)
    assert len(list(tmp_path.glob("job/reports/*"))) == 2
    assert job.reports.read(up_to=0).count() == 10
