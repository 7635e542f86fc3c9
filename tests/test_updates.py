"""Tests for table updates: merges are idempotent, order-independent, and safe to interrupt."""

from datetime import datetime, timezone

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from linkrank.jobs import dump_conversion, updates, updates_sql
from linkrank.operators import clicks, edits, recrawl
from linkrank.plans import lineage, skew
from linkrank.plans.lineage import store
from linkrank.session import scoped_settings
from linkrank.sources import versions
from linkrank.sources.dump import read_dump_lines
from linkrank.sources.tables import SCHEMAS, read_table, read_stored_links
from linkrank.sources.versions import KeyedTable, TableSet, VersionedFolder
from tests import awkward_site, brute_force
from tests.compare import assert_matches_sql, run_sql
from tests.frames import make_df, make_links_df, links_in, collect_sorted_tuples

SCHEMA = "id bigint, name string"


def run_and_check_idempotent(job, spark, data_dir, output_dir):
    """Run the job twice, assert that the rerun leaves the file listing unchanged, and return its result."""
    job(spark, data_dir, str(output_dir))
    first_run_files = sorted(output_dir.rglob("*"))
    result_df = job(spark, data_dir, str(output_dir))
    assert sorted(output_dir.rglob("*")) == first_run_files
    return result_df


def test_upsert_keeps_latest_row_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_LIVE_VERSIONS", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    assert table.read().isEmpty()
    table.upsert(make_df(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA))
    table.upsert(
        make_df(spark, [(2, None)], SCHEMA),
        deleted=make_df(spark, [(1,), (9,)], "id bigint"),
    )
    assert collect_sorted_tuples(table.read()) == [(2, None), (3, "c")]
    table.upsert(
        make_df(spark, [(4, "d")], SCHEMA), deleted=make_df(spark, [(3,)], "id bigint")
    )
    assert [version.number for version in table.versions.history()] == [2]
    table.upsert(make_df(spark, [(1, "back")], SCHEMA))
    table.upsert(make_df(spark, [(1, "replayed")], SCHEMA), version=3)
    assert collect_sorted_tuples(table.read()) == [(1, "back"), (2, None), (4, "d")]


def test_lookup_avoids_full_scan_of_each_version(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "reader bigint, id bigint",
        ["reader", "id"],
        lookup=["reader"],
    )
    for start_id in (0, 200_000):
        table.upsert(
            spark.range(start_id, start_id + 200_000, 1, 2).selectExpr(
                "id % 100000 AS reader", "id"
            )
        )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read(matching=make_df(spark, [(7,)], "reader bigint"))
        assert collect_sorted_tuples(matched_df) == [
            (7, start_id + 7) for start_id in range(0, 400_000, 100_000)
        ]
    leaves = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    rows_read = [
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    ]
    assert len(rows_read) == 3 and max(rows_read) <= 4 * versions.PAGE_ROWS


def test_failed_write_leaves_table_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(make_df(spark, [(1, "a")], SCHEMA))
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            spark.range(4).withColumn(
                "name", when(col("id") == 3, raise_error("stop")).otherwise("x")
            )
        )
    assert collect_sorted_tuples(table.read()) == [(1, "a")]
    table.upsert(make_df(spark, [(2, "b")], SCHEMA))
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]


def test_merge_edits_is_order_independent_and_idempotent(
    spark, awkward_tables, tmp_path
):
    table = edits.get_link_table(spark, f"{tmp_path}/current_links")
    table.upsert(
        edits.links_to_initial_states(read_stored_links(spark, awkward_tables))
    )
    edits_df = read_table(spark, awkward_tables, "link_edits")
    for batch_filter in ("day(edited_at) > 5", "day(edited_at) <= 5"):
        edits.merge_edits(table, edits_df.filter(batch_filter))
    assert_matches_sql(
        edits.filter_live_links(table.read()),
        updates_sql.APPLY_LINK_EDITS,
        awkward_tables,
    )

    merged_version = table.versions.latest()
    rerun_df = run_and_check_idempotent(
        updates.apply_link_edits, spark, awkward_tables, tmp_path
    )
    assert_matches_sql(rerun_df, updates_sql.APPLY_LINK_EDITS, awkward_tables)
    assert table.versions.latest() == merged_version
    invalid_count = edits_df.filter("dst IS NULL OR edit_kind = 'Add'").count()
    assert spark.read.parquet(f"{tmp_path}/unusable_edits").count() == invalid_count > 0


def test_merge_fetches_is_order_independent_and_idempotent(
    spark, awkward_tables, tmp_path
):
    table = VersionedFolder(spark, f"{tmp_path}/lines")
    recrawl.load_line_table(table, read_dump_lines(spark, awkward_tables))
    fetches_df = recrawl.parse_fetches(
        read_table(spark, awkward_tables, "recrawl_lines")
    )
    for batch_filter in ("day(fetched_at) > 20", "day(fetched_at) <= 20"):
        recrawl.merge_fetches(table, fetches_df.filter(batch_filter))
    merged_version = table.latest()

    rerun_df = run_and_check_idempotent(
        updates.merge_recrawled_lines, spark, awkward_tables, tmp_path
    )
    assert table.latest() == merged_version
    assert_matches_sql(rerun_df, updates_sql.MERGE_RECRAWLED_LINES, awkward_tables)
    faults = {
        row.fault
        for row in spark.read.parquet(f"{tmp_path}/unusable_fetches").collect()
    }
    assert {"blank", "bad_outcome"} <= faults


def test_refreshed_ranks_match_edited_graph(spark, awkward_tables, tmp_path):
    edited_links = [
        (row["src"], row["dst"])
        for row in run_sql(updates_sql.APPLY_LINK_EDITS, awkward_tables).to_pylist()
    ]
    pages_before = set(brute_force.get_pages(links_in(awkward_tables)))
    pages_after = set(brute_force.get_pages(edited_links))
    assert pages_before - pages_after and pages_after - pages_before

    ranks = dict(
        updates.refresh_rank_table(spark, awkward_tables, str(tmp_path)).collect()
    )
    assert ranks == pytest.approx(
        brute_force.compute_link_ranks(edited_links, iterations=200), rel=1e-3
    )
    first_version_df = VersionedFolder(spark, f"{tmp_path}/ranks").read(up_to=0)
    assert {row.page_id for row in first_version_df.collect()} == pages_before


@pytest.mark.parametrize(
    ("highest", "new_ids"), [(90, [91, 92]), (awkward_site.HIGHEST, [0, 1])]
)
def test_load_dump_preserves_existing_ids_and_survives_failed_write(
    spark, tmp_path, highest, new_ids
):
    """Dump pages 4 and 5 both match the outlinks of renamed stored page 40; the lower dump ID inherits its ID."""
    lines = ["1: 2 2 1", "4: 1 2 3", "5: 1 2 3", "2: 6", "not a line"]
    data_dir = awkward_site.write_tables(
        tmp_path / "tables",
        link_lines=[("links", offset, line) for offset, line in enumerate(lines)],
        title_lines=[
            ("titles", offset, title)
            for offset, title in enumerate(["A", "B", "C", "New name", "Twin"])
        ],
        page_titles=[
            (page_id, title, None)
            for page_id, title in {10: "A", 20: "B", 30: "C", 40: "Old name"}.items()
        ],
        page_links=[(40, dst, None) for dst in (10, 20, 30)] + [(highest, None, None)],
    )
    loaded_df = dump_conversion.load_dump_into_store(spark, data_dir, str(tmp_path))
    expected_matches = [
        (1, "title", 10, 3),
        (2, "title", 20, 1),
        (3, "title", 30, 0),
        (4, "links", 40, 3),
    ]
    assert collect_sorted_tuples(loaded_df) == [
        *expected_matches,
        (5, "new", None, 3),
        (6, "new", None, 0),
    ]
    assert spark.read.parquet(f"{tmp_path}/malformed_lines").count() == 1

    tables = TableSet(spark, str(tmp_path), dump_conversion.STORE_TABLES)
    with pytest.raises(SparkRuntimeException):
        failing_df = spark.range(1).select(raise_error("stop").cast("int"))
        tables.write(
            links=spark.range(1), retired_pages=spark.range(1), pages=failing_df
        )
    same_links_id, untitled_id = new_ids
    expected_links = [
        (10, 10),
        (10, 20),
        (10, 20),
        (20, untitled_id),
        *((src, dst) for src in (40, same_links_id) for dst in (10, 20, 30)),
    ]
    assert collect_sorted_tuples(tables.read("links")) == sorted(expected_links)
    assert collect_sorted_tuples(tables.read("pages").filter("dump_id > 4")) == [
        (same_links_id, 5, "Twin"),
        (untitled_id, 6, None),
    ]
    assert collect_sorted_tuples(tables.read("retired_pages")) == [(highest,)]


@pytest.fixture
def odd_dump(tmp_path):
    """Pages 4 and 5 share a title and match the outlinks of untitled stored page 40. Stored "Lost" has a null ID."""
    lines = ["4: 1 2 3 3 4", "4: 1", "5: 1 2 3", "6: 1 2", "1: 6 7", "7"]
    titles = {10: "A", 20: "B", 30: "C", 40: None, 50: "Gone", None: "Lost"}
    return awkward_site.write_tables(
        tmp_path / "tables",
        link_lines=[("links", offset, line) for offset, line in enumerate(lines)],
        title_lines=[
            ("titles", offset, title)
            for offset, title in enumerate(["A", "B", "C", "Twin", "Twin", "Lost"])
        ],
        page_titles=[(page_id, title, None) for page_id, title in titles.items()],
        page_links=[(40, dst, None) for dst in (10, 20, 30, 30, 40, None)]
        + [(None, 10, None)],
    )


def test_load_dump_scans_stored_links_once_for_pages_and_once_for_link_matching(
    spark, odd_dump, tmp_path, monkeypatch
):
    scan_calls = []

    def spy_on(module, name):
        original = getattr(module, name)

        def wrapper(df, *args):
            if any("page_links.parquet" in path for path in df.inputFiles()):
                scan_calls.append(name)
            return original(df, *args)

        monkeypatch.setattr(module, name, wrapper)

    spy_on(lineage, "_write_scratch")
    spy_on(skew, "sample_hot_keys")
    dump_conversion.load_dump_into_store(spark, odd_dump, str(tmp_path))
    assert scan_calls == ["_write_scratch"] * 2


@pytest.mark.parametrize(("broadcast_ids", "rows_per_piece"), [(100, 50_000), (0, 2)])
def test_load_dump_handles_nulls_and_duplicates(
    spark, odd_dump, tmp_path, monkeypatch, broadcast_ids, rows_per_piece
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_IDS", broadcast_ids)
    with scoped_settings(spark, {skew.ROWS_PER_PIECE_SETTING: rows_per_piece}):
        loaded_rows = collect_sorted_tuples(
            dump_conversion.load_dump_into_store(spark, odd_dump, str(tmp_path))
        )
    expected_matches = [
        (1, "title", 10, 2),
        (2, "title", 20, 0),
        (3, "title", 30, 0),
        (4, "links", 40, 6),
    ]
    assert loaded_rows == [
        *expected_matches,
        (5, "new", None, 3),
        (6, "title", None, 2),
        (7, "new", None, 0),
    ]
    tables = TableSet(spark, str(tmp_path), dump_conversion.STORE_TABLES)
    pages_df = (
        tables.read("pages").filter("dump_id > 3").select("dump_id", "page_id", "title")
    )
    assert collect_sorted_tuples(pages_df) == [
        (4, 40, "Twin"),
        (5, 51, "Twin"),
        (6, None, "Lost"),
        (7, 52, None),
    ]
    assert {row.page_id for row in tables.read("retired_pages").collect()} == {50, None}
    assert tables.read("links").count() == 13


def test_click_counts_materialize_stored_links_only_in_final_counts(spark, monkeypatch):
    row_counts = []

    def store_and_count(df):
        stored_df = store(df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(clicks, "store", store_and_count)
    noon = datetime(2025, 3, 3, 12, tzinfo=timezone.utc)
    visits_df = make_df(spark, [(1, None, 2, 1, noon, noon)], SCHEMAS["page_visits"])
    links_df = make_links_df(spark, [(1, dst) for dst in range(100)])
    counts_df = clicks.count_clicks_per_link(
        links_df, make_df(spark, [], SCHEMAS["link_edits"]), visits_df
    )
    assert collect_sorted_tuples(counts_df.select("dst", "click_share")) == [
        (dst, float(dst == 2)) for dst in range(100)
    ]
    assert row_counts == [1, 100]


def test_click_counts_handle_null_endpoints_null_timestamps_and_duplicates(spark):
    """Null timestamps sort first: such transitions precede all dated edits, and such edits precede all transitions."""
    t1, t2, t3 = (datetime(2025, 3, 3, hour, tzinfo=timezone.utc) for hour in (1, 2, 3))
    edit_rows = [
        (1, 2, "remove", t2),
        (3, 4, "remove", None),
        (5, 6, "add", t2),
        (5, 7, "add", t2),
    ]
    edit_rows += [
        (5, 7, "remove", t2),
        (None, 2, "add", t1),
        (5, None, "add", t1),
        (5, 8, None, t1),
    ]
    transitions = [
        (1, 2, None),
        (1, 2, t1),
        (1, 2, t2),
        (3, 4, None),
        (5, 6, t1),
        (5, 6, t3),
        (5, 7, t2),
    ]
    transitions += [(1, None, t1), (None, 2, t1)]
    edits_df = make_df(
        spark,
        [(edit_id, *edit, t3) for edit_id, edit in enumerate(edit_rows)],
        SCHEMAS["link_edits"],
    )
    visit_rows = [
        (visit_id, None, dst, src, ts, t3)
        for visit_id, (src, dst, ts) in enumerate(transitions)
    ]
    links_df = make_links_df(spark, [(1, 2), (1, 2), (1, 1), (3, 4), (None, 2)])
    visits_df = make_df(spark, visit_rows * 2, SCHEMAS["page_visits"])
    counts_df = clicks.count_clicks_per_link(
        links_df, edits_df.union(edits_df), visits_df
    )
    assert collect_sorted_tuples(
        counts_df.withColumn("last_clicked_at", F.hour("last_clicked_at"))
    ) == [
        (1, 1, 0, 0, None, 0.0),
        (1, 2, 2, 1, 1, 1.0),
        (3, 4, 0, 1, None, None),
        (5, 6, 1, 1, 3, 1.0),
        (5, 7, 0, 1, None, 0.0),
    ]
