"""Tests for the query plan properties that scalability depends on."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, size, spark_partition_id

from linkrank.functions.ordering import rounded_sort_key
from linkrank.operators.pagerank import RankLoop, line_loop, build_unweighted_ranking
from linkrank.operators.report import top_k
from linkrank.plans.adjacency import LOOP_SETTINGS, adjacency
from linkrank.plans.lineage import scratch_scope, get_shared_folder, store
from linkrank.plans.numbering import forward_fill, number_rows, top_per_group
from linkrank.plans.propagation import Propagation
from linkrank.plans.skew import ROWS_PER_PIECE_SETTING, broadcast_if_small, skew_join
from linkrank.session import scoped_settings
from linkrank.sources import text
from linkrank.sources.dump import MalformedLinkError, read_links
from linkrank.sources.folders import exists
from linkrank.sources.tables import read_stored_links
from tests import awkward_site, brute_force
from tests.frames import make_df, make_lines_df, make_links_df, collect_sorted_tuples

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def get_max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_shuffle_row_counts(node):
    """Return the number of rows written by each shuffle in an executed plan."""
    node_counts = (
        [node.metrics().apply("shuffleRecordsWritten").value()]
        if node.nodeName() == "Exchange"
        else []
    )
    children = node.children()
    return node_counts + [
        count
        for i in range(children.size())
        for count in get_shuffle_row_counts(children.apply(i))
    ]


def test_each_iteration_adds_one_shuffle_over_cached_links(
    spark, small_tables, plan_of
):
    with adjacency(read_stored_links(spark, small_tables)) as graph:
        loop = RankLoop(graph, graph.pages, [build_unweighted_ranking(graph)])
        short_plan = plan_of(loop.plan(loop.start(), 2))
        long_plan = plan_of(loop.plan(loop.start(), 5))
    for node in (
        "ENSURE_REQUIREMENTS",
        "InMemoryTableScan",
        "ShuffledHashJoin",
        "partial_sum",
    ):
        assert long_plan.count(node) - short_plan.count(node) == 3
    assert not any(
        node in long_plan for node in ("Broadcast", "Sort", "Python", "SinglePartition")
    )


def test_late_iteration_shuffles_only_the_frontier(spark):
    """Labels keep propagating along a chain long after the other 20,000 pages have converged."""
    links = spark.range(20_100).selectExpr(
        "id AS src", "if(id < 100, id + 1, id) AS dst"
    )
    update = {"label": least("label", "heard"), "active": col("heard") < col("label")}
    with adjacency(links) as graph:
        propagation = Propagation(graph, {"heard": F.min("label")}, update)
        state = propagation.settle(
            graph.pages.selectExpr("page_id", "page_id AS label", "true AS active"), 15
        )
        updates_df = propagation.step(state.filter("active"), state)
        assert state.count() == 20_100 and 0 < len(updates_df.collect()) < 100
    [shuffled_row_count] = get_shuffle_row_counts(
        updates_df._jdf.queryExecution().executedPlan()
    )
    assert shuffled_row_count < 200


def test_dump_lines_remain_arrays_and_are_shuffled_once(spark, monkeypatch, plan_of):
    plans = []
    monkeypatch.setattr(
        "linkrank.plans.adjacency.store",
        lambda df: plans.append(plan_of(df)) or store(df),
    )
    lines = make_lines_df(
        spark, [(1, list(range(1_000))), *[(2, [1, 1])] * 500, (3, [])]
    )
    with scoped_settings(spark, {ROWS_PER_PIECE_SETTING: 100}), line_loop(
        lines, {"page_rank": None}
    ) as loop:
        messages_df = loop.sent(loop.start(), "src", size("dsts").alias("size"))
        assert collect_sorted_tuples(
            messages_df.groupBy("src").agg(F.count("*"), F.max("size"))
        ) == [(1, 1_000, 100), (2, 1_000, 2)]
    assert "slice" in plans[-1] and "hashpartitioning" not in plans[-1]


def test_locating_malformed_line_sorts_only_nearby_lines(spark, tmp_path, monkeypatch):
    sorted_row_counts = []
    locate_lines = text.locate_lines
    monkeypatch.setattr(
        text,
        "locate_lines",
        lambda df: sorted_row_counts.append(df.count()) or locate_lines(df),
    )
    (tmp_path / "links.txt").write_bytes(
        b"1: 2\r\n" * 20_000 + b"bad\n" + b"1: 2\n" * 20_000
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 50_000}):
        with pytest.raises(MalformedLinkError, match="byte 120000"):
            read_links(spark, str(tmp_path))
    assert sorted_row_counts[0] < 500


def test_ranks_are_correct_after_cache_eviction(spark):
    links = awkward_site.links()
    with adjacency(make_links_df(spark, links)) as graph:
        loop = RankLoop(graph, graph.pages, [build_unweighted_ranking(graph)])
        intermediate_ranks = loop.run(2)
        spark.catalog.clearCache()
        ranks = dict(
            loop.advance(intermediate_ranks, 2).select("page_id", "page_rank").collect()
        )
    assert ranks == pytest.approx(brute_force.compute_link_ranks(links, 4))


def test_adjacency_restores_config_and_unpersists_on_error(spark):
    conf_keys = [*LOOP_SETTINGS, "spark.sql.shuffle.partitions"]
    original_values = [spark.conf.get(key) for key in conf_keys]
    with pytest.raises(KeyError), adjacency(make_links_df(spark, [(1, 2)])) as graph:
        assert graph.lists.storageLevel.useMemory
        raise KeyError
    assert [spark.conf.get(key) for key in conf_keys] == original_values
    assert not graph.lists.storageLevel.useMemory


def test_hub_adjacency_list_is_split_into_bounded_chunks(spark):
    links = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS src", "if(id % 2 = 0, 1, id) AS dst"
    )
    with scoped_settings(spark, {ROWS_PER_PIECE_SETTING: 100}), adjacency(
        links
    ) as graph:
        max_chunk_size, total_links = graph.lists.selectExpr(
            "max(size(dsts))", "sum(size(dsts) * copies)"
        ).first()
        assert max_chunk_size <= 100 and total_links == 9_000
        assert get_max_partition_fraction(graph.lists.filter("src = 0")) < 0.8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_distributes_hot_key_and_matches_regular_join(spark, how):
    skewed_df = spark.range(30_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 5 THEN id END AS key", "id"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS fact")
    with scoped_settings(spark, SHUFFLE_JOIN_CONF | {ROWS_PER_PIECE_SETTING: 300}):
        joined_df = skew_join(skewed_df, lookup_df, "key", how)
        assert get_max_partition_fraction(joined_df) < 0.25
        assert (
            joined_df.orderBy("id").collect()
            == skewed_df.join(lookup_df, "key", how).orderBy("id").collect()
        )


def test_broadcast_threshold_accounts_for_rows_and_columns(spark, monkeypatch, plan_of):
    monkeypatch.setattr("linkrank.plans.skew.MAX_BROADCAST_IDS", 100)
    lookup_dfs = [
        spark.range(100),
        spark.range(101),
        spark.range(100).withColumn("other", col("id")),
    ]
    with scoped_settings(spark, SHUFFLE_JOIN_CONF):
        plans = [
            plan_of(spark.range(1_000).join(broadcast_if_small(df), "id"))
            for df in lookup_dfs
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False, False]


def test_rows_are_numbered_across_range_partitions(spark):
    df = spark.range(3_000).selectExpr("least(id % 5, 2) AS team", "id")
    with scoped_settings(spark, SHUFFLE_JOIN_CONF):
        global_df = number_rows(df, [desc("id")], "place")
        by_team_df = number_rows(df, ["id"], "place", ["team"], "size")
        assert get_max_partition_fraction(global_df) < 0.25
    assert global_df.filter("place <> 3000 - id").isEmpty()
    teams = brute_force.build_adjacency(collect_sorted_tuples(df))
    expected = [
        (team, id_, row_num, len(ids))
        for team, ids in teams.items()
        for row_num, id_ in enumerate(ids, 1)
    ]
    assert collect_sorted_tuples(by_team_df) == expected


def test_forward_fill_crosses_partitions_but_not_groups(spark, plan_of):
    """Group 1 spans most range partitions, so several of them contain only null values."""
    values = {3: 30, 40: 400, 650: 6_500, 880: 8_800}
    group_by_pos = {
        pos: 0 if pos < 20 else 1 if pos < 700 else 2 if pos < 850 else 3
        for pos in range(1_000)
    }
    rows = [(group, pos, values.get(pos)) for pos, group in group_by_pos.items()]
    input_df = make_df(
        spark, [*rows, (None, 0, 1), (None, 1, None)], "g int, at int, value int"
    )
    with scoped_settings(spark, SHUFFLE_JOIN_CONF):
        filled_df = forward_fill(input_df, ["at"], "value", within=["g"])
        assert "SortMergeJoin" not in plan_of(filled_df)
        actual = collect_sorted_tuples(filled_df)
    prior_values = {
        pos: [values[i] for i in values if i <= pos and group_by_pos[i] == g]
        for g, pos, _ in rows
    }
    assert actual == [
        (group, pos, prior_values[pos][-1] if prior_values[pos] else None)
        for group, pos, _ in rows
    ]


def test_limits_apply_before_the_shuffle(spark, plan_of):
    ranks = spark.range(100).selectExpr(
        "id AS page_id", "1 / (id + 1) AS page_rank", "id % 2 AS topic"
    )
    assert "TakeOrderedAndProject" in plan_of(top_k(ranks))
    assert "row_number(), 3, Partial" in plan_of(
        top_per_group(ranks, ["topic"], ["page_rank"], 3)
    )


def test_read_links_avoids_shuffle_when_byte_offsets_are_unused(
    spark, tmp_path, plan_of
):
    (tmp_path / "links.txt").write_text("1: 2\n")
    assert "Exchange" not in plan_of(
        read_links(spark, str(tmp_path)).select("src", "dsts")
    )


def test_rounded_sort_key_orders_by_nine_significant_digits(spark):
    magnitudes = [
        1e-300,
        1e-9,
        0.000999999999,
        0.0009999999999,
        0.001,
        0.1 + 0.2,
        0.3,
        9.99999999,
        9.999999999,
        10.0,
        1e17,
    ]
    scores = sorted([0.0, *magnitudes, *(-magnitude for magnitude in magnitudes)])
    keys = [
        key
        for (key,) in make_df(spark, zip(scores), "score double")
        .select(rounded_sort_key("score"))
        .collect()
    ]
    rounded = [f"{score:.8e}" for score in scores]
    assert keys == sorted(keys)
    assert [keys.index(key) for key in keys] == [
        rounded.index(value) for value in rounded
    ]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    before_df = store(spark.range(3))
    with scratch_scope():
        scoped_files = store(before_df).inputFiles()
    after_df = store(before_df)
    assert scoped_files and not any(exists(spark, path) for path in scoped_files)
    assert before_df.count() == after_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
