"""Tests for the shared query plan helpers and the plan properties that matter on a cluster."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from linkloom.errors import InputError
from linkloom.operators.graph import Digraph, LinkGraph
from linkloom.plans.arcs import Arcs
from linkloom.plans.frontier import propagate_minimum
from linkloom.plans.hot_keys import HotKeys, with_group_totals
from linkloom.plans.ranking import top_k_per_group, with_rank_counts
from linkloom.plans.scratch import (
    LoopState,
    get_checkpoint_root,
    materialize,
    scratch_scope,
)
from linkloom.queries.preparation import node_degrees
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    create_edges_df,
    get_physical_plan,
    collect_rows,
    table,
)


def create_skewed_df(spark, num_rows=6_000):
    """Create an (id, key) DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(num_rows, numPartitions=4).withColumn("key", key)


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def get_max_partition_fraction(df):
    partition_sizes = collect_as_dict(
        df.groupBy(F.spark_partition_id()).count()
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(strained_spark, how):
    skewed_df = create_skewed_df(strained_spark, 90)
    lookup_df = table(
        strained_spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (-1, "e")],
        "key bigint, value string",
    )
    hot_keys = HotKeys.of(skewed_df, ["key"])
    assert len(hot_keys.salts) == 1
    assert_same_rows(
        collect_rows(hot_keys.join(skewed_df, lookup_df, ["key"], ["id"], how)),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_salted_join_rejects_join_types_that_would_duplicate_rows(spark):
    with pytest.raises(ValueError, match="right"):
        HotKeys({1: 4}).join(
            create_skewed_df(spark), create_skewed_df(spark), ["key"], ["id"], "right"
        )


def test_salting_reduces_partition_skew(strained_spark):
    skewed_df = create_skewed_df(strained_spark)
    salted_df = HotKeys.of(skewed_df, ["key"]).spread(skewed_df, ["key"], ["id"])
    assert get_max_partition_fraction(skewed_df.repartition(16, "key")) > 1 / 3
    assert get_max_partition_fraction(salted_df.repartition(16, "key", "salt")) < 1 / 7


def test_hot_key_count_is_bounded_by_partition_count(strained_spark):
    df = strained_spark.range(10_000).withColumn("key", F.col("id") % 100)
    assert len(HotKeys.of(df, ["key"]).salts) == 4


def test_salt_count_is_proportional_to_key_frequency(strained_spark):
    keys = [
        key for key, row_count in enumerate([5, 6, 20, 900]) for _ in range(row_count)
    ]
    df = table(strained_spark, enumerate(keys), "id int, key int")
    hot_keys = HotKeys.of(df, ["key"])
    replicated_df = hot_keys.replicate(df.select("key").distinct(), ["key"])
    assert collect_as_dict(replicated_df.groupBy("key").count()) == {
        0: 1,
        1: 2,
        2: 8,
        3: 16,
    }
    assert hot_keys.spread(df, ["key"], ["id"]).join(
        replicated_df, ["key", "salt"]
    ).count() == len(keys)


@pytest.mark.parametrize("row_count", [None, 5])
def test_group_totals(strained_spark, row_count):
    totals = with_group_totals(
        create_skewed_df(strained_spark, 5),
        ["key"],
        ["id"],
        row_count,
        total=F.sum("id"),
    )
    assert collect_as_dict(totals.select("id", "total")) == {
        0: 3,
        1: 1,
        2: 2,
        3: 3,
        4: 4,
    }


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(create_skewed_df(spark), ["key"], [F.desc("id")], 2)
    assert get_physical_plan(top_k_df).index("Exchange") < get_physical_plan(
        top_k_df
    ).index("2, Partial")
    assert collect_as_dict(top_k_df.filter("key = 0").select("position", "id")) == {
        1: 5_997,
        2: 5_994,
    }


def test_top_k_per_group_with_large_k(spark):
    top_k_df = top_k_per_group(create_skewed_df(spark), ["key"], ["id"], 1_500).filter(
        "key = 0"
    )
    assert collect_as_dict(top_k_df.select("position", "id")) == {
        index + 1: 3 * index for index in range(1_500)
    }


def test_rank_counts_across_range_buckets_and_ties(strained_spark):
    keys = [-(2**40), -1, 0, 1, 2**20 - 1, 2**20, 2**20, 2**50, *[7] * 20]
    rank_counts = with_rank_counts(
        table(strained_spark, enumerate(keys), "id int, key bigint"), "key", ["id"]
    )
    expected = [
        (key, sum(k < key for k in keys), sum(k > key for k in keys)) for key in keys
    ]
    assert_same_rows(
        collect_rows(rank_counts.select("key", "key_below", "key_above")), expected
    )


def test_iteration_shuffles_state_but_not_arcs(spark):
    graph = Digraph(create_edges_df(spark, "ab bc ca"))
    with graph.arcs() as arcs:
        messages = arcs.send(graph.nodes.select("id"))
        join_plan, *_ = get_physical_plan(messages).partition("InMemoryRelation")
        assert "ShuffledHashJoin" in join_plan and "Exchange" not in join_plan
        assert messages.count() == 3


@pytest.mark.parametrize(
    ("most_bytes", "join"), [(1_000, "ShuffledHashJoin"), (10, "SortMergeJoin")]
)
def test_nodes_are_hash_joined_only_within_size_limit(
    strained_spark, monkeypatch, most_bytes, join
):
    monkeypatch.setattr("linkloom.operators.graph.LEAST_HASH_JOIN_NODES", 1)
    monkeypatch.setattr("linkloom.operators.graph.MOST_HASH_JOIN_BYTES", most_bytes)
    graph = LinkGraph.from_edges(
        create_edges_df(strained_spark, [("a", leaf) for leaf in "bcdefgh"])
    )
    degrees = graph.at_ends(graph.links, "degree").select("v", "u_degree", "v_degree")
    assert get_physical_plan(degrees).count(join) == 2
    assert collect_as_dict(degrees) == dict.fromkeys("bcdefgh", (7, 1))


def test_hub_arcs_are_salted_and_unpersisted_on_exit(strained_spark):
    edges = create_skewed_df(strained_spark).select(
        F.col("key").alias("src"), F.col("id").alias("dst")
    )
    with Arcs(edges, HotKeys.of(edges, ["src"]), 6_000, 0) as arcs:
        messages = arcs.send(strained_spark.range(1))
        assert messages.count() == 2_000 and get_max_partition_fraction(messages) < 0.5
    assert "InMemoryRelation" not in get_physical_plan(
        arcs.send(strained_spark.range(1))
    )


def test_partition_count_scales_with_state_size(spark):
    graph = Digraph(create_edges_df(spark, "ab ba"))
    assert (
        graph.arcs(state_bytes=8).partitions <= 4
        and graph.arcs(state_bytes=1 << 30).partitions > 32
    )


def test_only_frontier_nodes_are_joined_with_arcs(spark):
    edges = table(spark, [(0, 1), (1, 2), (1, 3)], "src bigint, dst bigint")
    state = materialize(
        table(spark, [(0, False), (1, True), (3, True)], "id bigint, improved boolean")
    )
    with Arcs(edges, HotKeys(), 3, 0) as arcs:
        result = arcs.send_and_keep(state, F.col("improved")).select("id", "stays")
        plan_above_join, _, plan_below_join = get_physical_plan(result).partition(
            "RightOuter, BuildRight\n"
        )
        assert "improved" not in plan_above_join and re.search(
            r"Filter \(stays\S+ OR improved", plan_below_join
        )
        assert_same_rows(
            collect_rows(result),
            [(0, True), (1, True), (3, True), (2, False), (3, False)],
        )


def test_later_iterations_shuffle_only_the_frontier(spark, monkeypatch):
    star_size = 20_000
    tail_length = 24
    original_advance = LoopState.advance
    shuffle_counts = []
    star = spark.range(1, star_size).select(
        F.lit(0).cast("long").alias("src"), F.col("id").alias("dst")
    )
    chain = spark.range(star_size + tail_length).select("id", F.col("id") + 1)
    back_edge = table(spark, [(star_size + tail_length, 5)], "src bigint, dst bigint")

    def count_shuffled_rows():
        context = spark._jsc.sc()
        tracker = spark.sparkContext.statusTracker()
        context.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, context.statusTracker().getJobIdsForTag("hops"))
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        return sum(
            context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )

    def advance_and_measure(state, rows, **metrics):
        spark.sparkContext.addJobTag("hops")
        observed_metrics = original_advance(state, rows, **metrics)
        spark.sparkContext.removeJobTag("hops")
        shuffle_counts.append(count_shuffled_rows() - sum(shuffle_counts))
        return observed_metrics

    monkeypatch.setattr(LoopState, "advance", advance_and_measure)
    with Arcs(star.union(chain).union(back_edge), HotKeys(), 2 * star_size, 0) as arcs:
        hops = propagate_minimum(
            arcs, table(spark, [(0, 0)], "id bigint, value int"), F.col("value") + 1
        )
    assert collect_as_dict(hops) == {
        node: max(node - star_size + 2, min(node, 1))
        for node in range(star_size + tail_length + 1)
    }
    assert (
        shuffle_counts[0] > star_size
        and len(shuffle_counts) > 4
        and 0 < max(shuffle_counts[2:]) < 20 * tail_length
    )


def test_edge_scan_prunes_columns_and_pushes_down_filters(spark, odd_folder):
    plan = get_physical_plan(node_degrees(spark, odd_folder))
    assert "ReadSchema: struct<src:string,dst:string>" in plan
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst), Not(EqualTo(src,))" in plan


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    files = get_input_files(materialize(spark.range(3)))
    assert files and all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_deletes_only_its_own_files(spark):
    existing_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = get_input_files(materialize(spark.range(3)))
    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert existing_df.count() == 3


def test_loop_state_retains_input_and_latest_checkpoint(spark):
    initial_df = materialize(spark.range(3))
    state = LoopState(initial_df)
    state.advance(state.rows.withColumn("id", F.col("id") + 1))
    superseded_files = get_input_files(state.rows)
    assert state.advance(
        state.rows.withColumn("id", F.col("id") + 1), total=F.sum("id")
    ) == {"total": 9}
    assert not any(file.exists() for file in superseded_files)
    assert (initial_df.count(), state.rows.count()) == (3, 3)
