"""Tests that the large-graph optimizations reduce shuffle bytes without changing results."""

from __future__ import annotations

import inspect

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from linkloom.incremental.triangle_counts import TriangleCounts
from linkloom.models.link_prediction import build_history_graph
from linkloom.models.spam import build_node_features
from linkloom.operators.clustering import community_signals
from linkloom.operators.degrees import undirected_edges
from linkloom.operators.graph import buckets_for_table
from linkloom.operators.paths import earliest_arrivals
from linkloom.operators.similarity import pair_overlaps
from linkloom.operators.suggestions import suggest_links
from linkloom.operators.temporal import compute_rolling_ranks, compute_volatility
from linkloom.plans.scratch import materialize
from tests.support import assert_same_rows, collect_rows, table
from tests.traffic import create_random_edges_df, capture_shuffle_metrics


@pytest.fixture(scope="module")
def edges(spark):
    """Return synthetic edges spanning ten days, in a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    timestamp = F.expr(
        "timestamp_seconds(1740787200 + pmod(xxhash64(src, dst), 864000))"
    )
    timestamped_edges = create_random_edges_df(session, 3_000, 30_000).withColumn(
        "timestamp", timestamp
    )
    return materialize(timestamped_edges.withColumn("day", F.to_date("timestamp")))


@pytest.fixture
def shuffled_share(edges, monkeypatch):
    """Return a function that measures a query's shuffle bytes on the large-graph path relative to the small-graph path.

    The function also asserts that both paths return the same rows.
    """

    def measure_shuffle_ratio(query_fn):
        with capture_shuffle_metrics(edges.sparkSession) as small_graph_metrics:
            expected = collect_rows(query_fn())
        monkeypatch.setattr("linkloom.operators.graph.LEAST_PACKED_ARCS", 0)
        with capture_shuffle_metrics(edges.sparkSession) as large_graph_metrics:
            assert_same_rows(collect_rows(query_fn()), expected)
        assert expected
        return large_graph_metrics.bytes / small_graph_metrics.bytes

    return measure_shuffle_ratio


def test_triangle_enumeration_shuffles_fewer_bytes(edges, shuffled_share):
    assert shuffled_share(lambda: community_signals(edges, 20, 0.5).summary) < 0.7


def test_volatility_shuffles_fewer_bytes(edges, shuffled_share):
    ranks = edges.selectExpr("src AS node", "double(length(dst)) AS rank").repartition(
        10, "dst"
    )
    ranks = materialize(ranks)
    assert (
        shuffled_share(lambda: compute_volatility(ranks, buckets_for_table(ranks)))
        < 0.7
    )


def test_rolling_ranks_shuffle_fewer_bytes(edges, shuffled_share):
    assert (
        shuffled_share(lambda: compute_rolling_ranks(edges, days=7, iterations=3)) < 0.3
    )


def test_link_prediction_overlaps_shuffle_fewer_bytes(edges, shuffled_share):
    pairs = materialize(
        create_random_edges_df(edges.sparkSession, 3_100, 8_000)
        .filter("src < dst")
        .toDF("u", "v")
        .distinct()
    )
    assert (
        shuffled_share(lambda: pair_overlaps(build_history_graph(edges), pairs)) < 0.5
    )


def test_link_suggestions_shuffle_fewer_bytes(edges, shuffled_share):
    assert (
        shuffled_share(lambda: suggest_links(edges, hub_degree=25, links_per_slice=28))
        < 0.6
    )


def test_earliest_arrivals_shuffle_fewer_bytes(edges, shuffled_share):
    watchlists = table(
        edges.sparkSession,
        [("a", "n1"), ("a", "n2"), ("b", "n3")],
        "list_name string, node_id string",
    )
    assert shuffled_share(lambda: earliest_arrivals(edges, watchlists)) < 0.6


@pytest.mark.parametrize("member, reached", [("0", 13), ("unknown", 0)])
def test_earliest_arrivals_preserve_microsecond_precision(
    spark, monkeypatch, member, reached
):
    monkeypatch.setattr("linkloom.operators.graph.LEAST_PACKED_ARCS", 0)
    start_micros = 2**57
    edge_rows = [
        (str(index), str(index + 1), start_micros + index) for index in range(13)
    ]
    edge_rows += [
        ("13", "too soon", start_micros + 12),
        ("13", "1", start_micros + 20),
        ("13", "0", start_micros + 20),
    ]
    timestamped_edges = table(
        spark, edge_rows, "src string, dst string, at bigint"
    ).withColumn("timestamp", F.timestamp_micros("at"))
    arrivals = earliest_arrivals(
        timestamped_edges,
        table(spark, [("a", member)], "list_name string, node_id string"),
    )
    assert_same_rows(
        collect_rows(arrivals.select("node", F.unix_micros("reached_at"))),
        [row[1:] for row in edge_rows[:reached]],
    )


def test_incremental_triangle_counts_shuffle_fewer_bytes(
    edges, shuffled_share, tmp_path_factory, monkeypatch
):
    monkeypatch.setattr("linkloom.incremental.triangle_counts.SMALL_BATCH_LINKS", 0)

    def run_incremental_update():
        counts = TriangleCounts(
            edges.sparkSession, str(tmp_path_factory.mktemp("counts"))
        )
        counts.create(edges.filter("day < '2025-03-09'"))
        counts.add(edges.filter("day > '2025-03-07'"))
        return counts.read()

    assert shuffled_share(run_incremental_update) < 0.6


def test_spam_features_shuffle_fewer_bytes(edges, shuffled_share):
    def build_exploded_features():
        return build_node_features(edges).select(
            "node", F.posexplode(vector_to_array(F.col("features")))
        )

    assert shuffled_share(build_exploded_features) < 0.5


def test_undirected_edges_shuffle_fewer_bytes(edges, shuffled_share):
    assert shuffled_share(lambda: undirected_edges(edges)) < 0.5
