"""Tests for shuffle volume and pivot batching in betweenness centrality."""

from __future__ import annotations

from pytest import approx

from linkloom.operators.betweenness import betweenness
from linkloom.operators.graph import LinkGraph
from linkloom.plans.grid import Grid
from tests import brute_force
from tests.brute_force import LocalGraph
from tests.support import collect_as_dict, collect_rows
from tests.traffic import create_random_edges_df, capture_shuffle_metrics


def test_searches_do_not_shuffle_a_row_per_node_pivot_pair(spark):
    graph = LinkGraph.from_edges(create_random_edges_df(spark, 2_000, 20_000))
    with capture_shuffle_metrics(spark) as shuffle_metrics:
        assert len(collect_rows(betweenness(graph))) == graph.node_count
    assert 0 < shuffle_metrics.rows < 8 * graph.link_count


def test_batched_pivots_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(Grid, "batches_for", lambda grid, lanes: 2)
    edges = create_random_edges_df(spark, 20, 80)
    result_df = betweenness(LinkGraph.from_edges(edges)).select("node", "betweenness")
    assert collect_as_dict(result_df) == approx(
        brute_force.betweenness(LocalGraph(collect_rows(edges)))
    )
