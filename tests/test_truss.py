"""Tests for the k-truss peeling strategies and their shuffle volume."""

from __future__ import annotations

from itertools import combinations, pairwise

import pytest

from linkloom.operators.cores import k_truss
from linkloom.operators.graph import LinkGraph
from tests import brute_force
from tests.brute_force import LocalGraph
from tests.support import assert_same_rows, create_edges_df, collect_rows
from tests.traffic import capture_shuffle_metrics


def make_clique_with_fan_edges(clique_size):
    """Return the edges of a clique with an attached fan, which k-truss peels from both ends, two spokes at a time."""
    path_nodes = [f"r{index}" for index in range(7)]
    spokes = [(hub, node) for hub in ("k0", "k1") for node in path_nodes]
    return [
        *combinations([f"k{index}" for index in range(clique_size)], 2),
        *pairwise(path_nodes),
        *spokes,
    ]


@pytest.mark.parametrize(
    ("most_broadcast", "least_recount"), [(0, 0), (1_000, 0), (22, 1_000)]
)
def test_recount_and_cascade_strategies_match_brute_force(
    strained_spark, monkeypatch, most_broadcast, least_recount
):
    monkeypatch.setattr(
        "linkloom.operators.cores.MOST_BROADCAST_TRIANGLES", most_broadcast
    )
    monkeypatch.setattr(
        "linkloom.operators.cores.LEAST_RECOUNT_TRIANGLES", least_recount
    )
    pairs = make_clique_with_fan_edges(6)
    truss_df = k_truss(LinkGraph.from_edges(create_edges_df(strained_spark, pairs)))
    assert_same_rows(collect_rows(truss_df), brute_force.truss(LocalGraph(pairs), 3))


def test_small_cascade_does_not_shuffle_triangles(spark):
    pairs = make_clique_with_fan_edges(60)
    graph = LinkGraph.from_edges(create_edges_df(spark, pairs))
    with capture_shuffle_metrics(spark) as shuffle_metrics:
        truss_rows = collect_rows(k_truss(graph))
    assert_same_rows(truss_rows, brute_force.truss(LocalGraph(pairs), 3))
    assert 0 < shuffle_metrics.rows < sum(support for *_, support in truss_rows) / 3
