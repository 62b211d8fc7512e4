"""Tests for shuffle volume across k-core decomposition iterations."""

from __future__ import annotations

from linkloom.operators.cores import core_numbers
from linkloom.operators.graph import LinkGraph
from tests import expectations
from tests.brute_force import LocalGraph
from tests.support import collect_rows
from tests.traffic import create_random_edges_df, capture_shuffle_metrics


def test_links_are_shuffled_once_regardless_of_core_number(spark):
    graph = LinkGraph.from_edges(create_random_edges_df(spark, 300, 12_000))
    with capture_shuffle_metrics(spark) as shuffle_metrics:
        actual = collect_rows(core_numbers(graph))
    expectations.core_numbers(actual, LocalGraph(collect_rows(graph.links)))
    assert 0 < shuffle_metrics.rows < 3 * graph.link_count
