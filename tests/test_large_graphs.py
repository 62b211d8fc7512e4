"""Tests that force the large-graph code paths to run on small edge-case graphs."""

from __future__ import annotations

import inspect
from datetime import date

import pytest
from pytest import approx
from linkloom.operators.modularity import modularity_hierarchy
from linkloom.operators.temporal import compute_daily_ranks
from linkloom.plans.arcs import Arcs
from tests import brute_force
from tests.support import assert_same_rows, create_edges_df, collect_rows, table

JOBS_WITH_SQL = [
    "pagerank_warm_start",
    "daily_pagerank_refresh",
]


@pytest.fixture
def packed(monkeypatch):
    monkeypatch.setattr("linkloom.operators.graph.LEAST_PACKED_ARCS", 0)


@pytest.fixture
def no_row_loop(packed, monkeypatch):
    monkeypatch.setattr(
        Arcs, "send", lambda *_, **__: pytest.fail("a row was sent along every arc")
    )


def test_daily_ranks_are_distributed_when_day_exceeds_task_limit(
    spark, packed, monkeypatch
):
    monkeypatch.setattr("linkloom.operators.rank_groups.MOST_GROUP_BYTES", 50)
    pairs_by_day = {
        date(2025, 3, 1): "ab ab bc".split(),
        date(2025, 3, 2): "ab ac bd da ea".split(),
    }
    edges = table(
        spark,
        [(*pair, day) for day in pairs_by_day for pair in pairs_by_day[day]],
        "src string, dst string, day date",
    )
    ranks = {
        day: brute_force.pagerank_steps(pairs, "".join(pairs), 2)[-1]
        for day, pairs in pairs_by_day.items()
    }
    assert_same_rows(
        collect_rows(compute_daily_ranks(edges, 2)),
        [(day, *node_rank) for day in pairs_by_day for node_rank in ranks[day].items()],
    )


def test_packed_modularity_finds_same_communities_without_per_message_rows(
    spark, request
):
    edges = create_edges_df(spark, "ab bc ca cd de ef fd fg gh hi ig ia xy")
    expected = collect_rows(modularity_hierarchy(edges, least_gain=0.05))
    request.getfixturevalue("no_row_loop")
    assert_same_rows(
        collect_rows(modularity_hierarchy(edges, least_gain=0.05)), expected
    )
