"""Tests that incremental updates are idempotent and tolerate out-of-order batches and interrupted writes."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pytest import approx
from linkloom.incremental.batches import split_into_batches
from linkloom.incremental.node_list import NodeList
from linkloom.incremental.pair_table import PairTable
from linkloom.incremental.triangle_counts import TriangleCounts
from linkloom.sources.filesystem import FileSystem
from linkloom.streaming.feed import FEED_SCHEMA
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    create_edges_df,
    collect_rows,
    table,
)

EARLY = datetime(2025, 3, 1)
LATE = datetime(2025, 3, 2)
EDGE_PAIRS = "ab bc ca cd ab"


@pytest.fixture
def stopped(monkeypatch):
    """Return a helper that runs a function and interrupts it after it writes its rows but before it commits them."""

    def raise_interrupted(*_):
        raise InterruptedError

    def run_interrupted(func, *args):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(FileSystem, "publish_text", raise_interrupted)
            func(*args)

    return run_interrupted


def test_batches_cover_the_backlog_in_order(spark):
    batches = [
        sorted(collect_rows(batch))
        for batch in split_into_batches(spark.range(30), "id", 3)
    ]
    assert [len(batch) for batch in batches] == [10, 10, 10]
    assert [row_id for batch in batches for (row_id,) in batch] == list(range(30))


@pytest.mark.parametrize("recent_share", [0, 100])
def test_pair_table_counts_each_event_once(
    spark, tmp_path, stopped, monkeypatch, recent_share
):
    monkeypatch.setattr(
        "linkloom.incremental.pair_table.MOST_RECENT_SHARE", recent_share
    )
    pairs = PairTable(spark, str(tmp_path))
    pairs.create(
        table(spark, [("a", "b", None)], "src string, dst string, timestamp timestamp")
    )
    first = (1, "a", "b", LATE, LATE)
    second = (2, "a", "b", EARLY, LATE)
    third = (3, "b", "a", None, EARLY)
    stopped(pairs.merge, table(spark, [first], FEED_SCHEMA))
    pairs = PairTable(spark, str(tmp_path))
    assert collect_rows(pairs.read()) == [("a", "b", 1, 0, None, None)]
    for batch in ([first, first, second], [second, third], [second, third]):
        pairs.merge(table(spark, batch, FEED_SCHEMA))
    assert_same_rows(
        collect_rows(pairs.read()),
        [("a", "b", 3, 2, EARLY, LATE), ("b", "a", 1, 1, None, None)],
    )


def test_late_arriving_upsert_does_not_restore_deleted_node(spark, tmp_path):
    nodes = NodeList(spark, str(tmp_path))
    nodes.create(
        table(
            spark,
            [("a", "shop", "x"), ("b", "shop", "x")],
            "node_id string, type string, region string",
        )
    )
    schema = "change_id bigint, node_id string, op string, type string, region string, changed_at timestamp"
    deletion = [(1, "a", "delete", None, None, LATE)]
    upserts = [
        (2, "a", "upsert", "group", "y", EARLY),
        (3, "b", "upsert", None, None, EARLY),
    ]
    for batch in (deletion, upserts, upserts):
        nodes.merge(table(spark, batch, schema))
    assert collect_rows(nodes.read()) == [("b", None, None, EARLY)]


def test_triangle_with_multiple_new_links_is_counted_once(spark, tmp_path):
    counts = TriangleCounts(spark, str(tmp_path))
    counts.create(create_edges_df(spark, "ab bc ca"))
    for _ in range(2):
        counts.add(create_edges_df(spark, "ba da db xy yz zx xz"))
    assert collect_as_dict(counts.read()) == {
        **dict.fromkeys("ab", (3, 2)),
        **dict.fromkeys("cdxyz", (2, 1)),
    }
