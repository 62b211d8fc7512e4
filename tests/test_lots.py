"""Tests that hash-bucketed aggregations and joins match their native Spark equivalents."""

from __future__ import annotations

import pytest

from linkloom.plans.lots import HashBuckets
from tests.support import assert_same_rows, collect_rows, table


@pytest.fixture(autouse=True)
def tiny_batches(monkeypatch):
    monkeypatch.setattr("linkloom.plans.bundles.CHUNK_BYTES", 1)
    monkeypatch.setattr("linkloom.plans.lots.ROWS_PER_BATCH", 2)
    monkeypatch.setattr("linkloom.plans.lots.MOST_LOT_ROWS", 0)


@pytest.fixture
def many(spark):
    rows = [
        ("a", 1, 5),
        ("a", 1, 5),
        ("a", 2, None),
        ("é", 1, -7),
        (None, 1, 1),
        ("", None, 2),
        ("z", 3, 2**62),
    ]
    return table(spark, rows, "name string, kind int, amount bigint")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_handles_duplicate_null_and_unmatched_keys(spark, many, how):
    rows = [
        ("a", 1, [1, 2]),
        ("a", 1, []),
        ("a", 1, None),
        ("é", 1, [3]),
        (None, 1, [4]),
        ("y", 9, [5]),
    ]
    lookup_df = table(spark, rows, "name string, kind int, others array<bigint>")
    join_keys = ["name", "kind"]
    for left, right in (
        (many, lookup_df),
        (many, lookup_df.limit(0)),
        (many.limit(0), lookup_df),
    ):
        assert_same_rows(
            collect_rows(HashBuckets(3).join(left, right, join_keys, how)),
            collect_rows(left.join(right, join_keys, how)),
        )


def test_aggregation_preserves_null_keys_and_null_sums(many):
    all_aggregations = {
        func_name: (func_name, "amount") for func_name in ("sum", "min", "max")
    }
    for aggregations in (all_aggregations, {}):
        assert_same_rows(
            *[
                collect_rows(buckets.totals(many, ["name", "kind"], **aggregations))
                for buckets in (HashBuckets(3), HashBuckets())
            ]
        )


def test_colocating_by_key_preserves_all_rows(many):
    assert_same_rows(
        collect_rows(HashBuckets(3).together(many, ["name"])), collect_rows(many)
    )
