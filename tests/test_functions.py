"""Tests for timestamp and numeric column expressions."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from linkloom.functions.numbers import clustering_coefficient, rounded_sort_key
from linkloom.functions.times import parse_timestamp, utc_day
from tests.odd_tables import INVALID_TIMESTAMPS
from tests.support import collect_as_dict, table

PARSEABLE_TIMESTAMPS = {
    "2025-03-04": datetime(2025, 3, 4),
    "  2025-03-04 23:59:59 ": datetime(2025, 3, 4, 23, 59, 59),
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "2025-03-04T01:02:03.9999999Z": datetime(2025, 3, 4, 1, 2, 3, 999_999),
    "2025-03-04T01:00:00+05:30": datetime(2025, 3, 3, 19, 30),
    "2024-02-29 20:00:00.5-08:00": datetime(2024, 3, 1, 4, 0, 0, 500_000),
    "1969-12-31 23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500_000),
}


def evaluate(spark, expression, values, value_type="string"):
    df = table(spark, [(value,) for value in values], f"value {value_type}")
    return collect_as_dict(df.select("value", expression.alias("result")))


def test_timestamps_parse_as_utc_in_any_session_timezone(strained_spark):
    assert (
        evaluate(strained_spark, parse_timestamp(F.col("value")), PARSEABLE_TIMESTAMPS)
        == PARSEABLE_TIMESTAMPS
    )


def test_utc_day_ignores_session_timezone(strained_spark):
    days = evaluate(
        strained_spark, utc_day(parse_timestamp(F.col("value"))), PARSEABLE_TIMESTAMPS
    )
    assert days == {
        text: timestamp.date() for text, timestamp in PARSEABLE_TIMESTAMPS.items()
    }
    assert days["1969-12-31 23:59:59.5"] == date(1969, 12, 31)


def test_invalid_timestamps_parse_as_null(spark):
    texts = [None, *INVALID_TIMESTAMPS]
    assert evaluate(spark, parse_timestamp(F.col("value")), texts) == dict.fromkeys(
        texts
    )


def test_rounded_sort_key_orders_by_nine_significant_digits(spark):
    rng = random.Random(0)
    centres = [1.0, 1e-4, 1e-15, *[10 ** rng.uniform(-14, 2) for _ in range(50)]]
    values = sorted(
        {
            0.0,
            *[
                centre * (1 + step * 3.7e-10)
                for centre in centres
                for step in range(-20, 20)
            ],
        }
    )
    keys = evaluate(spark, rounded_sort_key("value"), values, "double")
    for low, high in zip(values, values[1:]):
        assert keys[low] <= keys[high]
        assert (keys[low] == keys[high]) == (f"{low:.8e}" == f"{high:.8e}")


def test_clustering_coefficient_at_extreme_degrees(spark):
    coefficients = evaluate(
        spark, clustering_coefficient(F.lit(1), "value"), [0, 1, 2, 2**40], "bigint"
    )
    assert coefficients == pytest.approx(
        {0: 0.0, 1: 0.0, 2: 1.0, 2**40: 2.0**-79}, abs=0, rel=1e-9
    )
