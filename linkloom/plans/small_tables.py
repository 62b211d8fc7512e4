"""Helpers for small tables, such as run records and single-row summaries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values as literals, so that reading it needs no Python worker."""
    values = F.array(*[F.struct(*[F.lit(value) for value in row]) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(values.cast(f"array<struct<{schema}>>"))
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    union_df = union_by_name(*summaries)
    return union_df.agg(*[F.max(name).alias(name) for name in union_df.columns])
