"""Shared test helpers for creating DataFrames, collecting rows and comparing them with a float tolerance."""

from __future__ import annotations

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.sources.tables import REQUIRED_COLUMNS


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema. Naive datetimes are treated as UTC."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_edges_df(
    spark: SparkSession, pairs: str | Iterable[Sequence[str]]
) -> DataFrame:
    """Create a (src, dst) edge DataFrame from pairs, or from a string such as 'ab bc' for single-letter IDs."""
    return table(
        spark,
        pairs.split() if isinstance(pairs, str) else pairs,
        "src string, dst string",
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(_normalize_value(value) for value in row) for row in zip(*columns)]


def collect_as_dict(df: DataFrame) -> dict:
    """Map the first column, which must be unique, to a tuple of the other columns (a scalar if there is only one)."""
    rows = collect_rows(df)
    values_by_key = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def create_duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """Create a DuckDB connection with a view for each graph table in the folder."""
    connection = duckdb.connect()
    for name in REQUIRED_COLUMNS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a relative tolerance of 1e-9."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame's columns and rows match a DuckDB query over the folder's tables."""
    expected = create_duckdb_connection(folder).sql(sql)
    assert df.columns == list(expected.columns)
    assert_same_rows(collect_rows(df), expected.fetchall())


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
