"""Column expressions for node ids. Ids are opaque strings; a null or empty id is treated as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(col_name: str) -> Column:
    """Return true where the string column is null or empty."""
    return F.col(col_name).isNull() | (F.col(col_name) == "")


def is_valid_edge(src: str = "src", dst: str = "dst") -> Column:
    """Return true where both endpoints are present and distinct. The predicate is pushed down to file scans."""
    return (F.col(src) != "") & (F.col(dst) != "") & (F.col(src) != F.col(dst))


def invalid_edge_reason() -> Column:
    """Return why a (src, dst) row is invalid: 'missing_endpoint' or 'self_loop'. Null for a valid edge."""
    has_missing_endpoint = is_missing("src") | is_missing("dst")
    return F.when(has_missing_endpoint, "missing_endpoint").when(
        F.col("src") == F.col("dst"), "self_loop"
    )


def canonical_endpoints(src: str = "src", dst: str = "dst") -> tuple[Column, Column]:
    """Return the endpoints in canonical undirected order: `u` is the smaller id and `v` the larger."""
    return F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v")


def deterministic_uniform(seed: int, *columns: str | Column) -> Column:
    """Hash the seed and column values to a uniform number in [0, 1).

    Unlike `rand`, the result is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)
