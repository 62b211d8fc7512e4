"""Numeric expressions: safe division, clustering coefficients and comparisons that tolerate floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOISE_FLOOR = 1e-15
SIGNIFICANT_DIGITS = 9


def null_to_zero(value: str | Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Return the quotient, or 0.0 where the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def possible_pairs(degree: str = "degree") -> Column:
    """Return the number of unordered pairs among `degree` neighbours, as a double to avoid overflow on hubs."""
    return F.col(degree) * (F.col(degree) - 1.0) / 2.0


def clustering_coefficient(triangles: str | Column, degree: str = "degree") -> Column:
    """Return the fraction of a node's neighbour pairs that are linked, or 0.0 if its degree is below 2."""
    return safe_divide(triangles, possible_pairs(degree))


def zero_if_negligible(value: Column) -> Column:
    """Replace nulls and values below `NOISE_FLOOR` (rounding error from summation order) with 0.0."""
    return F.when(value >= NOISE_FLOOR, value).otherwise(0.0)


def rounded_sort_key(col_name: str) -> Column:
    """Return an integer sort key for a non-negative column, rounded to nine significant digits.

    Sums of doubles differ in their last bits from run to run. Sorting on this key with an id as the tiebreaker
    gives a deterministic order. Each power of ten maps to its own contiguous range of integers.
    """
    value = F.greatest(F.col(col_name), F.lit(1e-290))
    exponent = F.floor(F.log10(value))
    digits = F.rint(value * F.pow(F.lit(10.0), SIGNIFICANT_DIGITS - 1 - exponent)).cast(
        "long"
    )
    return exponent * (9 * 10 ** (SIGNIFICANT_DIGITS - 1)) + digits
