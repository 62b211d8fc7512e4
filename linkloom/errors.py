"""Library exceptions and the argument validation shared by its entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame


class InputError(ValueError):
    """An option or an input table is invalid."""


class NotConvergedError(RuntimeError):
    """An iterative computation reached its iteration limit without converging."""


def require_columns(df: DataFrame, table_name: str, *columns: str) -> None:
    """Raise InputError unless `df` has all of `columns`. `table_name` is used in the error message."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(
            f"{table_name} lacks the required column(s) {missing}; it has {df.columns}"
        )


def require_at_least(minimum: int, **values: int) -> None:
    """Raise InputError unless every keyword value is an integer of at least `minimum`."""
    for name, value in values.items():
        if not isinstance(value, int) or value < minimum:
            raise InputError(
                f"{name} must be a whole number of at least {minimum}, not {value!r}"
            )


def require_fraction(**values: float) -> None:
    """Raise InputError unless every keyword value is in [0, 1]."""
    for name, value in values.items():
        if not 0.0 <= value <= 1.0:
            raise InputError(f"{name} must lie between 0 and 1, not {value!r}")
