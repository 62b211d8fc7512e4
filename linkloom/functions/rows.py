"""Expressions that explode one row into several."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_endpoints(**columns: tuple[str | Column, str | Column]) -> Column:
    """Emit two rows per input row in a single scan. Each keyword maps an output column to its two values.

    `explode_endpoints(node=("u", "v"), neighbour=("v", "u"))` turns links into an adjacency table.
    """

    def build_struct(index: int) -> Column:
        values = {name: pair[index] for name, pair in columns.items()}
        return F.struct(
            *[
                (F.col(v) if isinstance(v, str) else v).alias(name)
                for name, v in values.items()
            ]
        )

    return F.inline(F.array(build_struct(0), build_struct(1)))


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]
