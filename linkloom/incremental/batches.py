"""Split a backlog into batches for incremental processing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import require_at_least


def split_into_batches(
    backlog: DataFrame, arrival_col: str, max_batches: int
) -> list[DataFrame]:
    """Split a DataFrame into at most `max_batches` similarly sized ranges of `arrival_col`, which must be non-null."""
    require_at_least(1, count=max_batches)
    sort_key: Column = F.col(arrival_col).cast("long")
    probabilities = F.array(
        *[F.lit(index / max_batches) for index in range(1, max_batches + 1)]
    )
    (quantiles,) = backlog.agg(F.percentile_approx(sort_key, probabilities)).first()
    batches, remaining = [], backlog
    for boundary in sorted(set((quantiles or [])[:-1])):
        batches.append(remaining.filter(sort_key <= boundary))
        remaining = backlog.filter(sort_key > boundary)
    return [*batches, remaining]
