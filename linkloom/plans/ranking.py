"""Per-group top-k and global ranking that never load an unbounded group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.plans.hot_keys import HotKeys
from linkloom.plans.scratch import materialize, materialize_with_metrics

_BAND_BITS = 20


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group ranked by `order_by`, with a 1-based `position` column.

    Each task keeps only its local top `k` rows per group before the shuffle. Spark does this automatically for
    small `k` (a partial WindowGroupLimit); above its threshold, the limit is applied explicitly.
    """

    def take_top_k(input_df: DataFrame, *partition_by: str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn("position", position).filter(F.col("position") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(
            df.withColumn("_task", F.spark_partition_id()), *by, "_task"
        ).drop("_task")
    return take_top_k(df, *by)


def with_rank_counts(df: DataFrame, key: str, spread_by: Sequence[str]) -> DataFrame:
    """Add `<key>_below` and `<key>_above`: the number of rows with a smaller and a larger integer key.

    The cumulative count is computed in two levels: over the distinct keys within bands of 2**20 consecutive
    values, and over the band totals. `df` is read twice, so it should be materialized.
    """
    counts_df, metrics = materialize_with_metrics(
        df.groupBy(key).count().withColumn("band", F.shiftright(key, _BAND_BITS)),
        largest=F.max("count"),
        total=F.sum("count"),
    )
    band_offset = F.sum("count").over(Window.orderBy("band")) - F.col("count")
    bands_df = (
        counts_df.groupBy("band")
        .agg(F.sum("count").alias("count"))
        .select("band", band_offset.alias("base"))
    )
    cumulative_count = F.col("base") + F.sum("count").over(
        Window.partitionBy("band").orderBy(key)
    )
    ranks_df = counts_df.join(bands_df, "band").select(
        key,
        (cumulative_count - F.col("count")).alias(f"{key}_below"),
        ((metrics["total"] or 0) - cumulative_count).alias(f"{key}_above"),
    )
    hot_keys = HotKeys.from_counts(counts_df, [key], "count", metrics["largest"] or 0)
    return hot_keys.join(df, materialize(ranks_df), [key], spread_by)
