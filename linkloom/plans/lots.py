"""Aggregations and joins over large, narrow tables, shuffled as `bundles` to one task per hash bucket."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.plans.bundles import (
    ROWS_PER_BATCH,
    pack_bundles,
    chunks,
    factorize_keys,
    unpack_bundles,
)

MIN_BUCKET_ROWS = 200_000
MOST_LOT_ROWS = 1_500_000

# An aggregate function ("sum", "min" or "max") and its input column.
AggregateSpec = tuple[str, str | Column]


@dataclass(frozen=True)
class HashBuckets:
    """Hash partitioning of keys into `count` buckets. Zero, which suits small tables, uses a regular row shuffle."""

    count: int = 0

    @classmethod
    def sized(cls, spark: SparkSession, row_count: int) -> HashBuckets:
        """Choose enough buckets for `row_count` rows to use the cluster's parallelism and fit each bucket in a task."""
        parallelism = min(
            spark.sparkContext.defaultParallelism, row_count // MIN_BUCKET_ROWS
        )
        return cls(max(2, parallelism, math.ceil(row_count / MOST_LOT_ROWS)))

    def __bool__(self) -> bool:
        return self.count > 0

    def apply(
        self,
        df: DataFrame,
        key: Sequence[str | Column],
        func: Callable[[pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Apply `func` to each bucket's rows. Keys must not be heavily skewed."""

        def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            if tables := list(unpack_bundles(batches)):
                yield func(pa.concat_tables(tables))

        return _map_bundles(self._dealt(self._bundles(df, key)), process_bucket, schema)

    def together(self, df: DataFrame, key: Sequence[str | Column]) -> DataFrame:
        """Co-locate rows by key, so that grouping shuffles only one row per key. Keys must not be heavily skewed."""
        if not self:
            return df
        return _map_bundles(
            self._dealt(self._bundles(df, key)), unpack_bundles, df.schema
        )

    def totals(
        self, df: DataFrame, key: Sequence[str], /, **aggregates: AggregateSpec
    ) -> DataFrame:
        """Aggregate to one row (*key, *aggregates) per key. Hot keys are pre-aggregated before the shuffle."""
        key, agg_funcs = list(key), [
            (name, func) for name, (func, _) in aggregates.items()
        ]
        df = df.select(*key, *[column for _, column in aggregates.values()]).toDF(
            *key, *aggregates
        )
        agg_exprs = [getattr(F, func)(name).alias(name) for name, func in agg_funcs]
        native_df = df.groupBy(key).agg(*agg_exprs) if aggregates else df.distinct()
        if not self:
            return native_df

        def combine(table: pa.Table) -> pa.Table:
            group_columns = [
                name for name in table.column_names if name not in dict(agg_funcs)
            ]
            combined = table.group_by(group_columns, use_threads=False).aggregate(
                agg_funcs
            )
            return combined.rename_columns(
                {f"{name}_{func}": name for name, func in agg_funcs}
            )

        def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            tables, unmerged_count = [], 0
            for table in unpack_bundles(batches):
                if unmerged_count > 2 * MOST_LOT_ROWS:
                    tables = [combine(pa.concat_tables(tables))]
                    unmerged_count = 0
                tables.append(table)
                unmerged_count += len(table)
            if tables:
                # Sorted rows compress better on disk.
                yield combine(pa.concat_tables(tables)).sort_by(
                    [(name, "ascending") for name in key[:2]]
                )

        return _map_bundles(
            self._dealt(self._bundles(df, key, combine)),
            merge_partials,
            native_df.schema,
        )

    def join(
        self,
        probe_df: DataFrame,
        build_df: DataFrame,
        key: Sequence[str],
        how: str = "inner",
        bucket_by: Sequence[Column] = (),
    ) -> DataFrame:
        """Run a hash join equivalent to `probe_df.join(build_df, key, how)` for an inner, left, semi or anti join.

        Each task holds its bucket of `build_df` in memory and streams `probe_df`. If given, `bucket_by` is hashed
        instead of the join key to co-locate similar rows. It must be determined by the join key.
        """
        key = list(key)
        native_df = probe_df.join(build_df, key, how)
        if not self:
            return native_df
        build_df = (
            build_df if how in ("inner", "left") else build_df.select(key)
        ).dropna(subset=key)
        probe_df, build_df = (
            df.select(*key, *df.drop(*key).columns) for df in (probe_df, build_df)
        )
        build_schema = to_arrow_schema(build_df.schema.toNullable())

        def join_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            build_side, buffered_probe = [], []
            for batch in batches:
                build_side.extend(
                    unpack_bundles([batch.filter(pc.invert(batch["streams"]))])
                )
                if batch["streams"].true_count:
                    buffered_probe.append(batch.filter(batch["streams"]))
                    break
            build_side = (
                pa.concat_tables(build_side).combine_chunks()
                if build_side
                else build_schema.empty_table()
            )
            for chunk in chunks(
                unpack_bundles(itertools.chain(buffered_probe, batches))
            ):
                yield from _join_in_batches(chunk, build_side, key, how)

        sides = [
            self._bundles(df, bucket_by or key).withColumn(
                "streams", F.lit(df is probe_df)
            )
            for df in (build_df, probe_df)
        ]
        return _map_bundles(
            self._dealt(sides[0].union(sides[1])).sortWithinPartitions("streams"),
            join_bucket,
            native_df.schema,
        )

    def _bundles(
        self,
        df: DataFrame,
        key: Sequence[str | Column],
        combiner: Callable | None = None,
    ) -> DataFrame:
        bucket_id = F.pmod(F.xxhash64(*key), F.lit(self.count)).cast("int")
        return pack_bundles(df.withColumn("_lot", bucket_id), ["_lot"], combiner)

    def _dealt(self, bundles: DataFrame) -> DataFrame:
        return bundles.repartitionById(self.count, "_lot")


def _map_bundles(
    bundles: DataFrame,
    func: Callable[[Iterator], Iterable[pa.Table]],
    schema: StructType,
) -> DataFrame:
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in func(batches):
            yield from table.select(arrow_schema.names).cast(arrow_schema).to_batches(
                ROWS_PER_BATCH
            )

    return bundles.mapInArrow(process_partition, schema)


def _join_in_batches(
    probe: pa.Table, build: pa.Table, key: list[str], how: str
) -> Iterator[pa.Table]:
    """Yield the joined rows in bounded batches, regardless of how many matches a probe row has."""
    codes = factorize_keys(
        pa.concat_tables(
            [build.select(key), probe.select(key)], promote_options="permissive"
        )
    )
    build_codes, probe_codes = np.split(codes, [len(build)])
    key_counts = np.bincount(build_codes, minlength=codes.max() + 1)
    match_counts = key_counts[probe_codes]
    if how in ("semi", "anti"):
        yield probe.filter((match_counts > 0) == (how == "semi"))
        return
    order = np.append(np.argsort(build_codes, kind="stable"), 0)
    offsets = (np.cumsum(key_counts) - key_counts)[probe_codes]
    repeats = np.maximum(match_counts, how == "left")
    ends = np.cumsum(repeats)
    payload = build.drop_columns(key)
    for start in range(0, ends[-1], ROWS_PER_BATCH):
        out_idx = np.arange(start, min(start + ROWS_PER_BATCH, ends[-1]))
        probe_idx = np.searchsorted(ends, out_idx, side="right")
        build_idx = pa.array(
            order[offsets[probe_idx] + out_idx - ends[probe_idx] + repeats[probe_idx]],
            mask=match_counts[probe_idx] == 0,
        )
        columns = [
            *probe.take(probe_idx).columns,
            *[column.take(build_idx) for column in payload.columns],
        ]
        yield pa.table(columns, [*probe.column_names, *payload.column_names])
