"""Read corpus tables and join operator results back to documents without shuffling their text."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.errors import require_columns
from linkloom.llm.text import document_key
from linkloom.plans.hot_keys import HotKeys
from linkloom.plans.scratch import new_scratch_path, scratch_scope, write_with_metrics

BROADCAST_BYTES_SETTING = "spark.linkloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Estimated size of a row with a few numeric columns in a broadcast hash table.
_ROW_BYTES = 96

# Required columns for each table in a corpus folder.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` and validate that it has the required columns."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    require_columns(df, name, *REQUIRED_COLUMNS[name])
    return df


def resolve_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one (doc_id, label) per id by majority vote. Ties resolve to 1; values other than 0 and 1 are ignored."""
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        (F.avg(column) >= 0.5).cast("int").alias("label")
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialized table that uses a broadcast join if its measured size allows, and a shuffle join otherwise."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, payload_bytes: Column | int = 0) -> LookupTable:
        """Materialize `df` as a lookup table. `payload_bytes` is the per-row size of its array and string columns."""
        return cls.computed(df.sparkSession, lambda: df, payload_bytes)

    @classmethod
    def computed(
        cls,
        spark: SparkSession,
        compute: Callable[[], DataFrame],
        payload_bytes: Column | int = 0,
    ) -> LookupTable:
        """Materialize the result of `compute` and clean up the intermediate scratch tables it created."""
        path = new_scratch_path(spark, "lookup")
        with scratch_scope(spark):
            df, metrics = write_with_metrics(
                compute(), path, size=F.sum(F.lit(payload_bytes) + _ROW_BYTES)
            )
        broadcast_threshold = int(
            spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        return cls(df, (metrics["size"] or 0) <= broadcast_threshold)

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join `df` with this table. If the join keys may be skewed, `spread_by` names the columns to salt them by."""
        if self.is_small:
            return df.join(F.broadcast(self.rows), list(keys), how)
        hot_keys = HotKeys.of(df, keys) if spread_by else HotKeys()
        return hot_keys.join(df, self.rows, keys, spread_by, how)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return (document, row), nesting the input columns in a struct to avoid collisions with intermediate columns."""
    require_columns(docs, "documents", "doc_id", "text")
    return docs.select(document_key(), F.struct("*").alias("row"))


def unpack_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by `pack_rows` and add `results`, replacing any columns with the same name."""
    names = [
        name.lower() if name.lower() in results else name
        for name in packed.schema["row"].dataType.names
    ]
    columns = {name: F.col("row")[name] for name in names} | results
    return packed.select([column.alias(name) for name, column in columns.items()])
