"""An incremental index of a corpus's line hashes, stored as sorted runs in an LSM tree.

A run is a Parquet table (high, low, documents, owner), bucketed and sorted by line hash. All runs use the same
bucketing, so a batch is merge-joined with them bucket by bucket and only the batch is shuffled. Each batch adds a run
at level 0, and `fanout` runs at one level are compacted into one run at the next. Both the number of runs joined per
batch and the number of rewrites per entry therefore grow logarithmically.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.errors import require_at_least
from linkloom.plans.hot_keys import get_shuffle_partitions
from linkloom.sources.filesystem import FileSystem
from linkloom.sources.versioned import VersionedStore

LINE_HASH_COLUMNS = ["high", "low"]

_RUN_SCHEMA = "high long, low long, documents long, owner long"


class LineIndex:
    """Open or create a persistent line index at `path`. The number of `buckets` is fixed by the first batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        fanout: int = 3,
    ) -> None:
        require_at_least(2, fanout=fanout)
        self._spark = spark
        self._store = VersionedStore(spark, path)
        self._buckets = (
            self._store.notes.get("buckets") or buckets or get_shuffle_partitions(spark)
        )
        self._fanout = fanout
        self._written: dict[str, str] = {}

    @property
    def levels(self) -> list[list[str]]:
        """The run names at each level, starting from level 0."""
        return [list(level) for level in self._store.notes.get("levels", [[]])]

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add a batch of lines (high, low, doc_id). Batch ids must increase; replaying a batch is a no-op.

        A new line's permanent owner is the largest doc_id that contains it in this batch. For an existing line, only
        the document count is updated. All rows for a doc_id must be in the same batch.
        """
        if batch_id <= self._store.notes.get("batch", -1):
            return
        doc_lines = lines.select(
            *LINE_HASH_COLUMNS, F.col("doc_id").cast("long")
        ).distinct()
        counts = doc_lines.groupBy(LINE_HASH_COLUMNS).agg(
            F.count("*").alias("documents"), F.max("doc_id").alias("owner")
        )
        counts = counts.repartition(self._buckets, *LINE_HASH_COLUMNS)
        new_lines = counts.drop("documents")
        for run in self.runs():
            new_lines = new_lines.join(run.hint("merge"), LINE_HASH_COLUMNS, "anti")
        levels = self.levels
        levels[0].append(
            self._write(
                counts.drop("owner").join(
                    new_lines.hint("merge"), LINE_HASH_COLUMNS, "left"
                )
            )
        )
        self._commit(self._compacted(levels), batch_id)

    def runs(self) -> list[DataFrame]:
        """Return one DataFrame per run, across all levels."""
        return [self._read(name) for level in self.levels for name in level]

    def frequent(self, min_documents: int) -> DataFrame:
        """Return the lines (high, low, owner) that appear in at least `min_documents` documents."""
        merged = self._merged([name for level in self.levels for name in level])
        return merged.filter(F.col("documents") >= min_documents).drop("documents")

    def _merged(self, names: list[str]) -> DataFrame:
        # Use one non-bucketed scan: Spark 4.1 treats a union of bucketed scans as co-partitioned and misses matches.
        entries = self._spark.read.schema(_RUN_SCHEMA).parquet(
            *map(self._folder, names)
        )
        entries = entries.repartition(self._buckets, *LINE_HASH_COLUMNS)
        return entries.groupBy(LINE_HASH_COLUMNS).agg(
            F.sum("documents").alias("documents"), F.max("owner").alias("owner")
        )

    def _compacted(self, levels: list[list[str]]) -> list[list[str]]:
        lowest_level, *higher_levels = levels
        if len(lowest_level) < self._fanout:
            return levels
        run = self._write(self._merged(lowest_level))
        next_level, *remaining_levels = higher_levels or [[]]
        return [[], *self._compacted([[*next_level, run], *remaining_levels])]

    def _commit(self, levels: list[list[str]], batch_id: int) -> None:
        """Commit the levels, then delete runs written by this instance that have since been compacted."""
        self._store.commit(
            notes={"levels": levels, "batch": batch_id, "buckets": self._buckets}
        )
        for name in set(self._written).difference(*levels):
            run_dir = self._written.pop(name)
            FileSystem(self._spark, run_dir).remove(run_dir)

    def _write(self, entries: DataFrame) -> str:
        name = uuid.uuid4().hex
        self._written[name] = self._folder(name)
        writer = entries.write.bucketBy(self._buckets, *LINE_HASH_COLUMNS).sortBy(
            *LINE_HASH_COLUMNS
        )
        with self._table_name() as table:
            writer.option("parquet.enable.dictionary", False).saveAsTable(
                table, "parquet", path=self._folder(name)
            )
        return name

    def _read(self, name: str) -> DataFrame:
        with self._table_name() as table:
            bucket_spec = f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self._buckets} BUCKETS"
            statement = f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION {{folder}}"
            self._spark.sql(statement, folder=self._folder(name))
            return self._spark.table(table)

    def _folder(self, name: str) -> str:
        return FileSystem(self._spark, self._store.path).qualified(
            f"{self._store.path}/runs/{name}"
        )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since bucketing requires the catalog. Dropping the table keeps its files."""
        table = f"linkloom_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
