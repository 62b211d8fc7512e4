"""Intermediate tables in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet and reading it back. The table survives the loss of any executor, later
steps read only the columns they need, and Spark picks join strategies based on its actual size on disk.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkloom.errors import InputError
from linkloom.functions.rows import alias_columns
from linkloom.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_log = logging.getLogger(__name__)
_scope_paths: ContextVar[list[str] | None] = ContextVar(
    "scratch_scope_paths", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise InputError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path under the checkpoint directory."""
    path = f"{get_checkpoint_root(spark)}/linkloom-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"
    if (paths := _scope_paths.get()) is not None:
        paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch paths created in this context on exit. Write results elsewhere before exiting."""
    created_paths: list[str] = []
    token = _scope_paths.set(created_paths)
    try:
        yield
    finally:
        _scope_paths.reset(token)
        for path in created_paths:
            FileSystem(spark, path).remove(path)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each query in this context finishes, instead of waiting for garbage collection."""
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to durable storage and return it with its lineage truncated."""
    return materialize_with_metrics(df)[0]


def materialize_with_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and also return the metrics observed during the write, without an extra pass."""
    return write_with_metrics(df, new_scratch_path(df.sparkSession), **metrics)


def materialize_for_session(
    df: DataFrame, spark: SparkSession
) -> tuple[DataFrame, int]:
    """Materialize another session's DataFrame, such as a micro-batch, and return it in `spark` with its row count."""
    path = new_scratch_path(spark)
    _, metric_values = write_with_metrics(df, path, count=F.count("*"))
    return spark.read.schema(df.schema).parquet(path), metric_values["count"]


class LoopState:
    """The state table of an iterative computation. Only the latest generation is kept on disk."""

    def __init__(
        self, df: DataFrame, write_options: Mapping[str, int] | None = None
    ) -> None:
        self.rows = df
        self._options = write_options
        self.generation = 0
        self._own_path: str | None = None

    def advance(self, df: DataFrame, /, **metrics: Column) -> dict[str, Any]:
        """Checkpoint `df` as the new state, delete the previous generation and return the metrics."""
        path = new_scratch_path(df.sparkSession, "state")
        self.rows, metric_values = write_with_metrics(
            df, path, self._options, **metrics
        )
        if self._own_path:
            FileSystem(df.sparkSession, path).remove(self._own_path)
        self._own_path = path
        self.generation += 1
        _log.info(
            "stored generation %d of (%s) %s",
            self.generation,
            ", ".join(df.columns),
            metric_values or "",
        )
        return metric_values


def write_with_metrics(
    df: DataFrame,
    path: str,
    write_options: Mapping[str, int] | None = None,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Write `df` to a new path, and return the stored table and the metrics observed during the write."""
    observation = Observation()
    observed_df = df.observe(observation, *alias_columns(metrics)) if metrics else df
    # Most columns are high-cardinality ids, so dictionary encoding would only add overhead.
    observed_df.write.option("parquet.enable.dictionary", False).options(
        **write_options or {}
    ).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path), (
        observation.get if metrics else {}
    )
