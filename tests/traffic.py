"""Test helpers for measuring the shuffle writes of Spark jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def capture_shuffle_metrics(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Capture shuffle write metrics for jobs run in the block. `rows` and `bytes` are set once the block exits."""
    job_tag = uuid.uuid4().hex
    metrics = SimpleNamespace()
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        spark.sparkContext.removeJobTag(job_tag)
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, context.statusTracker().getJobIdsForTag(job_tag))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)


def create_random_edges_df(
    spark: SparkSession, num_nodes: int, num_edges: int
) -> DataFrame:
    """Create approximately `num_edges` (src, dst) edges with endpoints chosen by hash, excluding self-loops."""
    endpoint_exprs = [
        f"concat('n', pmod(xxhash64(id, '{col_name}'), {num_nodes})) AS {col_name}"
        for col_name in ("src", "dst")
    ]
    return (
        spark.range(num_edges, numPartitions=2)
        .selectExpr(*endpoint_exprs)
        .filter("src != dst")
    )
