"""Replay an archive of the feed in arrival order for a backfill.

The archive is split once into numbered slices of bounded size. They are moved into a landing folder one at a time,
and the job catches up after each. Ordering therefore depends only on slice numbers, not on file names or timestamps.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import require_at_least
from linkloom.plans.hot_keys import get_shuffle_partitions
from linkloom.sources.filesystem import FileSystem
from linkloom.streaming.feed import read_feed, build_streaming_session

_EVENTS_PER_FILE = 500_000


def replay(
    archive: DataFrame,
    folder: str,
    events_per_slice: int = 200_000_000,
    least_slices: int = 3,
) -> Iterator[DataFrame]:
    """Move each slice to a landing folder under `folder`, yielding the feed stream after each move.

    Callers must process all available data after each yield. A restarted backfill resumes at the first pending slice.
    """
    require_at_least(1, events_per_slice=events_per_slice, least_slices=least_slices)
    spark = archive.sparkSession
    fs = FileSystem(spark, folder)
    manifest_path = f"{folder}/replay.json"
    if not fs.exists(manifest_path):
        fs.publish_text(
            manifest_path,
            json.dumps(_cut(archive, folder, events_per_slice, least_slices)),
        )
    layout = json.loads(fs.read_text(manifest_path))

    session = build_streaming_session(spark)
    # Spark never coalesces state partitions, so cap them at the parallelism that one slice can use.
    max_partitions = max(
        spark.sparkContext.defaultParallelism, layout["files_per_slice"]
    )
    session.conf.set(
        "spark.sql.shuffle.partitions",
        min(get_shuffle_partitions(spark), max_partitions),
    )
    # No output waits for the watermark, so skip the no-data micro-batches that only advance it.
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", False)
    feed = read_feed(session, f"{folder}/landed-*")

    slice_paths = (
        f"{folder}/{layout['name']}/slice={slice_id}"
        for slice_id in range(layout["slices"])
    )
    caught_up = False
    for pending_path in filter(fs.exists, slice_paths):
        fs.move(pending_path, f"{folder}/landed-{uuid.uuid4().hex}")
        yield feed
        caught_up = True
    if not caught_up:
        yield feed


def _cut(
    archive: DataFrame, folder: str, events_per_slice: int, min_slices: int
) -> dict[str, str | int]:
    """Range-partition the events by arrival time, write one folder per slice and return the layout."""
    event_count = archive.count()
    slice_count = max(min_slices, math.ceil(event_count / events_per_slice))
    files_per_slice = max(1, math.ceil(event_count / slice_count / _EVENTS_PER_FILE))
    # The input partition ID is the last range key so that duplicates of one event can be split across files.
    events = archive.withColumn("origin", F.spark_partition_id())
    events = events.repartitionByRange(
        slice_count * files_per_slice, "received_at", "event_id", "origin"
    ).drop("origin")
    staging_folder = f"waiting-{uuid.uuid4().hex}"
    sliced = events.withColumn(
        "slice", F.expr(f"spark_partition_id() div {files_per_slice}")
    )
    sliced.write.partitionBy("slice").parquet(f"{folder}/{staging_folder}")
    return {
        "name": staging_folder,
        "slices": slice_count,
        "files_per_slice": files_per_slice,
    }
