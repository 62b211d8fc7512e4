"""Tests that streaming jobs return the same results across restarts and different micro-batch boundaries."""

from __future__ import annotations

import os
import random
from datetime import timedelta
from itertools import islice
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from linkloom.queries.sql import FEED
from linkloom.sources.tables import GraphTables
from linkloom.streaming.feed import read_feed
from linkloom.streaming.replay import replay
from tests.support import collect_rows, table

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def events(odd_folder):
    archive = pq.read_table(f"{odd_folder}/edge_feed.parquet")
    return archive.sort_by([("received_at", "ascending"), ("event_id", "ascending")])


def write_landing_batches(job, *batches):
    """Write one file per batch to the job's landing directory and return the feed as a streaming DataFrame."""
    landing_dir = Path(job.output) / "landing"
    landing_dir.mkdir(exist_ok=True)
    for batch in batches:
        file_index = len(list(landing_dir.iterdir()))
        staging_path = landing_dir / "_arriving"
        pq.write_table(batch, staging_path)
        os.utime(staging_path, (1e9 + file_index, 1e9 + file_index))
        staging_path.rename(landing_dir / f"{file_index}.parquet")
    return read_feed(job.spark, str(landing_dir), files_per_batch=1)


def remove_last_checkpoint_commit(job):
    """Delete each checkpoint's latest commit to simulate a crash after the sink write, so Spark reruns that batch."""
    for commits_dir in Path(job.output).glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in [
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ]:
            file.unlink(missing_ok=True)


def test_replay_is_resumable_and_ordered_only_by_slice_number(
    spark, odd_folder, tmp_path
):
    archive = GraphTables(spark, odd_folder).read("edge_feed")
    batches = []

    def replay_archive():
        return replay(
            archive,
            str(tmp_path / "landing"),
            events_per_slice=archive.count() // 12 + 1,
        )

    def process_available_batches(feed):
        writer = feed["received_at", "event_id"].writeStream.foreachBatch(
            lambda batch_df, _: batches.append(collect_rows(batch_df))
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "checkpoint")
        ).awaitTermination()

    for feed in islice(replay_archive(), 3):
        process_available_batches(feed)
    # Randomize the pending files' modification times so they are years apart and unrelated to slice order.
    for file in tmp_path.glob("landing/waiting-*/*/*.parquet"):
        os.utime(file, (0, random.Random(file.parent.name).uniform(1e8, 2e9)))
    for _ in range(2):
        for feed in replay_archive():
            process_available_batches(feed)
    assert len(batches) == 12
    assert [row for batch in batches for row in sorted(batch)] == sorted(
        collect_rows(archive["received_at", "event_id"])
    )
