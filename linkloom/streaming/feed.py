"""Streaming source for the edge feed, and the definition of an on-time event."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SCHEMA = "event_id bigint, src string, dst string, timestamp timestamp, received_at timestamp"

# An event is on time if it is received at most this long after its event time, and not before it.
MAX_EVENT_DELAY = timedelta(hours=24)

# RocksDB keeps state off-heap, and changelog checkpointing uploads only the changes from each batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, oldest first."""
    # By default, Spark skips files that are more than a week older than the newest one.
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def build_streaming_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session with `STATE_SETTINGS` applied as defaults."""
    session = spark.newSession()
    for key, value in (STATE_SETTINGS | spark.conf.getAll).items():
        if spark.conf.isModifiable(key) or key.startswith(
            "spark.sql.streaming.stateStore."
        ):
            session.conf.set(key, value)
    return session


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def delay_micros() -> Column:
    """Return the delay from event time to arrival in microseconds; negative if the sender's clock is ahead."""
    return F.unix_micros("received_at") - F.unix_micros("timestamp")


def is_timely() -> Column:
    """Return true for events whose arrival delay is between zero and `MAX_EVENT_DELAY`, inclusive."""
    return delay_micros().between(0, to_micros(MAX_EVENT_DELAY))
