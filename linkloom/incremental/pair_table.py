"""A persisted table of edge aggregates per directed pair, updated incrementally from the edge feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.incremental.merging import not_among, upsert
from linkloom.operators.cleaning import feed_edges
from linkloom.plans.scratch import materialize
from linkloom.sources.versioned import VersionedStore

# Compact once the delta table ("recent") exceeds this fraction of the base table's row count.
MOST_RECENT_SHARE = 0.25


class PairTable:
    """A table of (src, dst, edge_count, feed_count, first_seen, last_seen) with one row per pair.

    Uses merge-on-read: batches go into a small delta table, and the base table is only rewritten once the delta
    is large enough to compact. Processed event ids are committed together with their aggregates, so each event
    is counted exactly once, regardless of batch boundaries or replays.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = VersionedStore(spark, path)

    def create(self, edges: DataFrame) -> None:
        """Create or replace the table from cleaned edges (src, dst, timestamp)."""
        pairs = _aggregate_pairs(_edges_to_pairs(edges, from_feed=False))
        empty_events = edges.sparkSession.range(0).toDF("event_id")
        self._store.commit(
            replace={"pairs": pairs, "events": empty_events}, drop=["recent"]
        )

    def merge(self, events: DataFrame) -> None:
        """Upsert pairs from a batch of feed events."""
        new_edges = materialize(
            not_among(
                materialize(feed_edges(events)),
                self._store.read("events"),
                ["event_id"],
            )
        )
        if new_edges.isEmpty():
            return
        delta = _aggregate_pairs(
            self._store.extended("recent", _edges_to_pairs(new_edges, from_feed=True))
        )
        self._store.commit(
            replace={"recent": delta}, append={"events": new_edges.select("event_id")}
        )
        if (
            self._store.read("recent").count()
            > MOST_RECENT_SHARE * self._store.read("pairs").count()
        ):
            self.compact()

    def compact(self) -> None:
        """Merge the delta table into the base table. The result of `read` is unchanged."""
        if "recent" in self._store:
            self._store.commit(replace={"pairs": self.read()}, drop=["recent"])

    def read(self) -> DataFrame:
        """Return the latest committed snapshot."""
        pairs = self._store.read("pairs")
        if "recent" not in self._store:
            return pairs
        return upsert(
            pairs, self._store.read("recent"), ["src", "dst"], _aggregate_pairs
        )


def _edges_to_pairs(edges: DataFrame, from_feed: bool) -> DataFrame:
    return edges.select(
        "src",
        "dst",
        F.lit(1).alias("edge_count"),
        F.lit(int(from_feed)).alias("feed_count"),
        F.col("timestamp").alias("first_seen"),
        F.col("timestamp").alias("last_seen"),
    )


def _aggregate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("src", "dst").agg(
        F.sum("edge_count").alias("edge_count"),
        F.sum("feed_count").alias("feed_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
