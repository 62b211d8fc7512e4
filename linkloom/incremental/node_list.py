"""A persisted node list, updated incrementally from its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.errors import require_columns
from linkloom.incremental.merging import upsert
from linkloom.plans.ranking import top_k_per_group
from linkloom.sources.versioned import VersionedStore


class NodeList:
    """A table of (node_id, type, region, changed_at) with one row per node.

    The store keeps the latest change per node, including tombstones for deletes. Duplicate and stale changes
    never override it, so a late-arriving older upsert cannot restore a deleted node.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = VersionedStore(spark, path)

    def create(self, node_list: DataFrame) -> None:
        """Create or replace the table, deduplicating nodes by smallest region, then type, with nulls last."""
        require_columns(node_list, "the node list", "node_id", "type", "region")
        order = [F.asc_nulls_last("region"), F.asc_nulls_last("type")]
        nodes = top_k_per_group(
            node_list.filter(F.col("node_id") != ""), ["node_id"], order, 1
        ).select(
            "node_id",
            "type",
            "region",
            F.lit(None).cast("timestamp").alias("changed_at"),
            F.lit(None).cast("long").alias("change_id"),
            F.lit(False).alias("deleted"),
        )
        self._store.commit(replace={"nodes": nodes})

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of upserts and deletes. Keep the latest change per node, breaking ties by highest change id."""
        valid_changes = changes.filter(
            (F.col("node_id") != "") & F.col("op").isin("upsert", "delete")
        ).select(
            "node_id",
            "type",
            "region",
            "changed_at",
            "change_id",
            (F.col("op") == "delete").alias("deleted"),
        )
        self._store.commit(
            replace={
                "nodes": upsert(
                    self._store.read("nodes"),
                    valid_changes,
                    ["node_id"],
                    _get_latest_versions,
                )
            }
        )

    def read(self) -> DataFrame:
        """Return the current nodes, excluding deleted ones."""
        return (
            self._store.read("nodes")
            .filter(~F.col("deleted"))
            .drop("change_id", "deleted")
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    order = [F.desc_nulls_last("changed_at"), F.desc("change_id")]
    return top_k_per_group(versions, ["node_id"], order, 1).drop("position")
