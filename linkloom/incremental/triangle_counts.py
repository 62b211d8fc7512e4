"""Persisted per-node triangle counts, incremented as new links close triangles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.numbers import null_to_zero
from linkloom.functions.rows import explode_endpoints
from linkloom.incremental.merging import not_among
from linkloom.operators.graph import LinkGraph, aggregate_links, buckets_for_row_count
from linkloom.operators.neighbours import closed_by
from linkloom.operators.triangles import count_node_triangles
from linkloom.plans.scratch import materialize, materialize_with_metrics
from linkloom.plans.small_tables import union_by_name
from linkloom.sources.versioned import VersionedStore

# Batches of up to this many links can be broadcast, so the stored links are scanned without a shuffle.
SMALL_BATCH_LINKS = 200_000


class TriangleCounts:
    """Tables of links (u, v) and counts (node, degree, triangle_count), always committed together."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = VersionedStore(spark, path)

    def create(self, edges: DataFrame) -> None:
        """Create or replace the tables from cleaned edges."""
        graph = LinkGraph.from_edges(edges)
        counts = count_node_triangles(graph).select("node", "degree", "triangle_count")
        self._store.commit(replace={"links": graph.links, "counts": counts})

    def add(self, edges: DataFrame) -> None:
        """Add cleaned edges and update the counts. Only the neighbourhoods of new links are searched."""
        links = self._store.read("links")
        batch, metrics = materialize_with_metrics(
            aggregate_links(edges), count=F.count("*")
        )
        buckets = buckets_for_row_count(
            edges.sparkSession, 2 * (links.count() + metrics["count"])
        )
        if metrics["count"] <= SMALL_BATCH_LINKS:
            unmatched_links = not_among(batch, links, ["u", "v"])
        else:
            unmatched_links = buckets.join(batch, links, ["u", "v"], "anti")
        new_links = materialize(
            unmatched_links.withColumn("created", F.monotonically_increasing_id())
        )
        if new_links.isEmpty():
            return
        triangle_nodes = closed_by(links, new_links, buckets).select(
            F.explode(F.array("u", "v", "neighbour")).alias("node")
        )
        endpoints = new_links.select(explode_endpoints(node=("u", "v")))
        partial_counts = union_by_name(
            self.read(),
            endpoints.withColumn("degree", F.lit(1)),
            triangle_nodes.withColumn("triangle_count", F.lit(1)),
        )
        counts = buckets.totals(
            partial_counts,
            ["node"],
            **{
                name: ("sum", null_to_zero(name))
                for name in ("degree", "triangle_count")
            },
        )
        self._store.commit(
            replace={"counts": counts}, append={"links": new_links.drop("created")}
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current counts. It remains readable after later calls to `add`."""
        return self._store.read("counts")
