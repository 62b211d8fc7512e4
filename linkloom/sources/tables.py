"""Read and write the Parquet tables that describe one graph."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkloom.errors import require_columns
from linkloom.operators import cleaning

# Required columns for each table in a graph folder.
REQUIRED_COLUMNS = {
    "graph_edges": ("src", "dst"),
    "graph_nodes": ("node_id",),
    "edge_lines": ("file_name", "line_no", "line"),
    "edge_feed": ("event_id", "src", "dst", "timestamp", "received_at"),
    "node_changes": ("change_id", "node_id", "op", "type", "region", "changed_at"),
    "node_labels": ("node_id", "is_spam", "reviewed_at"),
    "pair_requests": ("request_id", "node_a", "node_b"),
    "watchlists": ("list_name", "node_id", "weight"),
}


@dataclass(frozen=True)
class GraphTables:
    """Reader for the tables at `<folder>/<table>.parquet`, each a Parquet file or a folder of Parquet files."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a raw table and validate that it has the required columns."""
        df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        require_columns(df, name, *REQUIRED_COLUMNS[name])
        return df

    def edges(self) -> DataFrame:
        """Return the cleaned multigraph edges (src, dst, timestamp)."""
        return cleaning.clean_edges(self.read("graph_edges"))

    def dated_edges(self) -> DataFrame:
        """Return the edges with a valid timestamp (src, dst, timestamp, day)."""
        return cleaning.filter_dated_edges(self.edges())

    def listed_nodes(self) -> DataFrame:
        """Return the distinct IDs in the node list (node)."""
        return cleaning.listed_nodes(self.read("graph_nodes"))

    def feed_edges(self) -> DataFrame:
        """Return the valid edges from the message feed, deduplicated by event."""
        return cleaning.feed_edges(self.read("edge_feed"))


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table in overwrite mode and read it back."""
    table.write.parquet(path, mode="overwrite")
    return table.sparkSession.read.schema(table.schema).parquet(path)
