"""Clean raw input into edges and nodes, and report data quality metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from linkloom.errors import require_columns
from linkloom.functions.ids import invalid_edge_reason, is_valid_edge
from linkloom.functions.numbers import null_to_zero
from linkloom.functions.rows import explode_endpoints
from linkloom.functions.times import parse_timestamp, utc_day
from linkloom.plans.small_tables import combine_summaries, union_by_name


def clean_edges(raw_edges: DataFrame) -> DataFrame:
    """Convert raw rows into the edges of a directed multigraph (src, dst[, timestamp]).

    Drops self-loops and rows with a missing endpoint. Duplicates are kept, ids are not normalised, and an unparseable
    timestamp becomes null without dropping the edge.
    """
    require_columns(raw_edges, "the edge list", "src", "dst")
    columns = [
        F.col(endpoint).cast("string").alias(endpoint) for endpoint in ("src", "dst")
    ]
    if "timestamp" in raw_edges.columns:
        timestamp = F.col("timestamp")
        is_timestamp_type = isinstance(
            raw_edges.schema["timestamp"].dataType, TimestampType
        )
        columns.append(
            timestamp
            if is_timestamp_type
            else parse_timestamp(timestamp.cast("string")).alias("timestamp")
        )
    return raw_edges.select(*columns).filter(is_valid_edge())


def with_day(edges: DataFrame) -> DataFrame:
    """Add the UTC `day` of each edge's `timestamp`. Both are null if the input has no `timestamp` column."""
    if "timestamp" not in edges.columns:
        edges = edges.withColumn("timestamp", F.lit(None).cast("timestamp"))
    return edges.withColumn("day", utc_day("timestamp"))


def filter_dated_edges(edges: DataFrame) -> DataFrame:
    """Keep edges with a non-null timestamp and add its UTC date as `day`."""
    require_columns(edges, "the edge list", "timestamp")
    # The single-element explode blocks predicate pushdown, which would duplicate timestamp parsing in the filter.
    dated_edges = edges.withColumn("timestamp", F.explode(F.array("timestamp"))).filter(
        F.col("timestamp").isNotNull()
    )
    return with_day(dated_edges)


def feed_edges(events: DataFrame) -> DataFrame:
    """Filter feed events to valid edges and deduplicate redelivered events, which match on all columns."""
    return events.filter(is_valid_edge()).distinct()


def listed_nodes(node_list: DataFrame) -> DataFrame:
    """Return the distinct non-null, non-empty ids in a node list (node)."""
    return _select_listed_nodes(node_list).distinct()


def derive_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints (node)."""
    return edges.select(explode_endpoints(node=("src", "dst"))).distinct()


def node_coverage(edges: DataFrame, node_list: DataFrame) -> DataFrame:
    """Classify each node as 'connected', 'isolated' (listed, no edges) or 'unlisted' (has edges, not listed)."""
    edge_count = F.col("sent") + F.col("received")
    status = (
        F.when(F.col("listed_rows") == 0, "unlisted")
        .when(edge_count == 0, "isolated")
        .otherwise("connected")
    )
    return _count_node_occurrences(edges, node_list).select(
        "node", status.alias("status"), "listed_rows", edge_count.alias("edge_count")
    )


def build_quality_report(raw_edges: DataFrame, node_list: DataFrame) -> DataFrame:
    """Build a one-row report counting raw rows that are invalid, undated, duplicated or reference unlisted nodes."""
    require_columns(raw_edges, "the edge list", "src", "dst", "timestamp")

    def sum_if(condition: Column, value_col: str = "count") -> Column:
        return null_to_zero(F.sum(F.when(condition, F.col(value_col))))

    timestamp = F.col("timestamp")
    invalid_reason = F.col("defect")
    is_valid = invalid_reason.isNull()
    grouped_edges = raw_edges.groupBy("src", "dst", "timestamp").count()
    row_counts = grouped_edges.withColumns(
        {"defect": invalid_edge_reason(), "repeats": F.col("count") - 1}
    ).agg(
        null_to_zero(F.sum("count")).alias("total_rows"),
        sum_if(invalid_reason == "missing_endpoint").alias("missing_endpoint"),
        sum_if(invalid_reason == "self_loop").alias("self_loops"),
        sum_if(is_valid).alias("edge_count"),
        sum_if(is_valid & timestamp.isNull()).alias("null_time"),
        sum_if(
            is_valid & timestamp.isNotNull() & parse_timestamp(timestamp).isNull()
        ).alias("unreadable_time"),
        sum_if(is_valid, "repeats").alias("repeated_rows"),
    )
    is_unlisted = F.col("listed_rows") == 0
    unlisted_counts = _count_node_occurrences(
        raw_edges.filter(is_valid_edge()), node_list
    ).agg(
        sum_if(is_unlisted, "sent").alias("unlisted_src"),
        sum_if(is_unlisted, "received").alias("unlisted_dst"),
    )
    return combine_summaries(row_counts, unlisted_counts)


def _select_listed_nodes(node_list: DataFrame) -> DataFrame:
    require_columns(node_list, "the node list", "node_id")
    return node_list.select(F.col("node_id").cast("string").alias("node")).filter(
        F.col("node") != ""
    )


def _count_node_occurrences(edges: DataFrame, node_list: DataFrame) -> DataFrame:
    """Count each node's occurrences as a source, as a destination and in the node list.

    Uses a union and a single aggregation to avoid a skewed join on hub nodes.
    """
    endpoints = edges.select(
        explode_endpoints(node=("src", "dst"), sends=(F.lit(True), F.lit(False)))
    )
    return (
        union_by_name(endpoints, _select_listed_nodes(node_list))
        .groupBy("node")
        .agg(
            F.count_if("sends").alias("sent"),
            F.count_if(~F.col("sends")).alias("received"),
            F.count_if(F.col("sends").isNull()).alias("listed_rows"),
        )
    )
