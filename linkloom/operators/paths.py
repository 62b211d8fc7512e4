"""Shortest-path distances and earliest arrival times from watchlists. Only frontier nodes send messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import null_to_zero
from linkloom.functions.times import MIN_TIME_SENTINEL
from linkloom.operators import arrival_grid
from linkloom.operators.graph import Digraph, should_use_arrays
from linkloom.plans.frontier import propagate_minimum
from linkloom.plans.hot_keys import HotKeys
from linkloom.plans.scratch import materialize_with_metrics


def hop_distances(graph: Digraph, watchlists: DataFrame) -> DataFrame:
    """Return the nearest member (smallest on ties) and directed `hops` from it, per watchlist and reachable node."""
    members, list_count = _members(graph, watchlists)
    members, metrics = materialize_with_metrics(
        members.orderBy("node").withColumn("value", F.monotonically_increasing_id()),
        last=null_to_zero(F.max("value")),
    )
    # Encode each path as hops * stride + the member's name-ordered id, so the minimum value is the best path.
    stride = metrics["last"] + 1
    with graph.arcs(states=list_count) as arcs:
        reached_df = propagate_minimum(
            arcs, members.drop("node"), F.col("value") + stride, by=["list_name"]
        )
    paths = reached_df.withColumns(
        {"hops": F.expr(f"int(value div {stride})"), "value": F.col("value") % stride}
    )
    member_names = members.select("value", F.col("node").alias("nearest_member"))
    named_paths = HotKeys.of(paths, ["value"]).join(
        graph.with_names(paths), member_names, ["value"], ["node"]
    )
    return named_paths.select("list_name", "node", "hops", "nearest_member")


def earliest_arrivals(edges: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return the earliest arrival from each watchlist at each non-member, over strictly increasing edge timestamps."""
    graph = Digraph(
        edges.select("src", "dst", F.unix_micros("timestamp").alias("time")),
        per=["time"],
    )
    members, list_count = _members(graph, watchlists)
    seeds = members.withColumn("value", F.lit(MIN_TIME_SENTINEL))
    if should_use_arrays(graph.pair_count) and arrival_grid.fits_tiles(graph):
        reached_df = arrival_grid.compute_arrival_times(graph, seeds, list_count)
    else:
        next_arrival = F.when(F.col("time") > F.col("value"), F.col("time"))
        with graph.arcs("time", states=list_count) as arcs:
            reached_df = graph.with_names(
                propagate_minimum(arcs, seeds, next_arrival, by=["list_name"])
            )
    non_members = reached_df.filter(F.col("value") != MIN_TIME_SENTINEL)
    return non_members.select(
        "list_name", "node", F.timestamp_micros("value").alias("reached_at")
    )


def _members(graph: Digraph, watchlists: DataFrame) -> tuple[DataFrame, int]:
    """Return members of named watchlists found in the graph (list_name, node, id), and their approximate list count."""
    entries = watchlists.filter(F.col("list_name").isNotNull()).select(
        "list_name", F.col("node_id").alias("node")
    )
    members, metrics = materialize_with_metrics(
        entries.distinct().join(graph.nodes.select("node", "id"), "node"),
        lists=F.approx_count_distinct("list_name"),
    )
    return members, metrics["lists"]
