"""Undirected graphs with per-direction edge counts, and the node degrees derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.rows import explode_endpoints
from linkloom.operators.graph import Digraph, LinkGraph, aggregate_links
from linkloom.plans.scratch import materialize


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Return one row per link (u, v), with edge counts from u to v (forward) and from v to u (backward)."""
    is_forward = F.col("src") < F.col("dst")
    conditions = {"forward_count": is_forward, "backward_count": ~is_forward}
    return aggregate_links(
        edges,
        **{
            name: ("sum", F.when(condition, 1).otherwise(0))
            for name, condition in conditions.items()
        },
    )


def node_degrees(edges: DataFrame) -> DataFrame:
    """Return each node's edge and distinct neighbour counts per direction, and its undirected `degree`."""
    sums = _directed_sums()
    return (
        undirected_edges(edges)
        .select(explode_endpoints(node=("u", "v"), **sums))
        .groupBy("node")
        .agg(*[F.sum(name).alias(name) for name in sums], F.count("*").alias("degree"))
    )


def build_traffic_graph(edges: DataFrame) -> LinkGraph:
    """Build a graph whose links are `undirected_edges` and whose nodes have the columns of `node_degrees`."""
    return LinkGraph(materialize(undirected_edges(edges)), sums=_directed_sums())


def as_digraph(graph: LinkGraph) -> Digraph:
    """Convert a `build_traffic_graph` result to a directed multigraph without rereading the edges."""
    directed_pairs = explode_endpoints(
        src=("u", "v"), dst=("v", "u"), weight=("forward_count", "backward_count")
    )
    return Digraph(
        graph.links.select(directed_pairs).filter(F.col("weight") > 0),
        weights=["weight"],
    )


def _directed_sums() -> dict[str, tuple[Column, Column]]:
    """Return a link's contributions to the directed degree and neighbour counts of its endpoints u and v."""
    edge_counts = F.col("forward_count"), F.col("backward_count")
    has_edges = (edge_counts[0] > 0).cast("int"), (edge_counts[1] > 0).cast("int")
    return {
        "out_degree": edge_counts,
        "in_degree": edge_counts[::-1],
        "out_neighbours": has_edges,
        "in_neighbours": has_edges[::-1],
    }
