"""Local clustering coefficients, computed exactly or estimated by link sampling.

Sampling each link with probability p retains a triangle with probability p**3, so sampled counts
divided by p**3 are unbiased estimates (Tsourakakis et al. 2009).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import require_at_least
from linkloom.functions.numbers import clustering_coefficient, null_to_zero, safe_divide
from linkloom.operators.graph import LinkGraph, aggregate_links
from linkloom.operators.sampling import link_is_sampled
from linkloom.operators.triangles import (
    count_node_triangles,
    find_triangles,
    triangles_at,
)
from linkloom.plans.scratch import materialize


@dataclass(frozen=True)
class CommunitySignals:
    """Exact and estimated clustering of the highest-degree nodes, plus a graph-wide triangle summary."""

    exact: DataFrame
    estimated: DataFrame
    summary: DataFrame


def node_clustering(graph: LinkGraph) -> DataFrame:
    """Return the graph's node table with `triangle_count` and `local_clustering_coeff` added."""
    return count_node_triangles(graph).withColumn(
        "local_clustering_coeff", clustering_coefficient("triangle_count")
    )


def best_connected(graph: LinkGraph, count: int) -> DataFrame:
    """Return the top `count` nodes by degree, breaking ties by ascending node id."""
    require_at_least(0, count=count)
    return materialize(graph.nodes.orderBy(F.desc("degree"), "node").limit(count))


def exact_clustering(graph: LinkGraph, count: int) -> DataFrame:
    """Compute exact triangle counts and clustering coefficients for the top `count` nodes by degree."""
    return _select_exact_clustering(triangles_at(graph, best_connected(graph, count)))


def estimated_clustering(graph: LinkGraph, count: int, fraction: float) -> DataFrame:
    """Estimate clustering coefficients for the top `count` nodes by degree from a sample of the links."""
    sampled_counts = triangles_at(
        graph, best_connected(graph, count), among=link_is_sampled(fraction)
    )
    return _select_estimated_clustering(
        sampled_counts.withColumnRenamed("triangle_count", "sampled_triangle_count"),
        fraction,
    )


def triangle_summary(edges: DataFrame, fraction: float) -> DataFrame:
    """Return one row with the exact triangle count and its estimate from the link sample."""
    graph, triangles = _flag_sampled_triangles(edges, fraction)
    return _summarize_triangles(
        graph, triangles.agg(*_triangle_count_aggregates()), fraction
    )


def community_signals(
    edges: DataFrame, count: int, fraction: float
) -> CommunitySignals:
    """Compute `exact_clustering`, `estimated_clustering` and `triangle_summary` from a single triangle enumeration."""
    graph, triangles = _flag_sampled_triangles(edges, fraction)
    triangle_nodes = triangles.select(
        F.explode(F.array("x", "y", "z")).alias("id"), "sampled"
    )
    aggregates = {
        "triangle_count": ("sum", F.lit(1)),
        "sampled_triangle_count": ("sum", F.col("sampled").cast("int")),
    }
    node_counts = materialize(graph.lots.totals(triangle_nodes, ["id"], **aggregates))
    count_cols = list(aggregates)
    top_nodes = materialize(
        best_connected(graph, count)
        .join(node_counts, "id", "left")
        .fillna(0, count_cols)
    )
    totals = node_counts.agg(
        *[null_to_zero(F.expr(f"sum({name}) div 3")).alias(name) for name in count_cols]
    )
    return CommunitySignals(
        _select_exact_clustering(top_nodes),
        _select_estimated_clustering(top_nodes, fraction),
        _summarize_triangles(graph, totals, fraction),
    )


def _flag_sampled_triangles(
    edges: DataFrame, fraction: float
) -> tuple[LinkGraph, DataFrame]:
    """Return the graph and its triangles, flagged as `sampled` when all three links are in the sample."""
    graph = LinkGraph(
        materialize(
            aggregate_links(edges).withColumn("kept", link_is_sampled(fraction))
        )
    )
    return graph, find_triangles(graph, carry="kept").withColumn(
        "sampled", F.col("xy") & F.col("xz") & F.col("yz")
    )


def _triangle_count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("triangle_count"),
        F.count_if("sampled").alias("sampled_triangle_count"),
    ]


def _estimate_triangle_count(fraction: float) -> Column:
    return safe_divide("sampled_triangle_count", F.lit(float(fraction) ** 3))


def _select_exact_clustering(nodes: DataFrame) -> DataFrame:
    coefficient = clustering_coefficient("triangle_count").alias(
        "local_clustering_coeff"
    )
    return nodes.select("node", "degree", "triangle_count", coefficient)


def _select_estimated_clustering(nodes: DataFrame, fraction: float) -> DataFrame:
    return nodes.select(
        "node",
        "degree",
        "sampled_triangle_count",
        _estimate_triangle_count(fraction).alias("closed_pairs_estimate"),
        clustering_coefficient(_estimate_triangle_count(fraction)).alias(
            "local_clustering_coeff_approx"
        ),
    )


def _summarize_triangles(
    graph: LinkGraph, totals: DataFrame, fraction: float
) -> DataFrame:
    return totals.select(
        F.lit(graph.link_count).cast("long").alias("undirected_edge_count"),
        F.col("triangle_count").alias("exact_triangle_count"),
        "sampled_triangle_count",
        F.lit(float(fraction)).alias("edge_sample_fraction"),
        _estimate_triangle_count(fraction).alias("approx_triangle_estimate"),
    )
