"""Approximate queries for metrics that are much more expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.times import format_date
from linkloom.operators import sample_checks, sketches
from linkloom.operators.betweenness import betweenness
from linkloom.operators.degrees import node_degrees
from linkloom.operators.graph import Digraph, LinkGraph
from linkloom.plans.scratch import new_scratch_path
from linkloom.sources.tables import GraphTables, write_table


def approx_daily_distinct(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate daily distinct nodes and pairs, and weekly active nodes."""
    daily_sketches = sketches.build_daily_sketches(
        GraphTables(spark, folder).dated_edges()
    )
    stored = write_table(
        daily_sketches, f"{output or new_scratch_path(spark)}/daily_sketches"
    )
    return sketches.daily_estimates(stored).withColumn("day", format_date())


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper degree quantiles, for tuning heavy-key limits and salt counts."""
    degrees = node_degrees(GraphTables(spark, folder).edges())
    return sketches.approx_quantiles(
        degrees, ["out_degree", "in_degree", "degree"], [0.5, 0.9, 0.99, 0.999]
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find sources, destinations and pairs with over 0.2% of the edges, using bounded memory."""
    return sketches.find_frequent_keys(GraphTables(spark, folder).edges())


def approx_node_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of nodes reachable from each node within two and three hops."""
    return sketches.estimate_node_reach(
        Digraph(GraphTables(spark, folder).edges())
    ).select("node", "reach_2", "reach_3")


def approx_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate betweenness centrality to identify nodes that bridge communities."""
    return betweenness(LinkGraph.from_edges(GraphTables(spark, folder).edges()))


def triangle_sample_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure triangle count estimation error at several sample fractions, for choosing the smallest adequate one."""
    return sample_checks.triangle_accuracy(
        GraphTables(spark, folder).edges(), [0.05, 0.1, 0.25, 0.3, 0.5]
    )


def sample_rank_fidelity(spark: SparkSession, folder: str) -> DataFrame:
    """Report the actual size of increasing edge samples and how closely their rankings match the full graph's."""
    return sample_checks.rank_fidelity(
        GraphTables(spark, folder).edges(), [0.1, 0.3, 0.6], top_count=20
    )
