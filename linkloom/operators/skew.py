"""Skew analysis: find heavy sources, measure their edge share, and score destinations with salted joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.errors import require_at_least
from linkloom.functions.numbers import null_to_zero, safe_divide
from linkloom.functions.rows import explode_endpoints
from linkloom.operators.graph import Digraph
from linkloom.plans.hot_keys import HotKeys
from linkloom.plans.lots import HashBuckets
from linkloom.plans.ranking import top_k_per_group
from linkloom.plans.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class HeavySources:
    """The sources with the highest out-degree: their names, total edge count and salting configuration."""

    names: Sequence[str]
    edge_count: int
    keys: HotKeys

    @classmethod
    def find(cls, degrees: DataFrame, count: int, num_salts: int) -> HeavySources:
        """Find the top `count` sources in `degrees` (src, out_degree) and assign each `num_salts` salts."""
        require_at_least(1, salts=num_salts)
        rows = (
            _get_top_sources(degrees, count)
            .withColumn("fingerprint", F.xxhash64("src"))
            .collect()
        )
        keys = HotKeys({row.fingerprint: num_salts for row in rows})
        return cls([row.src for row in rows], sum(row.out_degree for row in rows), keys)


def compute_out_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the outgoing edges of each source (*by, src, out_degree)."""
    return edges.groupBy(*by, "src").agg(F.count("*").alias("out_degree"))


def heavy_keys(edges: DataFrame, count: int) -> DataFrame:
    """Return the top `count` sources by out-degree, with their individual and cumulative shares of all edges."""
    degrees, metrics = materialize_with_metrics(
        compute_out_degrees(edges), total=null_to_zero(F.sum("out_degree"))
    )
    total = F.lit(metrics["total"])
    rank_window = Window.orderBy(*_out_degree_order())
    return _get_top_sources(degrees, count).select(
        F.row_number().over(rank_window).alias("position"),
        "src",
        "out_degree",
        safe_divide("out_degree", total).alias("edge_share"),
        safe_divide(F.sum("out_degree").over(rank_window), total).alias(
            "heavy_edge_ratio"
        ),
    )


def compute_daily_heavy_share(edges: DataFrame, count: int) -> DataFrame:
    """Return each day's top source and the share of that day's edges from its top `count` sources."""
    degrees = materialize(compute_out_degrees(edges, ["day"]))
    totals = degrees.groupBy("day").agg(
        F.sum("out_degree").alias("edge_count"), F.count("*").alias("source_count")
    )
    heavy_stats = (
        top_k_per_group(degrees, ["day"], _out_degree_order(), count)
        .groupBy("day")
        .agg(
            F.min_by("src", "position").alias("top_src"),
            F.max("out_degree").alias("top_out_degree"),
            F.sum("out_degree").alias("heavy_edges"),
        )
    )
    daily_stats = totals.join(heavy_stats, "day")
    return daily_stats.withColumn(
        "heavy_edge_ratio", safe_divide("heavy_edges", "edge_count")
    ).drop("heavy_edges")


def compute_salt_load(edges: DataFrame, count: int, num_salts: int) -> DataFrame:
    """Count the edges and destinations per salt for the top `count` sources.

    The salt is a hash of (src, dst), so a single high-volume pair shows up as one overloaded salt.
    """
    heavy_sources = HeavySources.find(compute_out_degrees(edges), count, num_salts)
    pairs = (
        edges.filter(F.col("src").isin(heavy_sources.names))
        .groupBy("src", "dst")
        .count()
    )
    return (
        heavy_sources.keys.spread(pairs, ["src"], ["dst"])
        .groupBy("src", "salt")
        .agg(F.sum("count").alias("edge_count"), F.count("*").alias("dst_count"))
        .withColumn(
            "load_share",
            F.col("edge_count") / F.sum("edge_count").over(Window.partitionBy("src")),
        )
    )


def compute_one_hop_scores(
    pairs: DataFrame,
    ranks: DataFrame,
    hot_keys: HotKeys,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
    buckets: HashBuckets = HashBuckets(),
) -> DataFrame:
    """Sum the source `ranks` (node, rank) over each destination's incoming edges (*by, dst, score, *also).

    `pairs` is (*by, src, dst, weight), where weight is an edge count. Unranked sources contribute zero.
    Sources in `hot_keys` are salted, which does not affect the scores.
    """
    ranked = hot_keys.join(
        pairs,
        ranks.select(F.col("node").alias("src"), "rank"),
        ["src"],
        ["dst"],
        "left",
        buckets,
    )
    score = F.col("weight") * null_to_zero("rank")
    if also:
        return ranked.groupBy(*by, "dst").agg(F.sum(score).alias("score"), *also)
    return buckets.totals(ranked, [*by, "dst"], score=("sum", score))


def compute_uniform_one_hop_scores(edges: DataFrame) -> DataFrame:
    """Compute one-hop scores with rank 1/N for all N nodes. This equals in-degree / N, so no join is needed."""
    endpoints = edges.select(
        explode_endpoints(node=("src", "dst"), received=(F.lit(0), F.lit(1)))
    )
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(F.sum("received").alias("received")),
        count=F.count("*"),
    )
    score = safe_divide("received", F.lit(metrics["count"]))
    return nodes.filter(F.col("received") > 0).select(
        F.col("node").alias("dst"), score.alias("score")
    )


def compute_salted_one_hop_scores(
    graph: Digraph, count: int, num_salts: int
) -> DataFrame:
    """Compute uniform one-hop scores with a salted join, and count each destination's edges from heavy sources."""
    degrees = graph.nodes.select(
        F.col("node").alias("src"), F.col("out_weight").alias("out_degree")
    )
    heavy_sources = HeavySources.find(degrees, count, num_salts)
    ranks = graph.nodes.select(
        "node", safe_divide(F.lit(1), F.lit(graph.node_count)).alias("rank")
    )
    heavy_count = F.sum(
        F.when(F.col("src").isin(heavy_sources.names), F.col("weight")).otherwise(0)
    )
    return compute_one_hop_scores(
        graph.pairs,
        ranks,
        heavy_sources.keys,
        also=[heavy_count.alias("heavy_edge_count")],
    )


def _out_degree_order() -> list[Column]:
    return [F.desc("out_degree"), F.col("src")]


def _get_top_sources(degrees: DataFrame, count: int) -> DataFrame:
    require_at_least(0, count=count)
    return (
        degrees.filter(F.col("out_degree") > 0)
        .orderBy(*_out_degree_order())
        .limit(count)
    )
