"""Approximate aggregations using fixed-size sketches, which are merged before any shuffle."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import InputError, require_at_least
from linkloom.functions.numbers import null_to_zero
from linkloom.functions.times import consecutive_dates
from linkloom.operators.graph import Digraph
from linkloom.plans.hot_keys import key_hash_isin
from linkloom.plans.scratch import LoopState, materialize_with_metrics
from linkloom.plans.small_tables import union_by_name

# A HyperLogLog sketch of 2**bits registers has a standard error of 1.04 / sqrt(2**bits).
DAILY_SKETCH_BITS = 14
REACH_SKETCH_BITS = 9

_MERGE_GROUPS = 1_000


def build_daily_sketches(edges: DataFrame, bits: int = DAILY_SKETCH_BITS) -> DataFrame:
    """Build one compact row per day with its edge count and HyperLogLog sketches of its distinct nodes and pairs."""
    partial_df = edges.groupBy("day", _merge_group_key()).agg(
        F.count("*").alias("edge_count"),
        F.hll_union(F.hll_sketch_agg("src", bits), F.hll_sketch_agg("dst", bits)).alias(
            "node_sketch"
        ),
        F.hll_sketch_agg(F.xxhash64("src", "dst"), bits).alias("pair_sketch"),
    )
    merge_exprs = [
        F.hll_union_agg(name).alias(name) for name in ("node_sketch", "pair_sketch")
    ]
    return partial_df.groupBy("day").agg(
        F.sum("edge_count").alias("edge_count"), *merge_exprs
    )


def estimate_range(
    sketches: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Count edges and estimate distinct nodes and pairs in an inclusive date range from `build_daily_sketches` output."""
    return sketches.filter(F.col("day").between(start_date, end_date)).agg(
        null_to_zero(F.sum("edge_count")).alias("edge_count"),
        _estimate_distinct("node_sketch").alias("node_estimate"),
        _estimate_distinct("pair_sketch").alias("pair_estimate"),
    )


def daily_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate each day's distinct nodes and pairs, and the distinct nodes in its trailing seven-day window."""
    by_window = sketches.withColumn(
        "day", F.explode(consecutive_dates("day", 7))
    ).groupBy("day")
    return sketches.select(
        "day",
        "edge_count",
        F.hll_sketch_estimate("node_sketch").alias("node_estimate"),
        F.hll_sketch_estimate("pair_sketch").alias("pair_estimate"),
    ).join(
        by_window.agg(_estimate_distinct("node_sketch").alias("week_node_estimate")),
        "day",
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = 20_000,
) -> DataFrame:
    """Estimate quantiles of `columns` (measure, quantile, value) with a relative rank error of at most 1/`accuracy`."""
    probability_array = F.array(
        *[F.lit(float(probability)) for probability in probabilities]
    )
    summary_df = df.agg(
        *[
            F.percentile_approx(name, probability_array, accuracy).alias(name)
            for name in columns
        ]
    )
    unpivoted_df = summary_df.unpivot([], list(columns), "measure", "value").withColumn(
        "quantile", probability_array
    )
    return unpivoted_df.select("measure", F.inline(F.arrays_zip("quantile", "value")))


def find_frequent_keys(edges: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the sources, destinations and pairs with more than `share` of all edges (kind, src, dst, edge_estimate).

    The first pass keeps 8/`share` counters per kind, enough to find every such heavy hitter (Misra and Gries 1982).
    The second pass counts only those candidates; all other keys share one counter.
    """
    if not 0.0002 <= share <= 1.0:
        raise InputError(f"share must lie between 0.0002 and 1, not {share!r}")
    keys_by_kind = {"src": ["src"], "dst": ["dst"], "pair": ["src", "dst"]}
    hashes_df = edges.select(
        *[F.xxhash64(*key_cols).alias(kind) for kind, key_cols in keys_by_kind.items()]
    )
    num_counters = math.ceil(8 / share)
    sketch_exprs = [
        F.expr(f"approx_top_k_accumulate({kind}, {num_counters}) AS {kind}")
        for kind in keys_by_kind
    ]
    top_k_exprs = [
        f"approx_top_k_estimate(approx_top_k_combine({kind}, {num_counters}), {num_counters // 2}).item"
        for kind in keys_by_kind
    ]
    # Add a dummy row so that there is a sketch to merge even when the input is empty.
    hashes_df = hashes_df.union(
        edges.sparkSession.range(1).select(["id"] * len(keys_by_kind))
    )
    candidates = (
        hashes_df.groupBy(_merge_group_key())
        .agg(*sketch_exprs)
        .selectExpr(*top_k_exprs)
        .toDF(*keys_by_kind)
        .first()
    )

    def build_counter_key(kind: str, key_cols: list[str]) -> Column:
        endpoint_cols = [
            (F.col(endpoint) if endpoint in key_cols else F.lit("")).alias(endpoint)
            for endpoint in ("src", "dst")
        ]
        is_candidate = key_hash_isin(key_cols, candidates[kind])
        return F.when(is_candidate, F.struct(F.lit(kind).alias("kind"), *endpoint_cols))

    counter_keys_df = edges.select(
        F.inline(
            F.array(
                *[
                    build_counter_key(kind, key_cols)
                    for kind, key_cols in keys_by_kind.items()
                ]
            )
        )
    )
    counts_df, metrics = materialize_with_metrics(
        counter_keys_df.groupBy("kind", "src", "dst").agg(
            F.count("*").alias("edge_estimate")
        ),
        edges=null_to_zero(F.sum("edge_estimate")) / len(keys_by_kind),
    )
    return counts_df.filter(
        F.col("kind").isNotNull() & (F.col("edge_estimate") > share * metrics["edges"])
    )


def estimate_node_reach(
    graph: Digraph, hops: int = 3, bits: int = REACH_SKETCH_BITS
) -> DataFrame:
    """Estimate the number of nodes reachable from each node, including itself (node, reach_1, ..., reach_<hops>).

    Each hop merges the sketches of a node's out-neighbours into its own (Boldi, Rosa and Vigna 2011), so a path
    through a hub transfers one sketch rather than the hub's entire adjacency list.
    """
    require_at_least(1, hops=hops)
    estimate = F.hll_sketch_estimate("sketch")
    with graph.arcs(reverse=True, state_bytes=2**bits + 64) as arcs:
        node_hashes_df = graph.nodes.select("id", F.xxhash64("node").alias("member"))
        first_hop = union_by_name(
            node_hashes_df, arcs.send(node_hashes_df).select("id", "member")
        ).groupBy("id")
        state = LoopState(
            first_hop.agg(
                F.hll_sketch_agg("member", bits).alias("sketch"),
                F.count("*").alias("reach_1"),
            )
        )
        state.advance(state.rows)
        for hop in range(2, hops + 1):
            reach_cols = [f"reach_{previous_hop}" for previous_hop in range(1, hop)]
            merged_df = (
                union_by_name(
                    state.rows,
                    arcs.send(state.rows.select("id", "sketch")).select("id", "sketch"),
                )
                .groupBy("id")
                .agg(
                    F.hll_union_agg("sketch").alias("sketch"),
                    *[F.max(name).alias(name) for name in reach_cols],
                )
            )
            merged_df = merged_df.withColumn(
                f"reach_{hop}", F.greatest(estimate, reach_cols[-1])
            )
            state.advance(merged_df if hop < hops else merged_df.drop("sketch"))
    return graph.with_names(state.rows.drop("sketch"))


def _merge_group_key() -> Column:
    """Return a grouping key for merging per-partition sketches in two stages, so no single task receives them all."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _estimate_distinct(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
