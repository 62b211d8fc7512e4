"""PageRank over time, computed from dated edges (src, dst, day) or from daily ranks.

All days are ranked in one loop, so the number of Spark jobs does not grow with the number of days. Window
partitions hold one row per day for a node, so their size is bounded by the date range regardless of its degree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linkloom.errors import InputError, require_at_least
from linkloom.functions.numbers import rounded_sort_key, zero_if_negligible
from linkloom.operators import rank_windows
from linkloom.operators.graph import Digraph, should_use_arrays
from linkloom.operators.pagerank import (
    DEFAULT_DAMPING,
    DEFAULT_ITERATIONS,
    RankConfig,
    validate_parameters,
    influence,
    top_ranked_nodes,
    pagerank,
    with_influences,
)
from linkloom.plans.hot_keys import with_group_totals
from linkloom.plans.lots import HashBuckets
from linkloom.plans.scratch import materialize

_WINDOWS_PER_BLOCK = 7


def count_daily_pairs(edges: DataFrame) -> DataFrame:
    """Count edges per day and pair (day, src, dst, weight)."""
    return edges.groupBy("day", "src", "dst").agg(F.count("*").alias("weight"))


def compute_daily_ranks(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Compute PageRank independently for each day's edges and endpoints (day, node, rank)."""
    return pagerank(Digraph(edges, by=["day"]), iterations, damping)


def compute_period_ranks(
    edges: DataFrame, period: str, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Compute PageRank per calendar week (from Monday), month, quarter or year; `day` is the period's start date."""
    if period not in ("week", "month", "quarter", "year"):
        raise InputError(f"period must be week, month, quarter or year, not {period!r}")
    return compute_daily_ranks(
        edges.withColumn("day", F.trunc("day", period)), iterations
    )


def compute_daily_influence(
    edges: DataFrame, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Compute daily ranks multiplied by that day's node count (day, node, influence)."""
    return influence(Digraph(edges, by=["day"]), iterations)


def node_history_window() -> WindowSpec:
    """Return a window partitioned by node and ordered by day."""
    return Window.partitionBy("node").orderBy("day")


def with_rank_changes(daily_ranks: DataFrame) -> DataFrame:
    """Add each node's rank on its previous active day and the absolute change since then (0 on its first day)."""
    with_previous = daily_ranks.withColumn(
        "prev_rank", F.lag("rank").over(node_history_window())
    )
    return with_previous.withColumn(
        "abs_delta", zero_if_negligible(F.abs(F.col("rank") - F.col("prev_rank")))
    )


def compute_volatility(
    daily_ranks: DataFrame, buckets: HashBuckets = HashBuckets()
) -> DataFrame:
    """Compute the standard deviation and range of each node's rank over the days on which it appears."""
    return (
        buckets.together(daily_ranks.select("node", "rank"), ["node"])
        .groupBy("node")
        .agg(
            zero_if_negligible(F.stddev_samp("rank")).alias("rank_volatility"),
            F.max("rank").alias("max_rank"),
            F.min("rank").alias("min_rank"),
            zero_if_negligible(F.max("rank") - F.min("rank")).alias("rank_range"),
            F.count("*").alias("window_count"),
        )
    )


def volatility_order() -> list[Column]:
    """Return sort keys: volatility and range descending, both rounded to nine significant digits, then node id."""
    return [
        rounded_sort_key("rank_volatility").desc(),
        rounded_sort_key("rank_range").desc(),
        F.col("node"),
    ]


def compute_leader_turnover(daily_ranks: DataFrame, count: int) -> DataFrame:
    """Return each day's top `count` nodes, with their position on the previous ranked day and days in the top."""
    # Only `count` rows per day remain, so numbering the days with an unpartitioned window is safe.
    top_nodes = top_ranked_nodes(daily_ranks, ["day"], count).withColumn(
        "day_number", F.dense_rank().over(Window.orderBy("day"))
    )
    is_consecutive = (
        F.lag("day_number").over(node_history_window()) == F.col("day_number") - 1
    )
    return top_nodes.select(
        "day",
        "position",
        "node",
        "rank",
        F.when(is_consecutive, F.lag("position").over(node_history_window())).alias(
            "prev_position"
        ),
        F.count("*").over(node_history_window()).alias("days_in_top"),
    )


def detect_spikes(
    influences: DataFrame, factor: float = 5.0, lookback: int = 7, min_periods: int = 3
) -> DataFrame:
    """Find days when a node's influence exceeds `factor` times its mean over its previous `lookback` active days."""
    baseline_window = node_history_window().rowsBetween(-lookback, -1)
    baseline = F.when(
        F.count("*").over(baseline_window) >= min_periods,
        F.avg("influence").over(baseline_window),
    )
    return (
        influences.select(
            "node",
            "day",
            F.col("influence").alias("scaled_rank"),
            baseline.alias("baseline"),
        )
        .withColumn("spike_ratio", F.try_divide("scaled_rank", "baseline"))
        .filter(F.col("spike_ratio") > factor)
    )


def compute_rolling_ranks(
    edges: DataFrame, days: int, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Compute PageRank over the `days` calendar days ending on each day that has an edge (day, node, rank).

    On a large graph, each window is ranked in its own task, provided every window fits in a single task.
    """
    require_at_least(1, days=days)
    validate_parameters(iterations, DEFAULT_DAMPING)
    if not should_use_arrays(edge_count := edges.count()):
        return _compute_rolling_ranks_in_blocks(
            materialize(count_daily_pairs(edges)), days, iterations
        )
    graph = Digraph(edges, per=["day"], most_rows=edge_count)
    sizes = rank_windows.window_sizes(graph, days)
    if rank_windows.windows_fit_in_tasks(graph, sizes):
        return rank_windows.ranks(graph, sizes, days, iterations, DEFAULT_DAMPING)
    return _compute_rolling_ranks_in_blocks(graph.pairs, days, iterations)


def _compute_rolling_ranks_in_blocks(
    daily_pairs: DataFrame, days: int, iterations: int
) -> DataFrame:
    """Compute rolling ranks from materialized `count_daily_pairs` output with a distributed loop.

    Adjacent windows share most of their edges, so a block of consecutive windows is one graph with a weight column
    per window. An edge in seven weekly windows is then replicated to two blocks rather than seven graphs.
    """
    epoch_day = F.unix_date("day")
    block_size = _WINDOWS_PER_BLOCK
    blocks = F.sequence(
        F.floor(epoch_day / block_size), F.floor((epoch_day + days - 1) / block_size)
    )
    window_ends = {
        f"window_{index}": F.col("block") * block_size + index
        for index in range(block_size)
    }
    weights = {
        name: F.when(
            (window_end - epoch_day).between(0, days - 1), F.col("weight")
        ).otherwise(0)
        for name, window_end in window_ends.items()
    }
    graph = Digraph(
        daily_pairs.withColumn("block", F.explode(blocks)).withColumns(weights),
        ["block"],
        list(weights),
    )

    is_active = {
        name: F.col(f"out_{name}") + F.col(f"in_{name}") > 0 for name in weights
    }
    sizes = {f"{name}_size": F.count_if(is_active[name]) for name in weights}
    nodes = with_group_totals(graph.nodes, ["block"], ["id"], graph.node_count, **sizes)
    windows = [
        F.struct(
            F.date_from_unix_date(
                F.when(is_active[name], window_end).cast("int")
            ).alias("day"),
            "node",
            F.try_divide(name, f"{name}_size").alias("rank"),
        )
        for name, window_end in window_ends.items()
    ]
    ranks = with_influences(
        nodes, graph, {name: RankConfig(weight=name) for name in weights}, iterations
    )
    # Four-digit years bound the number of distinct days, so they are safe to broadcast.
    return ranks.select(F.inline(F.array(*windows))).join(
        F.broadcast(daily_pairs.select("day").distinct()), "day", "semi"
    )


def compute_recency_weighted_ranks(
    edges: DataFrame, half_life_days: float = 7.0, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Compute PageRank (node, rank) with exponential weight decay, measuring age from each source's last active day."""
    pairs = materialize(count_daily_pairs(edges))
    with_last_day = with_group_totals(
        pairs, ["src"], ["dst", "day"], last_day=F.max("day")
    )
    decayed_weight = F.col("weight") * F.pow(
        F.lit(0.5), F.datediff("last_day", "day") / half_life_days
    )
    return pagerank(
        Digraph(
            with_last_day.withColumn("weight", decayed_weight),
            weights=["weight"],
            most_rows=pairs.count(),
        ),
        iterations,
    )
