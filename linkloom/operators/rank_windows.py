"""PageRank over sliding windows of days, run in parallel with each window processed in a single task.

Nodes are indexed once for all windows. Each task keeps its window's pairs compressed and scans them on every
iteration, so it needs only three additional values per node, and no iteration requires a shuffle.
"""

from __future__ import annotations

import itertools
from bisect import bisect_right
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import Digraph, buckets_for_row_count
from linkloom.plans.bundles import ROWS_PER_BATCH, pack_bundles, unpack_bundles

# Per-task memory limit for a window, and the estimated size of each compressed pair and each node in the graph.
MAX_WINDOW_BYTES = 896 << 20
_PAIR_BYTES = 5
_NODE_BYTES = 21

# Each task that assigns node ids counts up from its own multiple of this value.
_IDS_PER_TASK = 1 << 33


def window_sizes(graph: Digraph, window_days: int) -> dict[int, int]:
    """Count the daily pairs in each window of a graph built `per` day, keyed by the window's last epoch day."""
    # Four-digit years bound the number of distinct days, so they are safe to collect.
    daily_counts = dict(
        sorted(graph.pairs.groupBy(F.unix_date("day")).count().collect())
    )
    epoch_days = list(daily_counts)
    prefix_sums = [0, *itertools.accumulate(daily_counts.values())]
    return {
        end_day: prefix_sums[i + 1]
        - prefix_sums[bisect_right(epoch_days, end_day - window_days)]
        for i, end_day in enumerate(epoch_days)
    }


def windows_fit_in_tasks(graph: Digraph, sizes: Mapping[int, int]) -> bool:
    """Return whether there is at least one window and the largest fits in a single task."""
    return (
        bool(sizes)
        and _PAIR_BYTES * max(sizes.values()) + _NODE_BYTES * graph.node_count
        <= MAX_WINDOW_BYTES
    )


def ranks(
    graph: Digraph,
    sizes: Mapping[int, int],
    window_days: int,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Compute the rank of every endpoint for each window in `sizes` (day, node, rank)."""
    node_count = graph.node_count
    count_dtype = np.min_scalar_type(graph.total_weight)

    def rank_window(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        slots, influence = _compute_window_influences(
            list(batches), node_count, count_dtype, iterations, damping
        )
        for start in range(0, len(slots), ROWS_PER_BATCH):
            batch_slots = slots[start : start + ROWS_PER_BATCH]
            end_day = pa.repeat(group_key[0], len(batch_slots))
            yield pa.record_batch(
                {
                    "slot": batch_slots,
                    "last": end_day,
                    "rank": influence[batch_slots] / len(slots),
                }
            )

    def sum_pair_weights(pairs: pa.Table) -> pa.Table:
        aggregated = pairs.group_by(
            ["src", "dst", "last"], use_threads=False
        ).aggregate([("weight", "sum")])
        return aggregated.rename_columns({"weight_sum": "weight"})

    nodes = graph.nodes.select("node", _dense_node_index(graph).alias("slot"))
    windows = F.broadcast(
        graph.pairs.select(F.unix_date("day").alias("last")).distinct()
    )
    end_days = F.explode(
        F.sequence(F.unix_date("day"), F.unix_date("day") + window_days - 1)
    )
    pairs = graph.for_ends(graph.pairs, "slot", table=nodes).select(
        "src_slot", "dst_slot", "weight", end_days
    )
    pairs = pairs.toDF("src", "dst", "weight", "last").join(windows, "last", "semi")
    num_partitions = min(
        len(sizes), buckets_for_row_count(graph.spark, sum(sizes.values())).count or 1
    )
    by_window = (
        pack_bundles(pairs, ["last"], sum_pair_weights)
        .repartitionById(num_partitions, "last")
        .groupBy("last")
    )
    ranked_df = by_window.applyInArrow(
        rank_window, "slot bigint, last int, rank double"
    )
    buckets = buckets_for_row_count(
        graph.spark, sum(min(2 * size, node_count) for size in sizes.values())
    )
    return buckets.join(ranked_df, nodes, ["slot"]).select(
        F.date_from_unix_date("last").alias("day"), "node", "rank"
    )


def _dense_node_index(graph: Digraph) -> Column:
    """Map each node's `id` to a contiguous zero-based index."""
    partition_id = F.expr(f"id div {_IDS_PER_TASK}")
    counts = dict(graph.nodes.groupBy(partition_id).count().collect())
    offsets = itertools.accumulate(
        (counts.get(i, 0) for i in range(max(counts))), initial=0
    )
    return F.lit(list(offsets))[partition_id.cast("int")] + F.col("id") % _IDS_PER_TASK


def _compute_window_influences(
    bundles: list[pa.RecordBatch],
    node_count: int,
    count_dtype: np.dtype,
    iterations: int,
    damping: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots (dense node indices) of a window's endpoints and the influence vector for all slots."""

    def iter_arc_batches() -> Iterator[list[np.ndarray]]:
        return (
            [pairs[name].to_numpy() for name in ("src", "dst", "weight")]
            for pairs in unpack_bundles(bundles)
        )

    out_weights = np.zeros(node_count, count_dtype)
    is_endpoint = np.zeros(node_count, bool)
    for src_slots, dst_slots, weights in iter_arc_batches():
        np.add.at(out_weights, src_slots, weights.astype(count_dtype))
        is_endpoint[src_slots] = is_endpoint[dst_slots] = True
    influence = np.ones(node_count)
    for _ in range(iterations):
        received = np.zeros(node_count)
        for src_slots, dst_slots, weights in iter_arc_batches():
            np.add.at(
                received,
                dst_slots,
                influence[src_slots] * (weights / out_weights[src_slots]),
            )
        influence = received
        influence *= damping
        influence += 1.0 - damping
    return np.flatnonzero(is_endpoint), influence
