"""Earliest arrival times on large graphs, stored as one sparse vector per seed list on a `Grid`.

As in `plans.frontier`, only nodes whose arrival time just improved send candidate times. Recently updated entries are
shuffled on each hop, while settled entries stay cached in their partitions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import null_to_zero
from linkloom.operators.graph import Digraph
from linkloom.plans.arcs import STEPS_PER_CHECKPOINT, apply_steps
from linkloom.plans.grid import MAX_TILE_ARCS, Grid
from linkloom.plans.small_tables import union_by_name
from linkloom.plans.vectors import NamedVectors, Tile, Vector, PackedVectors

_UNREACHED_TIME = np.iinfo(np.int64).max


def fits_tiles(graph: Digraph) -> bool:
    """Return False if any (src, dst) pair has more timestamps than fit in a single tile."""
    hot_nodes = [
        node
        for (node,) in graph.nodes.filter(F.col("pair_count") > MAX_TILE_ARCS)
        .select("node")
        .collect()
    ]
    hot_pairs = graph.pairs.filter(
        F.col("src").isin(hot_nodes) & F.col("dst").isin(hot_nodes)
    )
    return (
        len(hot_nodes) < 2
        or hot_pairs.groupBy("src", "dst")
        .count()
        .filter(F.col("count") > MAX_TILE_ARCS)
        .isEmpty()
    )


def compute_arrival_times(
    graph: Digraph, seeds: DataFrame, list_count: int
) -> DataFrame:
    """Compute earliest arrival times from `seeds` along paths with strictly increasing `time`.

    Both `seeds` and the result have the columns (list_name, node, value).
    """
    arcs = graph.pairs.select("src", "dst", F.col("time").alias("weight"))
    with Grid(
        graph.nodes, arcs, graph.node_count, graph.pair_count, whole_weights=True
    ) as grid:
        batch_count = grid.batches_for(list_count)
        results = [
            _propagate_arrivals(
                grid,
                seeds.filter(f"pmod(xxhash64(list_name), {batch_count}) = {batch}"),
            )
            for batch in range(batch_count)
        ]
    return grid.entries(union_by_name(*results), "settled", "bigint").selectExpr(
        "string(lane) AS list_name", "node", "value"
    )


def _propagate_arrivals(grid: Grid, seeds: DataFrame) -> DataFrame:
    recent = grid.state(
        grid.update(
            grid.load(seeds, "offer", "value", lane="list_name"), _update_arrivals
        )
    )
    settled, settled_cache, settled_count, shuffle_cost = (
        grid.state(recent.rows.limit(0)),
        None,
        0,
        0,
    )
    size_metrics = {
        name: null_to_zero(F.expr(f"sum(if(name = '{name}', size, 0))"))
        for name in ("improved", "recent", "settled")
    }

    def advance_frontier(vectors: DataFrame) -> DataFrame:
        return grid.update(
            grid.send(vectors, _send_arrivals, ["improved"], kept=["recent"]),
            _update_arrivals,
            settled_cache,
        )

    try:
        while True:
            counts = recent.advance(
                apply_steps(recent.rows, [advance_frontier] * STEPS_PER_CHECKPOINT),
                **size_metrics,
            )
            active_count, inactive_count = (
                counts["improved"],
                counts["recent"] - counts["improved"],
            )
            shuffle_cost += inactive_count * STEPS_PER_CHECKPOINT
            if active_count and (
                shuffle_cost <= settled_count or inactive_count <= active_count
            ):
                continue
            compacted = grid.update(
                settled.rows.union(recent.rows.filter("name = 'recent'")),
                _compact_arrivals,
            )
            settled_count, shuffle_cost = (
                settled.advance(compacted, **size_metrics)["settled"],
                0,
            )
            if not active_count:
                return settled.rows
            if settled_cache is not None:
                settled_cache.unpersist()
            settled_cache, recent.rows = grid.hold(settled.rows), recent.rows.filter(
                "name = 'improved'"
            )
    finally:
        if settled_cache is not None:
            settled_cache.unpersist()


def _send_arrivals(
    tile: Tile, senders: PackedVectors, _: PackedVectors
) -> NamedVectors:
    for lane in senders.lanes("improved"):
        slots, times = senders.entries("improved", lane)
        arcs, sender_indices = tile.arcs_of(slots)
        arcs = arcs[tile.weights[arcs] > times[sender_indices]]
        yield "offer", lane, _to_sparse_times(
            _min_arrival_times(tile.length, (tile.targets[arcs], tile.weights[arcs]))
        )


def _update_arrivals(vectors: PackedVectors) -> NamedVectors:
    for lane in {*vectors.lanes("offer"), *vectors.lanes("recent")}:
        recent = vectors.entries("recent", lane)
        candidates = _min_arrival_times(vectors.length, vectors.entries("offer", lane))
        slots = np.flatnonzero(
            candidates
            < _min_arrival_times(
                vectors.length, recent, vectors.entries("settled", lane)
            )
        )
        yield "improved", lane, (slots, candidates[slots])
        yield "recent", lane, _to_sparse_times(
            _min_arrival_times(vectors.length, recent, (slots, candidates[slots]))
        )


def _compact_arrivals(vectors: PackedVectors) -> NamedVectors:
    for lane in {*vectors.lanes("settled"), *vectors.lanes("recent")}:
        arrivals = [vectors.entries(name, lane) for name in ("settled", "recent")]
        yield "settled", lane, _to_sparse_times(
            _min_arrival_times(vectors.length, *arrivals)
        )


def _min_arrival_times(length: int, *vectors: Vector) -> np.ndarray:
    earliest = np.full(length, _UNREACHED_TIME)
    for slots, times in vectors:
        np.minimum.at(earliest, slots, times.astype(np.int64, copy=False))
    return earliest


def _to_sparse_times(times: np.ndarray) -> Vector:
    slots = np.flatnonzero(times != _UNREACHED_TIME)
    return slots, times[slots]
