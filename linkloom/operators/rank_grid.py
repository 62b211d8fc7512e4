"""PageRank iterations for large graphs, implemented as products of a `Grid` matrix and influence vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import Digraph
from linkloom.plans.arcs import STEPS_PER_CHECKPOINT, Step, apply_steps
from linkloom.plans.grid import Grid
from linkloom.plans.small_tables import union_by_name
from linkloom.plans.stopwatch import Stopwatch
from linkloom.plans.vectors import (
    NamedVectors,
    PackedVectors,
    sum_by_slot,
    scalar_vector,
)


def compute_influences(
    graph: Digraph, iterations: int, damping: float, initial_df: DataFrame | None = None
) -> DataFrame:
    """Compute each node's influence (*by, node, influence), starting from 1 or an `initial_df` with the same schema."""
    with graph.grid() as grid:
        initial_state = (
            grid.ones("influence")
            if initial_df is None
            else grid.load(initial_df, "influence", "influence")
        )
        return _unload_influences(
            grid,
            grid.iterate(
                initial_state,
                [_make_restart_step(grid, 1.0 - damping, damping)] * iterations,
            ),
        )


def compute_ranks_with_trace(
    graph: Digraph, iterations: int, damping: float
) -> tuple[DataFrame, list[tuple[int, float, int]]]:
    """Return the ranks (node, rank) and a trace of (iteration, L1 change, elapsed milliseconds) tuples."""

    def apply_restart(vectors: PackedVectors) -> NamedVectors:
        slots, previous = vectors.entries("influence")
        influence = 1.0 - damping + damping * vectors.dense("received")[slots]
        return [
            ("influence", 0, (slots, influence)),
            ("change", 0, scalar_vector(np.abs(influence - previous).sum())),
        ]

    with graph.grid() as grid:
        state = grid.state(grid.ones("influence"))
        trace = []
        for iteration in range(1, iterations + 1):
            stopwatch = Stopwatch()
            updated_df = grid.update(
                grid.multiply(state.rows, "influence").union(state.rows), apply_restart
            )
            change = state.advance(updated_df, change=F.sum(_total_of("change")))[
                "change"
            ]
            trace.append((iteration, change / graph.node_count, stopwatch.milliseconds))
    return (
        _unload_influences(grid, state.rows).select(
            "node", (F.col("influence") / graph.node_count).alias("rank")
        ),
        trace,
    )


def compute_converged_ranks(
    graph: Digraph, damping: float, error: float, max_iterations: int
) -> DataFrame | None:
    """Return ranks that sum to 1, or None if they do not converge within `max_iterations`.

    The ranks have converged once each node's latest gain is at most `error` times its first gain.
    """

    def apply_damping(vectors: PackedVectors) -> NamedVectors:
        slots, received = vectors.summed("received")
        yield "gain", 0, (slots, damping * received)

    def accumulate_gains(vectors: PackedVectors) -> NamedVectors:
        slots, first_gains = vectors.entries("first_gain")
        gains = vectors.dense("gain")[slots]
        yield "gain", 0, vectors.entries("gain")
        yield "influence", 0, (slots, vectors.dense("influence")[slots] + gains)
        yield "error", 0, scalar_vector((gains / first_gains).max())

    with graph.grid() as grid:
        first_gains_df = grid.iterate(
            grid.ones("influence"),
            [_make_restart_step(grid, 1.0, damping)] * (STEPS_PER_CHECKPOINT - 1),
        )
        state = grid.state(
            first_gains_df.union(first_gains_df.withColumn("name", F.lit("gain")))
        )
        steps = [
            lambda gains_df: grid.update(grid.multiply(gains_df, "gain"), apply_damping)
        ] * STEPS_PER_CHECKPOINT
        for _ in range(STEPS_PER_CHECKPOINT, max_iterations, STEPS_PER_CHECKPOINT):
            previous_df = state.rows.filter("name = 'influence'").union(
                first_gains_df.withColumn("name", F.lit("first_gain"))
            )
            metrics = state.advance(
                grid.update(
                    apply_steps(state.rows, steps).union(previous_df), accumulate_gains
                ),
                error=F.max(_total_of("error")),
                mass=F.sum(_total_of("influence")),
            )
            if (metrics["error"] or 0.0) <= error:
                rank = (F.col("influence") / metrics["mass"]).alias("rank")
                return _unload_influences(grid, state.rows).select(
                    *graph.by, "node", rank
                )
    return None


def compute_personalized_ranks(
    graph: Digraph, members: DataFrame, list_count: int, iterations: int, damping: float
) -> DataFrame:
    """Return the positive personalized ranks (list_name, node, rank), restarting at `members` (list_name, node, influence)."""

    def apply_restart(vectors: PackedVectors) -> NamedVectors:
        for lane in {*vectors.lanes("received"), *vectors.lanes("influence")}:
            (dst_slots, received), (seed_slots, seed_weights) = vectors.entries(
                "received", lane
            ), vectors.entries("influence", lane)
            contributions = np.concatenate(
                [damping * received, (1.0 - damping) * seed_weights]
            )
            yield "influence", lane, sum_by_slot(
                np.concatenate([dst_slots, seed_slots]), contributions, vectors.length
            )

    def rank_batch(batch_df: DataFrame) -> DataFrame:
        seed_state = grid.state(
            grid.load(batch_df, "influence", "influence", lane="list_name")
        )
        seed_state.advance(seed_state.rows)
        steps = [
            lambda state: grid.update(
                grid.multiply(state, "influence").union(seed_state.rows), apply_restart
            )
        ] * iterations
        return grid.iterate(seed_state.rows, steps)

    with graph.grid() as grid:
        num_batches = grid.batches_for(list_count)
        batch_results = [
            rank_batch(
                members.filter(f"pmod(xxhash64(list_name), {num_batches}) = {batch}")
            )
            for batch in range(num_batches)
        ]
    reached_df = grid.entries(union_by_name(*batch_results), "influence").filter(
        "value > 0"
    )
    return reached_df.selectExpr("string(lane) AS list_name", "node", "value AS rank")


def _total_of(name: str) -> Column:
    return F.when(F.col("name") == name, F.col("total"))


def _make_restart_step(grid: Grid, restart: float, damping: float) -> Step:
    """Build a step that sets each node's influence to `restart` plus its damped incoming contributions."""

    def apply_restart(vectors: PackedVectors) -> NamedVectors:
        slots, _ = vectors.entries("node")
        yield "influence", 0, (
            slots,
            restart + damping * vectors.dense("received")[slots],
        )

    return lambda state: grid.update(
        grid.multiply(state, "influence").union(grid.ones("node")), apply_restart
    )


def _unload_influences(grid: Grid, state: DataFrame) -> DataFrame:
    return grid.unload(
        state, lambda vectors: vectors.dense("influence"), "influence double"
    )
