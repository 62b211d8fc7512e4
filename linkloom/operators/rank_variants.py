"""PageRank variants (converged and personalized) and HITS hub and authority scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import NotConvergedError, require_at_least
from linkloom.functions.numbers import null_to_zero
from linkloom.operators import rank_grid
from linkloom.operators.graph import Digraph, should_use_arrays
from linkloom.operators.pagerank import (
    DEFAULT_DAMPING,
    DEFAULT_ITERATIONS,
    validate_parameters,
    make_restart_step,
    normalized_weight,
    uniform,
)
from linkloom.plans.arcs import STEPS_PER_CHECKPOINT, Arcs, Step, apply_steps, iterate
from linkloom.plans.hot_keys import with_group_totals
from linkloom.plans.scratch import LoopState, materialize, materialize_with_metrics
from linkloom.plans.small_tables import union_by_name


def converged_pagerank(
    graph: Digraph,
    damping: float = DEFAULT_DAMPING,
    tolerance: float = 1e-3,
    max_iterations: int = 300,
) -> DataFrame:
    """Compute ranks (node, rank) that sum to 1, each within the relative `tolerance` of its stationary value.

    Redistributing dangling-node rank uniformly only rescales the solution, so the iterations drop that rank
    and the result is normalized. Starting from zero, ranks accumulate one block of iterations at a time. Once
    each node's latest gain is at most e times its gain in the first block, the sum of all later gains is at most
    e times the solution for every node. This guarantees an error bound, which a small total change does not.
    """
    validate_parameters(max_iterations, damping)
    compute_ranks = (
        rank_grid.compute_converged_ranks
        if should_use_arrays(graph.pair_count)
        else _compute_converged_ranks
    )
    if (
        ranks := compute_ranks(
            graph, damping, tolerance / (1.0 + tolerance), max_iterations
        )
    ) is None:
        raise NotConvergedError(
            f"the ranks did not settle to within {tolerance} in {max_iterations} iterations"
        )
    return ranks


def _compute_converged_ranks(
    graph: Digraph, damping: float, error: float, max_iterations: int
) -> DataFrame | None:
    """Return the ranks once each node's gain is at most `error` times its first gain, or None after `max_iterations`."""
    restart_df = uniform(graph, influence=1.0)
    with graph.arcs(normalized_weight()) as arcs:
        first_gains_df = iterate(
            restart_df,
            [make_restart_step(arcs, restart_df, damping)] * (STEPS_PER_CHECKPOINT - 1),
        )
        state = LoopState(
            first_gains_df.select(
                "id",
                *[
                    F.col("influence").alias(name)
                    for name in ("first_gain", "mass", "gain")
                ],
            )
        )
        propagate_gains = _make_aggregation_step(
            arcs, (damping * F.sum(F.col("weight_share") * F.col("gain"))).alias("gain")
        )
        for _ in range(STEPS_PER_CHECKPOINT, max_iterations, STEPS_PER_CHECKPOINT):
            gains_df = apply_steps(
                state.rows.select("id", "gain"),
                [propagate_gains] * STEPS_PER_CHECKPOINT,
            )
            updated_df = (
                state.rows.drop("gain")
                .join(gains_df.hint("shuffle_hash"), "id", "left")
                .fillna({"gain": 0.0})
            )
            metrics = state.advance(
                updated_df.withColumn("mass", F.col("mass") + F.col("gain")),
                error=null_to_zero(F.max(F.col("gain") / F.col("first_gain"))),
                total=F.sum("mass"),
            )
            if metrics["error"] <= error:
                return graph.with_names(
                    state.rows.select(
                        "id", (F.col("mass") / metrics["total"]).alias("rank")
                    )
                )
    return None


def personalized_pagerank(
    graph: Digraph,
    watchlists: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Compute PageRank per watchlist (list_name, node, rank), starting from and restarting at its weighted members.

    Members without edges or without a finite positive weight are ignored. Both the iteration state and the
    result contain only the nodes that have been reached.
    """
    validate_parameters(iterations, damping)
    seeds_df, list_count = _normalize_member_weights(graph, watchlists)
    if should_use_arrays(graph.pair_count):
        members = materialize(graph.with_names(seeds_df))
        return rank_grid.compute_personalized_ranks(
            graph, members, list_count, iterations, damping
        )
    restart_df = seeds_df.withColumn("influence", (1.0 - damping) * F.col("influence"))
    with graph.arcs(normalized_weight(), states=list_count) as arcs:
        influences_df = iterate(
            seeds_df,
            [make_restart_step(arcs, restart_df, damping, ["list_name"])] * iterations,
        )
    reached_df = graph.with_names(influences_df.filter(F.col("influence") > 0))
    return reached_df.select("list_name", "node", F.col("influence").alias("rank"))


def hubs_and_authorities(
    graph: Digraph, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Compute HITS scores (Kleinberg 1999) over the distinct pairs (node, hub, authority); each score column sums to 1.

    Scaling commutes with summation, so scores are normalized only where they are already materialized.
    """
    require_at_least(1, iterations=iterations)

    def normalize(
        scores: DataFrame, total: float | None, output_col: str = "score"
    ) -> DataFrame:
        return scores.select("id", (F.col("score") / (total or 1.0)).alias(output_col))

    with graph.arcs() as forward_arcs, graph.arcs(reverse=True) as reverse_arcs:
        forward, backward = (
            _make_aggregation_step(arcs, F.sum("score").alias("score"))
            for arcs in (forward_arcs, reverse_arcs)
        )
        steps = [forward, *[backward, forward] * (iterations - 1)]
        authorities, total = LoopState(uniform(graph, score=1.0)), None
        for offset in range(0, len(steps), STEPS_PER_CHECKPOINT):
            scores = apply_steps(
                normalize(authorities.rows, total),
                steps[offset : offset + STEPS_PER_CHECKPOINT],
            )
            total = authorities.advance(scores, total=F.sum("score"))["total"]
        hubs, metrics = materialize_with_metrics(
            backward(authorities.rows), total=F.sum("score")
        )
    scores = union_by_name(
        normalize(hubs, metrics["total"], "hub"),
        normalize(authorities.rows, total, "authority"),
    ).fillna(0.0)
    return graph.with_names(
        scores.groupBy("id").agg(
            *[F.sum(name).alias(name) for name in ("hub", "authority")]
        )
    )


def _normalize_member_weights(
    graph: Digraph, watchlists: DataFrame
) -> tuple[DataFrame, int]:
    """Return valid members' weights normalized per list (list_name, id, influence) and the approximate list count."""
    weight = F.col("weight")
    valid_df = watchlists.filter(
        F.col("list_name").isNotNull() & (weight > 0) & (weight < float("inf"))
    )
    valid_df = valid_df.groupBy(
        "list_name", F.col("node_id").alias("node"), "weight"
    ).count()
    members, metrics = materialize_with_metrics(
        valid_df.join(graph.nodes.select("node", "id"), "node"),
        count=F.count("*"),
        lists=F.approx_count_distinct("list_name"),
    )
    grouping_args = (["list_name"], ["id"], metrics["count"])
    # Divide by each list's maximum weight first so that the sum cannot overflow.
    scaled_df = with_group_totals(members, *grouping_args, largest=F.max("weight"))
    scaled_df = scaled_df.groupBy("list_name", "id").agg(
        F.sum(weight / F.col("largest") * F.col("count")).alias("weight")
    )
    with_totals_df = with_group_totals(scaled_df, *grouping_args, total=F.sum("weight"))
    normalized_df = materialize(
        with_totals_df.select(
            "list_name", "id", (weight / F.col("total")).alias("influence")
        )
    )
    return normalized_df, metrics["lists"]


def _make_aggregation_step(arcs: Arcs, agg_expr: Column) -> Step:
    """Build a step that sends the state along `arcs` and aggregates each node's incoming messages."""
    return lambda state: arcs.send(state).groupBy("id").agg(agg_expr)
