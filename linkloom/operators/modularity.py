"""Hierarchical community detection by modularity optimization (Louvain)."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import InputError
from linkloom.functions.ids import deterministic_uniform
from linkloom.functions.numbers import null_to_zero, safe_divide
from linkloom.functions.rows import explode_endpoints
from linkloom.operators.components import label_groups
from linkloom.operators.graph import LinkGraph, should_use_arrays
from linkloom.plans.arcs import STATE_ROW_BYTES, Arcs, Step
from linkloom.plans.grid import Grid
from linkloom.plans.hot_keys import HotKeys, with_group_totals
from linkloom.plans.scratch import LoopState, materialize, materialize_with_metrics
from linkloom.plans.small_tables import union_by_name
from linkloom.plans.vectors import PackedVectors
from linkloom.plans.votes import cast_votes, count_votes, highest

# Fraction of nodes allowed to move per sweep. If all moved at once, neighbours would oscillate between communities.
# When a sweep gains too little, the next probability is tried, in case simultaneous moves were conflicting.
_MOVE_PROBABILITIES = (0.7, 0.4, 0.2)


def modularity_hierarchy(edges: DataFrame, least_gain: float = 0.001) -> DataFrame:
    """Find nested high-modularity communities (level, node, community, community_size, modularity).

    Uses the Louvain method (Blondel et al. 2008) with parallel node moves. Level 1 is the finest, and each later
    level merges communities from the previous one and has a higher `modularity`. Sweeps and levels continue while
    they improve it by at least `least_gain`. Each community is labelled with its smallest node.
    """
    if least_gain <= 0:
        raise InputError(f"least_gain must be positive, not {least_gain!r}")
    graph = LinkGraph.from_edges(edges, ordered_ids=True)
    both_directions = explode_endpoints(
        src=("u_id", "v_id"),
        dst=("v_id", "u_id"),
        seed=(F.xxhash64("u"), F.xxhash64("v")),
    )
    arcs = graph.at_ends(graph.links, "id").select(
        both_directions, F.lit(1).alias("weight")
    )
    community_graph = _CommunityGraph(arcs, graph.link_count)
    members = graph.nodes.select("node", F.col("id").alias("group"))
    levels = []
    for level in itertools.count(1):
        assignments = community_graph.regroup(least_gain)
        merged_graph = community_graph.merge(assignments)
        gain = merged_graph.modularity - community_graph.modularity
        community_graph = merged_graph
        if levels and gain <= 1e-12:
            break
        members = members.withColumnRenamed("group", "id")
        hot_keys = HotKeys.of(members, ["id"], graph.node_count)
        members = materialize(
            hot_keys.join(members, assignments, ["id"], ["node"]).drop("id")
        )
        levels.append(
            members.withColumns(
                {"level": F.lit(level), "modularity": F.lit(community_graph.modularity)}
            )
        )
        if gain < least_gain:
            break
    labelled_df = label_groups(union_by_name(*levels), "community", by=("level",))
    return labelled_df.select(
        "level", "node", "community", "community_size", "modularity"
    )


class _CommunityGraph:
    """A weighted graph whose nodes represent communities, with intra-community links stored as self-loops.

    Each node has a `seed` derived from its members' names, so its random choices do not depend on partitioning.
    """

    def __init__(self, arcs: DataFrame, link_count: int) -> None:
        self._arcs = materialize(arcs)
        self._link_count = link_count
        self._total = F.lit(2.0 * link_count)
        self_loop_weight = F.when(F.col("src") == F.col("dst"), F.col("weight"))
        self._nodes, metrics = materialize_with_metrics(
            self._arcs.groupBy(F.col("src").alias("id")).agg(
                F.sum("weight").cast("double").alias("strength"),
                F.sum(self_loop_weight).alias("inner"),
                F.min("seed").alias("seed"),
                F.count("*").alias("load"),
            ),
            modularity=null_to_zero(
                F.sum(
                    safe_divide("inner", self._total)
                    - safe_divide("strength", self._total) ** 2
                )
            ),
            largest=null_to_zero(F.max("load")),
            arc_count=null_to_zero(F.sum("load")),
            node_count=F.count("*"),
        )
        self.modularity: float = metrics["modularity"]
        self._arc_count: int = metrics["arc_count"]
        self._node_count: int = metrics["node_count"]
        self._hubs = HotKeys.from_counts(
            self._nodes, ["id"], "load", metrics["largest"]
        )

    def regroup(self, least_gain: float) -> DataFrame:
        """Repeatedly move nodes to the neighbouring group with the highest modularity gain; return (id, group)."""
        state = LoopState(
            self._nodes.select("id", "strength", "seed", F.col("id").alias("group"))
        )
        move_probabilities = list(_MOVE_PROBABILITIES)
        previous_modularity = -1.0
        with self._sweeps() as find_best_groups:
            while move_probabilities:
                may_move = (
                    deterministic_uniform(state.generation, "seed")
                    < move_probabilities[0]
                )
                next_group = (
                    F.when(may_move, F.col("best.group"))
                    .otherwise(F.col("own.group"))
                    .alias("group")
                )
                potential_gain = (F.col("best.worth") - F.col("own.worth")).alias(
                    "promise"
                )
                nodes = with_group_totals(
                    state.rows,
                    ["group"],
                    ["id"],
                    self._node_count,
                    volume=F.sum("strength"),
                )
                metrics = state.advance(
                    find_best_groups(nodes).select(
                        "id",
                        "strength",
                        "seed",
                        next_group,
                        "own.worth",
                        potential_gain,
                    ),
                    # Up to a constant, this is the modularity at the start of the sweep.
                    modularity=safe_divide(F.sum("worth"), self._total),
                    promised=safe_divide(2 * F.sum("promise"), self._total),
                )
                if metrics["promised"] < least_gain:
                    break
                if metrics["modularity"] < previous_modularity + least_gain:
                    move_probabilities.pop(0)
                previous_modularity = metrics["modularity"]
        return state.rows.select("id", "group")

    def merge(self, assignments: DataFrame) -> _CommunityGraph:
        """Return the graph with each group contracted into a single node."""
        arcs_with_groups = self._hubs.join_ends(self._arcs, assignments, ("src", "dst"))
        merged_arcs = arcs_with_groups.groupBy(
            F.col("src_group").alias("src"), F.col("dst_group").alias("dst")
        )
        merged_arcs = merged_arcs.agg(
            F.xxhash64(F.min("seed")).alias("seed"), F.sum("weight").alias("weight")
        )
        return _CommunityGraph(merged_arcs, self._link_count)

    @contextmanager
    def _sweeps(self) -> Iterator[Step]:
        """Cache the arcs, excluding self-loops, and yield a step that computes `_best_groups` over them."""
        non_loop_arcs = self._arcs.filter(F.col("src") != F.col("dst")).select(
            "src", "dst", "weight"
        )
        if should_use_arrays(self._arc_count):
            with Grid(
                self._nodes.withColumnRenamed("id", "node"),
                non_loop_arcs,
                self._node_count,
                self._arc_count,
            ) as grid:
                yield partial(self._best_groups_from_arrays, grid)
        else:
            arcs_df = self._hubs.join(
                non_loop_arcs,
                self._nodes.select(F.col("id").alias("dst"), "strength"),
                ["dst"],
                ["src"],
            )
            with Arcs(
                arcs_df,
                self._hubs,
                self._arc_count,
                self._node_count * (STATE_ROW_BYTES + 16),
            ) as arcs:
                yield partial(self._best_groups, arcs)

    def _best_groups_from_arrays(self, grid: Grid, nodes: DataFrame) -> DataFrame:
        fields = ["group", "volume", "strength"]
        packed_df = grid.load(nodes.withColumnRenamed("id", "node"), "field", *fields)
        node_vectors = packed_df.withColumns(
            {"name": F.lit(fields)[F.expr("int(string(lane))")], "lane": F.lit(b"0")}
        )
        messages = grid.send(
            node_vectors, partial(cast_votes, fields[:2]), fields[:2], kept=fields
        )
        schema = (
            "own_worth double, own_group bigint, best_worth double, best_group bigint"
        )
        moves_df = grid.unload(
            messages,
            partial(_evaluate_moves, 2.0 * self._link_count),
            schema,
            beside=["strength", "seed"],
        )
        struct_exprs = [
            f"struct({name}_worth AS worth, {name}_group AS `group`) AS {name}"
            for name in ("own", "best")
        ]
        return moves_df.selectExpr("node AS id", "strength", "seed", *struct_exprs)

    def _best_groups(self, arcs: Arcs, nodes: DataFrame) -> DataFrame:
        """Return each node's current (`own`) and `best` group with their scores (`worth`). The current group wins ties.

        The score is the weight of the node's arcs into the group, minus the expected weight for the group's volume.
        """
        messages = arcs.send(nodes.select("id", "group", "volume")).select(
            "id", "strength", "group", "volume", "weight"
        )
        current_groups = nodes.select("id", "strength", "group", "volume", "seed")
        passthrough_aggs = [
            F.max(name).alias(name) for name in ("strength", "volume", "seed")
        ]
        candidates = (
            union_by_name(messages, current_groups)
            .groupBy("id", "group")
            .agg(null_to_zero(F.sum("weight")).alias("weight"), *passthrough_aggs)
        )
        is_current = F.col("seed").isNotNull()
        volume_without_node = F.col("volume") - F.when(
            is_current, F.col("strength")
        ).otherwise(0.0)
        scored_candidate = F.struct(
            (
                F.col("weight") - F.col("strength") * volume_without_node / self._total
            ).alias("worth"),
            is_current,
            "group",
        )
        return candidates.groupBy("id").agg(
            F.max("strength").alias("strength"),
            F.max("seed").alias("seed"),
            F.max(F.when(is_current, scored_candidate)).alias("own"),
            F.max(scored_candidate).alias("best"),
        )


def _evaluate_moves(total: float, vectors: PackedVectors) -> tuple[np.ndarray, ...]:
    """Return the score and id of each node's current and best group. Ties favour the current, then the largest id."""
    current_group, current_volume, strength = (
        vectors.entries(name)[1] for name in ("group", "volume", "strength")
    )
    slots, weights, groups, volumes = count_votes(["group", "volume"], vectors)
    is_current = groups == current_group[slots]
    current_score = (
        np.bincount(slots[is_current], weights[is_current], len(current_group))
        - strength * (current_volume - strength) / total
    )
    scores = np.where(is_current, -np.inf, weights - strength[slots] * volumes / total)
    best_score = highest(slots, scores, current_score)
    is_best = scores == best_score[slots]
    best_candidate = highest(
        slots[is_best], groups[is_best], np.zeros_like(current_group)
    )
    return (
        current_score,
        current_group,
        best_score,
        np.where(best_score > current_score, best_candidate, current_group),
    )
