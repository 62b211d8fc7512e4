"""Approximate betweenness centrality using shortest paths from sampled pivots (Brandes and Pich 2007).

A path can be found from either endpoint, so its contribution to each intermediate node is split between the two. The
split is even, except that an endpoint adjacent to the node gives its weight to the other. Otherwise, the few sources
adjacent to a node would account for much of its betweenness and be either missed or heavily overweighted (based on
Geisberger, Sanders and Schultes 2008). The estimate is unbiased, and exact if every node is a pivot.

Each breadth-first search (BFS) layer stores one sparse vector per pivot, holding the shortest-path counts of the nodes
at that distance. A search therefore traverses each arc once in the forward pass and once in the backward pass.
Searches in different components never overlap, so the nth pivots of all components share a lane.
"""

from __future__ import annotations

import math
from functools import partial
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import InputError
from linkloom.functions.numbers import safe_divide
from linkloom.operators.components import connected_components
from linkloom.operators.graph import LinkGraph
from linkloom.plans.grid import Grid
from linkloom.plans.ranking import top_k_per_group
from linkloom.plans.scratch import materialize, eager_shuffle_cleanup
from linkloom.plans.small_tables import union_by_name
from linkloom.plans.vectors import (
    NamedVectors,
    Tile,
    PackedVectors,
    sum_by_slot,
    to_sparse,
)


def required_pivot_count(error: float, confidence: float) -> int:
    """Return the pivot count needed to estimate a node's share of its component's paths within `error` at `confidence`.

    A single pivot's estimate lies in [0, 2], so its standard deviation is at most 1. For a true share s it is also
    bounded by sqrt(2s), so the actual error is far below `error` for all but the largest hubs.
    """
    if not (error > 0 and 0 < confidence < 1):
        raise InputError("error must be positive, and confidence between 0 and 1")
    return math.ceil((NormalDist().inv_cdf((1 + confidence) / 2) / error) ** 2)


def betweenness(
    graph: LinkGraph, error: float = 0.125, confidence: float = 0.9, seed: int = 0
) -> DataFrame:
    """Estimate the betweenness centrality of each node.

    Samples up to `required_pivot_count(error, confidence)` pivots per component, so small components are exact.
    `path_share` is `betweenness` divided by the number of pairs of other nodes in the whole graph.
    """
    pivot_count = required_pivot_count(error, confidence)
    with eager_shuffle_cleanup(graph.spark):
        nodes = materialize(connected_components(graph))
        pivots = materialize(
            top_k_per_group(
                nodes,
                ["component"],
                [F.xxhash64(F.lit(seed), "node"), "node"],
                pivot_count,
            )
        )
    with graph.grid() as grid:
        batch_count = grid.batches_for(pivot_count)
        contributions = []
        for batch in range(batch_count):
            sources = pivots.filter(
                F.col("position") % batch_count == batch
            ).withColumn("paths", F.lit(1.0))
            contributions.append(
                _accumulate_dependencies(
                    grid,
                    _build_bfs_layers(
                        grid, grid.load(sources, "paths", "paths", lane="position")
                    ),
                )
            )
    totals = grid.unload(
        union_by_name(*contributions),
        lambda vectors: vectors.dense("credit"),
        "credit double",
        beside=["degree"],
    )
    estimate = F.col("credit") * F.greatest(
        F.col("component_size") / pivot_count, F.lit(1.0)
    )
    path_share = safe_divide(
        estimate, F.lit((graph.node_count - 1) * (graph.node_count - 2) / 2)
    )
    return nodes.join(totals, "node").select(
        "node", "degree", estimate.alias("betweenness"), path_share.alias("path_share")
    )


def _build_bfs_layers(grid: Grid, frontier: DataFrame) -> list[DataFrame]:
    """Run the forward BFS, counting shortest paths. Return the layers up to and including the first empty one."""
    layers = []
    while True:
        layer = grid.state(frontier)
        row_count = layer.advance(frontier, count=F.count("*"))["count"]
        layers.append(layer.rows)
        if not row_count:
            return layers
        # In an undirected graph, a neighbour that is not in the last two layers is unvisited.
        search_state = union_by_name(
            layer.rows, *[grid.marks(visited, "seen") for visited in layers[-2:]]
        )
        frontier = grid.update(
            grid.send(search_state, _send_path_counts, ["paths"], ["seen"]),
            partial(_sum_by_lane, ["paths"]),
        )


def _accumulate_dependencies(grid: Grid, layers: list[DataFrame]) -> DataFrame:
    """Run the backward pass and return each node's betweenness contribution (`credit`), summed over all lanes."""

    def propagate_to_layer(distance: int, dependencies: DataFrame) -> DataFrame:
        search_state = union_by_name(
            dependencies,
            layers[distance + 1],
            layers[distance].withColumn("name", F.lit("nearer")),
        )
        messages = grid.send(
            search_state,
            partial(_send_dependencies, distance),
            ["paths", "onward"],
            ["nearer"],
            kept=["credit"],
        )
        return grid.update(messages, partial(_sum_by_lane, ["onward", "credit"]))

    steps = [
        partial(propagate_to_layer, distance)
        for distance in range(len(layers) - 3, 0, -1)
    ]
    return grid.iterate(layers[-1], steps, stride=1).filter(F.col("name") == "credit")


def _send_path_counts(
    tile: Tile, senders: PackedVectors, receivers: PackedVectors
) -> NamedVectors:
    for lane in senders.lanes("paths"):
        slots, path_counts = senders.entries("paths", lane)
        sender_indices, targets = _arcs_into(tile, slots, ~receivers.mask("seen", lane))
        yield "paths", lane, sum_by_slot(
            targets, path_counts[sender_indices], tile.length
        )


def _send_dependencies(
    distance: int, tile: Tile, senders: PackedVectors, receivers: PackedVectors
) -> NamedVectors:
    """Propagate dependencies to predecessors in the previous BFS layer.

    For each shortest path to a node, the `onward` vector holds the dependency from all downstream nodes, and
    `self_dependency` the dependency from the node itself.
    """
    contributions = np.zeros(tile.length)
    for lane in senders.lanes("paths"):
        (slots, path_counts), (transit_slots, downstream_dependency) = senders.entries(
            "paths", lane
        ), senders.entries("onward", lane)
        self_dependency = 1 / path_counts
        total_dependency = self_dependency.copy()
        total_dependency[np.searchsorted(slots, transit_slots)] += downstream_dependency
        receiver_slots, counts = receivers.entries("nearer", lane)
        receiver_mask = np.zeros(tile.length, bool)
        receiver_path_counts = np.empty(tile.length)
        receiver_mask[receiver_slots], receiver_path_counts[receiver_slots] = (
            True,
            counts,
        )
        sender_indices, targets = _arcs_into(tile, slots, receiver_mask)
        weighted_dependency = (
            self_dependency + total_dependency if distance > 1 else self_dependency
        ) / 2
        np.add.at(
            contributions,
            targets,
            receiver_path_counts[targets] * weighted_dependency[sender_indices],
        )
        yield "onward", lane, sum_by_slot(
            targets, total_dependency[sender_indices], tile.length
        )
    yield "credit", 0, to_sparse(contributions)


def _arcs_into(
    tile: Tile, senders: np.ndarray, receiver_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (sender indices, receiver slots) for the arcs from `senders` to the slots set in `receiver_mask`."""
    arcs, sender_indices = tile.arcs_of(senders)
    targets = tile.targets[arcs]
    matches = np.flatnonzero(receiver_mask[targets])
    return sender_indices[matches], targets[matches]


def _sum_by_lane(names: list[str], vectors: PackedVectors) -> NamedVectors:
    return (
        (name, lane, vectors.summed(name, lane))
        for name in names
        for lane in vectors.lanes(name)
    )
