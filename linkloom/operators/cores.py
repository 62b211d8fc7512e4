"""Dense subgraph detection: k-core decomposition and k-truss."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import require_at_least
from linkloom.functions.ids import canonical_endpoints
from linkloom.functions.numbers import null_to_zero
from linkloom.operators.graph import LinkGraph
from linkloom.operators.triangles import (
    sort_vertices,
    explode_triangle_sides,
    find_triangles,
)
from linkloom.plans.arcs import STEPS_PER_CHECKPOINT, apply_steps
from linkloom.plans.hot_keys import HotKeys
from linkloom.plans.scratch import LoopState
from linkloom.plans.vectors import NamedVectors, Tile, PackedVectors, runs, to_sparse

# Broadcast the links to remove only if their total support (triangle count) is within this limit.
MOST_BROADCAST_TRIANGLES = 500_000

# A full recount is worthwhile only if the removed links' support exceeds both this fraction and number of triangles.
_RECOUNT_SHARE = 0.01
LEAST_RECOUNT_TRIANGLES = 1_000


def core_numbers(graph: LinkGraph) -> DataFrame:
    """Return the largest k for which each node is in the k-core, as (node, degree, core_number).

    Each node uses its degree as an initial upper bound and lowers it until enough neighbours have a bound at least
    as high (based on Montresor, De Pellegrini and Miorandi 2013). Each iteration shuffles a few bytes per node and
    no per-link data.
    """
    state_fields = ["bound", "fell"]
    with graph.grid() as grid:

        def update_bounds(bounds: DataFrame) -> DataFrame:
            return grid.update(
                grid.send(
                    bounds,
                    _count_neighbour_bounds,
                    ["bound"],
                    state_fields,
                    kept=state_fields,
                ),
                _lower_core_bounds,
            )

        state = grid.state(
            grid.load(graph.nodes, "bound", "degree").union(grid.ones("fell"))
        )
        changed_count = F.count_if(F.col("name") == "fell")
        while state.advance(
            apply_steps(state.rows, [update_bounds] * STEPS_PER_CHECKPOINT),
            falling=changed_count,
        )["falling"]:
            pass
    cores_df = grid.unload(
        state.rows, _get_core_bounds, "core_number int", beside=["degree"]
    )
    return cores_df.select("node", "degree", "core_number")


def _get_core_bounds(vectors: PackedVectors) -> np.ndarray:
    return vectors.dense("bound").astype(np.int32)


def _count_neighbour_bounds(
    tile: Tile, senders: PackedVectors, receivers: PackedVectors
) -> NamedVectors:
    """Count neighbours at or above each node's bound and, if the bound just decreased, those at each lower bound."""
    neighbour_bounds = np.repeat(_get_core_bounds(senders), tile.fanout)
    meets_bound = neighbour_bounds >= _get_core_bounds(receivers)[tile.targets]
    yield "support", 0, to_sparse(np.bincount(tile.targets, meets_bound))
    lower_indices = np.flatnonzero(~meets_bound & receivers.mask("fell")[tile.targets])
    keys, counts = np.unique(
        neighbour_bounds[lower_indices].astype(np.int64) * tile.length
        + tile.targets[lower_indices],
        return_counts=True,
    )
    bounds, slots = np.divmod(keys, tile.length)
    for run in runs(bounds):
        yield "lower", int(bounds[run.start]), (slots[run], counts[run])


def _lower_core_bounds(vectors: PackedVectors) -> NamedVectors:
    """Decrement each unsupported bound or, if it decreased last iteration, set it to the highest supported value."""
    bounds = vectors.dense("bound")
    support = vectors.dense("support")
    supported_bounds = np.minimum(bounds, support)
    for bound in sorted(map(int, vectors.lanes("lower")), reverse=True):
        slots, counts = vectors.summed("lower", bound)
        support[slots] += counts
        supported_bounds[slots] = np.maximum(
            supported_bounds[slots], np.minimum(bound, support[slots])
        )
    new_bounds = np.where(
        vectors.mask("fell"), supported_bounds, np.maximum(supported_bounds, bounds - 1)
    )
    return [
        ("bound", 0, to_sparse(new_bounds)),
        ("fell", 0, to_sparse(bounds - new_bounds)),
    ]


def k_truss(graph: LinkGraph, least_support: int = 3) -> DataFrame:
    """Return the largest set of links (u, v, support) in which each belongs to at least `least_support` triangles.

    Triangles are enumerated once. Each iteration counts them per link and drops those containing a link below the
    threshold, so the table shrinks. Once few links are below it, their removal is propagated to convergence without
    shuffling the triangles.
    """
    require_at_least(1, least_support=least_support)
    triangles = (
        find_triangles(graph).select(sort_vertices("x", "y", "z")).toDF("x", "y", "z")
    )
    triangle_state = LoopState(triangles)
    link_state = LoopState(_count_link_support(triangles))
    below_threshold = F.col("support") < least_support
    triangle_state.advance(triangles)
    while True:
        metrics = link_state.advance(
            _count_link_support(triangle_state.rows),
            sides=F.sum("support"),
            largest=F.max("support"),
            broken=null_to_zero(F.sum(F.when(below_threshold, F.col("support")))),
        )
        removed_links = link_state.rows.filter(below_threshold)
        removed_support = metrics["broken"]
        if not removed_support:
            break
        if removed_support <= max(
            _RECOUNT_SHARE * metrics["sides"] / 3, LEAST_RECOUNT_TRIANGLES
        ):
            removed_links, removed_support = _cascade_link_removals(
                triangle_state.rows, link_state.rows, least_support, removed_support
            )
        if removed_support <= MOST_BROADCAST_TRIANGLES:
            removed_links = F.broadcast(removed_links)
            hot_keys = HotKeys()
        else:
            hot_keys = HotKeys.from_counts(
                link_state.rows, ["u", "v"], "support", metrics["largest"]
            )
        remaining_triangles = triangle_state.rows
        for *join_keys, opposite_vertex in ("xyz", "xzy", "yzx"):
            remaining_triangles = hot_keys.join(
                remaining_triangles,
                removed_links.select("u", "v").toDF(*join_keys),
                join_keys,
                [opposite_vertex],
                "anti",
            )
        triangle_state.advance(remaining_triangles)
    named_links = graph.hub_ids.join_ends(
        link_state.rows, graph.nodes.select("id", "node"), ("u", "v")
    )
    return named_links.select(*canonical_endpoints("u_node", "v_node"), "support")


def _count_link_support(triangles: DataFrame, output_col: str = "support") -> DataFrame:
    """Count the triangles that contain each link (u, v)."""
    return (
        triangles.select(explode_triangle_sides())
        .groupBy("u", "v")
        .agg(F.count("*").alias(output_col))
    )


def _cascade_link_removals(
    triangles: DataFrame, links: DataFrame, least_support: int, removed_support: int
) -> tuple[DataFrame, int]:
    """Return the links to remove, including cascading removals, and their total support.

    `removed_support` is the total support of the links initially below the threshold. Triangles and links are only
    scanned, not shuffled. If the cascade exceeds the broadcast limit, the rest is deferred to the next iteration.
    """
    removal_state = LoopState(links.filter(F.col("support") < least_support))
    previous_support = 0
    triangle_sides = triangles.select("x", "y", "z", explode_triangle_sides())
    while previous_support < removed_support <= MOST_BROADCAST_TRIANGLES:
        affected_triangles = (
            triangle_sides.join(F.broadcast(removal_state.rows), ["u", "v"], "semi")
            .select("x", "y", "z")
            .distinct()
        )
        affected_links = links.join(
            F.broadcast(_count_link_support(affected_triangles, "lost")), ["u", "v"]
        )
        removed_links = affected_links.filter(
            F.col("support") - F.col("lost") < least_support
        ).drop("lost")
        previous_support = removed_support
        removed_support = removal_state.advance(removed_links, broken=F.sum("support"))[
            "broken"
        ]
    return removal_state.rows, removed_support
