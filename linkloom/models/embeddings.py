"""Node embeddings that place linked nodes close together."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import require_at_least
from linkloom.functions.ids import deterministic_uniform
from linkloom.operators.graph import LinkGraph
from linkloom.plans.vectors import NamedVectors, PackedVectors

# Each node's vector is weighted by (degree + 1) raised to this power.
_DEGREE_EXPONENT = -0.25


def node_embeddings(
    graph: LinkGraph, dimensions: int = 32, iterations: int = 4, seed: int = 0
) -> DataFrame:
    """Compute unit-length embeddings (node, embedding) by iterated random projection (Chen et al. 2019).

    Each node is initialised with a random vector, which every iteration replaces with the normalised sum of its own
    and its neighbours' vectors, so nodes with overlapping neighbourhoods converge. High-degree nodes are down-weighted
    to keep hubs from collapsing all embeddings to one point. The vectors remain distributed throughout.
    """
    require_at_least(1, dimensions=dimensions, iterations=iterations)
    axes = [f"x{index}" for index in range(dimensions)]
    random_cols = [
        (deterministic_uniform(seed, "node", F.lit(index)) - 0.5).alias(axis)
        for index, axis in enumerate(axes)
    ]
    squared_norm = F.expr(" + ".join(f"{axis} * {axis}" for axis in axes))
    scale_factor = F.pow(F.col("degree") + 1, _DEGREE_EXPONENT) / F.sqrt(squared_norm)
    initial_vectors = graph.nodes.select(
        *graph.by, "node", "degree", *random_cols
    ).withColumn("factor", scale_factor)
    initial_vectors = initial_vectors.withColumns(
        {axis: F.col(axis) * F.col("factor") for axis in axes}
    )

    with graph.grid(with_loops=True, lanes=dimensions) as grid:

        def smooth(exponent: float, vectors: DataFrame) -> DataFrame:
            return grid.update(
                grid.multiply(vectors, "axis", ["degree"]),
                partial(_rescale_by_degree, dimensions, exponent),
            )

        steps = [
            *[partial(smooth, _DEGREE_EXPONENT)] * (iterations - 1),
            partial(smooth, 0.0),
        ]
        initial_state = grid.load(initial_vectors, "axis", *axes).union(
            grid.load(graph.nodes, "degree", "degree")
        )
        smoothed = grid.iterate(initial_state, steps, stride=1)
    return grid.unload(
        smoothed, partial(_to_matrix, "axis", dimensions), "embedding array<double>"
    )


def _to_matrix(name: str, dimensions: int, vectors: PackedVectors) -> np.ndarray:
    """Return the named vectors as a dense matrix with one row per slot and one column per dimension."""
    matrix = np.empty((dimensions, vectors.length))
    for axis in range(dimensions):
        matrix[axis] = vectors.dense(name, axis)
    return matrix.T


def _rescale_by_degree(
    dimensions: int, exponent: float, vectors: PackedVectors
) -> NamedVectors:
    """Rescale each node's aggregated vector to an L2 norm of `(degree + 1) ** exponent`."""
    slots, degrees = vectors.entries("degree")
    sums = _to_matrix("received", dimensions, vectors)[: len(slots)]
    scale_factors = (degrees + 1.0) ** exponent / np.sqrt(
        np.einsum("ij,ij->i", sums, sums)
    )
    yield "degree", 0, (slots, degrees)
    for axis in range(dimensions):
        yield "axis", axis, (slots, sums[:, axis] * scale_factors)
