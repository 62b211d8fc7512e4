"""PageRank with a fixed number of iterations.

Ranks start at 1/N. Each iteration sets rank(v) = (1 - d)/N + d * sum of rank(u) * share(u, v), where the
share is the fraction of u's edges that go to v. Rank that reaches a dangling node (no outgoing edges) or
a node outside the node list is not redistributed, so the ranks may sum to less than 1.

Iterations operate on influence, which is rank times N. The influence update does not depend on N, so the graphs
of all days or regions run through the same loop, and their sizes are only needed at the end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import InputError, require_at_least, require_fraction
from linkloom.functions.numbers import safe_divide, rounded_sort_key
from linkloom.operators import rank_grid, rank_groups
from linkloom.operators.graph import Digraph, should_use_arrays
from linkloom.plans.arcs import Arcs, Step, iterate
from linkloom.plans.hot_keys import key_hash_isin, with_group_totals
from linkloom.plans.ranking import top_k_per_group
from linkloom.plans.small_tables import union_by_name

DEFAULT_ITERATIONS = 10
DEFAULT_DAMPING = 0.85


@dataclass(frozen=True)
class RankConfig:
    """PageRank settings: the damping factor, the weight column, and the ids of nodes that contribute no rank."""

    damping: float = DEFAULT_DAMPING
    weight: str = "weight"
    silenced: Sequence[int] = ()

    def current(self, column: str) -> Column:
        """Return the influence in `column`, defaulting to 1 - d for nodes that received nothing (no state row)."""
        return F.coalesce(column, F.lit(1.0 - self.damping))

    def updated(self, column: str) -> Column:
        """Return the aggregate expression for a node's next influence, computed from its incoming contributions."""
        contribution = F.col(f"{self.weight}_share") * self.current(column)
        contribution = F.when(F.col("src").isin(list(self.silenced)), 0.0).otherwise(
            contribution
        )
        return (1.0 - self.damping + self.damping * F.sum(contribution)).alias(column)


def pagerank(
    graph: Digraph,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    initial_ranks: DataFrame | None = None,
) -> DataFrame:
    """Compute PageRank (*by, node, rank). Nodes in `initial_ranks` (*by, node, rank) start from the given rank."""
    if initial_ranks is None and _should_rank_by_group(graph):
        return _influences_to_ranks(
            graph, _group_influences(graph, iterations, damping)
        )
    if initial_ranks is not None:
        nodes_with_ranks = _nodes_with_graph_size(graph).join(
            initial_ranks.select(*graph.by, "node", "rank"), [*graph.by, "node"], "left"
        )
        initial_ranks = nodes_with_ranks.withColumn(
            "influence", F.coalesce(F.col("rank") * F.col("size"), F.lit(1.0))
        )
    return _influences_to_ranks(
        graph, _distributed_influences(graph, iterations, damping, initial_ranks)
    )


def influence(
    graph: Digraph,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Compute rank times node count (*by, node, influence), which is comparable across graphs of different sizes."""
    if _should_rank_by_group(graph):
        influence_df = _group_influences(graph, iterations, damping)
    elif should_use_arrays(graph.pair_count):
        influence_df = _distributed_influences(graph, iterations, damping)
    else:
        influence_df = with_influences(
            graph.nodes, graph, {"influence": RankConfig(damping)}, iterations
        )
    return influence_df.select(*graph.by, "node", "influence")


def with_influences(
    nodes: DataFrame,
    graph: Digraph,
    configs: Mapping[str, RankConfig],
    iterations: int,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Add one influence column per config to `nodes` (id, ...). All configs share each iteration's shuffle.

    The state omits nodes without incoming edges, whose influence stays at 1 - d. Until the last iteration it
    also omits dangling nodes, whose influence affects no other node.
    """
    for config in configs.values():
        validate_parameters(iterations, config.damping)
    update_exprs = [config.updated(name) for name, config in configs.items()]
    dst_has_out_weight = (
        F.greatest(F.lit(0), *[f"dst_out_{name}" for name in graph.weights]) > 0
    )

    with graph.arcs(
        dst_has_out_weight.alias("relays"),
        *map(normalized_weight, graph.weights),
        state_bytes=8 * len(configs),
    ) as arcs:

        def make_step(arc_filter: Column) -> Step:
            return (
                lambda state: arcs.send(state, every_arc=True)
                .filter(arc_filter)
                .groupBy("id")
                .agg(*update_exprs)
            )

        steps = [
            make_step(F.col("relays") if remaining > 1 else F.lit(True))
            for remaining in range(iterations, 0, -1)
        ]
        final_state = iterate(
            (
                uniform(graph, **dict.fromkeys(configs, 1.0))
                if initial_state is None
                else initial_state
            ),
            steps,
        )
    return nodes.join(final_state, "id", "left").withColumns(
        {name: config.current(name) for name, config in configs.items()}
    )


def rank_order() -> list[Column]:
    """Return sort keys for descending rank, rounded to nine significant digits, with ties broken by smallest node."""
    return [rounded_sort_key("rank").desc(), F.col("node")]


def top_ranks(ranks: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` rows in descending rank order."""
    return ranks.orderBy(*rank_order()).limit(limit)


def top_ranked_nodes(ranks: DataFrame, by: Sequence[str], limit: int) -> DataFrame:
    """Return the top `limit` nodes by rank in each group (*by, position, node, rank)."""
    return top_k_per_group(ranks, by, rank_order(), limit).select(
        *by, "position", "node", "rank"
    )


def validate_parameters(iterations: int, damping: float) -> None:
    """Reject a negative iteration count or a damping factor outside [0, 1]."""
    require_at_least(0, iterations=iterations)
    require_fraction(damping=damping)


def require_nodes(graph: Digraph) -> None:
    """Raise `InputError` unless this is a single, non-empty graph, which all run records assume."""
    if graph.by:
        raise InputError(
            f"this ranking takes a single graph, not one for each {', '.join(graph.by)}"
        )
    if not graph.node_count:
        raise InputError("cannot rank a graph that has no nodes")


def uniform(graph: Digraph, **values: float) -> DataFrame:
    """Create a state in which every node has the same values."""
    return graph.nodes.select(
        "id", *[F.lit(float(value)).alias(name) for name, value in values.items()]
    )


def normalized_weight(weight: str = "weight") -> Column:
    """Return a pair's fraction of its source's outgoing weight as `<weight>_share`, for use in `Digraph.arcs`."""
    return safe_divide(weight, f"src_out_{weight}").alias(f"{weight}_share")


def make_restart_step(
    arcs: Arcs, restart_df: DataFrame, damping: float, by: Sequence[str] = ()
) -> Step:
    """Build a step that adds each node's damped incoming contributions to its `influence` in `restart_df`.

    The other columns of `restart_df` pass through.
    """
    contribution = (damping * F.col("weight_share") * F.col("influence")).alias(
        "influence"
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in restart_df.columns
        if name not in (*by, "id")
    ]
    return (
        lambda state: union_by_name(
            restart_df, arcs.send(state).select(*by, "id", contribution)
        )
        .groupBy(*by, "id")
        .agg(*sum_exprs)
    )


def _should_rank_by_group(graph: Digraph) -> bool:
    return (
        bool(graph.by)
        and not graph.has_node_list
        and should_use_arrays(graph.pair_count)
    )


def _group_influences(graph: Digraph, iterations: int, damping: float) -> DataFrame:
    """Compute (*by, node, influence, size), ranking each graph in a single task if it fits, else across the cluster."""
    validate_parameters(iterations, damping)
    oversized_groups = rank_groups.find_oversized_groups(graph)
    small_group_pairs = graph.pairs.filter(~key_hash_isin(graph.by, oversized_groups))
    # Over-partition so that few tasks get more than one large graph.
    influence_df = rank_groups.influences(
        small_group_pairs,
        graph.by,
        iterations,
        damping,
        tasks=3 * max(graph.lots.count, 1),
    )
    if not oversized_groups:
        return influence_df
    oversized_graph = Digraph(
        graph.pairs.filter(key_hash_isin(graph.by, oversized_groups)),
        graph.by,
        graph.weights,
    )
    return influence_df.union(
        _distributed_influences(oversized_graph, iterations, damping).select(
            influence_df.columns
        )
    )


def _distributed_influences(
    graph: Digraph,
    iterations: int,
    damping: float,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Compute (*by, node, influence, size) by iterating across the cluster. `initial_state` is (node, id, influence)."""
    validate_parameters(iterations, damping)
    if not graph.by and should_use_arrays(graph.pair_count):
        return rank_grid.compute_influences(
            graph, iterations, damping, initial_state
        ).withColumn("size", F.lit(graph.node_count))
    state = None if initial_state is None else initial_state.select("id", "influence")
    return with_influences(
        _nodes_with_graph_size(graph),
        graph,
        {"influence": RankConfig(damping)},
        iterations,
        state,
    )


def _nodes_with_graph_size(graph: Digraph) -> DataFrame:
    """Return the nodes with a `size` column holding the node count of their graph."""
    nodes = graph.nodes.select(*graph.by, "node", "id")
    if graph.by:
        return with_group_totals(
            nodes, graph.by, ["id"], graph.node_count, size=F.count("*")
        )
    return nodes.withColumn("size", F.lit(graph.node_count))


def _influences_to_ranks(graph: Digraph, nodes: DataFrame) -> DataFrame:
    return nodes.select(
        *graph.by, "node", (F.col("influence") / F.col("size")).alias("rank")
    )
