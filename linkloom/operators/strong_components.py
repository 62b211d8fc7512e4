"""Strongly connected components: maximal sets of mutually reachable nodes.

Seed labels are propagated forwards and backwards. Nodes with the same minimum label in both directions form that
seed's component. An edge whose endpoints differ in either label cannot lie within a component, so it is dropped
before the next phase. The first phase uses a single high-degree pivot as its seed to remove the giant component;
later phases use every node as a seed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import null_to_zero
from linkloom.functions.rows import explode_endpoints
from linkloom.operators.components import label_groups
from linkloom.operators.graph import Digraph
from linkloom.plans.arcs import STATE_ROW_BYTES, Arcs
from linkloom.plans.frontier import propagate_minimum
from linkloom.plans.hot_keys import HotKeys
from linkloom.plans.scratch import LoopState, materialize, materialize_with_metrics
from linkloom.plans.small_tables import union_by_name


def find_strong_components(graph: Digraph) -> DataFrame:
    """Return each node's component, its size, and whether it is a `rank_trap`: a cycle with no outgoing edges."""
    singletons = graph.nodes.select("id", _component_key(-1, "id"))
    groups = union_by_name(
        singletons, *_run_phases(materialize(graph.numbered_pairs()))
    ).groupBy("id")
    members = materialize(graph.with_names(groups.agg(F.max("group").alias("group"))))
    cross_edges = graph.at_ends(graph.pairs, "group", table=members).filter(
        F.col("src_group") != F.col("dst_group")
    )
    exit_nodes = cross_edges.select(
        F.col("src").alias("node"), F.lit(True).alias("exit")
    ).distinct()
    components = label_groups(
        materialize(members.join(exit_nodes, "node", "left")),
        "component",
        exits=F.count("exit"),
    )
    is_rank_trap = (F.col("component_size") > 1) & (F.col("exits") == 0)
    return components.select(
        "node", "component", "component_size", is_rank_trap.alias("rank_trap")
    )


def classify_bow_tie(graph: Digraph) -> DataFrame:
    """Assign each node a bow-tie `part` relative to the largest strongly connected component, the 'core'.

    'upstream' nodes can reach the core, 'downstream' nodes are reachable from it, and all others are 'apart'.
    No component spans two parts, so classifying around a high-degree anchor is sufficient unless another part has
    at least as many nodes with both incoming and outgoing edges as the core. Only then are all components computed.
    """
    min_weight = F.least("out_weight", "in_weight")
    parts = _classify_relative_to_anchor(
        graph, graph.nodes.orderBy(min_weight.desc(), "node").limit(1)
    )
    sizes = dict(parts.filter(min_weight > 0).groupBy("part").count().collect())
    if sizes.pop("core", 0) <= max([1, *sizes.values()]):
        parts = _classify_relative_to_anchor(
            graph,
            find_strong_components(graph)
            .orderBy(F.desc("component_size"), "node")
            .limit(1),
        )
    return parts.select("node", "part")


def _classify_relative_to_anchor(graph: Digraph, anchor: DataFrame) -> DataFrame:
    seed = materialize(
        graph.nodes.join(anchor, "node", "semi").select("id", F.lit(0).alias("value"))
    )
    nodes = graph.nodes
    for name, reverse in (("after", False), ("before", True)):
        with graph.arcs(reverse=reverse) as arcs:
            nodes = nodes.join(
                propagate_minimum(arcs, seed, F.col("value")).toDF("id", name),
                "id",
                "left",
            )
    is_ancestor = F.col("before").isNotNull()
    is_descendant = F.col("after").isNotNull()
    part = (
        F.when(is_ancestor & is_descendant, "core")
        .when(is_ancestor, "upstream")
        .when(is_descendant, "downstream")
        .otherwise("apart")
    )
    return materialize(nodes.withColumn("part", part))


def _run_phases(initial_pairs: DataFrame) -> Iterator[DataFrame]:
    """Yield each phase's assignments (id, group) until no remaining node has both incoming and outgoing edges."""
    pairs = LoopState(initial_pairs)
    is_assigned = F.coalesce(
        F.col("labels.forward") == F.col("labels.backward"), F.lit(False)
    )
    for phase_index in itertools.count():
        phase = _PhaseState(pairs.rows)
        if phase.busiest is None:
            return
        labels = phase.labels(
            F.lit(True) if phase_index else F.col("id") == phase.busiest,
            salt=phase_index,
        )
        yield labels.filter(is_assigned).select(
            "id", _component_key(phase_index, "labels.forward")
        )
        labeled_pairs = phase.hubs.join_ends(
            pairs.rows, labels.filter(~is_assigned), ("src", "dst")
        )
        pairs.advance(
            labeled_pairs.filter(F.col("src_labels") == F.col("dst_labels")).select(
                "src", "dst"
            )
        )


class _PhaseState:
    """The subgraph remaining in a phase. Only nodes with both incoming and outgoing edges can lie on a cycle."""

    def __init__(self, pairs: DataFrame) -> None:
        self._pairs = pairs
        endpoints = pairs.select(
            explode_endpoints(id=("src", "dst"), sends=(F.lit(True), F.lit(False)))
        )
        min_degree = F.least(F.count_if("sends"), F.count_if(~F.col("sends")))
        self._nodes, self._measured = materialize_with_metrics(
            endpoints.groupBy("id").agg(
                F.count("*").alias("load"), min_degree.alias("through")
            ),
            nodes=F.count("*"),
            arcs=F.sum("load"),
            largest=null_to_zero(F.max("load")),
            busiest=F.max_by("id", F.nullifzero("through")),
        )
        self.busiest: int | None = self._measured["busiest"]
        self.hubs = HotKeys.from_counts(
            self._nodes, ["id"], "load", self._measured["largest"]
        )

    def labels(self, is_seed: Column, salt: int) -> DataFrame:
        """Return the minimum forward and backward seed labels of each node with incoming and outgoing edges.

        Forward labels come from seeds that reach the node, backward labels from seeds it reaches. Both propagate
        in one loop, over a copy of the graph on the even ids and a reversed copy on the odd ids.
        """
        node = F.col("id")
        src = F.col("src")
        dst = F.col("dst")
        label = F.xxhash64(F.lit(salt), node).alias("value")
        node_copies = self._nodes.select(
            "load",
            label,
            (is_seed & (F.col("through") > 0)).alias("seed"),
            explode_endpoints(id=(2 * node, 2 * node + 1)),
        )
        pair_copies = self._pairs.select(
            explode_endpoints(src=(2 * src, 2 * dst + 1), dst=(2 * dst, 2 * src + 1))
        )
        hubs = HotKeys.from_counts(
            node_copies, ["id"], "load", self._measured["largest"]
        )
        with Arcs(
            pair_copies,
            hubs,
            self._measured["arcs"],
            4 * self._measured["nodes"] * STATE_ROW_BYTES,
        ) as arcs:
            reached = propagate_minimum(
                arcs, node_copies.filter("seed").select("id", "value"), F.col("value")
            )
        reached = reached.groupBy(F.shiftright("id", 1).alias("id")).agg(
            F.min(F.when(node % 2 == 0, F.col("value"))).alias("forward"),
            F.min(F.when(node % 2 == 1, F.col("value"))).alias("backward"),
        )
        internal_nodes = self._nodes.filter(F.col("through") > 0).join(
            reached, "id", "left"
        )
        return materialize(
            internal_nodes.select("id", F.struct("forward", "backward").alias("labels"))
        )


def _component_key(phase: int, label: str) -> Column:
    return F.struct(F.lit(phase).alias("phase"), F.col(label).alias("label")).alias(
        "group"
    )
