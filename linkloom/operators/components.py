"""Connected components, each labelled with its minimum node id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.ids import canonical_endpoints
from linkloom.functions.numbers import null_to_zero
from linkloom.functions.rows import explode_endpoints
from linkloom.operators.graph import LinkGraph
from linkloom.plans.hot_keys import HotKeys, with_group_totals
from linkloom.plans.scratch import LoopState, materialize, materialize_with_metrics


def label_groups(
    members: DataFrame, label_col: str, by: tuple[str, ...] = (), **aggregates: Column
) -> DataFrame:
    """Replace `group` in materialized (node, group) rows with the group's minimum node (`label_col`) and its size."""
    aggregates = {
        label_col: F.min("node"),
        f"{label_col}_size": F.count("*"),
        **aggregates,
    }
    return with_group_totals(members, [*by, "group"], ["node"], **aggregates).drop(
        "group"
    )


def connected_components(graph: LinkGraph) -> DataFrame:
    """Return each node's connected component (node, component, component_size)."""
    links = graph.at_ends(graph.links, "id").select(
        F.col("u_id").alias("u"), F.col("v_id").alias("v")
    )
    members = with_component(graph.nodes.select("node", "id"), links).drop("id")
    return label_groups(materialize(members), "component")


def with_component(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add a `group` to nodes (id, ...) identifying their component under links (u, v), or null for isolated nodes.

    Uses graph contraction (based on Bögeholz, Brand and Todor 2020). Each node points to the minimum id among itself
    and its neighbours, then follows that node's pointer to get a representative. Nodes with the same representative
    are merged. Every second pass rehashes the ids, which is a bijection on 64-bit integers, so even a long chain takes
    O(log n) passes. The other passes preserve id order, so a hub that has found a small id absorbs all its leaves at once.
    """
    hashed_links = materialize(
        links.select(F.xxhash64("u").alias("u"), F.xxhash64("v").alias("v"))
    )
    groups = _resolve_component_labels(_contract(hashed_links)).withColumnRenamed(
        "id", "hashed_id"
    )
    return (
        nodes.withColumn("hashed_id", F.xxhash64("id"))
        .join(groups, "hashed_id", "left")
        .drop("hashed_id")
    )


def _contract(initial_links: DataFrame) -> list[tuple[DataFrame, HotKeys]]:
    """Contract the graph until no links (u, v) remain.

    Returns each pass's node-to-representative mapping (id, pick) and the hot keys of its `pick` column.
    """
    links, passes = LoopState(initial_links), []
    while True:
        min_neighbours, metrics = materialize_with_metrics(
            links.rows.select(explode_endpoints(id=("u", "v"), other=("v", "u")))
            .groupBy("id")
            .agg(
                F.least("id", F.min("other")).alias("via"), F.count("*").alias("degree")
            ),
            count=F.count("*"),
            largest=null_to_zero(F.max("degree")),
        )
        hubs = HotKeys.from_counts(min_neighbours, ["id"], "degree", metrics["largest"])
        next_hops = min_neighbours.select(
            "id", F.xxhash64("via") if len(passes) % 2 else "via"
        ).toDF("via", "pick")
        representatives = materialize(
            hubs.join(min_neighbours, next_hops, ["via"], ["id"]).select("id", "pick")
        )
        passes.append(
            (representatives, HotKeys.of(representatives, ["pick"], metrics["count"]))
        )
        contracted = hubs.join_ends(links.rows, representatives, ("u", "v"))
        contracted = contracted.filter(F.col("u_pick") != F.col("v_pick")).select(
            *canonical_endpoints("u_pick", "v_pick")
        )
        if not links.advance(contracted.distinct(), count=F.count("*"))["count"]:
            return passes


def _resolve_component_labels(passes: list[tuple[DataFrame, HotKeys]]) -> DataFrame:
    """Map each original id to a `group`: the pass that contracted its component to a single node, and that node's id."""
    groups = None
    for depth, (representatives, hot_keys) in reversed(list(enumerate(passes))):
        group = F.struct(F.lit(depth).alias("depth"), "pick")
        if groups is not None:
            representatives = hot_keys.join(
                representatives,
                groups.withColumnRenamed("id", "pick"),
                ["pick"],
                ["id"],
                "left",
            )
            group = F.coalesce("group", group)
        groups = representatives.select("id", group.alias("group"))
    return groups
