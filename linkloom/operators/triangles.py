"""Enumerate triangles without generating every pair of a hub's neighbours.

Each link is oriented from its lower-degree endpoint to its higher-degree endpoint (Chiba and Nishizeki 1985). A node
then has at most sqrt(2 * links) successors, and a hub has almost none. A triangle is a link whose endpoints
share a successor, so it is found exactly once, by intersecting two short adjacency lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.ids import canonical_endpoints
from linkloom.functions.numbers import null_to_zero, safe_divide
from linkloom.functions.rows import explode_endpoints
from linkloom.operators.graph import LinkGraph, buckets_for_row_count
from linkloom.plans.scratch import materialize, materialize_with_metrics

# Approximate number of array entries that use as much memory as one row.
_ENTRIES_PER_ROW = 8


def find_triangles(
    graph: LinkGraph, carry: str | None = None, by_name: bool = False
) -> DataFrame:
    """Return one row per triangle (*by, x, y, z), with vertices as ids or, if `by_name`, as node names.

    If `carry` names a link column, its values for the three links are added as xy, xz and yz.
    """
    u, v = (F.col("u"), F.col("v")) if by_name else (F.col("u_id"), F.col("v_id"))
    is_u_to_v = F.col("u_degree") <= F.col("v_degree")
    links = graph.links.select(
        *dict.fromkeys([*graph.by, "u", "v", *([carry] if carry else [])])
    )
    oriented = (graph.at_ends if by_name else graph.for_ends)(
        links, "id", "degree"
    ).select(
        *graph.by,
        F.when(is_u_to_v, u).otherwise(v).alias("x"),
        F.when(is_u_to_v, v).otherwise(u).alias("y"),
        *([F.col(carry).alias("xy")] if carry else []),
    )
    entry = F.struct("y", "xy") if carry else F.col("y")
    adjacency, metrics = materialize_with_metrics(
        graph.lots.together(oriented, ["x"])
        .groupBy(*graph.by, "x")
        .agg(F.collect_list(entry).alias("x_next")),
        sent=null_to_zero(F.sum(F.size("x_next").cast("long") * F.size("x_next"))),
    )
    buckets = graph.lots and buckets_for_row_count(
        graph.spark, graph.link_count + metrics["sent"] // _ENTRIES_PER_ROW
    )

    def get_successors(list_col: str) -> Column:
        return F.col(f"{list_col}.y" if carry else list_col)

    def get_z_link_value(list_col: str) -> Column:
        return F.element_at(
            list_col, F.array_position(get_successors(list_col), F.col("z")).cast("int")
        )["xy"]

    xy_links = adjacency.filter(F.size("x_next") > 1)
    xy_links = xy_links.select(
        "*", F.inline("x_next") if carry else F.explode("x_next").alias("y")
    )
    y_adjacency = adjacency.withColumnsRenamed({"x": "y", "x_next": "y_next"})
    if by_name:
        joined = graph.hubs.join(
            xy_links, y_adjacency, [*graph.by, "y"], ["x"], lots=buckets
        )
    else:
        joined = graph.hub_ids.join(
            xy_links, y_adjacency.drop(*graph.by), ["y"], ["x"], lots=buckets
        )
    triangles = joined.withColumn(
        "z",
        F.explode(
            F.array_intersect(get_successors("x_next"), get_successors("y_next"))
        ),
    )
    link_values = (
        [
            "xy",
            get_z_link_value("x_next").alias("xz"),
            get_z_link_value("y_next").alias("yz"),
        ]
        if carry
        else []
    )
    return triangles.select(*graph.by, "x", "y", "z", *link_values)


def sort_vertices(*vertex_cols: str) -> list[Column]:
    """Sort the values of three vertex columns into columns a < b < c."""
    sorted_vertices = F.sort_array(F.array(*vertex_cols))
    return [sorted_vertices[index].alias(name) for index, name in enumerate("abc")]


def list_triangles(graph: LinkGraph) -> DataFrame:
    """Return one row per triangle (*by, a, b, c), with node names ordered a < b < c."""
    return find_triangles(graph, by_name=True).select(
        *graph.by, *sort_vertices("x", "y", "z")
    )


def count_node_triangles(graph: LinkGraph) -> DataFrame:
    """Return the graph's node table with each node's `triangle_count`."""
    vertices = find_triangles(graph).select(
        F.explode(F.array("x", "y", "z")).alias("id")
    )
    counts = graph.lots.totals(vertices, ["id"], count=("sum", F.lit(1)))
    return (
        graph.nodes.join(counts, "id", "left")
        .withColumn("triangle_count", null_to_zero("count"))
        .drop("count")
    )


def triangles_at(
    graph: LinkGraph, target_nodes: DataFrame, among: Column | None = None
) -> DataFrame:
    """Add `triangle_count` to a small set of nodes, counting only links that satisfy `among`, if given.

    Each node is annotated with its adjacent targets, a list no longer than `target_nodes`. A link closes one
    triangle for each target adjacent to both endpoints. Triangles without a target node are never enumerated.
    """
    links = graph.links if among is None else graph.links.filter(among)
    adjacency = links.select(explode_endpoints(node=("u", "v"), neighbour=("v", "u")))
    adjacent_targets = (
        graph.hubs.join(
            adjacency, target_nodes.select("node"), ["node"], ["neighbour"], "semi"
        )
        .groupBy("neighbour")
        .agg(F.collect_list("node").alias("marks"))
        .withColumnRenamed("neighbour", "node")
    )
    annotated = graph.at_ends(links, "marks", table=materialize(adjacent_targets))
    annotated = annotated.filter(
        F.col("u_marks").isNotNull() & F.col("v_marks").isNotNull()
    )
    counts = (
        annotated.select(
            F.explode(F.array_intersect("u_marks", "v_marks")).alias("node")
        )
        .groupBy("node")
        .count()
    )
    return (
        target_nodes.join(counts, "node", "left")
        .withColumn("triangle_count", null_to_zero("count"))
        .drop("count")
    )


def explode_triangle_sides() -> Column:
    """Explode each triangle (x, y, z) into three rows (u, v) with u < v."""
    return F.inline(
        F.array(*[F.struct(*canonical_endpoints(*side)) for side in ("xy", "xz", "yz")])
    )


def compute_link_support(graph: LinkGraph, include_names: bool = True) -> DataFrame:
    """Return links with their endpoint ids and degrees, `support` (triangle count) and neighbourhood `overlap`.

    Columns u and v are omitted if `include_names` is false.
    """
    counts = graph.lots.totals(
        find_triangles(graph).select(explode_triangle_sides()),
        ["u", "v"],
        count=("sum", F.lit(1)),
    )
    links = (graph.at_ends if include_names else graph.for_ends)(
        graph.links, "id", "degree"
    )
    join_keys = ["u_id", "v_id"]
    if not graph.ordered_ids:
        links = links.withColumns(
            {"low": F.least(*join_keys), "high": F.greatest(*join_keys)}
        )
        join_keys = ["low", "high"]
    support = null_to_zero("count")
    neighbour_union_size = F.col("u_degree") + F.col("v_degree") - 2 - support
    return (
        graph.lots.join(links, counts.toDF(*join_keys, "count"), join_keys, "left")
        .withColumns(
            {"support": support, "overlap": safe_divide(support, neighbour_union_size)}
        )
        .drop("low", "high", "count")
    )
