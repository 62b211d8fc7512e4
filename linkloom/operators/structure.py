"""Structural graph statistics, overall and per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.ids import canonical_endpoints
from linkloom.functions.numbers import null_to_zero, possible_pairs, safe_divide
from linkloom.functions.rows import explode_endpoints
from linkloom.operators.clustering import node_clustering
from linkloom.operators.degrees import build_traffic_graph
from linkloom.operators.graph import LinkGraph
from linkloom.operators.triangles import find_triangles
from linkloom.plans.hot_keys import with_group_totals
from linkloom.plans.scratch import materialize
from linkloom.plans.small_tables import combine_summaries, union_by_name

TRIANGLE_PATTERNS = (
    "cycle",
    "transitive",
    "third_sends",
    "third_receives",
    "third_relays",
    "two_mutual",
    "all_mutual",
)


def profile_graph(edges: DataFrame) -> DataFrame:
    """Return one row with the graph's size, reciprocity, clustering and degree assortativity."""
    graph = build_traffic_graph(edges)
    pair_count = null_to_zero(F.sum("out_neighbours"))
    link_count = F.lit(graph.link_count).cast("long")
    node_summary = node_clustering(graph).agg(
        F.count("*").alias("node_count"),
        null_to_zero(F.sum("out_degree")).alias("edge_count"),
        pair_count.alias("pair_count"),
        link_count.alias("link_count"),
        F.count_if(F.col("out_degree") == 0).alias("dangling_count"),
        null_to_zero(F.max("degree")).alias("max_degree"),
        safe_divide(2 * (pair_count - link_count), pair_count).alias("reciprocity"),
        null_to_zero(F.expr("sum(triangle_count) div 3")).alias("triangle_count"),
        safe_divide(F.sum("triangle_count"), F.sum(possible_pairs())).alias(
            "transitivity"
        ),
        null_to_zero(F.avg("local_clustering_coeff")).alias("mean_clustering"),
    )
    # Both endpoints have the same degree distribution, so their correlation is covariance divided by variance.
    correlation = F.try_divide(
        F.covar_pop("degree", "neighbour_degree"), F.var_pop("degree")
    )
    return combine_summaries(
        node_summary,
        _get_endpoint_degrees(graph).agg(correlation.alias("assortativity")),
    )


def compute_degree_distribution(graph: LinkGraph) -> DataFrame:
    """Return each degree's node count, share of nodes at or above it, mean clustering and mean neighbour degree."""
    node_stats = node_clustering(graph).groupBy("degree")
    node_stats = node_stats.agg(
        F.count("*").alias("node_count"),
        F.avg("local_clustering_coeff").alias("mean_clustering"),
    )
    # Nodes of equal degree have the same neighbour count, so the mean of their means is the mean over their links.
    neighbour_stats = (
        _get_endpoint_degrees(graph)
        .groupBy("degree")
        .agg(F.avg("neighbour_degree").alias("mean_neighbour_degree"))
    )
    # A graph has fewer than 2 * sqrt(links) distinct degrees, so an unpartitioned window is safe.
    tail_share = safe_divide(
        F.sum("node_count").over(Window.orderBy(F.desc("degree"))),
        F.lit(graph.node_count),
    )
    return node_stats.join(neighbour_stats, "degree").select(
        "degree",
        "node_count",
        tail_share.alias("tail_share"),
        "mean_clustering",
        "mean_neighbour_degree",
    )


def compute_triangle_census(edges: DataFrame) -> DataFrame:
    """Count triangles by edge direction pattern, returning one row for each of `TRIANGLE_PATTERNS`."""
    # A link's direction is 1 from u to v, -1 from v to u, and 0 if it is mutual.
    edge_sign = F.when(F.col("src") < F.col("dst"), 1).otherwise(-1)
    graph = LinkGraph.from_edges(
        edges,
        ordered_ids=True,
        direction=F.signum(F.max(edge_sign) + F.min(edge_sign)).cast("byte"),
    )

    def get_direction(from_col: str, to_col: str, direction_col: str) -> Column:
        return F.when(F.col(from_col) < F.col(to_col), F.col(direction_col)).otherwise(
            -F.col(direction_col)
        )

    # Directions are relative to the traversal x -> y -> z -> x. The link after a mutual one leads to the third node.
    by_direction = find_triangles(graph, carry="direction").groupBy(
        get_direction("x", "y", "xy").alias("p"),
        get_direction("y", "z", "yz").alias("q"),
        get_direction("z", "x", "xz").alias("r"),
    )
    p, q, r = F.col("p"), F.col("q"), F.col("r")
    one_way_count = F.abs(p) + F.abs(q) + F.abs(r)
    abs_direction_sum = F.abs(p + q + r)
    direction_to_third = F.when(p == 0, q).when(q == 0, r).otherwise(p)
    pattern = (
        F.when(one_way_count == 0, "all_mutual")
        .when(one_way_count == 1, "two_mutual")
        .when(abs_direction_sum == 3, "cycle")
        .when(one_way_count == 3, "transitive")
        .when(abs_direction_sum == 2, "third_relays")
        .when(direction_to_third == 1, "third_receives")
        .otherwise("third_sends")
    )
    totals = by_direction.count().agg(
        F.sum("count").alias("total"),
        *[
            null_to_zero(F.sum(F.when(pattern == name, F.col("count")))).alias(name)
            for name in TRIANGLE_PATTERNS
        ],
    )
    pattern_counts = totals.unpivot(
        "total", list(TRIANGLE_PATTERNS), "pattern", "triangle_count"
    )
    return pattern_counts.select(
        "pattern",
        "triangle_count",
        safe_divide("triangle_count", "total").alias("share"),
    )


def count_daily_triangles(edges: DataFrame) -> DataFrame:
    """Return the size, triangle count and transitivity of each day's graph."""
    graph = LinkGraph.from_edges(edges, by=["day"])
    counts = (
        union_by_name(
            graph.nodes.select("day", "degree"),
            find_triangles(graph).select("day", "z"),
        )
        .groupBy("day")
        .agg(
            F.count("degree").alias("node_count"),
            F.expr("sum(degree) div 2").alias("link_count"),
            F.count("z").alias("triangle_count"),
            F.expr("sum(degree * (degree - 1) div 2)").alias("wedge_count"),
        )
    )
    return counts.withColumn(
        "transitivity", safe_divide(3 * F.col("triangle_count"), "wedge_count")
    )


def compute_daily_growth(edges: DataFrame) -> DataFrame:
    """Count the new nodes, links and triangles on each day that has an edge, with running totals."""
    graph = LinkGraph.from_edges(edges, day=F.min("day"))
    one = F.lit(1)
    first_seen = union_by_name(
        edges.select("day"),
        graph.adjacency("day")
        .groupBy("node")
        .agg(F.min("day").alias("day"))
        .select("day", one.alias("nodes")),
        graph.links.select("day", one.alias("links")),
        find_triangles(graph, carry="day").select(
            F.greatest("xy", "xz", "yz").alias("day"), one.alias("triangles")
        ),
    )
    kinds = ("nodes", "links", "triangles")
    daily_counts = first_seen.groupBy("day").agg(
        *[F.count(kind).alias(f"new_{kind}") for kind in kinds]
    )
    return daily_counts.withColumns(
        {
            f"total_{kind}": F.sum(f"new_{kind}").over(Window.orderBy("day"))
            for kind in kinds
        }
    )


def compute_link_retention(edges: DataFrame) -> DataFrame:
    """Compute weekly link retention, with cohorts defined by the calendar week of first use."""
    # Each window partition holds the weeks of one link or one cohort, so its size is bounded by the date range.
    weekly_links = edges.select(
        *canonical_endpoints(), F.trunc("day", "week").alias("week")
    ).distinct()
    cohorts = (
        weekly_links.withColumn(
            "first_week", F.min("week").over(Window.partitionBy("u", "v"))
        )
        .groupBy(
            "first_week",
            (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("link_count"))
    )
    cohort_size = F.max("link_count").over(Window.partitionBy("first_week"))
    return cohorts.withColumn("retention", F.col("link_count") / cohort_size)


def extract_backbone(edges: DataFrame, significance: float = 0.05) -> DataFrame:
    """Return the pairs that account for a statistically significant share of their source's edges.

    `p_value` is the probability of a share at least this large if the source split its edges randomly among its
    destinations (the disparity filter of Serrano, Boguñá and Vespignani 2009). Unlike a fixed edge count threshold,
    this keeps the dominant pairs of low-volume sources and drops the insignificant pairs of hubs.
    """
    pairs = materialize(
        edges.groupBy("src", "dst").agg(F.count("*").alias("edge_count"))
    )
    pairs = with_group_totals(
        pairs, ["src"], ["dst"], sent=F.sum("edge_count"), receivers=F.count("*")
    )
    share = F.col("edge_count") / F.col("sent")
    p_value = F.pow(1.0 - share, F.col("receivers") - 1)
    scored_pairs = pairs.select(
        "src", "dst", "edge_count", share.alias("share"), p_value.alias("p_value")
    )
    return scored_pairs.filter(F.col("p_value") < significance)


def _get_endpoint_degrees(graph: LinkGraph) -> DataFrame:
    """Return the endpoint degrees of every link, with one row per direction."""
    endpoints = explode_endpoints(
        degree=("u_degree", "v_degree"), neighbour_degree=("v_degree", "u_degree")
    )
    return graph.at_ends(graph.links, "degree").select(endpoints)
