"""Traffic and rank metrics by region, using the regions assigned in the node list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import require_columns
from linkloom.functions.numbers import clustering_coefficient
from linkloom.operators.degrees import as_digraph, build_traffic_graph
from linkloom.operators.graph import Digraph
from linkloom.operators.pagerank import top_ranked_nodes, pagerank, top_ranks
from linkloom.operators.triangles import triangles_at
from linkloom.plans.hot_keys import with_group_totals
from linkloom.plans.scratch import materialize

UNKNOWN_REGION = "unknown"


def node_regions(node_list: DataFrame) -> DataFrame:
    """Deduplicate the node list to one row per node (node, region), keeping the minimum non-empty region."""
    require_columns(node_list, "the node list", "node_id", "region")
    valid_df = node_list.filter((F.col("node_id") != "") & (F.col("region") != ""))
    return valid_df.groupBy(F.col("node_id").alias("node")).agg(
        F.min("region").alias("region")
    )


def region_flows(graph: Digraph, regions: DataFrame) -> DataFrame:
    """Count edges and distinct pairs by source and destination region, with each flow's share of the source's edges."""
    flows = _pairs_with_regions(graph, regions).groupBy("src_region", "dst_region")
    flows = materialize(
        flows.agg(F.sum("weight").alias("edge_count"), F.count("*").alias("pair_count"))
    )
    flows = with_group_totals(
        flows, ["src_region"], ["dst_region"], sent=F.sum("edge_count")
    )
    return flows.withColumn("share", F.col("edge_count") / F.col("sent")).drop("sent")


def ranks_within_regions(graph: Digraph, regions: DataFrame) -> DataFrame:
    """Run PageRank independently on each region's internal edges (region, node, rank)."""
    intra_region_df = _pairs_with_regions(graph, regions).filter(
        F.col("src_region") == F.col("dst_region")
    )
    intra_region_df = intra_region_df.withColumnRenamed("src_region", "region")
    return pagerank(
        Digraph(
            intra_region_df,
            by=["region"],
            weights=["weight"],
            most_rows=graph.pair_count,
        )
    )


def top_nodes_by_region(
    ranks: DataFrame, regions: DataFrame, top_count: int
) -> DataFrame:
    """Return the `top_count` highest-ranked nodes per region, with their share of the region's total rank."""
    region_ranks_df = materialize(
        ranks.join(regions, "node", "left").fillna({"region": UNKNOWN_REGION})
    )
    totals_df = region_ranks_df.groupBy("region").agg(
        F.sum("rank").alias("region_rank")
    )
    top_df = top_ranked_nodes(region_ranks_df, ["region"], top_count).join(
        totals_df, "region"
    )
    return top_df.withColumn("rank_share", F.col("rank") / F.col("region_rank"))


def top_node_profiles(
    edges: DataFrame, regions: DataFrame, top_count: int
) -> DataFrame:
    """Return the region, traffic and clustering metrics of the `top_count` highest-ranked nodes."""
    graph = build_traffic_graph(edges)
    top_df = materialize(
        top_ranks(pagerank(as_digraph(graph)), top_count).join(graph.nodes, "node")
    )
    return (
        triangles_at(graph, top_df)
        .join(regions.join(top_df, "node", "semi"), "node", "left")
        .select(
            "node",
            F.coalesce("region", F.lit(UNKNOWN_REGION)).alias("region"),
            "rank",
            "in_degree",
            "out_degree",
            "degree",
            "triangle_count",
            clustering_coefficient("triangle_count").alias("local_clustering_coeff"),
        )
    )


def _pairs_with_regions(graph: Digraph, regions: DataFrame) -> DataFrame:
    enriched_df = graph.at_ends(graph.pairs, "region", table=materialize(regions))
    return enriched_df.fillna(UNKNOWN_REGION, ["src_region", "dst_region"])
