"""Queries that store a result for the graph snapshot, then update it incrementally with new data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.numbers import null_to_zero
from linkloom.functions.times import format_date
from linkloom.incremental.batches import split_into_batches
from linkloom.incremental.node_list import NodeList
from linkloom.incremental.pair_table import PairTable
from linkloom.incremental.ranks import DailyRankPanel, RankTable, ResumableRanking
from linkloom.incremental.triangle_counts import TriangleCounts
from linkloom.operators.cleaning import clean_edges, filter_dated_edges
from linkloom.operators.graph import Digraph
from linkloom.operators.temporal import count_daily_pairs
from linkloom.plans.scratch import new_scratch_path
from linkloom.queries import sql
from linkloom.sources.tables import GraphTables


def edge_pair_upsert(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the feed into the table of weighted directed pairs in batches and return the result."""
    tables = GraphTables(spark, folder)
    pair_table = PairTable(spark, output or new_scratch_path(spark))
    pair_table.create(tables.edges())
    for batch in split_into_batches(tables.read("edge_feed"), "received_at", batches):
        pair_table.merge(batch)
    pair_table.compact()
    return pair_table.read()


EDGE_PAIR_UPSERT_SQL = f"""
WITH {sql.EDGES}, {sql.FEED}
SELECT src, dst, count(*) AS edge_count, count(event_id) AS feed_count, min(time) AS first_seen,
    max(time) AS last_seen
FROM (SELECT * FROM edges UNION ALL BY NAME SELECT * FROM feed) GROUP BY src, dst"""


def node_list_upsert(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the change log into the node list in arrival order and return the result."""
    tables = GraphTables(spark, folder)
    node_list = NodeList(spark, output or new_scratch_path(spark))
    node_list.create(tables.read("graph_nodes"))
    for batch in split_into_batches(tables.read("node_changes"), "change_id", batches):
        node_list.merge(batch)
    return node_list.read()


NODE_LIST_UPSERT_SQL = f"""
WITH deciding AS (
    SELECT * FROM node_changes WHERE node_id <> '' AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT node_id, type, region, {sql.to_utc("changed_at")} AS changed_at FROM deciding WHERE op = 'upsert'
UNION ALL
SELECT node_id, type, region, NULL FROM graph_nodes ANTI JOIN deciding USING (node_id) WHERE node_id <> ''
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY region NULLS LAST, type NULLS LAST) = 1"""


def daily_pagerank_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the stored daily ranks after recomputing only the days affected by the feed."""
    tables = GraphTables(spark, folder)
    daily_graphs = Digraph(tables.dated_edges(), by=["day"])
    panel = DailyRankPanel(spark, f"{output or new_scratch_path(spark)}/daily_ranks")
    panel.create(daily_graphs)
    panel.refresh(
        daily_graphs.pairs, count_daily_pairs(filter_dated_edges(tables.feed_edges()))
    )
    return panel.read().select(format_date(), "node", "rank", "refreshed")


DAILY_PAGERANK_REFRESH_SQL = f"""
WITH RECURSIVE {sql.DATED}, {sql.FEED},
combined AS (SELECT graph, src, dst FROM dated UNION ALL SELECT day, src, dst FROM feed WHERE day IS NOT NULL),
{sql.ranking(edges="combined")}
SELECT graph AS day, node, rank, graph IN (SELECT day FROM feed WHERE day IS NOT NULL) AS refreshed FROM ranks"""


def pagerank_resume(
    spark: SparkSession, folder: str, output: str | None = None, pause_after: int = 5
) -> DataFrame:
    """Run 12 PageRank iterations over the listed nodes, pausing once and resuming from the checkpoint."""
    tables = GraphTables(spark, folder)
    output = output or new_scratch_path(spark)
    graph = Digraph(tables.edges(), node_list=tables.listed_nodes())
    ResumableRanking(graph, output, iterations=12).run(stop_after=pause_after)
    resumed = ResumableRanking(graph, output, iterations=12)
    resumed.run()
    return resumed.ranks()


PAGERANK_RESUME_SQL = f"""
WITH RECURSIVE {sql.EDGES}, {sql.LISTED}, {sql.ranking(nodes="listed", iterations=12)}
SELECT node, rank FROM ranks"""


def pagerank_warm_start(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the stored ranks before and after five warm-start iterations with the feed's edges added."""
    tables = GraphTables(spark, folder)
    graph = Digraph(tables.edges())
    rank_table = RankTable(spark, output or new_scratch_path(spark))
    rank_table.create(graph)
    old_ranks = rank_table.read().withColumnRenamed("rank", "old_rank")
    new_edges = tables.feed_edges().select("src", "dst", F.lit(1).alias("weight"))
    max_rows = graph.pair_count + tables.read("edge_feed").count()
    rank_table.update(
        Digraph(
            graph.pairs.unionByName(new_edges), weights=["weight"], most_rows=max_rows
        ),
        iterations=5,
    )
    return old_ranks.join(rank_table.read(), "node", "right")


PAGERANK_WARM_START_SQL = f"""
WITH RECURSIVE {sql.EDGES}, {sql.FEED}, {sql.ranking("stored")},
combined AS (SELECT graph, src, dst FROM edges UNION ALL SELECT '', src, dst FROM feed),
{sql.ranking("ranks", "combined", 5, start="coalesce((SELECT rank FROM stored WHERE node = sized.node), 1 / size)")}
SELECT node, stored.rank AS old_rank, ranks.rank FROM ranks LEFT JOIN stored USING (node)"""


def triangle_count_update(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each node's stored triangle count before and after adding the feed's links."""
    tables = GraphTables(spark, folder)
    counts = TriangleCounts(spark, output or new_scratch_path(spark))
    counts.create(tables.edges())
    old_counts = counts.read().select("node", F.col("triangle_count").alias("before"))
    counts.add(clean_edges(tables.read("edge_feed")))
    return (
        counts.read()
        .join(old_counts, "node", "left")
        .select(
            "node",
            "degree",
            null_to_zero("before").alias("old_triangle_count"),
            (F.col("triangle_count") - null_to_zero("before")).alias("added_triangles"),
            "triangle_count",
        )
    )


TRIANGLE_COUNT_UPDATE_SQL = f"""
WITH {sql.EDGES}, {sql.FEED}, {sql.undirected(prefix="old_")},
combined AS (SELECT graph, src, dst FROM edges UNION ALL SELECT '', src, dst FROM feed), {sql.undirected("combined")}
SELECT node, clustering.degree, coalesce(old_clustering.triangle_count, 0) AS old_triangle_count,
    clustering.triangle_count - old_triangle_count AS added_triangles, clustering.triangle_count
FROM clustering LEFT JOIN old_clustering USING (node)"""
