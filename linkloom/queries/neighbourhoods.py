"""Node similarity and link suggestion queries based on common neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import similarity
from linkloom.operators.graph import LinkGraph
from linkloom.operators.suggestions import suggest_links
from linkloom.queries import sql
from linkloom.sources.tables import GraphTables


def pair_similarity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the requested pairs by their common neighbours, i.e. the triangles that a link would close."""
    tables = GraphTables(spark, folder)
    return similarity.score_requests(
        LinkGraph.from_edges(tables.edges()), tables.read("pair_requests")
    )


PAIR_SIMILARITY_SCORES_SQL = f"""
WITH {sql.EDGES}, {sql.undirected()}, {sql.DEGREES},
usable AS (SELECT * FROM pair_requests WHERE node_a <> '' AND node_b <> '' AND node_a <> node_b),
around AS (
    SELECT request_id, neighbour AS node, count(*) = 2 AS shared, bool_or(neighbour = node_b) AS is_partner
    FROM (SELECT *, unnest([node_a, node_b]) AS node FROM usable) JOIN adjacency USING (node) GROUP BY 1, 2),
scores AS (
    SELECT request_id, coalesce(bool_or(is_partner), false) AS linked, count(*) FILTER (shared) AS common_neighbours,
        common_neighbours / count(*) AS jaccard, coalesce(sum(1 / ln(degree)) FILTER (shared), 0) AS adamic_adar
    FROM usable LEFT JOIN around USING (request_id) LEFT JOIN degrees USING (node) GROUP BY 1)
SELECT * FROM (SELECT request_id FROM pair_requests) LEFT JOIN scores USING (request_id)"""


def link_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the top 5 new links per node, ranked by the number of common non-hub neighbours."""
    return suggest_links(GraphTables(spark, folder).edges())


LINK_SUGGESTIONS_SQL = f"""
WITH {sql.EDGES}, {sql.undirected()}, {sql.DEGREES},
ordinary AS MATERIALIZED (SELECT node, neighbour FROM adjacency JOIN degrees USING (node) WHERE degree <= 100),
counted AS (
    SELECT a.neighbour AS node, b.neighbour AS neighbour, count(*) AS common_neighbours
    FROM ordinary a JOIN ordinary b ON a.node = b.node AND a.neighbour <> b.neighbour GROUP BY 1, 2)
SELECT node, row_number() OVER (PARTITION BY node ORDER BY common_neighbours DESC, neighbour)::INT AS position,
    neighbour AS candidate, common_neighbours
FROM counted ANTI JOIN adjacency USING (node, neighbour) QUALIFY position <= 5"""


def similar_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Find source pairs whose destination sets have Jaccard similarity >= 0.5, as is typical of coordinated rings."""
    return similarity.find_similar_sources(GraphTables(spark, folder).edges())


SIMILAR_SOURCES_SQL = f"""
WITH {sql.EDGES},
targets AS MATERIALIZED (
    SELECT src, dst, count(*) OVER (PARTITION BY src) AS size FROM edges GROUP BY src, dst QUALIFY size >= 5)
SELECT a.src AS src_a, b.src AS src_b, count(*) AS shared_targets, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM targets a JOIN targets b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.size, b.size HAVING jaccard >= 0.5"""


def sender_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of three or more sources in the source similarity graph."""
    return similarity.find_sender_rings(GraphTables(spark, folder).edges())


SENDER_RINGS_SQL = f"""
WITH RECURSIVE alike AS MATERIALIZED (
    SELECT unnest([src_a, src_b]) AS node, unnest([src_b, src_a]) AS other FROM ({SIMILAR_SOURCES_SQL})),
connected(node, other) AS (
    SELECT * FROM alike
    UNION SELECT connected.node, alike.other FROM connected JOIN alike ON alike.node = connected.other)
SELECT node, min(other) AS ring, count(*) AS ring_size,
    (SELECT count(*) FROM alike WHERE alike.node = connected.node) AS similar_count
FROM connected GROUP BY node HAVING ring_size >= 3"""
