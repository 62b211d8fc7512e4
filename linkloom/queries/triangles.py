"""Queries for triangles, clustering and structural metrics of the undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.times import format_date
from linkloom.operators import clustering, structure, triangles
from linkloom.operators.graph import LinkGraph
from linkloom.queries import sql
from linkloom.sources.tables import GraphTables

_UNDIRECTED = f"{sql.EDGES}, {sql.undirected()}"


def triangle_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return each triangle once, with its nodes in lexicographic order."""
    return triangles.list_triangles(
        LinkGraph.from_edges(GraphTables(spark, folder).edges())
    )


TRIANGLE_LIST_SQL = f"WITH {_UNDIRECTED} SELECT a, b, c FROM triangles"


def triangle_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact triangle count and an estimate from a 30% sample of the links."""
    return clustering.triangle_summary(GraphTables(spark, folder).edges(), 0.3)


def node_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triangle count and local clustering coefficient of each node."""
    return clustering.node_clustering(
        LinkGraph.from_edges(GraphTables(spark, folder).edges())
    ).drop("id")


NODE_CLUSTERING_SQL = f"""
WITH {_UNDIRECTED}
SELECT node, degree, triangle_count, local_clustering_coeff FROM clustering"""


def link_triangle_support(spark: SparkSession, folder: str) -> DataFrame:
    """Return each link's triangle support and neighbourhood overlap (high within communities, zero for bridges)."""
    graph = LinkGraph.from_edges(GraphTables(spark, folder).edges())
    return triangles.compute_link_support(graph).select("u", "v", "support", "overlap")


LINK_TRIANGLE_SUPPORT_SQL = f"""
WITH {_UNDIRECTED}, {sql.link_support()}
SELECT u, v, support, coalesce(support / nullif(u_degree + v_degree - 2 - support, 0), 0) AS overlap
FROM supported"""


def directed_triangle_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count triangles by edge direction pattern, such as cyclic, transitive or mutual."""
    return structure.compute_triangle_census(GraphTables(spark, folder).edges())


DIRECTED_TRIANGLE_CENSUS_SQL = f"""
WITH {_UNDIRECTED},
one_way AS (SELECT src, dst FROM edges EXCEPT SELECT dst, src FROM edges),
sides AS (SELECT a, b, c, unnest([a, a, b]) AS u, unnest([b, c, c]) AS v FROM triangles),
judged AS (
    SELECT a, CASE count(src) WHEN 0 THEN 'all_mutual' WHEN 1 THEN 'two_mutual'
        WHEN 3 THEN CASE WHEN count(DISTINCT src) = 3 THEN 'cycle' ELSE 'transitive' END
        ELSE CASE WHEN count(DISTINCT src) = 1 THEN 'third_sends'
            WHEN count(DISTINCT dst) = 1 THEN 'third_receives' ELSE 'third_relays' END END AS pattern
    FROM sides LEFT JOIN one_way ON least(src, dst) = u AND greatest(src, dst) = v GROUP BY a, b, c)
SELECT pattern, count(a) AS triangle_count, coalesce(count(a) / nullif(sum(count(a)) OVER (), 0), 0) AS share
FROM (SELECT unnest({list(structure.TRIANGLE_PATTERNS)}) AS pattern) LEFT JOIN judged USING (pattern)
GROUP BY pattern"""


def graph_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row graph summary: size, dangling nodes, reciprocity, clustering and degree assortativity."""
    return structure.profile_graph(GraphTables(spark, folder).edges())


GRAPH_PROFILE_SQL = f"""
WITH {_UNDIRECTED}, {sql.DEGREES}, pairs AS (SELECT DISTINCT src, dst FROM edges)
SELECT count(*) AS node_count, (SELECT count(*) FROM edges) AS edge_count,
    (SELECT count(*) FROM pairs) AS pair_count, (SELECT count(*) FROM links) AS link_count,
    (SELECT count(*) FROM degrees WHERE out_degree = 0) AS dangling_count, coalesce(max(degree), 0) AS max_degree,
    (SELECT coalesce(avg((back.src IS NOT NULL)::INT), 0)
     FROM pairs LEFT JOIN pairs back ON back.src = pairs.dst AND back.dst = pairs.src) AS reciprocity,
    (SELECT count(*) FROM triangles) AS triangle_count,
    coalesce(sum(triangle_count) / nullif(sum(wedges), 0), 0) AS transitivity,
    coalesce(avg(local_clustering_coeff), 0) AS mean_clustering,
    (SELECT nullif(corr(a.degree, b.degree), 'nan')
     FROM adjacency JOIN degrees a USING (node) JOIN degrees b ON b.node = neighbour) AS assortativity
FROM clustering"""


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the degree distribution with the tail share, mean clustering and mean neighbour degree per degree."""
    return structure.compute_degree_distribution(
        LinkGraph.from_edges(GraphTables(spark, folder).edges())
    )


DEGREE_DISTRIBUTION_SQL = f"""
WITH {_UNDIRECTED},
around AS (
    SELECT adjacency.node, avg(degree) AS mean_degree
    FROM adjacency JOIN clustering ON clustering.node = neighbour GROUP BY 1)
SELECT degree, count(*) AS node_count,
    sum(count(*)) OVER (ORDER BY degree DESC) / sum(count(*)) OVER () AS tail_share,
    avg(local_clustering_coeff) AS mean_clustering, avg(mean_degree) AS mean_neighbour_degree
FROM clustering JOIN around USING (node) GROUP BY degree"""


def daily_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triangle count and transitivity for each day, using only that day's edges."""
    return structure.count_daily_triangles(
        GraphTables(spark, folder).dated_edges()
    ).withColumn("day", format_date())


DAILY_TRIANGLES_SQL = f"""
WITH {sql.DATED}, {sql.undirected("dated")}
SELECT graph AS day, count(*) AS node_count, (sum(degree) / 2)::BIGINT AS link_count,
    (sum(triangle_count) / 3)::BIGINT AS triangle_count, sum(wedges)::BIGINT AS wedge_count,
    coalesce(sum(triangle_count) / nullif(sum(wedges), 0), 0) AS transitivity
FROM clustering GROUP BY graph"""


def daily_graph_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Count new nodes, new links and newly closed triangles per day in the cumulative graph."""
    return structure.compute_daily_growth(
        GraphTables(spark, folder).dated_edges()
    ).withColumn("day", format_date())


DAILY_GRAPH_GROWTH_SQL = f"""
WITH {sql.DATED},
links AS MATERIALIZED (SELECT least(src, dst) AS u, greatest(src, dst) AS v, min(day) AS day FROM dated GROUP BY 1, 2),
births AS (
    SELECT day, 'edge' AS kind FROM dated
    UNION ALL SELECT min(day), 'node' FROM (SELECT day, unnest([u, v]) AS node FROM links) GROUP BY node
    UNION ALL SELECT day, 'link' FROM links
    UNION ALL SELECT greatest(ab.day, bc.day, ac.day), 'triangle'
        FROM links ab JOIN links bc ON bc.u = ab.v JOIN links ac ON ac.u = ab.u AND ac.v = bc.v),
days AS (
    SELECT day, count(*) FILTER (kind = 'node') AS new_nodes, count(*) FILTER (kind = 'link') AS new_links,
        count(*) FILTER (kind = 'triangle') AS new_triangles
    FROM births GROUP BY day)
SELECT *, sum(new_nodes) OVER so_far::BIGINT AS total_nodes, sum(new_links) OVER so_far::BIGINT AS total_links,
    sum(new_triangles) OVER so_far::BIGINT AS total_triangles
FROM days WINDOW so_far AS (ORDER BY day)"""


def link_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly cohort retention: the share of links first seen in a week that are active in each later week."""
    cohorts = structure.compute_link_retention(GraphTables(spark, folder).dated_edges())
    return cohorts.withColumn("first_week", format_date("first_week"))


LINK_RETENTION_SQL = f"""
WITH {sql.DATED},
used AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v, date_trunc('week', time) AS week FROM dated),
cohorts AS (SELECT u, v, min(week) AS began, count(*) OVER (PARTITION BY min(week)) AS size FROM used GROUP BY u, v)
SELECT strftime(began, '%Y-%m-%d') AS first_week, (date_diff('day', began, week) / 7)::INT AS weeks_later,
    count(*) AS link_count, count(*) / size AS retention
FROM used JOIN cohorts USING (u, v) GROUP BY began, week, size"""


def backbone_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the graph backbone: each sender's statistically significant pairs under the disparity filter."""
    return structure.extract_backbone(GraphTables(spark, folder).edges())


BACKBONE_PAIRS_SQL = f"""
WITH {sql.EDGES}
SELECT src, dst, count(*) AS edge_count, count(*) / sum(count(*)) OVER sender AS share,
    pow(1 - share, count(*) OVER sender - 1) AS p_value
FROM edges GROUP BY src, dst WINDOW sender AS (PARTITION BY src) QUALIFY p_value < 0.05"""
