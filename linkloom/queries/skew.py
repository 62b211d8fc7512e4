"""Queries for detecting source key skew and mitigating it during scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.times import format_date
from linkloom.operators import skew
from linkloom.operators.graph import Digraph
from linkloom.queries import sql
from linkloom.sources.tables import GraphTables

SALTED_SOURCES = 10
SALTS = 12


def heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 sources by out-degree and their share of all edges."""
    return skew.heavy_keys(GraphTables(spark, folder).edges(), 20)


HEAVY_KEYS_SQL = f"""
WITH {sql.EDGES}, {sql.SOURCES}
SELECT position, src, out_degree, out_degree / sum(out_degree) OVER () AS edge_share,
    sum(out_degree) OVER (ORDER BY position) / sum(out_degree) OVER () AS heavy_edge_ratio
FROM sources QUALIFY position <= 20"""


def daily_heavy_edge_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily skew: the top source by out-degree and the edge share of the top 10 sources."""
    return skew.compute_daily_heavy_share(
        GraphTables(spark, folder).dated_edges(), 10
    ).withColumn("day", format_date())


DAILY_HEAVY_EDGE_RATIO_SQL = f"""
WITH {sql.DATED}, sent AS (
    SELECT day, src, count(*) AS edges, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, src) AS place
    FROM dated GROUP BY day, src)
SELECT day, sum(edges)::BIGINT AS edge_count, count(*) AS source_count, arg_min(src, place) AS top_src,
    max(edges) AS top_out_degree, sum(edges) FILTER (place <= 10) / sum(edges) AS heavy_edge_ratio
FROM sent GROUP BY day"""


def one_hop_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score each destination by summing the uniform ranks of its sources."""
    return skew.compute_uniform_one_hop_scores(GraphTables(spark, folder).edges())


ONE_HOP_SCORE_SQL = f"""
WITH {sql.EDGES}, {sql.DEGREES}
SELECT dst, count(*) / (SELECT count(*) FROM degrees) AS score FROM edges GROUP BY dst"""


def salted_one_hop_score(
    spark: SparkSession,
    folder: str,
    heavy_count: int = SALTED_SOURCES,
    salt_buckets: int = SALTS,
) -> DataFrame:
    """Compute one-hop scores, salting heavy source keys to reduce skew. Salting does not change the scores."""
    return skew.compute_salted_one_hop_scores(
        Digraph(GraphTables(spark, folder).edges()), heavy_count, salt_buckets
    )


SALTED_ONE_HOP_SCORE_SQL = f"""
WITH {sql.EDGES}, {sql.DEGREES}, {sql.SOURCES}
SELECT dst, count(*) / (SELECT count(*) FROM degrees) AS score,
    count(*) FILTER (position <= {SALTED_SOURCES}) AS heavy_edge_count
FROM edges JOIN sources USING (src) GROUP BY dst"""


def salt_bucket_load(spark: SparkSession, folder: str) -> DataFrame:
    """Report each heavy source's distribution across salt buckets, and the (src, dst) pairs salting cannot split."""
    return skew.compute_salt_load(
        GraphTables(spark, folder).edges(), SALTED_SOURCES, SALTS
    )
