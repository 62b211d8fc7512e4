"""Standalone versions of the `RunAllJob` reports, computed with that job's default options."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import RunAllJob, reports
from linkloom.jobs.run_all import LEAST_TEMPORAL_ITERATIONS
from linkloom.operators import clustering, skew_study, temporal
from linkloom.operators.graph import Digraph, LinkGraph
from linkloom.operators.pagerank import pagerank, top_ranks
from linkloom.operators.rank_runs import traced_pagerank
from linkloom.plans.small_tables import create_literal_table
from linkloom.queries import sql
from linkloom.sources.tables import GraphTables


def report_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PageRank delta per iteration for the listed nodes, along with the graph size."""
    graph = _build_listed_graph(GraphTables(spark, folder))
    return reports.convergence(
        traced_pagerank(graph).convergence, graph.node_count, graph.total_weight
    )


def report_top_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top 20 listed nodes by PageRank."""
    return reports.top_ranks(
        top_ranks(
            pagerank(_build_listed_graph(GraphTables(spark, folder))), RunAllJob.top_n
        )
    )


REPORT_TOP_RANKS_SQL = f"""
WITH RECURSIVE {sql.EDGES}, {sql.LISTED}, {sql.ranking(nodes="listed")}
SELECT node AS id, rank FROM ranks WHERE position <= 20"""


def report_community_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Report exact counts of closed and possible neighbour pairs for the top 20 nodes by degree."""
    graph = LinkGraph.from_edges(GraphTables(spark, folder).edges())
    return reports.community_exact(clustering.exact_clustering(graph, RunAllJob.top_k))


REPORT_COMMUNITY_EXACT_SQL = f"""
WITH {sql.EDGES}, {sql.undirected()}
SELECT node, degree, triangle_count AS closed_pairs, wedges AS possible_pairs,
    local_clustering_coeff AS clustering_coeff_exact
FROM clustering ORDER BY degree DESC, node LIMIT 20"""


def report_community_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate clustering coefficients for the top 20 nodes by degree from a 25% sample of the links."""
    graph = LinkGraph.from_edges(GraphTables(spark, folder).edges())
    return reports.community_approx(
        clustering.estimated_clustering(
            graph, RunAllJob.top_k, RunAllJob.sample_fraction
        )
    )


def report_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top 20 nodes by daily rank volatility."""
    daily_ranks = temporal.compute_daily_ranks(
        GraphTables(spark, folder).dated_edges(), LEAST_TEMPORAL_ITERATIONS
    )
    return reports.most_volatile(temporal.compute_volatility(daily_ranks))


REPORT_VOLATILITY_SQL = f"""
WITH RECURSIVE {sql.DATED}, {sql.ranking(edges="dated", iterations=5)}, {sql.VOLATILITY}
SELECT node AS id, rank_volatility, max_rank, min_rank, rank_range FROM volatility
ORDER BY {sql.round_significant("rank_volatility")} DESC, {sql.round_significant("rank_range")} DESC, node LIMIT 20"""


def report_scale_study(spark: SparkSession, folder: str) -> DataFrame:
    """Report scoring time for increasing edge sample sizes, along with the full graph's final PageRank delta."""
    tables = GraphTables(spark, folder)
    graph = _build_listed_graph(tables)
    trials = _run_skew_trials(tables, RunAllJob.scale_fractions)
    trace = traced_pagerank(graph, RunAllJob.iterations).convergence
    return reports.scale_study(
        skew_study.summary(spark, trials), trace, graph.node_count, RunAllJob.iterations
    )


def report_skew_mitigation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare baseline and salted scoring on the full graph, with each strategy's scored node count and score sum."""
    tables = GraphTables(spark, folder)
    (trial,) = _run_skew_trials(tables, [1.0])
    runs = {"baseline": trial.baseline, "salted_join": trial.salted}
    score_totals = create_literal_table(
        spark,
        [(strategy, run.scored_nodes, run.score_sum) for strategy, run in runs.items()],
        "strategy string, scored_nodes bigint, score_sum double",
    )
    node_count = tables.listed_nodes().count()
    timings = reports.skew_mitigation(
        skew_study.summary(spark, [trial]), node_count, RunAllJob.iterations
    )
    return timings.join(score_totals, "strategy")


def _run_skew_trials(
    tables: GraphTables, fractions: Sequence[float]
) -> list[skew_study.Trial]:
    return skew_study.run_trials(
        tables.edges(), fractions, RunAllJob.heavy_keys, RunAllJob.salt_buckets
    )


def _build_listed_graph(tables: GraphTables) -> Digraph:
    return Digraph(tables.edges(), node_list=tables.listed_nodes())
