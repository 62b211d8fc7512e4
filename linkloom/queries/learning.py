"""Train a model on the graph, save it under `output`, and run inference with the saved model."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from linkloom.models import embeddings, link_prediction, rank_forecast, roles, spam
from linkloom.operators.cleaning import clean_edges
from linkloom.operators.graph import LinkGraph
from linkloom.operators.temporal import compute_daily_influence
from linkloom.plans.scratch import new_scratch_path
from linkloom.sources.tables import GraphTables, write_table

LABEL_HOLDOUT_START = datetime(2025, 4, 5, tzinfo=timezone.utc)


def spam_node_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    holdout_start: datetime = LABEL_HOLDOUT_START,
) -> DataFrame:
    """Compute a spam score for every node. Labels from `holdout_start` onward are used only for evaluation."""
    tables = GraphTables(spark, folder)
    labels = tables.read("node_labels")
    return spam.train_and_score(
        tables.edges(), labels, holdout_start, output or new_scratch_path(spark)
    )


def link_prediction_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict link likelihood for the requested unlinked pairs, alongside the outcomes observed in the feed."""
    tables = GraphTables(spark, folder)
    requests = tables.read("pair_requests")
    future_edges = clean_edges(tables.read("edge_feed"))
    return link_prediction.train_and_score(
        tables.edges(), requests, future_edges, output or new_scratch_path(spark)
    )


def node_role_clusters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster nodes into six roles using degree and clustering features."""
    return roles.train_and_assign(
        GraphTables(spark, folder).edges(), output or new_scratch_path(spark)
    )


def rank_forecast_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Forecast each node's influence on the latest day from the preceding days."""
    edges = GraphTables(spark, folder).dated_edges()
    return rank_forecast.train_and_forecast(
        compute_daily_influence(edges, iterations=5),
        output or new_scratch_path(spark),
        stand_in=lambda cutoff: rank_forecast.random_split_influences(
            edges.filter(edges.day < cutoff), iterations=5
        ),
    )


def node_embeddings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a 32-dimensional unit-length embedding for every node, such that linked nodes have similar vectors."""
    graph = LinkGraph.from_edges(GraphTables(spark, folder).edges())
    return write_table(
        embeddings.node_embeddings(graph),
        f"{output or new_scratch_path(spark)}/embeddings",
    )
