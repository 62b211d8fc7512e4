"""Detect spam senders from graph features: PageRank, degrees, reciprocity and clustering."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import safe_divide
from linkloom.models.common import (
    evaluate_classifier,
    feature_vector,
    positive_probability,
    write_metrics,
    train_classifier,
)
from linkloom.operators.clustering import node_clustering
from linkloom.operators.degrees import as_digraph, build_traffic_graph
from linkloom.operators.pagerank import influence
from linkloom.plans.scratch import materialize
from linkloom.sources.tables import write_table


def build_node_features(edges: DataFrame) -> DataFrame:
    """Build a feature vector per node (node, features) from the edges. The node id is not used as a feature."""
    graph = build_traffic_graph(edges)
    nodes = node_clustering(graph).join(influence(as_digraph(graph)), "node")
    return materialize(nodes.select("node", feature_vector(_features())))


def _features() -> list[Column]:
    reciprocal_count = (
        F.col("out_neighbours") + F.col("in_neighbours") - F.col("degree")
    )
    count_cols = (
        "out_degree",
        "in_degree",
        "out_neighbours",
        "in_neighbours",
        "degree",
        "triangle_count",
    )
    return [
        *[F.log1p(name) for name in count_cols],
        F.log1p(reciprocal_count),
        F.log("influence"),
        F.col("local_clustering_coeff"),
        safe_divide(reciprocal_count, "out_neighbours"),
        safe_divide("out_neighbours", "out_degree"),
        safe_divide("out_neighbours", "degree"),
    ]


def train(features: DataFrame, labels: DataFrame, model_path: str) -> bool:
    """Fit and save a logistic regression on labels (node, is_spam). Return False unless both classes are present."""
    examples = features.join(labels, "node").select(
        "features", F.col("is_spam").cast("double").alias("label")
    )
    return train_classifier(
        examples, len(_features()), penalty=0.003, model_path=model_path
    )


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Compute each node's `spam_score` in [0, 1] using the saved model."""
    predictions = LogisticRegressionModel.load(model_path).transform(features)
    return predictions.select("node", positive_probability().alias("spam_score"))


def train_and_score(
    edges: DataFrame, labels: DataFrame, holdout_start: datetime, output: str
) -> DataFrame:
    """Train on labels reviewed before `holdout_start` and score all nodes (node, split, spam_score).

    Writes `<output>/model`, `<output>/scores` and `<output>/quality`, which is evaluated on the holdout set.
    """
    split = F.when(F.col("reviewed_at") < F.lit(holdout_start), "train").otherwise(
        "test"
    )
    valid_labels = labels.filter(F.col("is_spam").isNotNull())
    valid_labels = valid_labels.select(
        F.col("node_id").alias("node"), "is_spam", split.alias("split")
    )
    features = build_node_features(edges)
    is_trained = train(
        features, valid_labels.filter(F.col("split") == "train"), f"{output}/model"
    )
    scores = (
        score(features, f"{output}/model")
        .join(valid_labels, "node", "left")
        .fillna({"split": "unlabelled"})
    )
    scores = write_table(scores, f"{output}/scores")
    eval_metrics = evaluate_classifier(
        scores.filter(F.col("split") == "test"), "spam_score", "is_spam"
    )
    write_metrics(eval_metrics, output, fallback=not is_trained)
    return scores.select("node", "split", "spam_score")
