"""Cluster nodes into roles (e.g. broadcasters, receivers, community members) by degree and clustering coefficient."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.models.common import feature_vector
from linkloom.operators.clustering import node_clustering
from linkloom.operators.degrees import build_traffic_graph
from linkloom.plans.scratch import materialize_with_metrics

_COUNTS = ("out_degree", "in_degree", "degree")


def build_node_profiles(edges: DataFrame) -> DataFrame:
    """Compute each node's degrees and local clustering coefficient."""
    return node_clustering(build_traffic_graph(edges)).select(
        "node", *_COUNTS, "local_clustering_coeff"
    )


def train(profiles: DataFrame, model_path: str, roles: int = 6, seed: int = 1) -> None:
    """Fit and save a pipeline that standardises the profiles and clusters them into roles with k-means."""
    scaler = StandardScaler(inputCol="features", outputCol="point", withMean=True)
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="role",
        k=roles,
        seed=seed,
        maxIter=60,
        tol=5e-3,
    )
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans.setSolver("row")
    Pipeline(stages=[scaler, kmeans]).fit(
        _with_features(profiles)
    ).write().overwrite().save(model_path)


def assign(profiles: DataFrame, model_path: str) -> DataFrame:
    """Assign each node the `role` of the saved model's nearest centroid. Also works for nodes unseen in training."""
    return (
        PipelineModel.load(model_path)
        .transform(_with_features(profiles))
        .select(*profiles.columns, "role")
    )


def train_and_assign(edges: DataFrame, output: str, roles: int = 6) -> DataFrame:
    """Return each node's profile and role, and save the trained model to `<output>/model`.

    With no edges, the result is empty and no model is saved.
    """
    profiles, metrics = materialize_with_metrics(
        build_node_profiles(edges), count=F.count("*")
    )
    if not metrics["count"]:
        return profiles.withColumn("role", F.lit(0))
    train(profiles, f"{output}/model", roles)
    return assign(profiles, f"{output}/model")


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "*",
        feature_vector(
            [*[F.log1p(name) for name in _COUNTS], F.col("local_clustering_coeff")]
        ),
    )
