"""Shared helpers for feature vectors, training sets and evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.scratch import materialize_with_metrics
from linkloom.plans.small_tables import create_literal_table
from linkloom.sources.tables import write_table

_log = logging.getLogger(__name__)


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble numeric expressions into the `features` vector column expected by Spark ML estimators."""
    return array_to_vector(
        F.array(*[feature.cast("double") for feature in features])
    ).alias("features")


def positive_probability() -> Column:
    """Return the predicted probability of the positive class (label 1)."""
    return vector_to_array(F.col("probability"))[1]


def intercept_only_examples(
    spark: SparkSession, label_weights: Mapping[float, float], n_features: int
) -> DataFrame:
    """Create examples (label, weight, features) with all-zero features, so a model fits only its intercept."""
    examples = create_literal_table(
        spark, label_weights.items(), "label double, weight double"
    )
    return examples.select("*", feature_vector([F.lit(0)] * n_features))


def train_classifier(
    examples: DataFrame, n_features: int, penalty: float, model_path: str
) -> bool:
    """Fit and save a logistic regression on examples (features, label) with `n_features` features.

    If either class has no examples, save an intercept-only model that predicts the smoothed positive rate and
    return False.
    """
    train_df, metrics = materialize_with_metrics(
        examples, count=F.count("*"), ones=F.count_if(F.col("label") == 1)
    )
    n_neg = metrics["count"] - metrics["ones"]
    n_pos = metrics["ones"]
    estimator = LogisticRegression(family="binomial", regParam=penalty, maxIter=50)
    if not (n_neg and n_pos):
        train_df = intercept_only_examples(
            examples.sparkSession, {0.0: n_neg + 1.0, 1.0: n_pos + 1.0}, n_features
        )
        estimator.setWeightCol("weight")
    estimator.fit(train_df).write().overwrite().save(model_path)
    return bool(n_neg and n_pos)


def evaluate_classifier(scored: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the class counts and the ROC AUC, which is null if either class is empty."""
    n_pos, n_neg = scored.agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    auc = None
    if n_pos and n_neg:
        eval_df = scored.select(
            F.col(score_col).alias("rawPrediction"),
            F.col(label_col).cast("double").alias("label"),
        )
        auc = BinaryClassificationEvaluator().evaluate(eval_df)
    schema = "positives bigint, negatives bigint, area_under_roc double"
    return create_literal_table(scored.sparkSession, [(n_pos, n_neg, auc)], schema)


def write_metrics(metrics: DataFrame, output_dir: str, fallback: bool) -> None:
    """Write a model's single row of evaluation metrics to `<output_dir>/quality` and log it.

    `fallback` indicates that a simpler model was used because of insufficient training data.
    """
    saved_metrics = write_table(
        metrics.withColumn("fallback", F.lit(fallback)), f"{output_dir}/quality"
    )
    level = logging.WARNING if fallback else logging.INFO
    _log.log(
        level,
        "quality of the model in %s: %s",
        output_dir,
        saved_metrics.first().asDict(),
    )
