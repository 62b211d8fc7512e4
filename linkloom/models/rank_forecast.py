"""Forecast a node's daily influence from its influence on previous days."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.models.common import (
    feature_vector,
    intercept_only_examples,
    write_metrics,
)
from linkloom.operators.pagerank import DEFAULT_DAMPING
from linkloom.operators.temporal import compute_daily_influence, node_history_window
from linkloom.plans.scratch import materialize_with_metrics
from linkloom.sources.tables import write_table

# Influence of a node with no incoming edges.
MIN_INFLUENCE = 1.0 - DEFAULT_DAMPING


def with_history_features(influences: DataFrame) -> DataFrame:
    """Add lag and expanding-window features to (day, node, influence) rows, renaming `influence` to `actual`.

    The square-root and geometric means estimate a node's baseline while damping one-day spikes. `doubt` is the
    reciprocal of the number of prior days, which lets the model discount a short history.
    """
    prior_window = node_history_window().rowsBetween(Window.unboundedPreceding, -1)
    return influences.select(
        "day",
        "node",
        F.col("influence").alias("actual"),
        F.lag("influence").over(node_history_window()).alias("previous"),
        F.avg("influence").over(prior_window).alias("mean"),
        F.pow(F.avg(F.sqrt("influence")).over(prior_window), 2).alias("root_mean"),
        F.exp(F.avg(F.log("influence")).over(prior_window)).alias("log_mean"),
        F.try_divide(F.lit(1.0), F.count("*").over(prior_window)).alias("doubt"),
    )


def train(history: DataFrame, model_path: str) -> None:
    """Fit and save a linear regression on `with_history_features` output.

    With no training examples, the saved model always predicts `MIN_INFLUENCE`.
    """
    examples = _with_features(history).select(
        "features", F.col("actual").alias("label")
    )
    examples, metrics = materialize_with_metrics(examples, count=F.count("*"))
    if not metrics["count"]:
        examples = intercept_only_examples(
            history.sparkSession, {MIN_INFLUENCE: 1.0}, len(_features())
        )
    LinearRegression(solver="normal", regParam=1e-3).fit(
        examples
    ).write().overwrite().save(model_path)


def random_split_influences(edges: DataFrame, iterations: int) -> DataFrame:
    """Hash-split dated edges into two synthetic days and compute their influences, which differ only by sampling noise."""
    synthetic_day = F.date_from_unix_date(
        F.pmod(F.xxhash64(*edges.columns), F.lit(2)).cast("int")
    )
    return compute_daily_influence(edges.withColumn("day", synthetic_day), iterations)


def forecast(history: DataFrame, model_path: str) -> DataFrame:
    """Apply the saved model to rows that have a prior day, returning (node, previous, actual, forecast)."""
    predictions = LinearRegressionModel.load(model_path).transform(
        _with_features(history)
    )
    clipped_prediction = F.greatest("prediction", F.lit(MIN_INFLUENCE))
    return predictions.select(
        "node", "previous", "actual", clipped_prediction.alias("forecast")
    )


def train_and_forecast(
    influences: DataFrame,
    output: str,
    stand_in: Callable[[date], DataFrame] | None = None,
) -> DataFrame:
    """Train on all days except the latest, then forecast the latest day.

    If no node appears on at least two training days, `stand_in` supplies fallback training influences from the period
    before the latest day, e.g. using `random_split_influences`.

    Writes `<output>/model`, `<output>/forecasts` and `<output>/quality`, which compares the mean squared error
    against two baselines: the previous value and the best constant.
    """
    history, metrics = materialize_with_metrics(
        with_history_features(influences), latest=F.max("day")
    )
    is_latest_day = F.col("day") == F.lit(metrics["latest"])
    training_rows = history.filter(~is_latest_day & F.col("previous").isNotNull())
    use_fallback = training_rows.isEmpty()
    train(
        (
            with_history_features(stand_in(metrics["latest"]))
            if use_fallback and stand_in
            else training_rows
        ),
        f"{output}/model",
    )
    forecasts = write_table(
        forecast(history.filter(is_latest_day), f"{output}/model"),
        f"{output}/forecasts",
    )
    eval_metrics = forecasts.agg(
        F.count("*").alias("node_count"),
        F.avg((F.col("forecast") - F.col("actual")) ** 2).alias("forecast_error"),
        F.avg((F.col("previous") - F.col("actual")) ** 2).alias("previous_error"),
        F.var_pop("actual").alias("constant_error"),
    )
    write_metrics(eval_metrics, output, use_fallback)
    return forecasts


def _features() -> list[Column]:
    return [
        *map(F.col, ("previous", "mean", "root_mean", "log_mean", "doubt")),
        F.col("doubt") * F.col("mean"),
    ]


def _with_features(history: DataFrame) -> DataFrame:
    return history.filter(F.col("previous").isNotNull()).select(
        "*", feature_vector(_features())
    )
