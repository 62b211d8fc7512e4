"""Tests that models train without data leakage and work after being saved and reloaded."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pytest import approx

from linkloom.models import link_prediction, rank_forecast, roles, spam
from linkloom.queries import learning
from linkloom.sources.tables import GraphTables
from tests import brute_force, expectations
from tests.brute_force import LocalGraph, read_rows
from tests.odd_tables import write_tables
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    create_edges_df,
    collect_rows,
    table,
)


def test_spam_model_uses_held_out_labels_only_for_evaluation(
    spark, odd_folder, tmp_path
):
    tables = GraphTables(spark, odd_folder)
    cutoff = datetime(2025, 4, 5, tzinfo=timezone.utc)
    labels = tables.read("node_labels")
    flipped_labels = labels.withColumn(
        "is_spam", F.col("is_spam") != (F.col("reviewed_at") >= F.lit(cutoff))
    )
    scores, aucs = [], []
    for input_labels in (labels, flipped_labels):
        scores.append(
            collect_as_dict(
                spam.train_and_score(
                    tables.edges(), input_labels, cutoff, str(tmp_path)
                ).drop("split")
            )
        )
        aucs.append(
            spark.read.parquet(str(tmp_path / "quality")).first().area_under_roc
        )
    assert scores[0] == approx(scores[1], abs=1e-9)
    held_out = collect_as_dict(
        labels.filter(F.col("reviewed_at") >= F.lit(cutoff)).drop("reviewed_at")
    )
    scores_by_class = [
        [score for node, score in scores[0].items() if held_out.get(node) is is_spam]
        for is_spam in (True, False)
    ]
    assert aucs == approx(
        [
            brute_force.area_under_roc(*scores_by_class),
            brute_force.area_under_roc(*scores_by_class[::-1]),
        ]
    )


def test_future_edges_do_not_affect_link_scores(spark, odd_folder, tmp_path):
    tables = GraphTables(spark, odd_folder)
    scores = [
        collect_rows(
            link_prediction.train_and_score(
                tables.edges(),
                tables.read("pair_requests"),
                future_edges,
                str(tmp_path),
            )
        )
        for future_edges in (tables.feed_edges(), tables.feed_edges().limit(0))
    ]
    assert_same_rows([row[:2] for row in scores[0]], [row[:2] for row in scores[1]])
    assert collect_rows(spark.read.parquet(str(tmp_path / "quality"))) == [
        (0, len(scores[1]), None, False)
    ]


def test_latest_day_does_not_leak_into_its_forecast(spark, tmp_path):
    history = [
        (date(2025, 3, day), f"n{n}", 1.0 + n + 0.1 * (day * n % 3))
        for day in range(1, 7)
        for n in range(20)
    ]
    forecasts = []
    for factor in (1.0, 50.0):
        latest = [(date(2025, 3, 7), f"n{n}", factor * (1.1 + n)) for n in range(21)]
        influences = table(
            spark, history + latest, "day date, node string, influence double"
        )
        result = rank_forecast.train_and_forecast(influences, str(tmp_path))
        forecasts.append(collect_as_dict(result.select("node", "forecast")))
    assert forecasts[0] == approx(forecasts[1])
    assert forecasts[0] == approx({f"n{n}": 1.1 + n for n in range(20)}, abs=0.2)


def test_saved_model_assigns_roles_to_new_nodes(spark, tmp_path):
    schema = "node string, out_degree bigint, in_degree bigint, degree bigint, local_clustering_coeff double"
    training_rows = [(f"caster{n}", 900 + n, 0, 900, 0.0) for n in range(5)]
    training_rows += [(f"member{n}", 3, 3 + n, 4, 0.8) for n in range(5)]
    roles.train(table(spark, training_rows, schema), str(tmp_path / "model"), roles=2)
    unseen_rows = [("new caster", 700, 1, 650, 0.0), ("new member", 2, 4, 3, 1.0)]
    assignments = roles.assign(
        table(spark, training_rows + unseen_rows, schema), str(tmp_path / "model")
    )
    role_by_node = collect_as_dict(assignments.select("node", "role"))
    assert (
        role_by_node["new caster"]
        == role_by_node["caster0"]
        != role_by_node["member0"]
        == role_by_node["new member"]
    )


def test_role_assignment_with_fewer_distinct_feature_vectors_than_roles(
    spark, tmp_path
):
    role_by_node = collect_as_dict(
        roles.train_and_assign(create_edges_df(spark, "ab cd"), str(tmp_path)).select(
            "node", "role"
        )
    )
    assert (
        role_by_node["a"] == role_by_node["c"] != role_by_node["b"] == role_by_node["d"]
    )


def is_fallback(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/quality").first().fallback


def test_forecast_is_empty_with_one_day_of_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, graph_edges=[("a", "b", "2025-03-03"), ("b", "c", "2025-03-03")]
    )
    assert collect_rows(learning.rank_forecast_model(spark, data_dir)) == []


def test_forecast_beats_naive_baseline_with_two_days_of_history(
    spark, data_root, tmp_path
):
    date_prefixes = ("2025-03-10 ", "2025-03-11 ")
    edges = [
        row
        for row in read_rows(f"{data_root}/sf0.1", "graph_edges")
        if str(row[2]).startswith(date_prefixes)
    ]
    data_dir = write_tables(tmp_path, graph_edges=edges)
    rows = collect_rows(
        learning.rank_forecast_model(spark, data_dir, f"{data_dir}/out")
    )
    assert len(rows) >= 1_000 and is_fallback(spark, f"{data_dir}/out")
    expectations.rank_forecast_model(rows, LocalGraph.read(data_dir))


@pytest.mark.parametrize("time", ["2025-03-03", None])
def test_link_prediction_handles_identical_or_null_timestamps(
    spark, data_root, tmp_path, time
):
    source_tables = {
        name: read_rows(f"{data_root}/sf0.01", name)
        for name in ("graph_edges", "pair_requests", "edge_feed")
    }
    data_dir = write_tables(
        tmp_path,
        **source_tables
        | {"graph_edges": [(*row[:2], time) for row in source_tables["graph_edges"]]},
    )
    rows = collect_rows(
        learning.link_prediction_model(spark, data_dir, f"{data_dir}/out")
    )
    assert sum(row[2] for row in rows) >= 50 and not is_fallback(
        spark, f"{data_dir}/out"
    )
    expectations.link_prediction_model(rows, LocalGraph.read(data_dir))


@pytest.mark.parametrize(("year", "prior"), [(2020, 1 / 2), (2030, 3 / 4)])
def test_spam_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, tmp_path, year, prior
):
    label_rows = [(node, True, datetime(2025, 4, 1)) for node in "ab"]
    labels = table(
        spark, label_rows, "node_id string, is_spam boolean, reviewed_at timestamp"
    )
    scores = spam.train_and_score(
        create_edges_df(spark, "ab bc"), labels, datetime(year, 1, 1), str(tmp_path)
    )
    assert collect_as_dict(scores.drop("split")) == approx(
        dict.fromkeys("abc", prior)
    ) and is_fallback(spark, tmp_path)
