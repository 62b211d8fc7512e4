"""Tests for document statistics and the quadratic discriminant analysis (QDA) quality classifier."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pytest import approx

from linkloom.llm import queries
from linkloom.llm.quality import STATISTICS, document_statistics, fit_quality
from tests.brute_force import area_under_roc, read_rows
from tests.llm.corpus import create_documents_df, is_held_out, edge_case_rows
from tests.support import collect_as_dict, collect_rows

EXAMPLE_SCHEMA = "doc_id long, statistics array<double>, truth int"


def create_examples_df(spark, features, labels):
    df = create_documents_df(
        spark, zip(range(len(labels)), features.tolist(), labels), EXAMPLE_SCHEMA
    )
    return df.withColumn("label", df.truth)


def test_statistics_match_known_values(spark):
    ((actual,),) = collect_rows(
        create_documents_df(spark, [(1, "Go go GO, 42\nmore#.")]).select(
            document_statistics()
        )
    )
    ratios = {
        "short_words": 4 / 5,
        "stuttered_words": 1 / 5,
        "top_word": 2 / 5,
        "capitals": 3 / 19,
        "digits": 2 / 19,
    }
    ratios |= {
        "exclamations": 0,
        **dict.fromkeys(["full_stops", "commas", "symbols", "line_feeds"], 1 / 19),
    }
    sizes = {
        "words": math.log(6),
        "word_length": math.log(4),
        "variety": math.log(6) / math.log(7),
    }
    assert dict(zip(STATISTICS, actual)) == approx(
        sizes | {name: math.asin(x**0.5) for name, x in ratios.items()}
    )


def test_scores_match_qda_formula_and_separate_classes_with_equal_means(cramped_spark):
    rng = np.random.default_rng(0)
    labels = np.arange(300) % 3 > 0
    features = (
        rng.normal(size=(300, len(STATISTICS))) * np.where(labels, 1, 2.5)[:, None] + 5
    )
    examples = create_examples_df(cramped_spark, features, labels.astype(int).tolist())
    model = fit_quality(examples, pooling=0.2, shrinkage=0.1)
    scores = np.array(
        [
            row[1]
            for row in sorted(
                collect_rows(examples.select("doc_id", model.score("statistics")))
            )
        ]
    )

    weights_by_class = [(labels == label) + 1 / len(labels) for label in (0, 1)]
    covariances = [
        np.cov(features.T, aweights=weights, bias=True) for weights in weights_by_class
    ]
    pooled = np.average(covariances, axis=0, weights=np.sum(weights_by_class, axis=1))
    densities = []
    for weights, covariance in zip(weights_by_class, covariances):
        covariance = 0.9 * (0.8 * covariance + 0.2 * pooled) + 0.1 * np.diag(
            features.var(axis=0)
        )
        centred = features - np.average(features, axis=0, weights=weights)
        distances = (centred * np.linalg.solve(covariance, centred.T).T).sum(axis=1)
        densities.append(
            weights.sum() * np.exp(-distances / 2) / np.linalg.det(covariance) ** 0.5
        )
    assert scores == approx(densities[1] / sum(densities), abs=1e-9)
    assert ((scores > 0.5) == labels).mean() > 0.95


@pytest.mark.parametrize("labels", [[], [None, 5], [1, 1, 1], [0, 1]])
def test_scores_edge_case_texts_with_minimal_training_data(cramped_spark, labels):
    model = fit_quality(
        create_examples_df(
            cramped_spark, np.zeros((len(labels), len(STATISTICS))), labels
        )
    )
    scored_df = create_documents_df(cramped_spark, edge_case_rows()).select(
        model.score(document_statistics())
    )
    scores = [row[0] for row in collect_rows(scored_df)]
    assert scores == approx(
        [0.8 if labels == [1, 1, 1] else 0.5] * len(edge_case_rows()), abs=1e-6
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(create_documents_df(spark, []).select(document_statistics())) == []
    )


def test_quality_scores_query_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    actual = collect_as_dict(queries.quality_scores(spark, folder))
    assert all(
        row == (is_held_out(doc, 5), row[1], row[1] >= 0.3) and 0 <= row[1] <= 1
        for doc, row in actual.items()
    )
    assert len(actual) == len(read_rows(folder, "documents"))
    held_out = [
        (quality, *actual[doc][1:])
        for doc, quality, _ in read_rows(folder, "labels")
        if is_held_out(doc, 5)
    ]
    assert (
        area_under_roc(
            *[
                [score for quality, score, _ in held_out if quality == label]
                for label in (1, 0)
            ]
        )
        > 0.9
    )
    assert np.mean([quality == predicted for quality, _, predicted in held_out]) > 0.96
