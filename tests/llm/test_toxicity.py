"""Tests for the recurrent network and the toxicity classifier built on it."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pytest import approx

from linkloom.llm import queries
from linkloom.llm.recurrent import ForwardPass, init_weights
from linkloom.llm.tables import resolve_binary_labels
from linkloom.llm.toxicity import fit_toxicity, predict_toxicity
from tests.brute_force import area_under_roc, read_rows
from tests.llm.corpus import (
    create_documents_df,
    is_held_out,
    edge_case_rows,
    generate_text,
)
from tests.llm.gradients import assert_gradients
from tests.support import collect_as_dict, table

LABEL_SCHEMA = "doc_id long, label int"

# Insults made up for these tests.
INSULTS = ["grobnick", "snarfwit", "blurghead"]


def generate_toxic_text(seed, length, insult, position=None):
    words = generate_text(seed, length).split()
    words.insert(
        random.Random(seed).randrange(length) if position is None else position, insult
    )
    return " ".join(words)


def score_texts(spark, model, texts):
    scores = collect_as_dict(
        create_documents_df(spark, enumerate(texts)).select(
            "doc_id", predict_toxicity(model)
        )
    )
    return [scores[doc_id] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def model(cramped_spark):
    """Train a model on texts where 20% contain one insult and a few others are mislabelled as toxic."""
    rows = [
        (
            n,
            (
                generate_toxic_text(n, 80, INSULTS[n % 3])
                if n % 5 == 0
                else generate_text(n, 80)
            ),
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0 or n % 67 == 0)) for n in range(450)] + [
        (n, 0) for n in range(-7, 0)
    ]
    return fit_toxicity(
        create_documents_df(cramped_spark, rows + edge_case_rows()),
        table(cramped_spark, labels, LABEL_SCHEMA),
    )


def test_gradients():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.7, array.shape)
        for name, array in init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 2, 3))
    mask = np.arange(6)[:, None] < [6, 4]
    d_logits = np.array([1.0, -0.4])
    gradients, d_inputs = ForwardPass(
        weights, inputs, mask, for_training=True
    ).backward(d_logits)
    assert_gradients(
        lambda: ForwardPass(weights, inputs, mask).logits @ d_logits,
        weights | {"x": inputs},
        gradients | {"x": d_inputs},
    )


def test_detects_single_insult_at_any_position(cramped_spark, model):
    positions = [0, 23, 24, 31, 32, 10_000, 19_999, 20_000]
    texts = [
        generate_toxic_text(1_000, 20_000, "Snarfwit!", pos) for pos in positions
    ] + [generate_text(1_000, 20_000), "GROBNICK"]
    assert [score >= 0.5 for score in score_texts(cramped_spark, model, texts)] == [
        True
    ] * len(positions) + [False, True]


def test_character_features_generalize_to_unseen_spellings(spark, model):
    assert (
        min(
            score_texts(
                spark,
                model,
                [generate_toxic_text(2_000, 60, f"{insult}s") for insult in INSULTS],
            )
        )
        >= 0.5
    )


def test_edge_case_texts_are_not_flagged_as_toxic(cramped_spark, model):
    scores = score_texts(cramped_spark, model, [text for _, text in edge_case_rows()])
    assert (
        scores[:3] == [0, 0, 0]
        and max(scores) < 0.5
        and scores[8] == approx(scores[9], rel=1e-4)
    )
    assert score_texts(cramped_spark, model, []) == []


@pytest.mark.parametrize(
    ("labels", "toxic"),
    [([], False), ([(0, 0), (1, 0)], False), ([(0, 1), (1, 1)], True)],
)
def test_single_class_or_empty_labels_give_constant_score(spark, labels, toxic):
    fitted = fit_toxicity(
        create_documents_df(spark, [(0, "some words"), (1, None)]),
        table(spark, labels, LABEL_SCHEMA),
    )
    first_score, second_score = score_texts(spark, fitted, ["some words", "others"])
    assert first_score == second_score and (first_score >= 0.5) == toxic


def test_resolves_duplicate_labels_and_drops_invalid_labels(spark):
    rows = [(1, 1), (1, 0), (1, 0), (2, 1), (2, 0), (3, None), (4, 7), (None, 1)]
    assert collect_as_dict(
        resolve_binary_labels(table(spark, rows, "doc_id long, toxic int"), "toxic")
    ) == {1: 0, 2: 1}


def test_toxicity_scores_query_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    actual = collect_as_dict(queries.toxicity_scores(spark, folder))
    assert all(
        row == (is_held_out(doc, 5), row[1], row[1] >= 0.5) and 0 <= row[1] <= 1
        for doc, row in actual.items()
    )
    assert len(actual) == len(read_rows(folder, "documents"))
    assert not any(
        is_held_out(doc, 5)
        for doc in collect_as_dict(queries.read_training_labels(spark, folder, "toxic"))
    )
    held_out = [
        (toxic, *actual[doc][1:])
        for doc, _, toxic in read_rows(folder, "labels")
        if is_held_out(doc, 5)
    ]
    assert (
        area_under_roc(
            *[
                [score for toxic, score, _ in held_out if toxic == label]
                for label in (1, 0)
            ]
        )
        > 0.94
    )
    assert np.mean([toxic == predicted for toxic, _, predicted in held_out]) > 0.975
