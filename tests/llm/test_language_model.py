"""Tests for the attention model, its training on Spark, and the unigram baseline."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from linkloom.llm import queries
from linkloom.llm.arrays import RaggedArray
from linkloom.llm.attention import Architecture, AttentionModel
from linkloom.llm.language_model import score_documents
from linkloom.llm.optimizer import Adam
from linkloom.llm.subwords import PIECE_TYPE, Subwords
from linkloom.llm.words import TokenizedTexts
from tests.brute_force import read_rows
from tests.llm.corpus import (
    create_documents_df,
    is_held_out,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.llm.gradients import assert_gradients
from tests.support import collect_as_dict, assert_same_rows, collect_rows

VOCAB_SIZE = 12
SMALL_ARCHITECTURE = Architecture(
    context=6, stride=4, width=4, hidden=5, classes=6, embedding_rows=8
)


@pytest.fixture
def model():
    """Return a small model with random double-precision weights."""
    untrained = AttentionModel.untrained(
        np.arange(VOCAB_SIZE + 1.0),
        np.arange(VOCAB_SIZE) % 2 == 0,
        SMALL_ARCHITECTURE,
        seed=0,
    )
    vector = np.random.default_rng(0).normal(0, 0.6, len(untrained.weights.vector))
    return replace(untrained, weights=replace(untrained.weights, vector=vector))


def to_ragged(*rows):
    return RaggedArray.of([np.array(row, PIECE_TYPE) for row in rows], PIECE_TYPE)


def unigram_brute_force(rows, is_train):
    tokenized_docs = [(doc_id, [*split_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_train(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def test_gradients(model):
    windows = model.windows(to_ragged(range(11), [], [3, 3, 7])).values
    gradients = model.gradients(windows)
    assert_gradients(
        lambda: -model.target_log_probabilities(windows).sum() / 17,
        model.weights.arrays(),
        gradients,
    )


@pytest.mark.parametrize("length", [0, 1, 3, 4, 7, 8, 11])
def test_windows_overlap_and_predict_each_token_once(model, length):
    windows = model.windows(to_ragged(range(length))).values
    targets = windows[:, -SMALL_ARCHITECTURE.stride :].ravel()
    assert list(targets[targets != model.padding]) == [*range(length), VOCAB_SIZE]
    assert (windows[1:, :3] == windows[:-1, -3:]).all()


def test_next_token_distribution_is_normalized_and_causal(model):
    def get_fifth_token_log_probs(future_token):
        sequences = to_ragged(
            *[[1, 5, 2, 9, token, future_token] for token in range(VOCAB_SIZE + 1)]
        )
        return model.target_log_probabilities(model.windows(sequences).values)[1::2, 0]

    assert np.exp(get_fifth_token_log_probs(0)).sum() == approx(
        1
    ) and get_fifth_token_log_probs(0) == approx(get_fifth_token_log_probs(11))


def test_scores_are_independent_of_batching(model):
    rows = [range(12), [], [4] * 50]
    unbatched_scores = [model.log10_probabilities(to_ragged(row))[0] for row in rows]
    assert model.log10_probabilities(to_ragged(*rows), batch_windows=2) == approx(
        unbatched_scores
    )


def test_attention_learns_context_beyond_previous_token():
    rng = np.random.default_rng(0)
    attention_model = AttentionModel.untrained(
        np.ones(VOCAB_SIZE + 1), np.ones(VOCAB_SIZE, bool), Architecture(), seed=0
    )
    optimizer = Adam(attention_model.weights)

    def make_periodic_batch():
        return to_ragged(
            *[np.tile(rng.integers(VOCAB_SIZE, size=3), 20) for _ in range(16)]
        )

    for _ in range(300):
        optimizer.step(
            attention_model.gradients(
                attention_model.windows(make_periodic_batch()).values
            ),
            0.02,
        )
    assert (
        10 ** (-attention_model.log10_probabilities(make_periodic_batch()).mean() / 61)
        < 1.5
    )


def test_large_logits_do_not_overflow(model):
    model.weights.vector[:] *= 30
    assert np.isfinite(model.log10_probabilities(to_ragged(range(12)))).all()


@pytest.mark.parametrize("magnified", [1, 30])
def test_base_e_and_base_2_softmax_are_equivalent(model, monkeypatch, magnified):
    model.weights.vector[:] *= magnified
    windows = model.windows(
        to_ragged(*[range(length) for length in range(4, 8)] * 2)
    ).values
    results = []
    for exp_fn, scale in [(np.exp, 1.0), (np.exp2, math.log2(math.e))]:
        monkeypatch.setattr("linkloom.llm.attention._power", exp_fn)
        monkeypatch.setattr("linkloom.llm.attention._SCALE", scale)
        arrays = [
            model.target_log_probabilities(windows),
            *model.gradients(windows).values(),
        ]
        results.append(np.concatenate([array.ravel() for array in arrays]))
    assert results[0] == approx(results[1], abs=1e-8)


def test_subword_encoding_round_trips_normalized_text():
    subwords = Subwords.load()
    texts = [text for _, text in edge_case_rows()]
    for text, encoded in zip(
        texts,
        subwords.encode(TokenizedTexts.of(pa.array(texts))).to_pylist(),
        strict=True,
    ):
        decoded = b"".join(
            subwords.pieces[token] for token in np.frombuffer(encoded, PIECE_TYPE)
        )
        assert decoded.decode() == "".join(f" {word}" for word in split_words(text))


def test_scores_edge_case_documents(cramped_spark, monkeypatch):
    monkeypatch.setattr("linkloom.llm.corpus_counts.CHUNK_BYTES", 40_000)
    rows = [
        (doc_id, generate_text(doc_id, 50).title()) for doc_id in range(30)
    ] + edge_case_rows()
    actual = collect_rows(
        score_documents(create_documents_df(cramped_spark, rows), F.col("doc_id") < 20)
    )
    expected = unigram_brute_force(
        rows, lambda doc_id: doc_id is not None and doc_id < 20
    )
    assert_same_rows([row[:5] for row in actual], expected)
    assert all(-math.inf < row[5] < 0 for row in actual)


def test_model_is_fit_on_training_documents_only(spark):
    train_rows = [(doc_id, generate_text(doc_id, 1_000)) for doc_id in range(40)]
    scores = []
    for held_out_text in ("qqq zzz " * 2_000, "something else"):
        docs_df = create_documents_df(
            spark,
            [
                *train_rows,
                (100, generate_text(100, 200)),
                (101, generate_text(100, 200)[::-1]),
                (102, held_out_text),
            ],
        )
        scored_df = score_documents(docs_df, F.col("doc_id") < 100)
        scores.append(
            collect_as_dict(
                scored_df.filter("doc_id IN (100, 101)").select("doc_id", "perplexity")
            )
        )
    assert scores[0] == approx(scores[1]) and 10 * scores[0][100] < scores[0][101]


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)], [(1, None)]])
def test_empty_training_set(spark, rows):
    result_df = score_documents(create_documents_df(spark, rows), F.lit(False))[
        "n_known", "train_tokens", "base_score", "perplexity"
    ]
    assert collect_rows(result_df) == [
        (0, 0, approx(0), approx(len(Subwords.load().pieces) + 1, rel=1e-3))
    ] * len(rows)


def test_query_matches_unigram_reference_and_beats_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    actual = collect_rows(queries.language_model_scores(spark, data_dir))
    expected = unigram_brute_force(
        [row[:2] for row in read_rows(data_dir, "documents")],
        lambda d: not is_held_out(d, 10),
    )
    assert_same_rows(
        [row[:6] for row in actual],
        [(doc_id, is_held_out(doc_id, 10), *rest) for doc_id, *rest in expected],
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    baseline_scores = collect_as_dict(
        score_documents(docs_df, F.lit(True), epochs=0).select("doc_id", "score")
    )
    held_out_rows = [row for row in actual if row[1]]
    assert sum(row[6] for row in held_out_rows) > 0.85 * sum(
        baseline_scores[row[0]] for row in held_out_rows
    )
