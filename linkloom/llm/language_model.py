"""Train a causal self-attention model on a whole corpus, and score texts with it.

Training is data-parallel. Each task trains a replica of the current model on its partition, and the replicas are then
averaged, weighted by the number of windows processed. Every training text is used once per epoch, without sampling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import require_at_least
from linkloom.llm.arrays import (
    ArrowColumn,
    RaggedArray,
    sum_vectors,
    vector_to_record_batch,
)
from linkloom.llm.attention import Architecture, AttentionModel
from linkloom.llm.optimizer import Adam
from linkloom.llm.subwords import PIECE_TYPE, Subwords
from linkloom.llm.unigram import unigram_scores
from linkloom.llm.words import chunks

# Percentages of an epoch at which the replicas are averaged. Averaging is more frequent early on, because replicas
# that diverge before learning shared features do not average well.
_AVERAGING_SCHEDULE = (0, 2, 12, 100)

# Limit parallelism on small corpora, because averaging undertrained replicas yields an undertrained model.
_MIN_PIECES_PER_TASK = 3_000_000


def score_documents(
    docs: DataFrame,
    trains: Column,
    rank_file: str | None = None,
    architecture: Architecture = Architecture(),
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows where `trains` is true, then score every row with the model and a `unigram_scores` baseline.

    Returns doc_id, n_tokens, n_known, train_tokens and base_score from the baseline, followed by `score`, `n_pieces`
    and `perplexity`. `score` is the log10 probability of the text's words, with A-Z lowercased, and of the end-of-text
    marker, which counts as a piece. A null or blank text has only that marker. With no training rows, all pieces are
    equally likely. Training rows are deduplicated by id and text. The model varies slightly with partitioning.
    """
    subwords = Subwords.load(rank_file)
    encoded = unigram_scores(docs, trains, subwords.encode)
    model = train(encoded.filter("trains"), subwords, architecture, epochs, seed)
    n_pieces = (F.length("pieces") / np.dtype(PIECE_TYPE).itemsize + 1).cast("long")
    scored = encoded.withColumns(
        {"score": log10_probability(model, "pieces"), "n_pieces": n_pieces}
    )
    scored = scored.withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_pieces"))
    )
    return scored.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies", "trains", "pieces"
    )


def train(
    encoded: DataFrame,
    subwords: Subwords,
    architecture: Architecture = Architecture(),
    epochs: int = 1,
    seed: int = 0,
) -> AttentionModel:
    """Fit a model to all texts in a materialized DataFrame whose `pieces` column comes from `subwords.encode`."""
    require_at_least(0, epochs=epochs)
    counts = _count_pieces(encoded.select("pieces"), len(subwords.pieces))
    pieces = encoded.select("pieces").coalesce(
        int(counts.sum() // _MIN_PIECES_PER_TASK) + 1
    )
    model = AttentionModel.untrained(counts, subwords.opens_word, architecture, seed)
    steps = 0.0
    for epoch in range(epochs):
        percentile = F.pmod(F.xxhash64(F.lit(seed), F.lit(epoch), "pieces"), F.lit(100))
        for start, stop in pairwise(_AVERAGING_SCHEDULE):
            model, steps = _train_and_average(
                pieces.filter(percentile.between(start, stop - 1)), model, steps, seed
            )
    return model


def log10_probability(model: AttentionModel, pieces: str | Column) -> Column:
    """Return the model's log10 probability for each text encoded by `Subwords.encode`."""

    @F.arrow_udf("double")
    def attention_score(column: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model.log10_probabilities(texts) for texts in _unpacked(column)]
            )
        )

    return attention_score(pieces)


def _unpacked(column: ArrowColumn) -> Iterator[RaggedArray]:
    return (
        RaggedArray.from_binary(chunk, PIECE_TYPE) for chunk in chunks(column, 1 << 20)
    )


def _count_pieces(pieces: DataFrame, vocabulary_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size + 1)
        for batch in batches:
            for texts in _unpacked(batch["pieces"]):
                counts += np.append(
                    np.bincount(texts.values, minlength=vocabulary_size), len(texts)
                )
        if counts.any():
            yield vector_to_record_batch("counts", counts)

    return sum_vectors(
        pieces.mapInArrow(count_partition, "counts array<double>"),
        "counts",
        vocabulary_size + 1,
    )


def _train_and_average(
    pieces: DataFrame,
    model: AttentionModel,
    steps: float,
    seed: int,
    batch_size: int = 128,
) -> tuple[AttentionModel, float]:
    """Train for one pass over the texts. Return the averaged model and its cumulative mean optimizer step count."""

    def copy_with_weights(vector: np.ndarray) -> AttentionModel:
        return replace(
            model, weights=replace(model.weights, vector=vector.astype(np.float32))
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = copy_with_weights(model.weights.vector)
        optimizer = Adam(replica.weights)
        rng = np.random.default_rng(seed)
        n_windows = 0
        for batch in batches:
            for texts in _unpacked(batch["pieces"]):
                windows = rng.permutation(replica.windows(texts).values)
                n_windows += len(windows)
                for minibatch in np.split(
                    windows, range(batch_size, len(windows), batch_size)
                ):
                    optimizer.step(
                        replica.gradients(minibatch),
                        rate=0.02 / math.sqrt(1 + (steps + optimizer.steps) / 100),
                    )
        if n_windows:
            yield vector_to_record_batch(
                "weighted",
                n_windows * np.append(replica.weights.vector, [optimizer.steps, 1]),
            )

    sums = sum_vectors(
        pieces.mapInArrow(train_partition, "weighted array<double>"),
        "weighted",
        len(model.weights.vector) + 2,
    )
    if not sums[-1]:
        return model, steps
    means = sums / sums[-1]
    return copy_with_weights(means[:-2]), steps + float(means[-2])
