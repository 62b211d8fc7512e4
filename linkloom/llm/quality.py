"""Classify text quality with regularised quadratic discriminant analysis (QDA) on document statistics.

Each class has its own Gaussian, because good text clusters tightly while junk deviates from it in many directions.
Class moments are aggregated over all labelled rows on the executors, without sampling.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import InputError, require_columns, require_fraction
from linkloom.llm.arrays import (
    RaggedArray,
    sigmoid,
    sum_vectors,
    vector_to_record_batch,
)
from linkloom.llm.words import TokenizedTexts, chunks

# Character classes, each measured as a fraction of the text's bytes.
CHARACTER_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "line_feeds": "\n",
}
STATISTICS = (
    "words",
    "word_length",
    "variety",
    "short_words",
    "stuttered_words",
    "top_word",
    *CHARACTER_KINDS,
)


def document_statistics(text: str | Column = "text") -> Column:
    """Compute the `STATISTICS` of the full text, transformed to be approximately normal. Null is treated as empty."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        features = np.concatenate(
            [_compute_statistics(chunk) for chunk in chunks(texts.fill_null(""))]
        )
        return pa.FixedSizeListArray.from_arrays(
            features.ravel(), len(STATISTICS)
        ).cast(pa.list_(pa.float64()))

    return statistics(text)


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. `whitening` is the precomputed inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, weight: float) -> Gaussian:
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(weight) - np.log(cholesky_factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log of the density weighted by class size, up to a constant shared by all classes."""
        return self.log_weight - 0.5 * np.square(
            (features - self.mean) @ self.whitening.T
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    junk: Gaussian
    good: Gaussian

    def score(self, statistics: str | Column) -> Column:
        """Return the probability of label 1, given a text's `document_statistics`."""

        @F.arrow_udf("double")
        def quality_score(column: pa.Array) -> pa.Array:
            features = _to_matrix(column)
            return pa.array(
                sigmoid(
                    self.good.log_density(features) - self.junk.log_density(features)
                )
            )

        return quality_score(statistics)


def fit_quality(
    examples: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> QualityModel:
    """Fit the quality model on all (statistics, label) rows whose label is 0 or 1.

    Each class covariance is shrunk by `pooling` towards the pooled covariance, and by `shrinkage` towards the diagonal
    of overall variances (Friedman 1989). Each class also gets one pseudo-observation of the overall distribution. If
    only one class is present, all scores are biased towards it; with no examples, all scores are 0.5.
    """
    require_columns(examples, "examples", "statistics", "label")
    require_fraction(pooling=pooling, shrinkage=shrinkage)
    if not shrinkage:
        raise InputError(
            "shrinkage must be positive, or a constant statistic makes a covariance singular"
        )
    moments = _class_moments(
        examples.select("statistics", "label").filter(F.col("label").isin(0, 1))
    )
    overall_moments = (
        moments.sum(axis=0) if moments.any() else np.eye(len(STATISTICS) + 1)
    )
    overall_moments = overall_moments / overall_moments[0, 0]
    variances = np.diag(
        np.maximum(overall_moments.diagonal() - overall_moments[0] ** 2, 1e-4)[1:]
    )

    moments = moments + overall_moments
    counts = moments[:, 0, 0]
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    covariances = (1 - pooling) * covariances + pooling * np.average(
        covariances, axis=0, weights=counts
    )
    covariances = (1 - shrinkage) * covariances + shrinkage * variances
    return QualityModel(*map(Gaussian.of, means, covariances, counts))


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, statistics) per class, giving its count, sums and second moments in one matrix."""
    shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)

    def sum_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features, labels = (
                np.insert(_to_matrix(batch["statistics"]), 0, 1, axis=1),
                batch["label"].to_numpy(),
            )
            sums += [
                features[labels == label].T @ features[labels == label]
                for label in (0, 1)
            ]
        yield vector_to_record_batch("sums", sums.ravel())

    return sum_vectors(
        examples.mapInArrow(sum_partition_moments, "sums array<double>"),
        "sums",
        np.prod(shape),
    ).reshape(shape)


def _to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), len(STATISTICS))


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute features with variance-stabilising transforms: log for sizes, arcsine square root for proportions."""

    def arcsine_proportion(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / np.maximum(total, 1)))

    words = TokenizedTexts.of(texts)
    n_words = words.ids.lengths
    vocab_size = max(len(words.vocabulary), 1)
    word_bytes = pc.binary_length(words.vocabulary).to_numpy()[words.ids.values]
    doc_word_keys = words.ids.owners() * vocab_size + words.ids.values
    unique_keys, term_counts = np.unique(doc_word_keys, return_counts=True)
    term_counts = RaggedArray(
        term_counts, np.bincount(unique_keys // vocab_size, minlength=len(texts))
    )
    word_features = [
        np.log1p(n_words),
        np.log1p(words.ids.holding(word_bytes).reduce() / np.maximum(n_words, 1)),
        np.log(term_counts.lengths + 2) / np.log(n_words + 2),
        arcsine_proportion(words.ids.holding(word_bytes <= 3).reduce(), n_words),
        arcsine_proportion(
            words.ids.holding(np.diff(doc_word_keys, prepend=-1) == 0).reduce(), n_words
        ),
        arcsine_proportion(term_counts.reduce(np.maximum), n_words),
    ]

    text_bytes = RaggedArray.from_binary(texts.cast(pa.binary()), np.uint8)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_KINDS.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    char_classes = text_bytes.holding(byte_to_class[text_bytes.values])
    counts = np.array(
        [
            np.bincount(char_classes[row], minlength=len(CHARACTER_KINDS) + 1)
            for row in range(len(char_classes))
        ]
    )
    return np.column_stack(
        [*word_features, arcsine_proportion(counts[:, 1:], text_bytes.lengths[:, None])]
    )
