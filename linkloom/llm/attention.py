"""A causal self-attention model over subword token ids, small enough to train on a whole corpus on CPUs.

One masked attention head with a learned relative position bias feeds a hidden layer, which predicts the class of the
next token. A token's probability within its class is its relative training frequency in that class (Goodman 2001), so
the token probabilities sum to one while the softmax only runs over the classes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info

from linkloom.errors import InputError
from linkloom.llm.arrays import RaggedArray, concat_ranges
from linkloom.llm.optimizer import Arrays, Weights, sum_by_row

# Number of windows per multiplication with a weight matrix: small enough to fit in the CPU cache, and large enough to
# amortize the BLAS call overhead.
_WINDOWS_PER_MATMUL = 8

# exp2 is faster than exp where NumPy has a SIMD kernel for it, and twice as slow elsewhere. The softmax uses the
# faster function and scales its logits to match, so the probabilities are the same on any processor.
_EXP2_KERNEL = (
    opt_func_info("^exp2$").get("exp2", {}).get("ff", {}).get("current", "baseline")
)
_power, _SCALE = (
    (np.exp, 1.0)
    if _EXP2_KERNEL.startswith("baseline")
    else (np.exp2, math.log2(math.e))
)


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. A window of `context` tokens predicts its last `stride`; the rest overlap the previous window.

    The most frequent tokens each map to one of the `embedding_rows`; the remaining tokens share the last quarter.
    """

    context: int = 32
    stride: int = 24
    width: int = 16
    hidden: int = 32
    classes: int = 64
    embedding_rows: int = 2048

    def __post_init__(self) -> None:
        if (
            not 1 <= self.stride <= self.context
            or self.classes < 4
            or self.embedding_rows < 4
        ):
            raise InputError(
                f"{self} needs a stride within its context, and at least 4 classes and embedding rows"
            )


class _Activations(NamedTuple):
    rows: np.ndarray
    inputs: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    features: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    total_odds: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """A language model with two special token ids after the vocabulary: the text boundary (BOS/EOS) and padding."""

    shape: Architecture
    row_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    weights: Weights

    @classmethod
    def untrained(
        cls,
        counts: np.ndarray,
        is_word_start: np.ndarray,
        config: Architecture,
        seed: int,
    ) -> AttentionModel:
        """Initialize a model to the unigram distribution. `counts` has one entry per token, then the number of texts."""
        counts = counts + 0.01
        ids_by_count = np.argsort(-counts, kind="stable")
        rank = np.argsort(ids_by_count)
        num_shared_rows = config.embedding_rows // 4
        token_to_row = np.where(
            rank < config.embedding_rows,
            rank,
            config.embedding_rows - 1 - rank % num_shared_rows,
        )

        # BOS/EOS is class 0. Word-initial and continuation tokens each get half of the rest, binned by frequency.
        token_to_class = np.zeros(len(counts), np.int64)
        half = config.classes // 2
        for mask, first_class, num_classes in (
            (is_word_start, 1, half - 1),
            (~is_word_start, half, config.classes - half),
        ):
            ids = ids_by_count[np.append(mask, False)[ids_by_count]]
            token_to_class[ids] = first_class + _equal_frequency_bins(
                counts[ids], num_classes
            )
        class_counts = np.bincount(token_to_class, counts, config.classes)

        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(0, 0.3, (config.embedding_rows, config.width)),
            "query_key": rng.normal(0, 1 / config.width, (config.width, config.width)),
            "distance": -0.5 * np.abs(np.arange(config.context) - 1.0),
            "hidden": rng.normal(
                0, config.width**-0.5, (2 * config.width, config.hidden)
            ),
            "output": np.zeros((config.hidden, config.classes)),
        }
        weights["output"][0] = np.log(class_counts / class_counts.mean() + 1e-9)
        tables = (
            np.append(table, 0)
            for table in (
                token_to_row,
                token_to_class,
                np.log(counts / class_counts[token_to_class]),
            )
        )
        return cls(config, *tables, Weights.of(weights))

    @property
    def padding(self) -> int:
        return len(self.row_of) - 1

    def windows(self, texts: RaggedArray) -> RaggedArray:
        """Split each text into windows of `context` + 1 ids, so that every token and EOS is a target exactly once."""
        prefix_length = self.shape.context - self.shape.stride + 1
        lengths = texts.lengths + prefix_length + 1
        sequences = RaggedArray(
            np.full(lengths.sum(), self.padding - 1, texts.values.dtype), lengths
        )
        sequences.values[
            concat_ranges(sequences.starts + prefix_length, texts.lengths)
        ] = texts.values
        return sequences.windows(
            self.shape.context + 1, self.shape.stride, self.padding
        )

    def log10_probabilities(
        self, texts: RaggedArray, batch_windows: int = 128
    ) -> np.ndarray:
        """Return the log10 probability of each text, including its EOS token."""
        windows = self.windows(texts)
        window_log_probs = np.empty(len(windows.values))
        for start in range(0, len(window_log_probs), batch_windows):
            batch = slice(start, start + batch_windows)
            window_log_probs[batch] = self.target_log_probabilities(
                windows.values[batch]
            ).sum(axis=1)
        return windows.holding(window_log_probs).reduce() / math.log(10)

    def target_log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each window's targets, or 0 for padding."""
        targets = windows[:, -self.shape.stride :]
        *_, exp_logits, normalizers = self._forward(windows, self.weights.arrays())
        class_probs = (
            exp_logits.take(self._places_in_odds(targets)) / normalizers
            + np.finfo(exp_logits.dtype).tiny
        )
        return (np.log(class_probs) + self.log_share.take(targets)) * (
            targets != self.padding
        )

    def gradients(self, windows: np.ndarray) -> Arrays:
        """Compute the gradients of the targets' mean negative log-likelihood."""
        stride = self.shape.stride
        width = self.shape.width
        weights = self.weights.arrays()
        (
            rows,
            inputs,
            keys,
            queries,
            attention,
            features,
            hidden,
            exp_logits,
            normalizers,
        ) = self._forward(windows, weights)
        targets = windows[:, -stride:]
        loss_weights = (targets != self.padding).astype(exp_logits.dtype)
        loss_weights /= loss_weights.sum()

        d_logits = exp_logits
        d_logits *= (loss_weights / normalizers)[..., None]
        d_logits.ravel()[self._places_in_odds(targets)] -= loss_weights
        d_hidden = _batched_matmul(d_logits, weights["output"].T)
        d_hidden *= hidden > 0
        d_hidden[..., 0] = 0
        d_current, d_attended = (
            _batched_matmul(d_hidden, half.T)
            for half in weights["hidden"].reshape(2, width, -1)
        )
        d_scores = d_attended @ keys
        d_scores -= np.einsum("wtc,wtc->wt", d_scores, attention)[..., None]
        d_scores *= attention
        d_queries = d_scores @ inputs
        d_current += _batched_matmul(d_queries, weights["query_key"].T)
        queries *= 1 / _SCALE
        d_inputs = attention.mT @ d_attended
        d_inputs += d_scores.mT @ queries
        d_inputs[:, -stride:] += d_current
        d_distance = np.bincount(
            np.abs(self._distance).ravel(),
            d_scores.sum(axis=0).ravel(),
            self.shape.context,
        )
        return {
            "embedding": sum_by_row(
                rows.ravel(), d_inputs.reshape(-1, width), self.shape.embedding_rows
            ),
            "query_key": _weight_gradient(features[..., :width], d_queries),
            "distance": d_distance.astype(exp_logits.dtype),
            "hidden": _weight_gradient(features, d_hidden),
            "output": _weight_gradient(hidden, d_logits),
        }

    def _places_in_odds(self, targets: np.ndarray) -> np.ndarray:
        offsets = np.arange(0, targets.size * self.shape.classes, self.shape.classes)
        return offsets.reshape(targets.shape) + self.class_of.take(targets)

    @cached_property
    def _distance(self) -> np.ndarray:
        """The relative distance from each query position back to each key position; negative for future positions."""
        positions = np.arange(self.shape.context)
        return positions[-self.shape.stride :, None] - positions

    @cached_property
    def _visible(self) -> np.ndarray:
        """The causal mask."""
        return self._distance >= 0

    def _forward(self, windows: np.ndarray, weights: Arrays) -> _Activations:
        """Run the forward pass. The single head uses one fused query-key matrix; the hidden layer projects the values.

        The first hidden unit is fixed at 1, so the first row of the output weights acts as the bias.
        """
        rows = self.row_of.take(windows[:, :-1])
        stride = self.shape.stride
        width = self.shape.width
        inputs = weights["embedding"].take(rows, axis=0)
        # Each query position holds its embedding, followed by preallocated space for the attention output.
        features = (
            weights["embedding"]
            .take(rows[:, -stride:].repeat(2), axis=0)
            .reshape(-1, stride, 2 * width)
        )
        keys = inputs.mT.copy()
        queries = _batched_matmul(features[..., :width], weights["query_key"] * _SCALE)
        attention, attention_sums = _softmax_terms(
            queries, keys, np.exp(weights["distance"])[self._distance] * self._visible
        )
        attention *= 1 / attention_sums[..., None]
        np.matmul(attention, inputs, out=features[..., width:])
        hidden = _batched_matmul(features, weights["hidden"])
        np.maximum(hidden, np.zeros_like(hidden[0]), out=hidden)
        hidden[..., 0] = 1
        output_terms = _softmax_terms(hidden, weights["output"] * _SCALE)
        return _Activations(
            rows, inputs, keys, queries, attention, features, hidden, *output_terms
        )


def _batched_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply each window by a per-window matrix, or by a shared matrix if `right` is 2-D."""
    if right.ndim > 2:
        return left @ right
    return (_group_windows(left) @ np.ascontiguousarray(right)).reshape(
        *left.shape[:-1], -1
    )


def _softmax_terms(
    left: np.ndarray, right: np.ndarray, prior: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax numerators and denominators of `left @ right` (pre-scaled by `_SCALE`), weighted by `prior`.

    Computing row maxima is slow, so they are only subtracted for numerical stability if a denominator is out of range.
    """
    numerators = _batched_matmul(left, right)
    with np.errstate(all="ignore"):
        _power(numerators, out=numerators)
        if prior is not None:
            numerators *= prior
        denominators = numerators.reshape(-1, numerators.shape[-1]) @ np.ones(
            numerators.shape[-1], numerators.dtype
        )
        if 1e-10 < denominators.min() and denominators.max() < 1e10:
            return numerators, denominators.reshape(numerators.shape[:-1])
        logits = left @ right + (0 if prior is None else np.log(prior) * _SCALE)
    numerators = _power(logits - logits.max(axis=-1, keepdims=True))
    return numerators, numerators.sum(axis=-1)


def _weight_gradient(inputs: np.ndarray, d_outputs: np.ndarray) -> np.ndarray:
    """Compute a layer's weight gradient as the sum of outer products over all positions."""
    return (_group_windows(inputs).mT @ _group_windows(d_outputs)).sum(axis=0)


def _group_windows(windows: np.ndarray) -> np.ndarray:
    num_groups = len(windows) // math.gcd(len(windows), _WINDOWS_PER_MATMUL)
    return windows.reshape(num_groups, -1, windows.shape[-1])


def _equal_frequency_bins(counts: np.ndarray, max_bins: int) -> np.ndarray:
    """Split descending counts into at most `max_bins` contiguous bins, each with an equal share of the remaining total."""
    cumulative = np.cumsum(counts)
    bin_ids = np.zeros(len(counts), np.int64)
    start = 0
    for bin_id in range(max_bins):
        if start < len(counts):
            bin_ids[start:] = bin_id
            assigned = cumulative[start] - counts[start]
            start = (
                np.searchsorted(
                    cumulative,
                    assigned + (cumulative[-1] - assigned) / (max_bins - bin_id),
                )
                + 1
            )
    return bin_ids
