"""Parameter storage and the Adam optimizer for small neural networks."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

Arrays = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Weights:
    """Named arrays flattened into one vector, so that they can be updated, serialized and averaged together."""

    shapes: Mapping[str, tuple[int, ...]]
    vector: np.ndarray

    @classmethod
    def of(cls, arrays: Arrays) -> Weights:
        vector = np.concatenate([array.ravel() for array in arrays.values()]).astype(
            np.float32
        )
        return cls({name: array.shape for name, array in arrays.items()}, vector)

    def arrays(self) -> dict[str, np.ndarray]:
        """Return reshaped views of the flat vector, keyed by parameter name."""
        views, offset = {}, 0
        for name, shape in self.shapes.items():
            views[name] = self.vector[offset : offset + math.prod(shape)].reshape(shape)
            offset += math.prod(shape)
        return views


class Adam:
    """Adam optimizer (Kingma and Ba 2015). Updates weights in place."""

    def __init__(
        self, weights: Weights, betas: tuple[float, float] = (0.9, 0.99)
    ) -> None:
        self._weights = weights
        self._decays = betas
        self._mean = np.zeros_like(weights.vector)
        self._square = np.zeros_like(weights.vector)
        self.steps = 0

    def step(self, gradients: Arrays, rate: float) -> None:
        gradient = np.concatenate(
            [gradients[name].ravel() for name in self._weights.shapes]
        )
        # Without this epsilon, the moments of unused weights decay into subnormal floats, which are very slow.
        gradient += 1e-15
        beta1, beta2 = self._decays
        self.steps += 1
        # Moments are stored as decayed sums; normalisation and bias correction are folded into the learning rate.
        self._mean *= beta1
        self._mean += gradient
        self._square *= beta2
        self._square += np.square(gradient, out=gradient)
        mean_scale, square_scale = (
            (1 - beta) / (1 - beta**self.steps) for beta in self._decays
        )
        update = np.sqrt(self._square, out=gradient)
        update += 1e-8 / math.sqrt(square_scale)
        np.divide(self._mean, update, out=update)
        update *= rate * mean_scale / math.sqrt(square_scale)
        np.subtract(self._weights.vector, update, out=self._weights.vector)


def sum_by_row(row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Scatter-add per-lookup gradients into the gradient of an embedding table with `n_rows` rows."""
    gradient = np.zeros((n_rows, values.shape[1]), values.dtype)
    # Viewing each pair of columns as one complex column halves the number of scatter-adds.
    view_dtype = (
        values.dtype
        if values.shape[1] % 2
        else np.result_type(values.dtype, np.complex64)
    )
    for sums, column in zip(
        gradient.view(view_dtype).T, np.ascontiguousarray(values).view(view_dtype).T
    ):
        np.add.at(sums, row_indices, column)
    return gradient
