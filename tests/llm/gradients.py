"""Gradient checking: compare backpropagation with finite differences."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
from pytest import approx


def assert_gradients(
    loss_fn: Callable[[], float], arrays: Mapping[str, np.ndarray], gradients: Mapping
) -> None:
    """Check each gradient along one random direction. `loss_fn` must read `arrays`, which are perturbed in place."""
    rng = np.random.default_rng(0)
    for name, array in arrays.items():
        perturbation = 1e-6 * rng.standard_normal(array.shape)
        array += perturbation
        loss_plus = loss_fn()
        array -= 2 * perturbation
        loss_minus = loss_fn()
        array += perturbation
        assert (loss_plus - loss_minus) / 2 == approx(
            (gradients[name] * perturbation).sum(), rel=1e-4
        ), name
