"""A bidirectional GRU with attention pooling that outputs one logit per window of input vectors.

Inputs have shape (time, window, feature). Internally, the two directions are stacked and the window axis comes last,
so that each gate of a time step is contiguous in memory.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from linkloom.llm.arrays import sigmoid
from linkloom.llm.optimizer import Arrays


class _StepActivations(NamedTuple):
    previous: np.ndarray
    reset: np.ndarray
    keep: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Initialise the weights for `hidden_size` units per direction."""
    return {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": np.zeros(2 * hidden_size),
        "output_bias": np.zeros(1),
    }


class ForwardPass:
    """A forward pass over a batch of windows. Attention is limited to positions where `mask` (time, window) is true."""

    def __init__(
        self,
        weights: Arrays,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ) -> None:
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._steps: list[_StepActivations] = []
        seq_len, batch_size = mask.shape
        hidden_size = weights["recurrent"].shape[-1]
        self._states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        for t in range(seq_len):
            input_proj = weights["input"] @ self._inputs[t].mT
            input_proj += weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            reset_gate = gates[:, :hidden_size]
            update_gate = gates[:, hidden_size:]
            candidate_proj = hidden_proj[:, -hidden_size:]
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset_gate * candidate_proj
            )
            if for_training:
                self._steps.append(
                    _StepActivations(
                        state, reset_gate, update_gate, candidate_proj, candidate
                    )
                )
            state = candidate + update_gate * (state - candidate)
            self._states[t, :hidden_size], self._states[-1 - t, hidden_size:] = state

        scores = np.where(mask, weights["attention"] @ self._states, -1e4)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def backward(
        self, d_logits: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Compute the weight and input gradients by backpropagation through time."""
        weights = self._weights
        d_step_logits = self._attention * d_logits
        d_scores = d_step_logits * (self._votes - self._pooled)
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_forward, d_backward = np.split(d_states, 2, axis=1)
        d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

        gradients = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "gate_bias")
        }
        d_inputs = np.empty_like(self._inputs)
        d_state = np.zeros_like(d_states[0])
        for t, (
            prev_state,
            reset_gate,
            update_gate,
            candidate_proj,
            candidate,
        ) in reversed(list(enumerate(self._steps))):
            d_state = d_state + d_states[t]
            d_candidate = d_state * (1 - update_gate) * (1 - candidate**2)
            d_reset = d_candidate * candidate_proj * reset_gate * (1 - reset_gate)
            d_update = (
                d_state * (prev_state - candidate) * update_gate * (1 - update_gate)
            )
            d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset_gate], axis=1
            )
            gradients["input"] += d_input_proj @ self._inputs[t]
            gradients["recurrent"] += d_hidden_proj @ prev_state.mT
            gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_inputs[t] = d_input_proj.mT @ weights["input"]
            d_state = d_state * update_gate + weights["recurrent"].mT @ d_hidden_proj

        gradients["attention"] = np.einsum("thw,tw->h", self._states, d_scores)
        gradients["output"] = np.einsum("thw,tw->h", self._states, d_step_logits)
        gradients["output_bias"] = d_logits.sum(keepdims=True)
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
