"""A bidirectional gated recurrent unit (GRU) network that classifies each byte of a window.

Inputs have shape ``(time, window)``. Both directions are computed in the same step, so the hidden
state has shape ``(direction, window, unit)``. Gates are stacked along an extra leading axis in the
order reset, update, candidate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Padding symbol for short windows. It saturates the update gate, leaving the state unchanged.
PAD = 256
N_SYMBOLS = 257
GATE_SATURATION_LOGIT = 30.0


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the input embedding indices for each time step, direction and window."""
    return np.stack([symbols, symbols[::-1] + N_SYMBOLS], axis=1, dtype=np.intp)


class Gru(NamedTuple):
    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    def _step(self, state: np.ndarray, indices: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the next state, the gates and the candidate's hidden projection before reset.

        The gate activation is ``(1 + tanh(x)) / 2``, which equals ``sigmoid(2 * x)``.
        """
        gates = self.inputs.take(indices, axis=1, mode="clip")
        hidden_proj = state @ self.recurrent
        reset, update, candidate = gates
        sigmoid_gates = gates[:2]
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += np.multiply(reset, hidden_proj[2], out=hidden_proj[0])
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= update
        state += candidate
        return state, gates, hidden_proj[2]

    def _start(self, n_windows: int) -> np.ndarray:
        return np.zeros((2, n_windows, self.inputs.shape[2]), self.inputs.dtype)

    def _votes(self, state: np.ndarray) -> np.ndarray:
        return self.outputs @ state.swapaxes(-1, -2)

    def _softmax(self, direction_logits: np.ndarray) -> np.ndarray:
        scores = direction_logits[:, 0] + direction_logits[::-1, 1]
        scores += self.biases
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape ``(time, class, window)``."""
        state = self._start(symbols.shape[1])
        direction_logits = []
        for indices in _bidirectional_indices(symbols):
            state = self._step(state, indices)[0]
            direction_logits.append(self._votes(state))
        return self._softmax(np.stack(direction_logits))

    def gradients(self, symbols: np.ndarray, targets: np.ndarray) -> Gru:
        """Compute gradients by backpropagation through time.

        The loss is the mean per-byte cross-entropy against each window's target class.
        """
        indices = _bidirectional_indices(symbols)
        states = [self._start(len(targets))]
        cache = []
        for step_indices in indices:
            state, *activations = self._step(states[-1], step_indices)
            states.append(state)
            cache.append(activations)
        states = np.stack(states)

        d_logits = self._softmax(self._votes(states[1:]))
        d_logits[:, targets, np.arange(len(targets))] -= 1
        d_logits *= (symbols != PAD)[:, None] / np.count_nonzero(symbols != PAD)
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_state_from_logits = d_direction_logits.swapaxes(-1, -2) @ self.outputs

        d_state = np.zeros_like(states[0])
        d_recurrent = np.zeros_like(self.recurrent)
        d_step_inputs = []
        for t in reversed(range(len(indices))):
            (reset, update, candidate), candidate_proj = cache[t]
            d_state += d_state_from_logits[t]
            d_candidate_out = d_state * (1 - update)
            d_candidate = d_candidate_out * (1 - candidate * candidate)
            d_update = 2 * d_candidate_out * update * (states[t] - candidate)
            d_candidate_proj = d_candidate * reset
            d_reset = 2 * d_candidate_proj * candidate_proj * (1 - reset)
            d_step_inputs.append(np.stack([d_reset, d_update, d_candidate]))
            d_hidden_proj = np.stack([d_reset, d_update, d_candidate_proj])
            d_recurrent += states[t].swapaxes(-1, -2) @ d_hidden_proj
            d_state = d_state * update + (
                d_hidden_proj @ self.recurrent.swapaxes(-1, -2)
            ).sum(axis=0)

        n_units = self.inputs.shape[2]
        flat_indices = (indices[::-1, ..., None] * n_units + np.arange(n_units)).ravel()
        d_gates = np.stack(d_step_inputs, axis=1).reshape(3, -1)
        d_inputs = np.stack(
            [
                np.bincount(flat_indices, d_gate, self.inputs[0].size)
                for d_gate in d_gates
            ]
        )
        d_outputs = (d_direction_logits @ states[1:]).sum(axis=0)
        d_biases = d_logits.sum(axis=(0, 2))[:, None]
        return Gru(
            d_inputs.reshape(self.inputs.shape), d_recurrent, d_outputs, d_biases
        )


def init_gru(n_units: int, n_classes: int, rng: np.random.Generator) -> Gru:
    """Initialise random weights, with update gate biases spanning short to long time scales."""
    inputs = rng.normal(0, 0.2, (3, 2 * N_SYMBOLS, n_units))
    inputs[1] += np.linspace(-0.5, 1.5, n_units)
    inputs[1, PAD::N_SYMBOLS] = GATE_SATURATION_LOGIT
    recurrent = rng.normal(0, 0.5 / np.sqrt(n_units), (3, 2, n_units, n_units))
    outputs = rng.normal(0, 0.3, (2, n_classes, n_units))
    weights = inputs, recurrent, outputs, np.zeros((n_classes, 1))
    return Gru(*(weight.astype(np.float32) for weight in weights))
