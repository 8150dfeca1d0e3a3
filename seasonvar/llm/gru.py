"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Each window is a column of byte values, padded with ``PAD``. Both directions are computed in the
same pass. Each hidden unit is a row across all windows, and the input embedding is stored between
the hidden state and the reset-gated state, so a time step is two wide matrix multiplications over
contiguous rows.

Gates use a hard sigmoid, ``(1 + x) / 2`` clipped to [0, 1], and candidate states use the softsign
``x / (1 + |x|)``. Each byte needs six activations per unit, and on CPUs with narrow SIMD registers
``tanh`` alone would cost as much as everything else combined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256
_NUM_SYMBOLS = 257
_GATE_SLOPE = 0.5
# Per-symbol gate bias. Padding forces the gates to zero, leaving the hidden state unchanged.
_GATE_OFFSETS = np.tile(np.append(np.full(PAD, 0.5), -1e6), 2).astype(np.float32)
# Adam's beta1, beta2 and epsilon (Kingma and Ba, 2015), and the maximum gradient norm for clipping.
_DECAY = 0.9
_SQUARE_DECAY = 0.99
_GUARD = 1e-8
_CLIP = 1.0


class _StepState(NamedTuple):
    """Activations of one time step, each with shape (direction, row, window)."""

    embedded: np.ndarray
    gates: np.ndarray
    new: np.ndarray
    state: np.ndarray


class BidirectionalGRU(NamedTuple):
    """Model weights. Gradients use the same structure."""

    embedding: np.ndarray  # (feature, direction * symbol)
    gating: (
        np.ndarray
    )  # (direction, reset gate + update gate, hidden state + embedding)
    proposing: (
        np.ndarray
    )  # candidate weights: (direction, unit, embedding + reset-gated state)
    output: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label, 1)

    @classmethod
    def untrained(
        cls, num_labels: int, hidden_size: int, embed_dim: int, rng: np.random.Generator
    ) -> BidirectionalGRU:
        fan_in = hidden_size + embed_dim
        embedding = rng.normal(0, 1, (embed_dim, 2 * _NUM_SYMBOLS))
        gate_weights = rng.normal(0, 0.5 / fan_in**0.5, (2, 2 * hidden_size, fan_in))
        candidate_weights = rng.normal(0, 0.5 / fan_in**0.5, (2, hidden_size, fan_in))
        output_weights = rng.normal(0, 0.1, (2, num_labels, hidden_size))
        weights = (
            embedding,
            gate_weights,
            candidate_weights,
            output_weights,
            np.zeros((num_labels, 1)),
        )
        return cls(*[array.astype(np.float32) for array in weights])

    def _steps(self, symbols: np.ndarray) -> Iterator[_StepState]:
        """Yield each time step's activations, overwriting the previous step's to stay in CPU cache."""
        units = self.output.shape[-1]
        width = symbols.shape[1]
        lookup_table = np.vstack([_GATE_OFFSETS, self.embedding])
        gate_weights = np.insert(self.gating * _GATE_SLOPE, units, 1, axis=2)
        rows = np.zeros((2 * units + len(lookup_table), width), lookup_table.dtype)
        state = rows[:units]
        inputs = rows[units:-units]
        scratch = rows[-units:]
        gates = np.empty((2 * units, width), lookup_table.dtype)
        candidate = np.empty_like(state)
        reset, update = gates[:units], gates[units:]
        step = _StepState(
            *map(_split_by_direction, (inputs[1:], gates, candidate, state))
        )
        gate_inputs = _split_by_direction(rows[:-units])
        candidate_inputs = _split_by_direction(rows[units + 1 :])
        # Use array operands: NumPy applies SIMD when comparing with an array, but not with a scalar.
        zeros = np.zeros_like(state)
        ones = np.ones_like(state)
        for step_symbols in symbols:
            lookup_table.take(step_symbols, axis=1, out=inputs, mode="clip")
            np.matmul(gate_weights, gate_inputs, out=step.gates)
            for gate in update, reset:
                np.minimum(np.maximum(gate, zeros, out=gate), ones, out=gate)
            np.multiply(reset, state, out=scratch)
            np.matmul(self.proposing, candidate_inputs, out=step.new)
            candidate /= np.add(np.abs(candidate, out=scratch), ones, out=scratch)
            state += np.multiply(
                np.subtract(candidate, state, out=scratch), update, out=scratch
            )
            yield step

    def _labelled(
        self, steps: Iterable[_StepState], seq_len: int, num_windows: int
    ) -> np.ndarray:
        logits = np.tile(self.bias, (seq_len, 1, num_windows))
        for position, step in enumerate(steps):
            step_logits = self.output @ step.state
            logits[position] += step_logits[0]
            logits[-1 - position] += step_logits[1]
        logits -= logits.max(axis=1, keepdims=True)
        probs = np.exp(logits, out=logits)
        probs /= probs.sum(axis=1, keepdims=True)
        return probs

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (position, label, window)."""
        return self._labelled(self._steps(_to_bidirectional(windows)), *windows.shape)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> BidirectionalGRU:
        """Compute the gradient of the mean per-byte cross-entropy by backpropagation through time."""
        symbols = _to_bidirectional(windows)
        units = self.output.shape[-1]
        steps = [
            _StepState(*[array.copy() for array in step])
            for step in self._steps(symbols)
        ]
        states = np.stack(
            [np.zeros_like(steps[0].state), *[step.state for step in steps]]
        )
        d_logits = self._labelled(steps, *windows.shape)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= ((windows != PAD) / (windows != PAD).sum())[:, None]
        d_step_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_output_inputs = self.output.mT @ d_step_logits

        d_gate_weights = np.zeros_like(self.gating)
        d_candidate_weights = np.zeros_like(self.proposing)
        d_embedded = np.empty((len(steps), *steps[0].embedded.shape), states.dtype)
        d_state = np.zeros_like(states[0])
        for t in reversed(range(len(steps))):
            (embedded, gates, candidate, _), prev_state = steps[t], states[t]
            reset, update = gates[:, :units], gates[:, units:]
            d_state += d_output_inputs[t]
            d_candidate = d_state * update * np.square(1 - np.abs(candidate))
            d_candidate_inputs = self.proposing.mT @ d_candidate
            d_gates = np.hstack(
                [
                    d_candidate_inputs[:, -units:] * prev_state,
                    d_state * (candidate - prev_state),
                ]
            )
            d_gates = d_gates * _GATE_SLOPE * ((gates > 0) & (gates < 1))
            d_gate_inputs = self.gating.mT @ d_gates
            d_candidate_weights += (
                d_candidate @ np.hstack([embedded, reset * prev_state]).mT
            )
            d_gate_weights += d_gates @ np.hstack([prev_state, embedded]).mT
            d_embedded[t] = d_gate_inputs[:, units:] + d_candidate_inputs[:, :-units]
            d_state = (
                d_state * (1 - update)
                + d_candidate_inputs[:, -units:] * reset
                + d_gate_inputs[:, :units]
            )

        d_embedding = np.zeros_like(self.embedding)
        for feature_grad, step_grads in zip(d_embedding, np.moveaxis(d_embedded, 2, 0)):
            np.add.at(feature_grad, symbols.ravel(), step_grads.ravel())
        d_output_weights = (d_step_logits @ states[1:].mT).sum(axis=0)
        d_bias = d_logits.sum(axis=(0, 2))[:, None]
        return BidirectionalGRU(
            d_embedding, d_gate_weights, d_candidate_weights, d_output_weights, d_bias
        )


def _to_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.hstack([windows, windows[::-1] + _NUM_SYMBOLS]).astype(np.intp)


def _split_by_direction(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(len(rows), 2, -1).swapaxes(0, 1)


def train(
    model: BidirectionalGRU,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> BidirectionalGRU:
    """Run ``num_steps`` of Adam on ``(windows, labels)`` batches with linear learning rate decay."""
    weights = [array.copy() for array in model]
    first_moments, second_moments = (
        [np.zeros_like(array) for array in weights] for _ in range(2)
    )
    for step, (windows, labels) in zip(range(1, num_steps + 1), batches):
        grads = BidirectionalGRU(*weights).gradient(windows, labels)
        grad_norm = sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _DECAY**step)
        step_size = learning_rate * (1 - (step - 1) / num_steps) * bias_correction
        for weight, first_moment, second_moment, grad in zip(
            weights, first_moments, second_moments, grads
        ):
            grad = grad * (_CLIP / max(grad_norm, _CLIP))
            first_moment += (1 - _DECAY) * (grad - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (grad * grad - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + _GUARD)
    return BidirectionalGRU(*weights)
