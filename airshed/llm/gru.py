"""A bidirectional gated recurrent unit (GRU) network that labels each byte in a text window.

Both directions are computed in one array, with the window reversed for the backward direction.
Gates use the hard sigmoid, which is much cheaper than the logistic sigmoid. Arrays of windows are
time-major.
"""

from dataclasses import dataclass, fields
from typing import Self

import numpy as np

PADDING = 256
_SYMBOLS = 257
_UPDATE, _RESET, _CANDIDATE = range(3)


@dataclass(frozen=True)
class BidirectionalGru:
    """GRU model weights. Gate biases are folded into ``inputs``, which has one row per symbol."""

    inputs: np.ndarray
    """Input weights with shape (gate, direction * symbol, hidden unit)."""
    recurrent: np.ndarray
    """Recurrent weights with shape (gate, direction, previous hidden unit, hidden unit)."""
    outputs: np.ndarray
    """Output weights with shape (direction, label, hidden unit)."""
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> Self:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = sample_normal(0.1, 3, 2 * _SYMBOLS, hidden_size)
        inputs[_UPDATE] += 0.3
        inputs[_RESET] += 0.5
        recurrent = sample_normal(
            0.3 / hidden_size**0.5, 3, 2, hidden_size, hidden_size
        )
        return cls(
            inputs,
            recurrent,
            sample_normal(0.3, 2, n_labels, hidden_size),
            sample_normal(0, n_labels),
        )

    def weights(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (label, position, window)."""
        return self._read_out(self._unroll(_bidirectional_indices(windows)))

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean cross-entropy, excluding padding, and its gradients for ``weights``."""
        symbols = _bidirectional_indices(windows)
        cache = []
        states = self._unroll(symbols, cache)
        d_logits = self._read_out(states)
        batch_indices = np.arange(len(labels))
        loss_weights = ((windows != PADDING) / (windows != PADDING).sum()).astype(
            d_logits.dtype
        )
        loss = -(
            np.log(d_logits[labels, :, batch_indices].T + 1e-30) * loss_weights
        ).sum()
        d_logits[labels, :, batch_indices] -= 1
        d_logits *= loss_weights

        # Shape (time, direction, window, label), with time in each direction's processing order.
        d_logits = np.stack([d_logits, d_logits[:, ::-1]]).transpose(2, 0, 3, 1)
        d_outputs = (d_logits.mT @ states[1:]).sum(axis=0)
        d_output_states = d_logits @ self.outputs
        d_preacts = np.empty((len(cache), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[0])
        for t in reversed(range(len(cache))):
            (gates, hidden_proj), prev_state, d_preact = (
                cache[t],
                states[t],
                d_preacts[t],
            )
            update, reset, candidate = gates
            d_state = d_state + d_output_states[t]
            d_preact[_CANDIDATE] = d_state * update * (1 - candidate**2)
            d_preact[_UPDATE] = d_state * (candidate - prev_state)
            d_preact[_RESET] = d_preact[_CANDIDATE] * hidden_proj[_CANDIDATE]
            d_preact[:_CANDIDATE] *= (gates[:_CANDIDATE] > 0) & (gates[:_CANDIDATE] < 1)
            d_hidden_proj = d_preact.copy()
            d_hidden_proj[_CANDIDATE] *= reset
            d_recurrent += prev_state.mT @ d_hidden_proj
            d_state = d_state * (1 - update) + (d_hidden_proj @ self.recurrent.mT).sum(
                axis=0
            )

        unit_grads = d_preacts.transpose(1, 4, 0, 2, 3).reshape(3, states.shape[-1], -1)
        flat_symbols = symbols.ravel()
        d_inputs = np.array(
            [
                [np.bincount(flat_symbols, grad, 2 * _SYMBOLS) for grad in gate_grads]
                for gate_grads in unit_grads
            ]
        ).mT
        return float(loss), [
            d_inputs,
            d_recurrent,
            d_outputs,
            d_logits[:, 0].sum(axis=(0, 1)),
        ]

    def _unroll(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the initial hidden state and the state after each symbol.

        If given, ``cache`` collects the activations needed for backpropagation.
        """
        shape = (len(symbols) + 1, *symbols.shape[1:], self.inputs.shape[-1])
        states = np.empty(shape, self.inputs.dtype)
        states[0] = 0
        for step_symbols, prev_state, state in zip(symbols, states, states[1:]):
            gates = self.inputs.take(step_symbols, axis=1)
            hidden_proj = prev_state @ self.recurrent
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            sigmoid_gates.clip(0, 1, out=sigmoid_gates)
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, prev_state, out=state)
            state *= gates[_UPDATE]
            state += prev_state
            if cache is not None:
                cache.append((gates, hidden_proj))
        return states

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.outputs @ states[1:].mT
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias[:, None]
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits.swapaxes(0, 1)


def train(
    windows: np.ndarray, labels: np.ndarray, hidden_size: int, steps: int, seed: int
) -> BidirectionalGru:
    """Train a GRU using backpropagation through time, Adam and class-balanced sampling."""
    rng = np.random.default_rng(seed)
    label_counts = np.bincount(labels)
    model = BidirectionalGru.untrained(len(label_counts), hidden_size, rng)
    moments = [
        (np.zeros_like(weight), np.zeros_like(weight)) for weight in model.weights()
    ]
    batches = rng.choice(
        len(labels), (steps, 64), p=1 / (len(label_counts) * label_counts[labels])
    )
    for step, batch in enumerate(batches, 1):
        _, gradients = model.gradients(windows[:, batch], labels[batch])
        norm = max(
            1.0, sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
        )
        learning_rate = (
            0.02 * (1 - 0.95 * step / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, gradient, (exp_avg, exp_avg_sq) in zip(
            model.weights(), gradients, moments
        ):
            exp_avg += 0.1 * (gradient / norm - exp_avg)
            exp_avg_sq += 0.01 * ((gradient / norm) ** 2 - exp_avg_sq)
            weight -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return model


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``inputs`` with shape (time, direction, window)."""
    return np.stack([windows, windows[::-1] + _SYMBOLS], axis=1).astype(np.intp)
