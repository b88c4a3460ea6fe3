"""Training and inference for a bidirectional GRU that labels every byte.

Texts are split into windows that are processed as a batch, so each step is a few matrix operations
regardless of text length. Arrays are indexed by gate (update, reset, candidate), direction
(forward, backward), window and unit. Softsign replaces tanh and sigmoid, since it is much cheaper
to compute.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

WINDOW_BYTES = 64
PADDING_SYMBOL = 256
VOCAB_SIZE = 257
# Sized so that the arrays for one step fit in the CPU cache.
WINDOWS_PER_BATCH = 512


class Weights(NamedTuple):
    """The network's parameters, or their gradients."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray


class _StepCache(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. More languages need more units and more training."""

    units: int = 8
    steps: int = 400
    batch_windows: int = 64
    learning_rate: float = 0.04
    seed: int = 0


def init_weights(units: int, num_labels: int, rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(units), shape).astype(np.float32)

    input_weights = sample_normal(3, 2 * VOCAB_SIZE, units)
    # Update gates start mostly closed, so gradients propagate over long ranges from the start.
    input_weights[0] -= 1
    bias = np.zeros((num_labels, 1), np.float32)
    return Weights(
        input_weights,
        sample_normal(3, 2, units, units),
        sample_normal(2, num_labels, units),
        bias,
    )


def split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes indexed by position and window, and each window's text index."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    window_counts = -(-lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    window_offsets = (
        np.arange(len(text_indices))
        - (np.cumsum(window_counts) - window_counts)[text_indices]
    )
    mask = (
        np.arange(WINDOW_BYTES)
        < (lengths[text_indices] - window_offsets * WINDOW_BYTES)[:, None]
    )
    windows = np.full(mask.shape, PADDING_SYMBOL, np.int16)
    windows[mask] = np.frombuffer(b"".join(texts), np.uint8)
    return windows.T, text_indices


def _softsign_in_place(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values


def _compute_hidden_states(
    weights: Weights, symbols: np.ndarray, cache: list[_StepCache] | None
) -> np.ndarray:
    """Return states by direction, step, window and unit, saving backprop inputs to ``cache``."""
    steps, _, num_windows = symbols.shape
    states = np.empty(
        (2, steps, num_windows, weights.inputs.shape[-1]), weights.inputs.dtype
    )
    state = np.zeros_like(states[:, 0])
    for step in range(steps):
        input_proj = weights.inputs.take(symbols[step], axis=1)
        hidden_proj = state @ weights.recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        _softsign_in_place(gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * hidden_proj[2]
        _softsign_in_place(candidate)
        if cache is not None:
            cache.append(_StepCache(state, gates, hidden_proj[2], candidate))
        states[:, step] = state = state + gates[0] * (candidate - state)
    return states


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, by step, direction and window."""
    return np.stack([windows, windows[::-1] + VOCAB_SIZE], axis=1).astype(np.intp)


def _output_probabilities(weights: Weights, states: np.ndarray) -> np.ndarray:
    _, steps, num_windows, units = states.shape
    step_logits = weights.readout @ states.reshape(2, -1, units).swapaxes(1, 2)
    forward, backward = step_logits.reshape(2, -1, steps, num_windows)
    logits = forward + backward[:, ::-1] + weights.bias[..., None]
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def predict_positions(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities by label, position and window, with zeros for padding."""
    return _output_probabilities(
        weights, _compute_hidden_states(weights, _bidirectional_indices(windows), None)
    ) * (windows != PADDING_SYMBOL)


def predict_texts(
    weights: Weights, texts: Sequence[bytes], min_probability: float = 0.0
) -> np.ndarray:
    """Return each text's label probabilities, averaged over its bytes; zeros for an empty text.

    A window contributes nothing to a label whose mean in that window is below ``min_probability``.
    """
    windows, text_indices = split_into_windows(texts)
    totals = np.zeros((len(texts), len(weights.bias)))
    for start in range(0, len(text_indices), WINDOWS_PER_BATCH):
        batch = slice(start, start + WINDOWS_PER_BATCH)
        window_sums = predict_positions(weights, windows[:, batch]).sum(
            axis=1, dtype=np.float64
        )
        window_sums[window_sums < min_probability * window_sums.sum(axis=0)] = 0
        np.add.at(totals, text_indices[batch], window_sums.T)
    return totals / np.maximum(np.fromiter(map(len, texts), np.int64), 1)[:, None]


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Run backpropagation through time on the mean cross-entropy of all non-padding positions."""
    symbols = _bidirectional_indices(windows)
    cache = []
    states = _compute_hidden_states(weights, symbols, cache)
    units = states.shape[-1]

    mask = windows != PADDING_SYMBOL
    d_logits = _output_probabilities(weights, states)
    d_logits[labels, :, np.arange(len(labels))] -= 1
    d_logits *= mask / mask.sum()
    d_step_logits = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
        2, len(d_logits), -1
    )
    d_states = (d_step_logits.swapaxes(1, 2) @ weights.readout).reshape(states.shape)

    d_input_proj = np.empty((3, *symbols.shape, units), states.dtype)
    d_recurrent = np.zeros_like(weights.recurrent)
    d_state = np.zeros_like(states[:, 0])
    for step, (prev_state, gates, hidden_proj, candidate) in reversed(
        list(enumerate(cache))
    ):
        d_state += d_states[:, step]
        d_candidate = d_state * gates[0] * (1 - np.abs(candidate)) ** 2
        d_preact = np.stack(
            [d_state * (candidate - prev_state), d_candidate * hidden_proj, d_candidate]
        )
        d_preact[:2] *= 2 * np.minimum(gates, 1 - gates) ** 2
        d_input_proj[:, step] = d_preact
        d_preact[2] *= gates[1]
        d_recurrent += prev_state.swapaxes(1, 2) @ d_preact
        d_state = d_state * (1 - gates[0]) + (
            d_preact @ weights.recurrent.swapaxes(2, 3)
        ).sum(axis=0)

    flat_indices = (symbols[..., None] * units + np.arange(units)).ravel()
    d_inputs = [
        np.bincount(flat_indices, d_gate.ravel(), 2 * VOCAB_SIZE * units)
        for d_gate in d_input_proj
    ]
    return Weights(
        np.reshape(d_inputs, weights.inputs.shape),
        d_recurrent,
        d_step_logits @ states.reshape(2, -1, units),
        d_step_logits[0].sum(axis=1, keepdims=True),
    )


def train(
    texts: Sequence[bytes], labels: np.ndarray, config: TrainingConfig
) -> Weights:
    """Fit the network with Adam on random windows of non-empty texts, using 0-based labels."""
    rng = np.random.default_rng(config.seed)
    weights = init_weights(config.units, int(labels.max()) + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    lengths = np.array([len(text) for text in texts])
    for step in range(1, config.steps + 1):
        batch_indices = rng.integers(len(texts), size=config.batch_windows)
        # Truncate about half the windows to mimic short texts and the final window of a text.
        widths = np.minimum(
            rng.integers(4, 2 * WINDOW_BYTES, size=len(batch_indices)), WINDOW_BYTES
        )
        starts = rng.integers(np.maximum(lengths[batch_indices] - widths, 0) + 1)
        samples = [
            texts[i][start : start + width]
            for i, start, width in zip(batch_indices, starts, widths)
        ]
        grads = compute_gradients(
            weights, split_into_windows(samples)[0], labels[batch_indices]
        )

        learning_rate = config.learning_rate * min(
            1, 2 * (1 - (step - 1) / config.steps)
        )
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return weights
