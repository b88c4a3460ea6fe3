"""Forward-backward decoding of a hidden Markov model, vectorized over a batch of sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from topicloom.operators.sparse_rows import run_starts, expand_ranges

# Approximate number of (position, state) cells decoded per batch.
CELLS_AT_ONCE = 2**21


class MarkovChain(NamedTuple):
    """Positive start, transition and end weights. ``step[i, j]`` is from state i to state j."""

    start: np.ndarray
    step: np.ndarray
    end: np.ndarray


def compute_posteriors(
    chain: MarkovChain, emissions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the probability of each state at each position, given the entire sequence.

    ``emissions`` has one row of weights per position of the concatenated sequences. No row may be
    all zeros.
    """
    ends = np.cumsum(lengths)
    forward = _pass_messages(
        chain.start, chain.step, emissions, ends - lengths, lengths, 1
    )
    backward = _pass_messages(chain.end, chain.step.T, emissions, ends - 1, lengths, -1)
    return _normalise_rows(forward * emissions * backward)


def posterior_decode(
    chain: MarkovChain, emissions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the state with the highest posterior at each position, batching to bound memory.

    A batch takes as many steps as its longest sequence, so sequences are batched by length.
    """
    ends = np.cumsum(lengths)
    order = np.argsort(-lengths, kind="stable")
    batch_ids = (
        (np.cumsum(lengths[order]) - lengths[order]) * len(chain.start) // CELLS_AT_ONCE
    )
    best_states = np.empty(len(emissions), np.int64)
    for batch in np.split(order, run_starts(batch_ids)[1:]):
        _, positions = expand_ranges(ends[batch] - lengths[batch], ends[batch])
        best_states[positions] = compute_posteriors(
            chain, emissions[positions], lengths[batch]
        ).argmax(axis=1)
    return best_states


def _pass_messages(
    initial_weights: np.ndarray,
    step: np.ndarray,
    emissions: np.ndarray,
    start_positions: np.ndarray,
    lengths: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Compute forward or backward messages, excluding each position's own emission."""
    messages = np.empty(emissions.shape)
    positions = start_positions[lengths > 0]
    remaining = lengths[lengths > 0]
    messages[positions] = initial_weights
    while len(positions := positions[remaining > 1]):
        remaining = remaining[remaining > 1] - 1
        messages[positions + direction] = (
            _normalise_rows(messages[positions] * emissions[positions]) @ step
        )
        positions = positions + direction
    return messages


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
