"""SetSketch: compact, mergeable sketches for MinHash-style LSH and similarity estimation.

Each element has an exponentially distributed value for each register. A register stores the minimum
over the set, quantized to a power of ``BASE``. This is the 16-bit configuration from Ertl,
"SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BASE = 1.001
RATE = 20
REGISTER_DTYPE = np.dtype("<u2")

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def build_sketches(sets: Sequence[np.ndarray], num_registers: int) -> np.ndarray:
    """Build one row of registers per set of 64-bit hashes. An empty set gives all zeros.

    Each element generates ascending values with exponential spacings, and each value updates a
    random register. An element stops early once its value reaches the largest register minimum of
    its set, which in a large set happens after one draw.
    """
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    last_values = np.zeros(len(elements))
    minima = np.full(len(sets) * num_registers, np.inf)
    num_draws = 0
    while len(elements):
        draw_indices = np.arange(
            num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64
        )
        bits = mix64(elements + (draw_indices * _GAMMA)[:, None])
        high = (bits >> np.uint64(32)).view(np.int64)
        low = bits.view(np.int64) & 0xFFFFFFFF
        spacings = -np.log((high + 0.5) / 2**32)
        spacings[0] += last_values
        values = spacings.cumsum(axis=0) if len(draw_indices) > 1 else spacings
        register_indices = set_indices * num_registers + (low * num_registers >> 32)
        np.minimum.at(minima, register_indices.ravel(), values.ravel())
        active = values[-1] < minima.reshape(-1, num_registers).max(axis=1)[set_indices]
        elements = elements[active]
        set_indices = set_indices[active]
        last_values = values[-1][active]
        num_draws += len(draw_indices)
    levels = np.floor(1 - np.log(minima / (num_registers * RATE)) / np.log(BASE))
    return (
        levels.clip(0, np.iinfo(REGISTER_DTYPE).max)
        .astype(REGISTER_DTYPE)
        .reshape(-1, num_registers)
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets, which is the element-wise maximum."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity of each pair of sketches, to within 0.001.

    The likelihood models the counts of greater, smaller and equal registers given both set sizes,
    which must be nonzero. The log-likelihood is concave, so its maximum is found by bisection on
    its derivative.
    """
    n_greater = (left > right).sum(axis=-1)
    n_smaller = (left < right).sum(axis=-1)
    n_equal = left.shape[-1] - n_greater - n_smaller
    left_share = left_size / (left_size + right_size)
    right_share = 1 - left_share

    def probability_and_slope(
        share: np.ndarray, other_share: np.ndarray, jaccard: np.ndarray
    ):
        """Return P(register is greater) and its slope for the set with relative size ``share``."""
        remainder = 1 - (share - other_share * jaccard) * (1 - 1 / BASE)
        return -np.log(remainder) / np.log(BASE), -other_share * (
            1 - 1 / BASE
        ) / remainder / np.log(BASE)

    estimate = step = np.minimum(left_share / right_share, right_share / left_share) / 2
    for _ in range(9):
        p_greater, greater_slope = probability_and_slope(
            left_share, right_share, estimate
        )
        p_smaller, smaller_slope = probability_and_slope(
            right_share, left_share, estimate
        )
        slope = (
            n_greater * greater_slope / p_greater
            + n_smaller * smaller_slope / p_smaller
            - n_equal * (greater_slope + smaller_slope) / (1 - p_greater - p_smaller)
        )
        step = step / 2
        estimate = estimate + np.where(slope > 0, step, -step)
    return estimate
