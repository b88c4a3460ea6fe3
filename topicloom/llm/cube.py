"""Balanced sampling with the cube method, matching the expected total size and sample count.

The inclusion probabilities form a point in the unit cube, and each sample is a vertex. The flight
phase takes a random walk that preserves both totals until few coordinates remain fractional. The
landing phase rounds the rest.
See Deville and Tillé, "Efficient balanced sampling: the cube method" (2004), and for the
three-unit update, Chauvet and Tillé, "A fast algorithm for balanced sampling" (2006).
"""

from __future__ import annotations

import numpy as np

LANDING_UNITS = 12
# A unit is oversized if it exceeds this multiple of the mean size of the undecided units.
OVERSIZED_FACTOR = 4
# Weight of the size error (in mean unit sizes) relative to the count error in the landing phase.
SIZE_PRIORITY = 20
_ROUNDING_TOLERANCE = 1e-9


def run_flight_phase(
    inclusion_probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide all but ``LANDING_UNITS`` units, preserving both totals and each unit's expectation.

    Large units tend to be processed first, because the sizes of the remaining units limit how well
    the landing phase can balance the sample.
    """
    probs = inclusion_probs.astype(float)
    _resolve_oversized_units(probs, sizes, rng)
    undecided = _undecided_indices(probs)
    pending = undecided[
        np.argsort(sizes[undecided] * rng.random(len(undecided)) ** 2)
    ].tolist()
    active: list[int] = []
    while len(active) + len(pending) > LANDING_UNITS:
        while len(active) < 3:
            active.append(pending.pop())
        size_a, size_b, size_c = sizes[active].tolist()
        # The cross product of the sizes with (1, 1, 1) spans the null space of both constraints.
        cross_product = (size_b - size_c, size_c - size_a, size_a - size_b)
        direction = np.array(cross_product if any(cross_product) else (1, -1, 0))
        probs[active] = _random_walk_step(probs[active], direction, rng)
        active = [unit for unit in active if 0 < probs[unit] < 1]
    return probs


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _resolve_oversized_units(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Resolve oversized units in place, largest first.

    Each step is offset across all other undecided units, since two alone could not absorb it.
    """
    while len(undecided := _undecided_indices(probs)) > LANDING_UNITS:
        unit_sizes = sizes[undecided]
        largest = sizes[undecided].argmax()
        if unit_sizes[largest] <= OVERSIZED_FACTOR * unit_sizes.mean():
            return
        constraints = np.stack(
            [unit_sizes / unit_sizes[largest], np.ones(len(undecided))]
        )
        weighted = constraints * probs[undecided] * (1 - probs[undecided])
        direction = (
            -np.linalg.solve(weighted @ constraints.T, constraints[:, largest])
            @ weighted
        )
        direction[largest] += 1
        if direction[largest] < 1e-6:
            return
        probs[undecided] = _random_walk_step(probs[undecided], direction, rng)


def _random_walk_step(
    probs: np.ndarray, direction: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Step forward or backward to a face of the cube, with zero expected displacement."""
    upper_rate = direction / (1 - probs)
    lower_rate = -direction / probs
    forward = 1 / np.maximum(upper_rate, lower_rate).max()
    backward = -1 / np.minimum(upper_rate, lower_rate).min()
    updated = probs + direction * (
        forward if rng.random() * (forward + backward) < backward else -backward
    )
    return np.where(
        np.abs(updated - np.rint(updated)) < _ROUNDING_TOLERANCE,
        np.rint(updated),
        updated,
    )


def land(inclusion_probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the few undecided units to the best-balanced vertex, taking the first on ties."""
    undecided = _undecided_indices(inclusion_probs)
    if not len(undecided):
        return inclusion_probs
    vertices = (
        np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    deltas = vertices - inclusion_probs[undecided]
    size_error = deltas @ sizes[undecided] / max(sizes[undecided].mean(), 1)
    rounded = inclusion_probs.copy()
    rounded[undecided] = vertices[
        np.hypot(SIZE_PRIORITY * size_error, deltas.sum(axis=1)).argmin()
    ]
    return rounded
