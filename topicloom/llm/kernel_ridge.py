"""Numerical routines for Gaussian kernel ridge regression and isotonic calibration.

See Rahimi and Recht, "Random Features for Large-Scale Kernel Machines" (2007), and Zadrozny and
Elkan, "Transforming Classifier Scores into Accurate Multiclass Probability Estimates" (2002).
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class FourierFeatures(NamedTuple):
    """Random features whose inner products approximate ``exp(-|(x - y) / bandwidths|^2 / 2)``."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_frequencies: int, seed: int
    ) -> FourierFeatures:
        """Sample random frequencies. Each produces two features, a cosine and a sine."""
        normal = np.random.default_rng(seed).normal(
            size=(len(bandwidths), n_frequencies)
        )
        return cls(normal / bandwidths[:, None])

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1]

    def of(self, points: np.ndarray) -> np.ndarray:
        angles = points @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


def normal_equations(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the augmented matrix ``[Z'Z | Z'y]``, which can be summed across batches of rows."""
    return np.column_stack([features.T @ features, features.T @ targets])


def solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Return the weights that minimise squared error plus ``penalty`` times their squared norm."""
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def cross_validate(
    fold_equations: np.ndarray, penalties: Iterable[float]
) -> tuple[float, np.ndarray]:
    """Return the penalty with the lowest held-out squared error and its leave-one-fold-out weights.

    No second pass over the data is needed: up to a constant, the error of weights ``w`` on a fold
    is ``w'Z'Zw - 2w'Z'y``. Ties go to the smallest penalty.
    """
    total = fold_equations.sum(axis=0)
    weights_by_penalty = {
        penalty: np.array(
            [solve_ridge(total - fold, penalty) for fold in fold_equations]
        )
        for penalty in sorted(penalties)
    }

    def validation_error(penalty: float) -> float:
        folds = zip(fold_equations, weights_by_penalty[penalty])
        return sum(
            weights @ (fold[:, :-1] @ weights - 2 * fold[:, -1])
            for fold, weights in folds
        )

    best_penalty = min(weights_by_penalty, key=validation_error)
    return best_penalty, weights_by_penalty[best_penalty]


class Calibration(NamedTuple):
    """A non-decreasing, piecewise linear map from scores to rates, constant beyond its ends."""

    scores: np.ndarray
    rates: np.ndarray

    def of(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.rates)


def fit_isotonic(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> Calibration:
    """Fit an isotonic regression to the observed positive rates by pooling adjacent violators.

    ``scores`` must be in ascending order.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([positives, counts, np.ones(len(counts))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_positives, pooled_counts, pool_sizes = np.array(pools).T
    return Calibration(
        scores, np.repeat(pooled_positives / pooled_counts, pool_sizes.astype(int))
    )
