"""Permutation-based indexing: represent vectors by their nearest pivots (reference points).

Similar vectors rank the pivots in nearly the same order. See Amato and Savino, "Approximate
Similarity Search in Metric Spaces Using Inverted Files" (2008), and Tellez, Chavez and Navarro,
"Succinct Nearest Neighbor Search" (2013), on counting shared pivots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Maximum number of cosine similarities held in memory at once.
BLOCK_CELLS = 1 << 21


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scale first so that squaring very large or very small components can't overflow or underflow.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def select_diverse_pivots(candidates: np.ndarray, max_cosine: float) -> np.ndarray:
    """Greedily select unit vectors whose cosine with all earlier selections is below ``max_cosine``.

    Otherwise, a cluster of near duplicates would produce so many pivots that its members share none.
    """
    candidates, selected = candidates.astype(np.float32), np.ones(len(candidates), bool)
    for rows in _row_blocks(len(candidates), len(candidates)):
        for row, is_similar in enumerate(
            candidates[rows] @ candidates[: rows.stop].T >= max_cosine, rows.start
        ):
            selected[row] = not (is_similar[:row] & selected[:row]).any()
    return candidates[selected]


def pivot_permutations(
    vectors: np.ndarray, pivots: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices of the ``length`` nearest pivots for each unit vector, nearest first."""
    permutations = np.empty((len(vectors), length), np.int32)
    for rows in _row_blocks(len(vectors), len(pivots)):
        distances = -vectors[rows].astype(np.float32) @ pivots.T
        nearest = np.argpartition(distances, length - 1, axis=1)[:, :length]
        order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
        permutations[rows] = np.take_along_axis(nearest, order, axis=1)
    return permutations


def intersection_counts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the values that each row of ``left`` shares with each row of ``right``."""
    unique_values, inverse = np.unique(
        np.concatenate([left.ravel(), right.ravel()]), return_inverse=True
    )
    membership = np.zeros((len(unique_values), len(right)), np.uint8)
    membership[
        inverse[left.size :].reshape(right.shape), np.arange(len(right))[:, None]
    ] = 1
    counts = np.zeros((len(left), len(right)), np.uint8)
    for column in inverse[: left.size].reshape(left.shape).T:
        counts += membership[column]
    return counts


def _row_blocks(n_rows: int, n_columns: int) -> Iterator[slice]:
    step = max(BLOCK_CELLS // max(n_columns, 1), 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))
