"""NumPy representation of the sparse vectors in an Arrow batch, for use inside a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate half-open ranges, returning each element's range index and its value."""
    sizes = ends - starts
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + (ends - np.cumsum(sizes))[range_idx]


def stable_sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort integer keys, returning the sorted keys and their original indices."""
    index_bits = len(keys).bit_length()
    if not len(keys) or keys.min() < 0 or int(keys.max()) >> (63 - index_bits):
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting keys with their indices packed into the low bits is several times faster than ``argsort``.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal integers."""
    return np.flatnonzero(np.diff(sorted_keys, prepend=sorted_keys[:1] - 1))


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct integer keys and the sum of the values for each."""
    sorted_keys, order = stable_sort_with_indices(keys)
    starts = run_starts(sorted_keys)
    return sorted_keys[starts], np.add.reduceat(values[order], starts)


class SparseRows(NamedTuple):
    """Sparse vectors in coordinate (COO) format: parallel arrays of entries, sorted by ``rows``."""

    n_rows: int
    rows: np.ndarray
    term_ids: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> SparseRows:
        term_ids = batch.column("term_ids")
        weights = batch.column("weights")
        rows = np.repeat(np.arange(batch.num_rows), term_ids.value_lengths().to_numpy())
        return cls(
            batch.num_rows,
            rows,
            term_ids.flatten().to_numpy(),
            weights.flatten().to_numpy(),
        )

    def to_lists(self) -> tuple[pa.ListArray, pa.ListArray]:
        """Return ``term_ids`` and ``weights`` as Arrow list arrays."""
        offsets = pa.array(
            np.searchsorted(self.rows, np.arange(self.n_rows + 1)), pa.int32()
        )
        return (
            pa.ListArray.from_arrays(offsets, self.term_ids),
            pa.ListArray.from_arrays(offsets, self.weights),
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-entry ``values`` for each vector."""
        return np.bincount(self.rows, values, self.n_rows).astype(float)

    def mass(self) -> np.ndarray:
        """Return each vector's L1 norm, which is 0 for an empty vector."""
        return self.total(np.abs(self.weights))

    def only(self, kept: np.ndarray) -> SparseRows:
        """Filter the entries by the boolean mask ``kept``, preserving the number of vectors."""
        return SparseRows(
            self.n_rows, self.rows[kept], self.term_ids[kept], self.weights[kept]
        )

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the vectors at the given row indices, which may repeat."""
        output_rows, entry_idx = expand_ranges(
            np.searchsorted(self.rows, indices), np.searchsorted(self.rows, indices + 1)
        )
        return SparseRows(
            len(indices), output_rows, self.term_ids[entry_idx], self.weights[entry_idx]
        )
