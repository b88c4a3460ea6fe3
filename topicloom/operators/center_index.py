"""NumPy routines for comparing a batch of vectors with broadcast centres inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from topicloom.functions.scores import DECIMALS
from topicloom.operators.sparse_rows import SparseRows, expand_ranges

# Number of cells per similarity block, sized to fit in the CPU cache.
BLOCK_CELLS = 2**17
# Maximum number of cells in the dense part of the centre matrix.
DENSE_CELLS = 2**22
# Approximate cost of one scatter-add, measured in multiplications of a dense matrix product.
SCATTER_COST = 400


def find_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in a sorted array of distinct integers, or -1 if absent."""
    if len(sorted_values) and int(sorted_values[-1]) - int(sorted_values[0]) < len(
        queries
    ):
        # For a narrow value range, a lookup table is cheaper than a binary search per query.
        table = np.full(sorted_values[-1] - sorted_values[0] + 1, -1)
        table[sorted_values - sorted_values[0]] = np.arange(len(sorted_values))
        clipped = queries.clip(sorted_values[0], sorted_values[-1])
        return np.where(clipped == queries, table[clipped - sorted_values[0]], -1)
    positions = np.searchsorted(sorted_values, queries)
    found = positions < len(sorted_values)
    found[found] = sorted_values[positions[found]] == queries[found]
    return np.where(found, positions, -1)


class CenterIndex(NamedTuple):
    """Centres as a sparse matrix with a row for each term and a column for each of ``k`` centres.

    Entries are sorted by flat cell index, ``row * k + column``. Each row begins at ``starts[row]``.
    """

    cluster_ids: np.ndarray
    term_ids: np.ndarray
    starts: np.ndarray
    cells: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        cluster_ids: np.ndarray,
        entry_cluster_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> CenterIndex:
        """Build an index without normalizing; each entry's id must be in sorted ``cluster_ids``."""
        term_ids, rows, sizes = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        cells = rows * len(cluster_ids) + np.searchsorted(
            cluster_ids, entry_cluster_ids
        )
        order = np.argsort(cells)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return cls(cluster_ids, term_ids, starts, cells[order], weights[order])

    @classmethod
    def of_unit_centers(
        cls, entry_cluster_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> CenterIndex:
        """Build an index of complete centres, L2-normalizing them and dropping zero vectors."""
        nonzero = weights * weights > 0
        entry_cluster_ids = entry_cluster_ids[nonzero]
        terms = terms[nonzero]
        weights = weights[nonzero]
        cluster_ids, columns = np.unique(entry_cluster_ids, return_inverse=True)
        norms = np.sqrt(np.bincount(columns, weights * weights))
        return cls.of(cluster_ids, entry_cluster_ids, terms, weights / norms[columns])

    @property
    def k(self) -> int:
        return len(self.cluster_ids)

    def weights_at(self, term_ids: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Look up the weight of each (term, column) pair, or 0 where there is no entry."""
        positions = find_sorted(
            self.cells, find_sorted(self.term_ids, term_ids) * self.k + columns
        )
        weights = np.zeros(len(positions))
        weights[positions >= 0] = self.weights[positions[positions >= 0]]
        return weights

    def locate(self, vectors: SparseRows) -> tuple[SparseRows, np.ndarray]:
        """Return the vector entries whose term is in the index, and the matrix row of each."""
        term_rows = find_sorted(self.term_ids, vectors.term_ids)
        return vectors.only(term_rows >= 0), term_rows[term_rows >= 0]

    def entries(
        self, term_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into ``term_rows``, column and weight of every entry in those rows."""
        source_idx, positions = expand_ranges(
            self.starts[term_rows], self.starts[term_rows + 1]
        )
        return (
            source_idx,
            self.cells[positions] - (term_rows * self.k)[source_idx],
            self.weights[positions],
        )

    def similarities(self, vectors: SparseRows) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of the vectors together with their dot products with every centre.

        The few terms shared by many vectors and many centres use a dense matrix product.
        The rest are scatter-added to only the centres that contain them.
        """
        (n_rows, rows, _, weights), term_rows = self.locate(vectors)
        dense, dense_rows = self._dense_part(term_rows, n_rows)
        step = max(1, BLOCK_CELLS // max(dense.shape))
        for start in range(0, n_rows, step):
            stop = min(start + step, n_rows)
            entry_idx = np.arange(*np.searchsorted(rows, [start, stop]))
            common = entry_idx[dense_rows[entry_idx] >= 0]
            rare = entry_idx[dense_rows[entry_idx] < 0]
            dense_vectors = np.zeros((stop - start, len(dense)))
            dense_vectors[rows[common] - start, dense_rows[common]] = weights[common]
            block = dense_vectors @ dense
            source_idx, columns, center_weights = self.entries(term_rows[rare])
            cells = ((rows[rare] - start) * self.k)[source_idx] + columns
            np.add.at(
                block.reshape(-1), cells, weights[rare][source_idx] * center_weights
            )
            yield slice(start, stop), block

    def _dense_part(
        self, term_rows: np.ndarray, n_vectors: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a dense matrix of the costliest rows, and each term row's index in it, or -1."""
        unique_rows, counts = np.unique(term_rows, return_counts=True)
        n_additions = counts * (self.starts[unique_rows + 1] - self.starts[unique_rows])
        costliest = np.argsort(-n_additions)[: DENSE_CELLS // self.k]
        selected = np.sort(
            unique_rows[
                costliest[n_additions[costliest] * SCATTER_COST > n_vectors * self.k]
            ]
        )
        dense = np.zeros((len(selected), self.k))
        source_idx, columns, weights = self.entries(selected)
        dense[source_idx, columns] = weights
        return dense, find_sorted(selected, term_rows)

    def nearest(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the column of each vector's nearest centre and the distance to it."""
        columns = np.zeros(vectors.n_rows, np.int64)
        distance = np.ones(vectors.n_rows)
        for rows, block in self.similarities(vectors):
            columns[rows], distance[rows] = find_nearest_columns(block)
        return columns, distance


def to_cosine_distances(similarities: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to rounded cosine distances."""
    return np.abs(np.round(1 - similarities, DECIMALS))


def cells_within(block: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and columns of cells whose rounded distance is below ``threshold``.

    Cells are prefiltered so that only plausible matches are rounded.
    """
    cells = np.flatnonzero(block > 1 - threshold - 10.0**-DECIMALS)
    return np.divmod(
        cells[to_cosine_distances(block.take(cells)) < threshold], block.shape[1]
    )


def find_nearest_columns(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first column with the minimum rounded distance, and that distance."""
    max_similarity = block.max(axis=1)
    distance = to_cosine_distances(max_similarity)
    tie_threshold = np.minimum(max_similarity, 1 - distance - 0.5 * 10.0**-DECIMALS)
    return (block >= tie_threshold[:, None]).argmax(axis=1), distance
