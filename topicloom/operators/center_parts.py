"""Exact search over large centres that tasks read from shared storage instead of the driver.

The centres are split by term into partitions of bounded size. Each partition separates a term's few
heavy entries from its many light ones. A task processes its vectors in chunks and scans the
partitions twice per chunk. The first pass uses the heavy entries to prune every centre that could
not be nearest whatever its light entries add, which leaves a single candidate for most vectors. The
second pass looks up light entries for the candidates only. As a result, the number of products per
vector does not grow in proportion to the number of centres that contain its terms.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from topicloom.functions.scores import DECIMALS
from topicloom.operators.center_index import (
    CenterIndex,
    to_cosine_distances,
    find_sorted,
)
from topicloom.operators.sparse_rows import (
    SparseRows,
    stable_sort_with_indices,
    run_starts,
    expand_ranges,
    sum_by_key,
)
from topicloom.operators.vectors import VECTOR_COLUMNS, Step, extended_schema
from topicloom.sources import files
from topicloom.sources.named_files import arrow_can_open
from topicloom.sources.task_copies import map_with_local_copy
from topicloom.workspace import SizedDataFrame, snapshot

# Target number of centre entries per partition, and of vector entries per chunk.
PART_ENTRIES = 2**19
CHUNK_ENTRIES = 2**21
# A chunk is also flushed at this size, which includes pass-through columns.
CHUNK_BYTES = 64 * 1024 * 1024
# Buffered candidates are scored once they require this many lookups.
LOOKUPS_AT_ONCE = 2**23
# All entries of a term are in one partition, which limits the number of centres.
MAX_CENTERS = 2**16
# An entry is heavy if it is in its term's top HEAVY_PER_TERM or exceeds HEAVY_WEIGHT.
HEAVY_PER_TERM = 4
HEAVY_WEIGHT = 0.04
# A term that is heavy in at least this fraction of the centres is treated as heavy in all.
COMMON_TERM_FRACTION = 0.25

# Arrays stored per partition. A term's ``spread`` is the range of its light weights, including 0.
_ARRAY_DTYPES = {
    "term_ids": np.int64,
    "spread": np.float64,
    "heavy_starts": np.int64,
    "heavy_cells": np.int64,
    "heavy_weights": np.float64,
    "light_cells": np.int64,
    "light_weights": np.float64,
}


class PartitionedCenters:
    """Centres partitioned by term and written to a scratch directory, exposed as ``stored``.

    ``unit`` holds the entries of the normalized centres, and ``cluster_ids`` their sorted ids.
    """

    def __init__(self, unit: SizedDataFrame, cluster_ids: np.ndarray):
        def build_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                entries = (
                    column.to_numpy()
                    for column in pa.Table.from_batches(batches).columns
                )
                yield _serialize_index(CenterIndex.of(cluster_ids, *entries))

        spark = unit.frame.sparkSession
        entries = unit.frame["cluster_id", "term_id", "weight"]
        by_term = entries.repartition(math.ceil(unit.rows / PART_ENTRIES), "term_id")
        self.stored = snapshot(
            by_term.mapInArrow(
                build_partition, " binary, ".join(_ARRAY_DTYPES) + " binary"
            )
        )
        file_names = sorted(
            path.rpartition("/")[2] for path in self.stored.frame.inputFiles()
        )
        self._folder = _PartitionReader(
            files.address(spark, self.stored.scratch), file_names, cluster_ids
        )
        self._is_reachable = arrow_can_open(self._folder.address)

    def nearest(self, vectors: DataFrame, kept: list[str]) -> DataFrame:
        """Return ``(kept, cluster_id, distance)``; the last two are null for empty vectors."""
        schema = extended_schema(vectors, kept, "cluster_id long, distance double")
        vectors = vectors.select(*dict.fromkeys(kept + VECTOR_COLUMNS))
        return self._map(vectors, partial(_make_nearest_step, kept=kept), schema)

    def step(self, kept: list[str]) -> Step | None:
        """Return ``nearest`` as a batch step, or None if PyArrow cannot read the partitions."""
        return _make_nearest_step(self._folder, kept) if self._is_reachable else None

    def partial_sums(self, vectors: DataFrame) -> DataFrame:
        """Sum each chunk's vectors by nearest centre, as ``(cluster_id, term_id, weight)``.

        Rows with a null ``term_id`` hold the vector counts. Input vectors must be non-empty.
        """
        schema = "cluster_id long, term_id long, weight double"
        return self._map(vectors.select(*VECTOR_COLUMNS), _make_sums_step, schema)

    def _map(
        self,
        vectors: DataFrame,
        make_step: Callable[[_PartitionReader], Step],
        schema: str | StructType,
    ) -> DataFrame:
        """Run a step on the partitions in place, or else on a task-local copy read by Spark."""
        reader = self._folder
        if self._is_reachable:
            return vectors.mapInArrow(make_step(reader), schema)

        def run_on_local_copy(
            address: str, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return make_step(reader._replace(address=address))(batches)

        return map_with_local_copy(
            vectors, self.stored.scratch, run_on_local_copy, schema
        )


def _make_nearest_step(folder: _PartitionReader, kept: list[str]) -> Step:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches):
            rows = SparseRows.of(chunk)
            columns, distance = _ChunkSearch(folder, rows).nearest()
            is_empty = rows.mass() == 0
            results = [
                pa.array(values, mask=is_empty)
                for values in (folder.cluster_ids[columns], distance)
            ]
            yield pa.record_batch(chunk.select(kept).columns + results, names)

    names = [*kept, "cluster_id", "distance"]
    return assign


def _make_sums_step(folder: _PartitionReader) -> Step:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches):
            yield from _ChunkSearch(folder, SparseRows.of(chunk)).sums()

    return compute_partial_sums


def _serialize_index(index: CenterIndex) -> pa.RecordBatch:
    starts = index.starts[:-1]
    magnitudes = np.abs(index.weights)
    rows = index.cells // index.k
    # Weights of a unit centre never exceed 1, so a single sort key orders by term, then by weight.
    heaviest_first = np.argsort(2.0 * rows - magnitudes)
    is_heavy = magnitudes > HEAVY_WEIGHT
    is_heavy |= (np.bincount(rows, is_heavy) >= COMMON_TERM_FRACTION * index.k)[rows]
    is_heavy[heaviest_first[np.arange(len(rows)) - starts[rows] < HEAVY_PER_TERM]] = (
        True
    )
    light_weights = np.where(is_heavy, 0.0, index.weights)
    max_light = np.maximum.reduceat(light_weights, starts)
    min_light = np.minimum.reduceat(light_weights, starts)
    arrays = {
        "term_ids": index.term_ids,
        "spread": max_light.clip(min=0) - min_light.clip(max=0),
        "heavy_starts": np.concatenate([[0], np.cumsum(is_heavy)])[index.starts],
        "heavy_cells": index.cells[is_heavy],
        "heavy_weights": index.weights[is_heavy],
        "light_cells": index.cells[~is_heavy],
        "light_weights": index.weights[~is_heavy],
    }
    return pa.record_batch(
        {
            name: [arrays[name].astype(_ARRAY_DTYPES[name]).tobytes()]
            for name in _ARRAY_DTYPES
        }
    )


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches of vectors until they reach ``CHUNK_ENTRIES`` or ``CHUNK_BYTES``."""
    buffer, n_entries, n_bytes = [], 0, 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_entries = n_entries + len(batch["term_ids"].flatten())
        n_bytes = n_bytes + batch.nbytes
        if n_entries >= CHUNK_ENTRIES or n_bytes >= CHUNK_BYTES:
            chunk = pa.concat_batches(buffer)
            buffer = []
            n_entries = 0
            n_bytes = 0
            yield chunk
    if buffer:
        yield pa.concat_batches(buffer)


class _PartitionReader(NamedTuple):
    """Reads the stored centre partitions from a task. Each non-empty file holds one partition."""

    address: str
    names: list[str]
    cluster_ids: np.ndarray

    def read(self, *array_names: str) -> Iterator[list[np.ndarray]]:
        """Yield the requested arrays, one partition at a time."""
        filesystem, path = FileSystem.from_uri(self.address)
        for file_name in self.names:
            with pq.ParquetFile(f"{path}/{file_name}", filesystem=filesystem) as file:
                table = file.read(array_names, use_threads=False)
            if len(table):
                yield [
                    np.frombuffer(table[name][0].as_buffer(), _ARRAY_DTYPES[name])
                    for name in array_names
                ]


class _ChunkSearch:
    """Nearest-centre search for one chunk, with its terms remapped to indices into ``term_ids``."""

    def __init__(self, folder: _PartitionReader, vectors: SparseRows):
        self.folder = folder
        self.k = len(folder.cluster_ids)
        sorted_terms, self.by_term = stable_sort_with_indices(vectors.term_ids)
        starts = run_starts(sorted_terms)
        self.term_ids = sorted_terms[starts]
        self.term_starts = np.append(starts, len(sorted_terms))
        term_idx = np.empty(len(sorted_terms), np.int64)
        term_idx[self.by_term] = np.repeat(
            np.arange(len(starts)), np.diff(self.term_starts)
        )
        self.vectors = vectors._replace(term_ids=term_idx)

    def nearest(self, needs_distance: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Return the column of each vector's nearest centre and the distance to it.

        The distances are only valid if ``needs_distance`` is true.
        """
        columns = np.zeros(self.vectors.n_rows, np.int64)
        distance = np.ones(self.vectors.n_rows)
        for rows, candidates, similarity in self._candidates():
            counts = np.bincount(rows, minlength=self.vectors.n_rows)
            starts = np.cumsum(counts) - counts
            counts_to_score = (
                counts if needs_distance else np.where(counts > 1, counts, 0)
            )
            self._add_light_products(starts, counts_to_score, candidates, similarity)
            pair_distances = to_cosine_distances(similarity)
            starts = starts[counts > 0]
            distance[rows[starts]] = np.minimum.reduceat(pair_distances, starts)
            tied_columns = np.where(pair_distances > distance[rows], self.k, candidates)
            columns[rows[starts]] = np.minimum.reduceat(tied_columns, starts)
        return columns, distance

    def sums(self) -> Iterator[pa.RecordBatch]:
        """Yield the number of vectors assigned to each centre, followed by their sums."""
        names = ["cluster_id", "term_id", "weight"]
        ids = self.folder.cluster_ids
        columns, _ = self.nearest(needs_distance=False)
        unique_columns, sizes = np.unique(columns, return_counts=True)
        yield pa.record_batch(
            [
                ids[unique_columns],
                pa.nulls(len(unique_columns), pa.int64()),
                sizes * 1.0,
            ],
            names,
        )
        cells = self.vectors.term_ids * self.k + columns[self.vectors.rows]
        cells, totals = sum_by_key(cells, self.vectors.weights)
        yield pa.record_batch(
            [ids[cells % self.k], self.term_ids[cells // self.k], totals], names
        )

    def _heavy_entries(self) -> tuple[CenterIndex, np.ndarray]:
        """The heavy entries of the chunk's terms, and the spread of each term."""
        ids = self.folder.cluster_ids
        spread = np.zeros(len(self.term_ids))
        entries = []
        array_names = (
            "spread",
            "term_ids",
            "heavy_starts",
            "heavy_cells",
            "heavy_weights",
        )
        for partition_spread, *partition in self.folder.read(*array_names):
            partition = CenterIndex(ids, *partition)
            term_idx, rows = self._shared_terms(partition.term_ids)
            source_idx, columns, weights = partition.entries(rows)
            entries.append((columns, term_idx[source_idx], weights))
            spread[term_idx] = partition_spread[rows]
        return (
            CenterIndex.of(np.arange(self.k), *map(np.concatenate, zip(*entries))),
            spread,
        )

    def _candidates(self) -> Iterator[Iterator[np.ndarray]]:
        """Yield batches of vector rows, candidate columns and similarities over heavy entries."""
        vectors, (heavy_index, spread) = self.vectors, self._heavy_entries()
        margin = vectors.total(np.abs(vectors.weights) * spread[vectors.term_ids])
        margin += 2 * 10.0**-DECIMALS
        sizes = np.bincount(vectors.rows, minlength=vectors.n_rows)
        buffer = []
        n_lookups = 0
        is_indexed = np.bincount(heavy_index.term_ids, minlength=len(self.term_ids))
        has_no_overlap = vectors.total(is_indexed[vectors.term_ids]) == 0
        for rows, block in heavy_index.similarities(vectors):
            is_candidate = block >= (block.max(axis=1) - margin[rows])[:, None]
            # A vector that shares no term with any centre ties with all, so keep only the first.
            is_candidate[has_no_overlap[rows], 1:] = False
            cells = np.flatnonzero(is_candidate)
            row, column = np.divmod(cells, self.k)
            buffer.append((rows.start + row, column, block.take(cells)))
            n_lookups += sizes[rows][row].sum()
            if n_lookups >= LOOKUPS_AT_ONCE or rows.stop == vectors.n_rows:
                yield map(np.concatenate, zip(*buffer))
                buffer, n_lookups = [], 0

    def _add_light_products(
        self,
        starts: np.ndarray,
        counts: np.ndarray,
        columns: np.ndarray,
        similarity: np.ndarray,
    ) -> None:
        """Add the light entries' contributions to ``similarity`` in place.

        For vector ``i``, this updates the ``counts[i]`` candidates beginning at ``starts[i]``.
        """
        partitions = self.folder.read("term_ids", "light_cells", "light_weights")
        for term_ids, cells, weights in partitions:
            term_idx, term_rows = self._shared_terms(term_ids)
            term, positions = expand_ranges(
                self.term_starts[term_idx], self.term_starts[term_idx + 1]
            )
            vector_entries = self.by_term[positions]
            rows = self.vectors.rows[vector_entries]
            entry, pair = expand_ranges(starts[rows], starts[rows] + counts[rows])
            cell_idx = find_sorted(
                cells, term_rows[term][entry] * self.k + columns[pair]
            )
            entry, pair, cell_idx = (
                values[cell_idx >= 0] for values in (entry, pair, cell_idx)
            )
            np.add.at(
                similarity,
                pair,
                self.vectors.weights[vector_entries[entry]] * weights[cell_idx],
            )

    def _shared_terms(
        self, partition_terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk indices and partition indices of the terms present in both."""
        term_idx = find_sorted(self.term_ids, partition_terms)
        return term_idx[term_idx >= 0], np.flatnonzero(term_idx >= 0)
