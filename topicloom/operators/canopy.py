"""Canopy clustering (McCallum, Nigam and Ungar, 2000), which determines the number of clusters.

The centres are a maximal independent set of the graph connecting vectors within the tight distance.
Each vector has a random priority and becomes a centre unless an earlier centre is within that
distance. The full graph is never materialized. Each wave takes the next uncovered vectors in
priority order, finds the edges among them and selects centres in parallel. A single pass then drops
all vectors covered by those centres. High-degree vectors are covered early, so each wave can be
much larger than the last and still find only a few edges per vector. The result does not depend on
the wave sizes.

The number of centres depends on the data, so they are searched through ``center_tiles``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.operators import independent_set
from topicloom.operators.center_index import (
    CenterIndex,
    cells_within,
    to_cosine_distances,
)
from topicloom.operators.center_tiles import max_broadcast_entries, search_centers
from topicloom.operators.kmeans import cluster_means
from topicloom.operators.nearest import Centers, find_nearest_centers
from topicloom.operators.sparse_rows import (
    SparseRows,
    stable_sort_with_indices,
    run_starts,
    expand_ranges,
    sum_by_key,
)
from topicloom.operators.vectors import VECTOR_COLUMNS, has_vector, explode_vectors
from topicloom.workspace import SizedDataFrame, measure_size, scratch_scope, snapshot

# Factor by which the priority range grows from one wave to the next.
WAVE_GROWTH_FACTOR = 16
# Approximate number of member vector entries that a task sums at once.
ENTRY_BATCH_SIZE = 2**18
# Number of (vector, canopy) pairs buffered before summing. Larger values emit fewer rows.
PAIR_BATCH_SIZE = 2**23
_COVER_SCHEMA = (
    "key long, cluster_id long, term_id long, weight double, n_canopies long"
)
_COVER_COLUMNS = _COVER_SCHEMA.split()[::2]


@dataclass(frozen=True)
class CanopySettings:
    """A vector belongs to every centre within ``loose``; centres are at least ``tight`` apart.

    The first wave takes about ``wave_size`` vectors.
    """

    loose: float = 0.95
    tight: float = 0.9
    seed: int = 1
    wave_size: int = 1024

    def __post_init__(self):
        if not 0 < self.tight <= self.loose:
            raise ValueError("canopy distances must satisfy 0 < tight <= loose")
        if self.wave_size < 1:
            raise ValueError("a wave takes at least one vector")


def choose_centers(
    vectors: SizedDataFrame, key: str, settings: CanopySettings
) -> DataFrame:
    """Select centres from the output of ``store_vectors``, as ``key`` and vector columns."""
    uncovered = vectors.frame.filter(has_vector()).select(
        F.col(key).cast("long"), *VECTOR_COLUMNS
    )
    remaining = SizedDataFrame(
        uncovered.toDF("key", *VECTOR_COLUMNS),
        vectors.totals["usable"],
        vectors.size,
        {},
    )
    centers = remaining.frame.limit(0)
    fraction = settings.wave_size / max(remaining.rows, 1)
    while remaining.rows:
        is_last = fraction >= 1 or remaining.rows <= settings.wave_size
        max_priority = 2**63 - 1 if is_last else int(fraction * 2**64) - 2**63
        in_wave = _random_priority("key", settings) <= max_priority
        with scratch_scope() as scope:
            wave = snapshot(remaining.frame.filter(in_wave)).frame
            new_centers = scope.keep(snapshot(_select_wave_centers(wave, settings)))
            next_remaining = remaining.frame.filter(~in_wave)
            if new_centers.rows and not is_last:
                next_remaining = _filter_uncovered(
                    next_remaining, new_centers.frame, settings.tight
                )
            next_remaining = scope.keep(snapshot(next_remaining))
        remaining.discard()
        centers = centers.union(new_centers.frame)
        remaining = next_remaining
        fraction = fraction * WAVE_GROWTH_FACTOR
    remaining.discard()
    return centers


def _random_priority(key: str, settings: CanopySettings) -> Column:
    return F.xxhash64(key, F.lit(settings.seed))


def _to_center_entries(vectors: DataFrame) -> SizedDataFrame:
    return measure_size(explode_vectors(vectors, F.col("key").alias("cluster_id")))


def _select_wave_centers(wave: DataFrame, settings: CanopySettings) -> DataFrame:
    """Return the vectors that are not covered by an earlier centre in the same wave."""
    search = partial(_find_close_pairs, tight=settings.tight)
    schema = "earlier long, later long"
    earlier_rank, later_rank = (
        F.array(_random_priority(name, settings), name) for name in ("earlier", "later")
    )
    edges = search_centers(
        wave,
        ["key"],
        _to_center_entries(wave),
        search,
        schema,
        lambda pairs: pairs.filter(earlier_rank < later_rank),
    )
    covered = independent_set.left_out(edges)
    return wave.join(covered.toDF("key"), "key", "anti")


def _find_close_pairs(
    index: CenterIndex, batch: pa.RecordBatch, tight: float
) -> Iterator[pa.RecordBatch]:
    for rows, block in index.similarities(SparseRows.of(batch)):
        row, column = cells_within(block, tight)
        later = batch["key"].take(rows.start + row)
        yield pa.record_batch({"earlier": index.cluster_ids[column], "later": later})


def _filter_uncovered(
    vectors: DataFrame, centers: DataFrame, tight: float
) -> DataFrame:
    entries = _to_center_entries(centers)
    if entries.rows <= max_broadcast_entries(vectors):
        with_distance = Centers(entries).nearest(vectors, ["key"], carry=VECTOR_COLUMNS)
    else:
        with_distance = vectors.join(
            find_nearest_centers(vectors, ["key"], entries), "key"
        )
    return with_distance.filter(F.col("distance") >= tight).select(
        "key", *VECTOR_COLUMNS
    )


@dataclass(frozen=True)
class Canopies:
    """``coverage`` has each vector's key, nearest ``cluster_id``, ``distance`` and ``n_canopies``.

    ``means`` has the mean vector of each canopy, for use as initial k-means centres.
    """

    coverage: DataFrame
    means: DataFrame


def find_canopies(
    vectors: SizedDataFrame, key: str, settings: CanopySettings
) -> Canopies:
    """Run canopy clustering on the output of ``store_vectors``. Keys must be integers."""
    usable = vectors.frame.filter(has_vector()).select(
        F.col(key).cast("long").alias("key"), *VECTOR_COLUMNS
    )
    centers = choose_centers(vectors, key, settings)
    entries = _to_center_entries(centers)
    assign = partial(_assign_canopies, loose=settings.loose)
    results = search_centers(
        usable, ["key"], entries, assign, _COVER_SCHEMA, _added_up, in_chunks=True
    ).frame

    nearest = F.min(F.struct("weight", "cluster_id"))
    by_vector = results.dropna(subset="key").groupBy(F.col("key").alias(key))
    coverage = by_vector.agg(
        nearest["cluster_id"].alias("cluster_id"),
        nearest["weight"].alias("distance"),
        F.sum("n_canopies").alias("n_canopies"),
    )
    sums = results.filter(F.col("key").isNull()).drop("key", "n_canopies")
    return Canopies(coverage, cluster_means(sums, centers.count()))


def _added_up(parts: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("weight", "n_canopies"))
    return parts.groupBy("key", "cluster_id", "term_id").agg(*totals)


def _assign_canopies(
    index: CenterIndex, batch: pa.RecordBatch, loose: float
) -> Iterator[pa.RecordBatch]:
    """Yield assignments and partial sums without emitting a row per (vector, canopy) pair.

    A row with a ``key`` gives that vector's nearest canopy, with the distance in ``weight``. Rows
    with a null key are partial aggregates of the canopies' ``cluster_sums_with_counts``.
    """
    vectors = SparseRows.of(batch)
    buffer = []
    n_pairs = 0
    for rows, block in index.similarities(vectors):
        row, column = cells_within(block, loose)
        pair_distances = to_cosine_distances(block[row, column])
        starts = run_starts(row)
        distance = np.minimum.reduceat(pair_distances, starts)
        counts = np.diff(starts, append=len(row))
        tied_columns = np.where(
            pair_distances > np.repeat(distance, counts), index.k, column
        )
        nearest = index.cluster_ids[np.minimum.reduceat(tied_columns, starts)]
        buffer.append(
            (rows.start + row[starts], nearest, distance, counts, np.int32(column))
        )
        n_pairs += len(row)
        if n_pairs >= PAIR_BATCH_SIZE or rows.stop == len(batch):
            members, nearest, distance, counts, columns = map(
                np.concatenate, zip(*buffer)
            )
            keys = batch["key"].take(members)
            buffer = []
            n_pairs = 0
            yield _build_cover_batch(
                key=keys, cluster_id=nearest, weight=distance, n_canopies=counts
            )
            yield from _sum_member_vectors(
                vectors.take(members), counts, columns, index.cluster_ids
            )


def _sum_member_vectors(
    members: SparseRows, counts: np.ndarray, columns: np.ndarray, ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the member count and vector sum of each canopy.

    ``columns`` concatenates the canopies of all members, with ``counts[i]`` for member ``i``.
    Entries are summed in term order, so a sum is rarely split across batches.
    """
    sizes = np.bincount(columns, minlength=len(ids))
    stops = np.cumsum(counts)
    yield _build_cover_batch(
        cluster_id=ids[sizes > 0], weight=sizes[sizes > 0].astype(float)
    )
    sorted_terms, term_order = stable_sort_with_indices(members.term_ids)
    terms = sorted_terms[run_starts(sorted_terms)]
    split_points = run_starts(
        np.cumsum(counts[members.rows[term_order]]) // ENTRY_BATCH_SIZE
    )[1:]
    for batch_idx in np.split(term_order, split_points):
        rows = members.rows[batch_idx]
        term_idx = np.searchsorted(terms, members.term_ids[batch_idx])
        entry, pair = expand_ranges(stops[rows] - counts[rows], stops[rows])
        cells, sums = sum_by_key(
            term_idx[entry] * len(ids) + columns[pair],
            members.weights[batch_idx][entry],
        )
        term_row, column = np.divmod(cells, len(ids))
        yield _build_cover_batch(
            cluster_id=ids[column], term_id=terms[term_row], weight=sums
        )


def _build_cover_batch(**arrays: np.ndarray | pa.Array) -> pa.RecordBatch:
    nulls = pa.nulls(len(arrays["weight"]), pa.int64())
    return pa.record_batch({name: arrays.get(name, nulls) for name in _COVER_COLUMNS})
