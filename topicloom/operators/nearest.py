"""Exact cosine similarity search of vectors against cluster centers of any size.

Centers within the broadcast limit are broadcast, so a search is a map with no shuffle. Larger
centers are also searched map-side, with each task reading them directly (see ``center_parts``).

The remaining code is a fallback for more centers than ``center_parts`` supports, or a very low
broadcast limit. If there are too many centers to broadcast, they are split into shards that are
broadcast and searched one at a time. If the centers have too many entries, only their few thousand
largest weights are broadcast. The pruned weights can change a similarity only slightly, which
leaves at most a few candidates per vector. A join then computes their exact similarities. Vectors
with too many candidates are flagged ``is_crowded`` and compared with the full centers in
``center_tiles``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.functions.scores import DECIMALS, cosine_distance
from topicloom.operators.center_index import CenterIndex, find_nearest_columns
from topicloom.operators.center_parts import MAX_CENTERS, PartitionedCenters
from topicloom.operators.center_tiles import max_broadcast_entries, search_centers
from topicloom.operators.champions import ChampionLists, assign_by_champion_lists
from topicloom.operators.layout import join_lookup
from topicloom.operators.sparse_rows import SparseRows
from topicloom.operators.vectors import (
    VECTOR_COLUMNS,
    Step,
    extended_schema,
    has_vector,
    explode_vectors,
)
from topicloom.workspace import SizedDataFrame, snapshot

# Centers with at most this many entries in total aren't worth partitioning.
FEW_ENTRIES = 2**18
# Shards are sized to hold this many entries per center. With only a few hundred, the pruned
# weights are so large that hardly any center can be ruled out.
ENTRIES_PER_CENTER = 4096
# Ratio between consecutive log-scale weight buckets, used to choose the pruning threshold.
WEIGHT_STEP = 1.1
# A vector with more candidates than this is flagged ``is_crowded`` and gets a full search.
MAX_CANDIDATES = 16

# Screening result for a vector: its candidates, their partial similarities, and the products still
# to be computed (the three parallel ``open_*`` arrays). If ``is_crowded``, all products are pending.
_SCREENED_SCHEMA = (
    "is_crowded boolean, candidates array<long>, similarities array<double>, "
    "open_clusters array<long>, open_terms array<long>, open_weights array<double>"
)


@dataclass(frozen=True)
class _CenterShard:
    """A subset of the centers. Entries pruned from ``index`` have a magnitude of at most ``floor``."""

    entries: SizedDataFrame
    index: Broadcast
    floor: float


def center_lengths(entries: DataFrame) -> SizedDataFrame:
    """Return ``(cluster_id, length)`` for each center with a nonzero L2 norm."""
    sum_of_squares = F.sum(F.col("weight") * F.col("weight"))
    lengths = entries.groupBy("cluster_id").agg(F.sqrt(sum_of_squares).alias("length"))
    return snapshot(lengths.filter(F.col("length") > 0), first=F.min("cluster_id"))


def normalize_centers(entries: DataFrame, lengths: SizedDataFrame) -> DataFrame:
    """Scale the centers listed in ``lengths`` to unit length and return their entries."""
    normalized_weight = F.col("weight") / F.col("length")
    return (
        join_lookup(entries, lengths, ["cluster_id"])
        .withColumn("weight", normalized_weight)
        .drop("length")
    )


def reduce_to_nearest(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Reduce ``(keys, cluster_id, similarity)`` to the nearest center, breaking ties by lowest id."""
    return _select_min_distance(
        pairs.withColumn("distance", cosine_distance(F.col("similarity"))), keys
    )


def _select_min_distance(distances: DataFrame, keys: list[str]) -> DataFrame:
    best = distances.groupBy(*keys).agg(
        F.min(F.struct("distance", "cluster_id")).alias("best")
    )
    return best.select(*keys, "best.cluster_id", "best.distance")


def cluster_sums_with_counts(members: DataFrame, *group_cols: str) -> DataFrame:
    """Sum each cluster's vectors into ``(group_cols, cluster_id, term_id, weight)`` rows.

    An extra row with a null ``term_id`` holds the member count, so one shuffle computes both.
    """
    with_count = members.withColumn("weights", F.concat("weights", F.array(F.lit(1.0))))
    entries = explode_vectors(with_count, *group_cols, "cluster_id")
    return entries.groupBy(*group_cols, "cluster_id", "term_id").agg(
        F.sum("weight").alias("weight")
    )


def find_nearest_centers(
    vectors: DataFrame, keys: list[str], unit: SizedDataFrame
) -> DataFrame:
    """Return ``(keys, cluster_id, distance)`` for materialized vectors and any number of unit centers."""
    schema = extended_schema(vectors, keys, "cluster_id long, distance double")
    vectors = vectors.select(*keys, *VECTOR_COLUMNS)
    search = partial(_nearest_in_batch, keys=keys)
    return _select_min_distance(
        search_centers(vectors, keys, unit, search, schema).frame, keys
    )


def _nearest_in_batch(
    index: CenterIndex, batch: pa.RecordBatch, keys: list[str]
) -> Iterator[pa.RecordBatch]:
    nearest_idx, distance = index.nearest(SparseRows.of(batch))
    arrays = [*batch.select(keys).columns, index.cluster_ids[nearest_idx], distance]
    yield pa.record_batch(arrays, [*keys, "cluster_id", "distance"])


def collect_center_index(entries: DataFrame) -> CenterIndex:
    """Collect and index centers that are known to fit within ``max_broadcast_entries``."""
    return CenterIndex.of_unit_centers(*_as_arrays(entries))


class Centers:
    """Searchable cluster centers, built from ``(cluster_id, term_id, weight)`` rows.

    Centers need not be normalized. Zero-length centers never match and are excluded from ``count``.
    In every search, ``keys`` identify a row of ``vectors`` and ``carry`` lists pass-through columns.
    With ``off_driver``, at most ``FEW_ENTRIES`` entries are broadcast, even if more would fit. Use it
    for centers that grow with the corpus, such as those of a k-means iteration or a retrained model.
    """

    def __init__(self, entries: SizedDataFrame, off_driver: bool = False):
        self.entries = entries
        self._spark = entries.frame.sparkSession
        self._capacity = max_broadcast_entries(entries.frame)
        self._whole: Broadcast | None = None
        self._parts: PartitionedCenters | None = None
        fits_broadcast = entries.rows <= self._capacity
        should_partition = entries.rows > FEW_ENTRIES and (
            off_driver or not fits_broadcast
        )
        if fits_broadcast and not should_partition:
            index = collect_center_index(entries.frame)
            self.count = index.k
            self._whole = self._spark.sparkContext.broadcast(tuple(index))
        else:
            nonzero = entries.frame.select("cluster_id", "term_id", "weight").filter(
                "weight != 0"
            )
            self._lengths = center_lengths(nonzero)
            self.count = self._lengths.rows
            self._unit = entries.narrowed(normalize_centers(nonzero, self._lengths))
            target_entries = min(entries.rows, self.count * ENTRIES_PER_CENTER)
            self._n_shards = min(self.count, math.ceil(target_entries / self._capacity))
            if should_partition and 0 < self.count <= MAX_CENTERS:
                cluster_ids = np.sort(
                    self._lengths.frame.toArrow()["cluster_id"].to_numpy()
                )
                self._parts = PartitionedCenters(self._unit, cluster_ids)

    def nearest(
        self,
        vectors: DataFrame,
        keys: list[str],
        carry: Sequence[str] = (),
        tolerance: float = 0.0,
    ) -> DataFrame:
        """Return ``(keys, carry, cluster_id, distance)`` for every row, breaking ties by lowest id.

        ``cluster_id`` and ``distance`` are null if the vector is empty or there are no centers. With
        a ``tolerance``, a center up to that much farther may be returned instead, with its exact
        distance. The choice follows the rule in ``champions``, regardless of the size of the centers.
        """
        kept = [*keys, *carry]
        if not self.count:
            return _with_null_cluster(vectors, kept, "distance")
        if step := self.step(kept, tolerance):
            schema = extended_schema(vectors, kept, "cluster_id long, distance double")
            return _map_vectors(vectors, kept, step, schema)
        if self._parts and not tolerance:
            return self._parts.nearest(vectors, kept)

        materialized = snapshot(
            vectors.select(*dict.fromkeys(kept + VECTOR_COLUMNS))
        ).frame
        non_empty = materialized.filter(has_vector())
        if tolerance:
            min_cluster_id = self._lengths.totals["first"]
            approximate = snapshot(
                assign_by_champion_lists(
                    non_empty, keys, self._unit, min_cluster_id, tolerance
                )
            ).frame
            assignments = approximate.union(
                self._search(non_empty.join(approximate, keys, "anti"), keys)
            )
        else:
            assignments = self._search(non_empty, keys)
        return materialized.select(*kept).join(assignments, keys, "left")

    def step(self, kept: list[str], tolerance: float = 0.0) -> Step | None:
        """Return ``nearest`` as a batch function, or None if the search can't run map-side."""
        if self._parts and not tolerance:
            return self._parts.step(kept)
        return (
            _make_nearest_step(kept, self._whole, tolerance)
            if self._whole and self.count
            else None
        )

    def member_sums(self, vectors: DataFrame, keys: list[str]) -> DataFrame:
        """Assign each vector to its nearest center and return the ``cluster_sums_with_counts``.

        Distances aren't needed, so vectors with a single candidate are aggregated in the screening
        pass. Only the ambiguous vectors are materialized, one row each.
        """
        vectors = vectors.filter(has_vector())
        if self._whole or not self.count:
            return cluster_sums_with_counts(
                self.nearest(vectors, keys, VECTOR_COLUMNS).dropna(subset="cluster_id")
            )
        if self._parts:
            sums = self._parts.partial_sums(vectors).groupBy("cluster_id", "term_id")
            return sums.agg(F.sum("weight").alias("weight"))
        if self._n_shards > 1:
            return cluster_sums_with_counts(
                vectors.join(self._search(vectors, keys), keys)
            )

        shard = self._ship_shard(0)
        screened = _map_screened(vectors, keys + VECTOR_COLUMNS, shard)
        is_unambiguous = (F.size("candidates") == 1) & ~F.col("is_crowded")
        members = screened.select(
            F.when(~is_unambiguous, F.struct("*")).alias("contested"),
            F.col("candidates")[0].alias("cluster_id"),
            *(
                F.when(is_unambiguous, F.col(name)).otherwise(F.array()).alias(name)
                for name in VECTOR_COLUMNS
            ),
        )
        partial_sums = snapshot(cluster_sums_with_counts(members, "contested")).frame
        shard.index.destroy()

        ambiguous = partial_sums.dropna(subset="contested").select("contested.*")
        resolved_sums = cluster_sums_with_counts(
            ambiguous.join(self._settle(ambiguous, keys, shard), keys)
        )
        all_sums = (
            partial_sums.filter(F.col("contested").isNull())
            .drop("contested")
            .union(resolved_sums)
        )
        return all_sums.groupBy("cluster_id", "term_id").agg(
            F.sum("weight").alias("weight")
        )

    def similar(self, vectors: DataFrame, keys: list[str], above: float) -> DataFrame:
        """Return ``(keys, cluster_id, similarity)`` where the dot product exceeds ``above`` (>= 0)."""
        if not self.count:
            return _with_null_cluster(vectors, keys, "similarity").limit(0)
        if self._whole:
            return _map_similar(vectors, keys, self._whole, above)
        entries = explode_vectors(vectors, *keys).withColumnRenamed(
            "weight", "own_weight"
        )
        by_pair = join_lookup(entries, self._unit, ["term_id"]).groupBy(
            *keys, "cluster_id"
        )
        return by_pair.agg(F.sum(_weight_product()).alias("similarity")).filter(
            F.col("similarity") > above
        )

    def release(self) -> None:
        """Unpersist the broadcast from the executors. A later search sends it again."""
        if self._whole:
            self._whole.unpersist()

    def discard(self) -> None:
        """Release the broadcast and delete all snapshots, including ``entries``. Don't search afterwards."""
        self.release()
        self.entries.discard()
        if not self._whole:
            self._lengths.discard()
        if self._parts:
            self._parts.stored.discard()

    def _search(self, vectors: DataFrame, keys: list[str]) -> DataFrame:
        """Return ``(keys, cluster_id, distance)`` for non-empty vectors, using partitions or shards."""
        if self._parts:
            return self._parts.nearest(vectors, keys)
        best = None
        for shard in filter(None, map(self._ship_shard, range(self._n_shards))):
            screened = snapshot(_map_screened(vectors, keys, shard))
            shard.index.destroy()
            shard_best = self._settle(screened.frame, keys, shard)
            previous = best
            best = snapshot(
                _select_min_distance(best.frame.union(shard_best), keys)
                if best
                else shard_best
            )
            for stale in filter(None, (screened, previous)):
                stale.discard()
        return best.frame

    def _ship_shard(self, shard_id: int) -> _CenterShard | None:
        """Broadcast the largest weights of a shard's centers. Return None if the shard is empty."""
        in_shard = F.pmod(F.xxhash64("cluster_id"), F.lit(self._n_shards)) == shard_id
        cluster_ids = np.sort(
            self._lengths.frame.filter(in_shard).toArrow()["cluster_id"].to_numpy()
        )
        if not len(cluster_ids):
            return None
        weight_bucket = F.ceil(F.log(WEIGHT_STEP, F.abs("weight")))
        entries = self._unit.narrowed(self._unit.frame.filter(in_shard))
        top_entries = entries.frame
        remaining_capacity = self._capacity
        floor = 0.0
        for bucket, n_entries in sorted(
            top_entries.groupBy(weight_bucket).count().collect(), reverse=True
        ):
            remaining_capacity -= n_entries
            if remaining_capacity < 0:
                top_entries = top_entries.filter(weight_bucket > bucket)
                floor = WEIGHT_STEP**bucket
                break
        index = CenterIndex.of(cluster_ids, *_as_arrays(top_entries))
        return _CenterShard(
            entries, self._spark.sparkContext.broadcast(tuple(index)), floor
        )

    def _settle(
        self, screened: DataFrame, keys: list[str], shard: _CenterShard
    ) -> DataFrame:
        """Add the pending products to the partial similarities and pick each vector's nearest center."""
        pair_keys = [*keys, "cluster_id"]
        shortlisted = screened.filter(~F.col("is_crowded"))
        exploded_candidates = F.inline(F.arrays_zip("candidates", "similarities"))
        partial_scores = shortlisted.select(
            *keys, exploded_candidates.alias("cluster_id", "similarity")
        )
        if not shard.floor:
            return reduce_to_nearest(partial_scores, keys)

        pending = F.inline(F.arrays_zip("open_clusters", "open_terms", "open_weights"))
        pending = shortlisted.select(
            *keys, pending.alias("cluster_id", "term_id", "own_weight")
        )
        pruned_entries = join_lookup(pending, shard.entries, ["cluster_id", "term_id"])
        by_pair = (
            partial_scores.union(pruned_entries.select(*pair_keys, _weight_product()))
            .repartition(*keys)
            .groupBy(*pair_keys)
        )
        assignments = reduce_to_nearest(
            by_pair.agg(F.sum("similarity").alias("similarity")), keys
        )
        crowded = screened.filter("is_crowded").select(
            *keys, "open_terms", "open_weights"
        )
        return assignments.union(
            find_nearest_centers(
                crowded.toDF(*keys, *VECTOR_COLUMNS), keys, shard.entries
            )
        )


def _weight_product() -> Column:
    return F.col("weight") * F.col("own_weight")


def _as_arrays(entries: DataFrame) -> list[np.ndarray]:
    table = entries.select("cluster_id", "term_id", "weight").toArrow()
    return [column.to_numpy() for column in table.columns]


def _with_null_cluster(vectors: DataFrame, kept: list[str], score: str) -> DataFrame:
    null = F.lit(None)
    return vectors.select(
        *kept, null.cast("long").alias("cluster_id"), null.cast("double").alias(score)
    )


def _make_nearest_step(
    kept: list[str], broadcast_index: Broadcast, tolerance: float
) -> Step:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CenterIndex(*broadcast_index.value)
        searcher = ChampionLists(index, tolerance) if tolerance else index
        for batch in batches:
            vectors = SparseRows.of(batch)
            nearest_idx, distance = searcher.nearest(vectors)
            is_empty = vectors.mass() == 0
            arrays = [
                pa.array(values, mask=is_empty)
                for values in (index.cluster_ids[nearest_idx], distance)
            ]
            yield pa.record_batch(batch.select(kept).columns + arrays, output_cols)

    output_cols = [*kept, "cluster_id", "distance"]
    return assign


def _map_similar(
    vectors: DataFrame, keys: list[str], broadcast_index: Broadcast, above: float
) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CenterIndex(*broadcast_index.value)
        for batch in batches:
            for row_slice, scores in index.similarities(SparseRows.of(batch)):
                row_idx, col_idx = np.nonzero(scores > above)
                key_arrays = batch.select(keys).take(row_slice.start + row_idx).columns
                match_arrays = [index.cluster_ids[col_idx], scores[row_idx, col_idx]]
                yield pa.record_batch(key_arrays + match_arrays, schema.names)

    schema = extended_schema(vectors, keys, "cluster_id long, similarity double")
    return _map_vectors(vectors, keys, search, schema)


def _map_screened(
    vectors: DataFrame, kept: list[str], shard: _CenterShard
) -> DataFrame:
    """Return one row per non-empty vector, with the columns of ``_SCREENED_SCHEMA``."""
    broadcast_index, floor = shard.index, shard.floor

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CenterIndex(*broadcast_index.value)
        for batch in batches:
            arrays = _screen_candidates(index, SparseRows.of(batch), floor)
            yield pa.record_batch(batch.select(kept).columns + arrays, schema.names)

    schema = extended_schema(vectors, kept, _SCREENED_SCHEMA)
    return _map_vectors(vectors, kept, screen, schema)


def _screen_candidates(
    index: CenterIndex, vectors: SparseRows, floor: float
) -> list[pa.Array]:
    """Find the centers that could be nearest to each vector once the pruned entries are included."""
    margin = 2 * (floor * vectors.mass() + 10.0**-DECIMALS)
    is_crowded = np.zeros(vectors.n_rows, bool)
    chunks = []
    for row_slice, scores in index.similarities(vectors):
        nearest_idx, distance = find_nearest_columns(scores)
        is_candidate = (scores >= (1 - distance - margin[row_slice])[:, None]) & (
            floor > 0
        )
        is_crowded[row_slice] = over_limit = is_candidate.sum(axis=1) > MAX_CANDIDATES
        # Reset vectors over the limit: keep only the first center, at similarity 0, with all terms pending.
        is_candidate[over_limit], nearest_idx[over_limit], scores[over_limit] = (
            False,
            0,
            0.0,
        )
        is_candidate[np.arange(len(scores)), nearest_idx] = True
        row_idx, col_idx = np.nonzero(is_candidate)
        chunks.append((row_slice.start + row_idx, col_idx, scores[row_idx, col_idx]))

    row_idx, col_idx, similarity = map(np.concatenate, zip(*chunks))
    candidates = SparseRows(
        vectors.n_rows, row_idx, index.cluster_ids[col_idx], similarity
    )
    pair_vectors = vectors.take(row_idx)
    vector_idx = row_idx[pair_vectors.rows]
    center_idx = col_idx[pair_vectors.rows]
    is_pending = (
        is_crowded[vector_idx]
        | (index.weights_at(pair_vectors.term_ids, center_idx) == 0)
    ) & (floor > 0)
    pending = SparseRows(
        vectors.n_rows, vector_idx, pair_vectors.term_ids, pair_vectors.weights
    ).only(is_pending)
    pending_clusters, _ = pending._replace(
        term_ids=index.cluster_ids[center_idx[is_pending]]
    ).to_lists()
    return [
        pa.array(is_crowded),
        *candidates.to_lists(),
        pending_clusters,
        *pending.to_lists(),
    ]


def _map_vectors(
    vectors: DataFrame, kept: list[str], func: Callable, schema: StructType
) -> DataFrame:
    return vectors.select(*dict.fromkeys(kept + VECTOR_COLUMNS)).mapInArrow(
        func, schema
    )
