"""Exhaustive comparison of vectors with centres of any number and size, in bounded-size tasks.

Centres within the broadcast limit are broadcast. Larger ones are never collected to the driver.
Instead, the vectors are hashed into blocks and the centres into parts, and a shuffle co-locates
each (block, part) pair as a tile. A centre entry is sent only to the blocks that contain its term,
and once per block regardless of how many vectors use it. Products are summed within the tile, so
(vector, centre) pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.operators.center_index import CenterIndex
from topicloom.operators.center_parts import coalesce_batches
from topicloom.operators.layout import KeyCounts, join_lookup
from topicloom.operators.vectors import n_terms
from topicloom.workspace import (
    SizedDataFrame,
    get_broadcast_limit,
    measure_size,
    scratch_scope,
    snapshot,
)

# Maximum size in bytes of one entry in a ``CenterIndex``.
ENTRY_BYTES = 32
# Target number of vector entries per tile, and likewise of centre entries.
TILE_ENTRIES = 2**21
# Maximum number of a tile's vectors passed to the search function per call.
BATCH_ROWS = 10_000

SearchFunction = Callable[[CenterIndex, pa.RecordBatch], Iterator[pa.RecordBatch]]
Schema = str | StructType


def max_broadcast_entries(df: DataFrame) -> int:
    """Return the maximum number of centre entries in a single broadcast."""
    return max(1, get_broadcast_limit(df.sparkSession) // ENTRY_BYTES)


def search_centers(
    vectors: DataFrame,
    keys: list[str],
    entries: SizedDataFrame,
    search: SearchFunction,
    schema: Schema,
    postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    in_chunks: bool = False,
) -> SizedDataFrame:
    """Run ``search`` on vector batches and centre subsets, then postprocess and store the output.

    Each vector is compared with each centre exactly once. ``keys`` identify a row of ``vectors``,
    which must be cheap to re-read. ``entries`` has ``(cluster_id, term_id, weight)``, and its
    weights are used without normalization. With ``in_chunks``, batches are coalesced before being
    compared with broadcast centres.
    """
    spark = vectors.sparkSession
    if not entries.rows:
        return snapshot(postprocess(spark.createDataFrame([], schema)))
    if entries.rows > max_broadcast_entries(vectors):
        with scratch_scope() as scope:
            results = _search_tiles(vectors, keys, entries.frame, search, schema)
            return scope.keep(snapshot(postprocess(results)))

    table = entries.frame.select("cluster_id", "term_id", "weight").toArrow()
    broadcast_index = spark.sparkContext.broadcast(tuple(_build_index(table)))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CenterIndex(*broadcast_index.value)
        for batch in coalesce_batches(batches) if in_chunks else batches:
            yield from search(index, batch)

    results = snapshot(postprocess(vectors.mapInArrow(search_batches, schema)))
    broadcast_index.destroy()
    return results


def _build_index(entries: pa.Table) -> CenterIndex:
    """Build an index from centre entries. A row with a null term only registers its centre."""
    columns = (column.to_numpy() for column in entries.drop_null().columns)
    return CenterIndex.of(np.unique(entries["cluster_id"]), *columns)


def _search_tiles(
    vectors: DataFrame,
    keys: list[str],
    entries: DataFrame,
    search: SearchFunction,
    schema: Schema,
) -> DataFrame:
    n_vector_entries = measure_size(vectors, entries=F.sum(n_terms() + 1)).totals[
        "entries"
    ]
    if not n_vector_entries:
        return vectors.sparkSession.createDataFrame([], schema).limit(0)
    n_blocks = math.ceil(n_vector_entries / TILE_ENTRIES)
    column_names = vectors.columns
    blocked_vectors = vectors.withColumn("block", _hash_bucket(n_blocks, *keys))
    block_entries, n_block_entries = _entries_per_block(
        blocked_vectors, entries, n_blocks
    )
    n_parts = math.ceil(n_block_entries / n_blocks / TILE_ENTRIES)

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        if len(centers := tile["center"].drop_null()):
            index = _build_index(pa.Table.from_struct_array(centers))
            tile_vectors = tile.select(column_names).filter(pc.is_null(tile["center"]))
            for batch in filter(
                len, tile_vectors.combine_chunks().to_batches(BATCH_ROWS)
            ):
                yield from search(index, batch)

    center = F.struct("cluster_id", "term_id", "weight").alias("center")
    tiles = blocked_vectors.withColumn("part", _explode_buckets(n_parts)).unionByName(
        block_entries.select(
            "block", _hash_bucket(n_parts, "cluster_id").alias("part"), center
        ),
        allowMissingColumns=True,
    )
    return tiles.groupBy("block", "part").applyInArrow(search_tile, schema)


def _entries_per_block(
    blocked_vectors: DataFrame, entries: DataFrame, n_blocks: int
) -> tuple[DataFrame, int]:
    """Return the centre entries matching each block's terms, and the total row count.

    Every block also gets one placeholder row per centre.
    """
    terms = snapshot(
        blocked_vectors.select(
            "block", F.explode("term_ids").alias("term_id")
        ).distinct()
    )
    centers_per_term = entries.groupBy("term_id").agg(F.count("*").alias("holders"))
    fanout = terms.frame.groupBy("term_id").count().join(centers_per_term, "term_id")
    fanout = snapshot(
        fanout.selectExpr("term_id", "count * holders count"), total=F.sum("count")
    )
    key_counts = KeyCounts(fanout.frame, fanout.totals["total"] or 0)
    cluster_ids = snapshot(entries.select("cluster_id").distinct())
    block_entries = join_lookup(
        entries, terms, ["term_id"], uses=key_counts
    ).unionByName(
        cluster_ids.frame.withColumn("block", _explode_buckets(n_blocks)),
        allowMissingColumns=True,
    )
    return block_entries, key_counts.total + cluster_ids.rows * n_blocks


def _hash_bucket(n_buckets: int, *keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_buckets - 1)))
