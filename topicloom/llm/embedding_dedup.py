"""Near-duplicate vector detection using a pivot-permutation index.

The pivots are a bounded sample of the vectors, and the only data collected to the driver. Each
distinct vector is represented by its nearest pivots in order, and is shuffled into the inverted
lists of the first few. Two vectors in a list are a candidate pair if their permutations share
enough pivots, and candidates are verified by exact cosine similarity. Long lists are split into
tiles of bounded size. Each tile emits one row per linked vector rather than one per pair.

For n vectors, the number of pivots grows as sqrt(n), so the total work is O(n^1.5).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.components import (
    connected_components,
    compute_local_components,
    with_components,
)
from topicloom.llm.pivots import (
    pivot_permutations,
    intersection_counts,
    select_diverse_pivots,
    normalize_rows,
)
from topicloom.llm.tiles import group_by_tile, split_tile
from topicloom.operators.layout import KeyCounts, join_lookup, spread
from topicloom.operators.ranking import draw
from topicloom.operators.vectors import extended_schema
from topicloom.workspace import (
    SizedDataFrame,
    get_broadcast_limit,
    scratch_scope,
    snapshot,
)

PIVOTS_PER_SQRT_N = 8
_LINK_SCHEMA = "id long, root long, links long, verified long"


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Configuration for near-duplicate vector search.

    Vectors are linked only if their cosine similarity is at least ``threshold``. Each vector is
    represented by its ``permutation`` nearest pivots, out of at most ``max_pivots``, and indexed
    under the first ``listed`` of them. A pair is verified if it co-occurs in an inverted list and
    has at least ``shared`` pivots in common. The defaults give over 90% recall for pairs at exactly
    0.95, and nearly full recall for closer pairs. A lower threshold needs more lists.

    ``exact`` skips the pivots and compares all pairs in tiles, at quadratic cost. Each tile
    compares two blocks of about ``block_vectors`` vectors.
    """

    threshold: float = 0.95
    max_pivots: int = 65536
    permutation: int = 32
    listed: int = 10
    shared: int = 4
    exact: bool = False
    block_vectors: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            1 <= value <= self.permutation < 256 for value in (self.listed, self.shared)
        ):
            raise ValueError(
                "listed and shared must be from 1 to permutation, which is below 256"
            )


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each id.

    ``n_links`` counts directly linked vectors, including exact duplicates. ``component_id`` is the
    smallest id in the connected component, and ``kept`` is true only for that vector.

    Vectors that are null, empty, all zero, or contain a null or non-finite element are never
    linked, nor are vectors of different dimensions. If an id has several rows, the smallest valid
    vector is used. Rows with a null id, and columns other than ``vec_id`` and ``embedding``, are
    ignored. Empty input produces empty output.
    """
    vectors = embeddings.groupBy(F.col("vec_id").cast("long").alias("id"))
    vectors = vectors.agg(
        F.min(_null_if_invalid(F.col("embedding"))).alias("vector")
    ).dropna(subset="id")
    digest = F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    with scratch_scope() as scope:
        vectors = snapshot(vectors.withColumn("digest", digest)).frame
        distinct = vectors.dropna(subset="vector").groupBy("digest", "vector")
        distinct = distinct.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        distinct = snapshot(distinct, longest=F.max(F.size("vector")))

        links = find_links(distinct, config).frame.filter("links > 0")
        components = connected_components(links.select("id", "root"))
        link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
        duplicates = with_components(distinct.frame, components).join(
            link_counts, "id", "left"
        )
        n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
        duplicates = snapshot(
            duplicates.select("digest", "component", n_links).filter("n_links > 0")
        )

        component = F.coalesce("component", "id")
        result = vectors.join(duplicates.frame, "digest", "left").select(
            F.col("id").alias("vec_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            (component == F.col("id")).alias("kept"),
        )
        return scope.keep(snapshot(result)).frame


def _null_if_invalid(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)


def find_links(vectors: SizedDataFrame, config: EmbeddingDedupConfig) -> SizedDataFrame:
    """Return rows of ``id``, a ``root`` connected to it, and a partial count of its ``links``.

    ``vectors`` must have the columns ``id``, ``vector`` and ``copies``, and the total ``longest``.
    The result's ``verified`` total counts the candidate pairs checked by exact cosine similarity.
    """
    permutations = snapshot(_with_permutations(vectors, config)).frame
    postings = permutations.withColumns(
        {
            "width": F.size("vector"),
            "pivot": F.explode(F.slice("permutation", 1, config.listed)),
        }
    )
    list_keys = ["width", "pivot"]
    list_sizes = snapshot(postings.groupBy(list_keys).count(), total=F.sum("count"))
    key_counts = KeyCounts(list_sizes.frame, list_sizes.totals["total"] or 0)
    postings = join_lookup(postings, list_sizes, list_keys, uses=key_counts).filter(
        F.col("count") > 1
    )
    num_blocks = F.ceil(F.col("count") / config.block_vectors)
    tiles = group_by_tile(
        postings, list_keys, F.pmod(F.xxhash64("id"), num_blocks), num_blocks
    )
    links = tiles.applyInArrow(
        lambda tile: _find_tile_links(tile, config), _LINK_SCHEMA
    )
    totals = (F.sum(name).alias(name) for name in ("links", "verified"))
    return snapshot(
        links.groupBy("id", "root").agg(*totals), verified=F.sum("verified")
    )


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    dims = pc.list_value_length(table["vector"])
    for dim in dims.unique().to_pylist():
        yield dim, table.filter(pc.equal(dims, dim))


def _sample_pivots(
    vectors: SizedDataFrame, config: EmbeddingDedupConfig
) -> dict[int, np.ndarray]:
    """Sample pivots per vector dimension, omitting dimensions with too few for indexing to help."""
    df = vectors.frame.select("id", "vector")
    max_broadcast_rows = get_broadcast_limit(df.sparkSession) // (
        8 * (vectors.totals["longest"] or 1)
    )
    sample_size = min(
        config.max_pivots,
        PIVOTS_PER_SQRT_N * math.isqrt(vectors.rows),
        max_broadcast_rows,
    )
    sample = draw(df, vectors.rows, "id", sample_size, config.seed, "turn")
    # Keep pivots at least 1.5 times as far apart as the maximum cosine distance of linked vectors.
    max_cosine = 1 - 1.5 * (1 - config.threshold)
    by_dim = _group_by_dimension(sample.toArrow().sort_by("turn"))
    pivots_by_dim = (
        (dim, select_diverse_pivots(normalize_rows(group["vector"]), max_cosine))
        for dim, group in by_dim
    )
    min_pivots = max(config.listed**2, config.permutation)
    return {dim: pivots for dim, pivots in pivots_by_dim if len(pivots) >= min_pivots}


def _with_permutations(
    vectors: SizedDataFrame, config: EmbeddingDedupConfig
) -> DataFrame:
    """Add the ``permutation`` column, which is ``[0]`` for dimensions without pivots."""
    df = spread(vectors.frame.select("id", "vector", "copies"), "id")
    pivots = {} if config.exact else _sample_pivots(vectors, config)
    pivots_bc = df.sparkSession.sparkContext.broadcast(pivots)

    def add_permutations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, group in _group_by_dimension(pa.table(batch)):
                pivot_ids = np.zeros((len(group), 1), np.int32)
                if dim in pivots_bc.value:
                    unit_vectors = normalize_rows(group["vector"])
                    pivot_ids = pivot_permutations(
                        unit_vectors, pivots_bc.value[dim], config.permutation
                    )
                offsets = np.arange(
                    0, pivot_ids.size + 1, pivot_ids.shape[1], dtype=np.int32
                )
                permutations = pa.ListArray.from_arrays(offsets, pivot_ids.ravel())
                yield from group.append_column("permutation", permutations).to_batches()

    return df.mapInArrow(
        add_permutations, extended_schema(df, df.columns, "permutation array<int>")
    )


def _find_tile_links(tile: pa.Table, config: EmbeddingDedupConfig) -> pa.Table:
    left, right, candidates = split_tile(tile)
    pivot_ids = (
        tile["permutation"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    min_shared = min(config.shared, pivot_ids.shape[1])
    candidates &= intersection_counts(pivot_ids[left], pivot_ids[right]) >= min_shared
    # Deduplicate pairs that co-occur in several lists by keeping only the lowest pivot id's list.
    list_ids = pivot_ids[:, : config.listed]
    is_lower = list_ids < tile["pivot"][0].as_py()
    lower_lists = (
        np.where(is_lower, list_ids, -1)[left],
        np.where(is_lower, list_ids, -2)[right],
    )
    candidates &= intersection_counts(*lower_lists) == 0

    row_mask = candidates.any(axis=1)
    col_mask = candidates.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    candidates = candidates[row_mask][:, col_mask]
    vectors = normalize_rows(tile["vector"])
    row_idx, col_idx = np.nonzero(
        candidates & (vectors[left] @ vectors[right].T >= config.threshold)
    )
    src, dst = left[row_idx], right[col_idx]

    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.zeros_like(ids)
    verified = np.zeros_like(ids)
    roots = ids.copy()
    np.add.at(links, src, copies[dst])
    np.add.at(links, dst, copies[src])
    verified[0] = candidates.sum()
    linked_idx, root_idx = (
        column.to_numpy() for column in compute_local_components(src, dst).columns
    )
    roots[linked_idx] = ids[root_idx]
    result = pa.table({"id": ids, "root": roots, "links": links, "verified": verified})
    return result.filter(links + verified > 0)
