"""Pairwise document comparison: filter on sketches, then verify on full shingle sets.

Supports both explicit pairs of a ``member`` and an ``anchor`` (the skewed side, which may appear in
very many pairs) and whole tiles of a bucket. A tile's pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.llm import set_sketch
from topicloom.llm.batches import encode_utf8
from topicloom.llm.components import compute_local_components
from topicloom.llm.shingles import overlap, pairwise_overlaps, shingle_set
from topicloom.llm.tiles import split_tile
from topicloom.operators.layout import join_lookup
from topicloom.workspace import SizedDataFrame, snapshot

# Approximate amount of data that one cell (a group of pairs) loads into a task's memory.
CELL_BYTES = 16 << 20
BYTES_PER_SHINGLE = 16
PAIR_BATCH_SIZE = 4096
LINKS_SCHEMA = "id long, root long"


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for linking documents with a Jaccard similarity of at least ``percent``.

    With the defaults, a pair exactly at the threshold has a 1 in 50,000 chance of sharing no band.
    It is even less likely to fail the sketch filter, whose cutoff ``screen`` is ``margin`` standard
    errors below the threshold.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    band_registers: int = 5
    margin: float = 4.5
    block_docs: int = 256

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def band_bytes(self) -> int:
        return self.band_registers * set_sketch.REGISTER_DTYPE.itemsize

    @property
    def screen(self) -> float:
        threshold = self.percent / 100
        std_error = math.sqrt(threshold * (1 - threshold) / self.registers)
        return threshold - self.margin * max(std_error, 1 / self.registers)

    def is_enough(self, n_shared, size, other_size):
        """Check whether the overlap meets the Jaccard threshold. Also accepts arrays and columns."""
        return 100 * n_shared >= self.percent * (size + other_size - n_shared)


def filter_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the pairs that pass the size and sketch filters, with their combined ``n_shingles``.

    ``sets`` must have ``id``, ``n_shingles`` and ``registers`` columns.
    """

    def filter_cell(cell_pairs: pd.DataFrame, sketches: pd.DataFrame) -> pd.DataFrame:
        registers = _to_register_matrix(sketches["registers"])
        sizes = sketches["n_shingles"].to_numpy()
        left = cell_pairs.pop("anchor_row").to_numpy()
        right = cell_pairs.pop("member_row").to_numpy()
        mask = settings.is_enough(
            np.minimum(sizes[left], sizes[right]), sizes[left], sizes[right]
        )
        mask[mask] = (
            _estimate_similarities(registers, sizes, left[mask], right[mask])
            >= settings.screen
        )
        return cell_pairs.assign(n_shingles=sizes[left] + sizes[right])[mask]

    materialized = snapshot(pairs)
    total_bytes = materialized.rows * 2 * settings.bands * settings.band_bytes
    schema = "anchor long, member long, n_shingles long"
    return _compare_in_cells(
        materialized,
        total_bytes,
        lambda ids: join_lookup(sets, ids, ["id"]),
        filter_cell,
        schema,
    )


def link_tiles(
    tiles: GroupedData, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return links between the components of each tile's members, as ``LINKS_SCHEMA`` rows.

    Texts are fetched only for members whose sketches indicate a likely match within the tile.
    """
    schema = "bucket long, low long, high long, block long, id long, component long"
    columns = StructType.fromDDL(schema).names
    candidates = tiles.applyInArrow(
        lambda tile: _filter_candidate_members(tile, settings).select(columns), schema
    )
    with_texts = join_lookup(texts, snapshot(candidates), ["id"]).withColumn(
        "text", encode_utf8("text")
    )
    tiles = with_texts.distinct().groupBy("bucket", "low", "high")
    return tiles.applyInArrow(lambda tile: _link_members(tile, settings), LINKS_SCHEMA)


def _unlinked_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the result of ``split_tile``, masking out pairs already in the same component."""
    left, right, pair_mask = split_tile(tile)
    component = tile["component"].to_numpy()
    return left, right, pair_mask & (component[left, None] != component[right])


def _filter_candidate_members(tile: pa.Table, settings: NearDedupSettings) -> pa.Table:
    sizes = tile["n_shingles"].to_numpy()
    max_overlaps = tile["shareable"].to_numpy()
    registers = _to_register_matrix(tile["registers"].to_pylist())
    left, right, pair_mask = _unlinked_pairs(tile)
    rows, columns = np.nonzero(pair_mask)
    pairs = np.stack([left[rows], right[columns]])
    pairs = pairs[:, settings.is_enough(max_overlaps[pairs].min(axis=0), *sizes[pairs])]

    # Skip pairs that also share an earlier band, since they are compared in that band's bucket.
    bands = registers.view(f"S{settings.band_bytes}").T
    for earlier_band in bands[: tile["bucket"][0].as_py() % settings.bands]:
        pairs = pairs[:, earlier_band[pairs[0]] != earlier_band[pairs[1]]]
    return tile.take(
        np.unique(
            pairs[
                :, _estimate_similarities(registers, sizes, *pairs) >= settings.screen
            ]
        )
    )


def _link_members(tile: pa.Table, settings: NearDedupSettings) -> pa.Table:
    sets = [
        shingle_set(text, settings.shingle_words) for text in tile["text"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    component = tile["component"].to_numpy()
    left, right, pair_mask = _unlinked_pairs(tile)
    overlaps = pairwise_overlaps(sets, left, right)
    meets_threshold = (overlaps > 0) & settings.is_enough(
        overlaps, sizes[left, None], sizes[right]
    )
    rows, columns = np.nonzero(pair_mask & meets_threshold)
    return compute_local_components(component[left[rows]], component[right[columns]])


def _to_register_matrix(registers: Collection[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(registers), set_sketch.REGISTER_DTYPE).reshape(
        len(registers), -1
    )


def _estimate_similarities(
    registers: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity for each pair of row indices."""
    similarities = np.empty(len(left))
    for start in range(0, len(left), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        a, b = left[batch], right[batch]
        similarities[batch] = set_sketch.estimate_jaccard(
            registers[a], registers[b], sizes[a], sizes[b]
        )
    return similarities


def verify_pairs(
    candidates: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Verify candidate pairs against the threshold using their full shingle sets.

    Returns ``LINKS_SCHEMA`` rows that form the same connected components as the verified pairs.
    """

    def is_match(left: np.ndarray, right: np.ndarray) -> bool:
        n_shared = overlap(left, right)
        return n_shared > 0 and settings.is_enough(n_shared, len(left), len(right))

    def verify_cell(cell_pairs: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(text, settings.shingle_words) for text in docs["text"]]
        index_pairs = zip(cell_pairs["anchor_row"], cell_pairs["member_row"])
        verified = cell_pairs[[is_match(sets[a], sets[b]) for a, b in index_pairs]]
        return compute_local_components(
            verified["anchor"].to_numpy(), verified["member"].to_numpy()
        ).to_pandas()

    def fetch_texts(ids: SizedDataFrame) -> DataFrame:
        return (
            join_lookup(texts, ids, ["id"])
            .withColumn("text", encode_utf8("text"))
            .distinct()
        )

    pairs = snapshot(candidates, n_shingles=F.sum("n_shingles"))
    total_bytes = (pairs.totals["n_shingles"] or 0) * BYTES_PER_SHINGLE
    return _compare_in_cells(pairs, total_bytes, fetch_texts, verify_cell, LINKS_SCHEMA)


def _compare_in_cells(
    pairs: SizedDataFrame,
    total_bytes: int,
    fetch: Callable[[SizedDataFrame], DataFrame],
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Compare pairs in hash-partitioned cells of bounded size, sending documents once per cell.

    ``total_bytes`` is the data size of both sides of all pairs. ``fetch`` joins the document data
    onto rows of ``cell`` and ``id``. ``compare`` receives a cell's pairs, with the row indices of
    both sides, and the cell's document data.
    """
    parallelism = pairs.frame.sparkSession.sparkContext.defaultParallelism
    cell = F.pmod(
        F.xxhash64("member"), F.lit(max(4 * parallelism, total_bytes // CELL_BYTES + 1))
    )
    keyed_pairs = pairs.frame.select(cell.alias("cell"), "anchor", "member")
    required_ids = keyed_pairs.select(
        "cell", F.explode(F.array("anchor", "member")).alias("id")
    ).distinct()

    def compare_cell(cell_pairs: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        for side in ("anchor", "member"):
            cell_pairs = cell_pairs.merge(
                pd.DataFrame({side: data["id"], f"{side}_row": range(len(data))})
            )
        return compare(cell_pairs.drop(columns="cell"), data)

    data = fetch(snapshot(required_ids))
    return (
        keyed_pairs.groupBy("cell")
        .cogroup(data.groupBy("cell"))
        .applyInPandas(compare_cell, schema)
    )
