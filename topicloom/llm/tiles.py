"""Tiled all-pairs comparison within groups, using tasks of bounded size.

A group is split into blocks, and each tile pairs two blocks. Every pair of rows is then compared in
exactly one tile, regardless of group size, and only the matches a tile finds are emitted as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def group_by_tile(
    df: DataFrame, group_cols: list[str], block: Column, n_partners: Column
) -> GroupedData:
    """Replicate each row to the tiles pairing its ``block`` with the first ``n_partners`` blocks."""
    df = df.withColumn("block", block)
    df = df.withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return df.withColumns(tile_keys).drop("partner").groupBy(*group_cols, *tile_keys)


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, and a mask that selects each pair once."""
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    return left, right, (left[:, None] < right) | (low != high)
