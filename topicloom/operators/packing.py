"""Parallel next-fit bin packing, with the same result as a single sequential pass.

A prefix sum of the sizes gives each item a fixed position. The end of a bin depends only on the
item it starts at, so each item links to a later one, and the bins are the chain of links from
position 0. Positions are split into blocks, and each block computes where each of its links exits
the block. These exits form a much shorter list of links, whose chain is resolved recursively. That
gives each block its entry point, from which it traverses its own segment of the chain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from topicloom.operators.ranking import with_prefix_sum
from topicloom.workspace import snapshot

# Each task holds the items of this many bins, or the entry points of this many smaller blocks.
FAN_OUT = 256
_LINKS_SCHEMA = "start long, stop long, bins long"


def pack_in_order(
    items: DataFrame, order_by: list[str], size: str, capacity: int
) -> DataFrame:
    """Add each item's zero-based ``bin`` and its ``offset`` within that bin.

    An item starts a new bin if and only if it would push a non-empty bin past ``capacity``. Sizes
    must be positive, and the ``order_by`` columns must uniquely identify each item.
    """
    positioned = with_prefix_sum(items, order_by, size, "_position")
    block_size = capacity * FAN_OUT

    def build_block_links(block: pa.Table) -> pa.Table:
        starts, stops = _sorted_columns(block, "start", "stop")
        last_fitting_idx = np.searchsorted(stops, starts + capacity, side="right") - 1
        bin_stops = stops[np.maximum(last_fitting_idx, np.arange(len(starts)))]
        links = pa.table(
            {"start": starts, "stop": bin_stops, "bins": np.ones_like(starts)}
        )
        return links.filter(starts // block_size == block["block"].to_numpy())

    # Blocks overlap: each also receives the items past its end that could fall into one of its bins.
    block_items = positioned.frame.select(
        F.col("_position").alias("start"),
        (F.col("_position") + F.col(size)).alias("stop"),
    ).selectExpr(
        "*",
        f"explode(sequence((start - {capacity}) div {block_size}, start div {block_size})) block",
    )
    links = snapshot(
        block_items.groupBy("block").applyInArrow(build_block_links, _LINKS_SCHEMA)
    ).frame

    # Bucketed range join: every item starts less than ``capacity`` after the start of its bin.
    bins = _resolve_chain(links, block_size, positioned.totals["total"]).selectExpr(
        "struct(*) AS _bin",
        f"explode(array(start div {capacity}, start div {capacity} + 1)) _cell",
    )
    candidates = positioned.frame.withColumn(
        "_cell", F.expr(f"_position div {capacity}")
    ).join(bins, "_cell")
    return candidates.filter(
        "_position >= _bin.start AND _position < _bin.stop"
    ).select(
        *items.columns,
        "_bin.bin",
        (F.col("_position") - F.col("_bin.start")).alias("offset"),
    )


def _resolve_chain(links: DataFrame, block_size: int, total: int) -> DataFrame:
    """Return ``(start, stop, bin)`` for links reachable from 0; ``bin`` sums the preceding ``bins``."""
    entry_points = links.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS start", "id AS bin"
    )
    if block_size < total:
        exits = snapshot(
            _group_by_block(links, block_size).applyInArrow(
                _find_block_exits, _LINKS_SCHEMA
            )
        ).frame
        candidate_starts = (
            entry_points.select("start").union(exits.select("stop")).distinct()
        )
        entry_points = _resolve_chain(
            snapshot(exits.join(candidate_starts, "start")).frame,
            block_size * FAN_OUT,
            total,
        )
    blocks = _group_by_block(links, block_size).cogroup(
        _group_by_block(entry_points, block_size)
    )
    return blocks.applyInArrow(_traverse_block, "start long, stop long, bin long")


def _group_by_block(rows: DataFrame, block_size: int) -> GroupedData:
    return rows.withColumn("block", F.expr(f"start div {block_size}")).groupBy("block")


def _sorted_columns(block: pa.Table, *names: str) -> list[np.ndarray]:
    return [
        column.to_numpy().copy()
        for column in block.sort_by("start").select(names).columns
    ]


def _find_block_exits(block: pa.Table) -> pa.Table:
    """Follow each link until it exits the block."""
    starts, stops, bins = _sorted_columns(block, "start", "stop", "bins")
    while (in_block := stops <= starts[-1]).any():
        next_idx = np.searchsorted(starts, stops[in_block])
        bins[in_block] += bins[next_idx]
        stops[in_block] = stops[next_idx]
    return pa.table({"start": starts, "stop": stops, "bins": bins})


def _traverse_block(block: pa.Table, entry: pa.Table) -> pa.Table:
    """Return the links reachable from the block's entry point. Blocks the chain skips have none."""
    starts, stops, bins = _sorted_columns(block, "start", "stop", "bins")
    next_idx = np.searchsorted(starts, stops)
    visited = []
    first_bin = 0
    for entry_point in entry.to_pylist():
        idx = np.searchsorted(starts, entry_point["start"])
        first_bin = entry_point["bin"]
        while idx < len(starts):
            visited.append(idx)
            idx = next_idx[idx]
    bin_ids = first_bin + np.cumsum(bins[visited]) - bins[visited]
    return pa.table({"start": starts[visited], "stop": stops[visited], "bin": bin_ids})
