"""Connected components by alternating small-star and large-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows. Minima are partially aggregated before each shuffle, and the join types used let Spark
split partitions that are skewed by high-degree nodes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.layout import join_skewed
from topicloom.workspace import snapshot


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to its ``component``, the smallest reachable id.

    The smallest id of each component has no output row. Edges with a null endpoint are ignored.
    """
    valid_df = edges_df.toDF("one", "other").filter(F.col("one") != F.col("other"))
    directed_df = valid_df.select(
        F.greatest("one", "other").alias("id"), F.least("one", "other").alias("to")
    )
    current = snapshot(directed_df.distinct())
    while not _is_star_forest(current.frame):
        previous = current
        current = snapshot(_large_star(_small_star(current.frame)).distinct())
        previous.discard()
    return current.frame.withColumnRenamed("to", "component")


def with_components(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add ``component`` by joining on ``id``; unmatched rows use their own ``id``."""
    joined_df = df.join(components_df, "id", "left")
    return joined_df.withColumn("component", F.coalesce("component", "id"))


def merge_components(components_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Update a ``connected_components`` result with new edges between its components."""
    merged_df = connected_components(edges_df)
    remapped_df = join_skewed(
        components_df, merged_df.toDF("component", "merged"), "component", "left"
    )
    return merged_df.union(remapped_df.select("id", F.coalesce("merged", "component")))


def compute_local_components(src_ids: np.ndarray, dst_ids: np.ndarray) -> pa.Table:
    """Return each ``id`` in a task's edges, in sorted order, with the ``root`` of its component.

    The result is a compact edge list with the same connectivity as the input.
    """
    ids, endpoints = np.unique(np.concatenate([src_ids, dst_ids]), return_inverse=True)
    neighbors = np.roll(endpoints, len(src_ids))
    parents = np.arange(len(ids))
    while (parents[endpoints] != parents[neighbors]).any():
        np.minimum.at(parents, parents[endpoints], parents[neighbors])
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return pa.table({"id": ids, "root": ids[parents]})


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has no other neighbors."""
    by_node = edges_df.select(F.posexplode(F.array("id", "to"))).groupBy("col")
    is_violation = F.bool_or(F.col("pos") == 0) & (F.count("*") > 1)
    return not by_node.agg(is_violation.alias("tangled")).filter("tangled").count()


def _min_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("id").agg(F.min("to").alias("lowest"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    src_id = F.when(F.col("to") == F.col("lowest"), F.col("id")).otherwise(F.col("to"))
    return (
        join_skewed(edges_df, _min_neighbors(edges_df), "id")
        .select(src_id, "lowest")
        .toDF("id", "to")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest of the node and its neighbors."""
    joined_df = join_skewed(
        edges_df, _min_neighbors(edges_df).withColumnRenamed("id", "to"), "to", "left"
    )
    return joined_df.select("id", F.coalesce("lowest", "to").alias("to"))
