"""Exact silhouette scores (Rousseeuw, 1987) under cosine distance, without pairwise comparisons.

A unit vector's mean cosine similarity to a cluster's members equals its dot product with their mean.
One pass therefore sums the clusters, and a second compares each member with the cluster means.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.scores import cosine_distance
from topicloom.operators.center_index import CenterIndex, find_nearest_columns
from topicloom.operators.center_tiles import search_centers
from topicloom.operators.layout import join_lookup
from topicloom.operators.nearest import cluster_sums_with_counts
from topicloom.operators.sparse_rows import SparseRows
from topicloom.operators.vectors import VECTOR_COLUMNS
from topicloom.workspace import snapshot

# A member's mean cosine similarity to its own cluster or to a candidate for the nearest other one.
_SIMILARITY_SCHEMA = "key long, cluster_id long, other_id long, similarity double"


def compute_silhouettes(members: DataFrame, key: str) -> DataFrame:
    """Return ``(key, cluster_id, own_distance, rival_cluster_id, rival_distance, silhouette)``.

    ``members`` must have a unique integer key, a ``cluster_id`` and a unit vector, and no two vectors
    may have a negative cosine similarity. The rival is the nearest other cluster by mean distance,
    with ties broken by lowest id. A member of a singleton cluster has a null ``own_distance`` and a
    silhouette of 0. If there is only one cluster, the rival columns and the silhouette are null.
    """
    members = snapshot(
        members.select(F.col(key).alias("key"), "cluster_id", *VECTOR_COLUMNS)
    ).frame
    sums = snapshot(cluster_sums_with_counts(members)).frame
    n_members = F.sum(F.when(F.col("term_id").isNull(), F.col("weight"))).alias("n")
    sizes = snapshot(sums.groupBy("cluster_id").agg(n_members))
    means = join_lookup(sums.dropna(subset="term_id"), sizes, ["cluster_id"])
    means = snapshot(means.withColumn("weight", F.col("weight") / F.col("n")).drop("n"))
    similarities = search_centers(
        members, ["key"], means, _own_and_rival_similarities, _SIMILARITY_SCHEMA
    ).frame

    is_own_cluster = F.col("other_id") == F.col("cluster_id")
    rival = F.struct(cosine_distance(F.col("similarity")).alias("distance"), "other_id")
    per_member = similarities.groupBy("key", "cluster_id").agg(
        F.max(F.when(is_own_cluster, F.col("similarity"))).alias("own"),
        F.min(F.when(~is_own_cluster, rival)).alias("rival"),
    )
    # Exclude the member's self-similarity of 1 from its own cluster's mean.
    own_distance = cosine_distance(
        F.try_divide(F.col("own") * F.col("n") - 1, F.col("n") - 1)
    )
    rival_distance = F.col("rival.distance")
    silhouette = F.coalesce(
        F.try_divide(
            rival_distance - own_distance, F.greatest(rival_distance, own_distance)
        ),
        F.lit(0.0),
    )
    return join_lookup(per_member, sizes, ["cluster_id"]).select(
        F.col("key").alias(key),
        "cluster_id",
        own_distance.alias("own_distance"),
        F.col("rival.other_id").alias("rival_cluster_id"),
        rival_distance.alias("rival_distance"),
        F.when(rival_distance.isNotNull(), silhouette).alias("silhouette"),
    )


def _own_and_rival_similarities(
    index: CenterIndex, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield up to two rows per member: its own cluster and the nearest other one in ``index``."""
    for row_slice, scores in index.similarities(SparseRows.of(batch)):
        mask = batch["cluster_id"][row_slice].to_numpy()[:, None] == index.cluster_ids
        rival_idx, _ = find_nearest_columns(np.where(mask, -1.0, scores))
        mask[np.arange(len(scores)), rival_idx] = True
        row_idx, col_idx = np.nonzero(mask)
        pairs = batch.select(["key", "cluster_id"]).take(row_slice.start + row_idx)
        pairs = pairs.append_column("other_id", pa.array(index.cluster_ids[col_idx]))
        yield pairs.append_column("similarity", pa.array(scores[row_idx, col_idx]))
