"""Sparse vectors as DataFrame rows.

A vector is a pair of equal-length arrays: ``term_ids`` in ascending order and L2-normalized
``weights``. Both are empty for a text with no known terms. Centroids can span any part of the
vocabulary, so they use long format instead: one ``(cluster_id, term_id, weight)`` row per entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.functions.arrays import let
from topicloom.operators.layout import spread
from topicloom.workspace import SizedDataFrame, snapshot

VECTOR_COLUMNS = ["term_ids", "weights"]

# A function for ``mapInArrow``. Steps chained within a single call share a Python worker.
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def n_terms() -> Column:
    """Return the number of entries in the row's vector."""
    return F.size("term_ids").cast("long")


def has_vector() -> Column:
    return F.size("term_ids") > 0


def length(values: Column) -> Column:
    """Return the L2 norm of an array, or null if any element is null."""
    return F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))


def to_unit_length(values: Column) -> Column:
    return let(length(values), lambda norm: F.transform(values, lambda x: x / norm))


def extended_schema(df: DataFrame, kept: list[str], extra_ddl: str) -> StructType:
    """Return the schema of the ``kept`` columns of ``df``, followed by the ``extra_ddl`` fields."""
    return StructType(
        [*(df.schema[name] for name in kept), *StructType.fromDDL(extra_ddl)]
    )


def store_vectors(vectors: DataFrame, path: str | None = None) -> SizedDataFrame:
    """Materialize the vectors for reuse.

    Also records the number of non-empty vectors (``usable``) and the maximum size (``longest``).
    """
    metrics = {"usable": F.count_if(has_vector()), "longest": F.max(n_terms())}
    return snapshot(vectors, path, "overwrite", **metrics)


def explode_vectors(vectors: DataFrame, *columns: str | Column) -> DataFrame:
    """Explode the vectors into one ``(columns, term_id, weight)`` row per entry."""
    return vectors.select(
        *columns, F.inline(F.arrays_zip(*VECTOR_COLUMNS)).alias("term_id", "weight")
    )


def embedding_vectors(embeddings: DataFrame) -> DataFrame:
    """Add vector columns for each dense ``embedding``, using its array indices as term ids.

    The vector is empty unless the embedding has the most common dimension, contains only finite
    values and is not all zeros.
    """
    by_size = embeddings.filter(F.col("embedding").isNotNull()).groupBy(
        F.size("embedding").alias("size")
    )
    most_common = by_size.count().orderBy(F.desc("count"), F.desc("size")).first()
    dimension = most_common["size"] if most_common else 0
    values = F.col("embedding").cast("array<double>")
    has_valid_norm = let(
        length(values), lambda norm: (norm > 0) & (norm < float("inf"))
    )
    valid_values = F.when((F.size(values) == dimension) & has_valid_norm, values)
    return (
        spread(embeddings)
        .withColumn(
            "weights", F.coalesce(valid_values, F.array().cast("array<double>"))
        )
        .withColumn("term_ids", F.transform("weights", lambda _, i: i.cast("long")))
        .withColumn("weights", to_unit_length(F.col("weights")))
    )
