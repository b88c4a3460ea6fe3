"""Jobs that cluster and classify dense vectors, reusing the text vector operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators import canopy, kmeans
from topicloom.operators.canopy import CanopySettings
from topicloom.operators.kmeans import KMeansSettings
from topicloom.operators.nearest import Centers
from topicloom.operators.vectors import (
    VECTOR_COLUMNS,
    embedding_vectors,
    has_vector,
    store_vectors,
)
from topicloom.sources.tables import read_table
from topicloom.workspace import SizedDataFrame, new_scratch_path, save, snapshot


def _stored_vectors(spark: SparkSession, data_dir: str) -> SizedDataFrame:
    vectors = embedding_vectors(read_table(spark, data_dir, "embeddings"))
    return store_vectors(vectors.select("vec_id", *VECTOR_COLUMNS))


def cluster_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: KMeansSettings = KMeansSettings(k=8),
) -> DataFrame:
    """Cluster the valid embeddings with cosine k-means and write the final ``centers``."""
    vectors = _stored_vectors(spark, data_dir)
    centers = kmeans.cluster(vectors, "vec_id", settings)
    save(
        centers.entries.frame,
        f"{out_dir or new_scratch_path(spark, 'embedding-clusters')}/centers",
    )
    return centers.nearest(
        vectors.frame.withColumn("usable", has_vector()), ["vec_id"], ["usable"]
    )


def canopy_seeded_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: CanopySettings = CanopySettings(),
    iterations: int = 10,
) -> DataFrame:
    """Run k-means initialized with canopy means, so the data determines the number of clusters."""
    vectors = _stored_vectors(spark, data_dir)
    valid_vectors = vectors.frame.filter(has_vector())
    initial_centers = snapshot(
        canopy.find_canopies(vectors, "vec_id", settings).means
    ).frame
    assignments = kmeans.fit(
        valid_vectors, "vec_id", initial_centers, iterations
    ).nearest(valid_vectors, ["vec_id"])
    center_ids = initial_centers.select(
        F.col("cluster_id").alias("vec_id"), F.lit(True).alias("is_center")
    )
    flagged = assignments.join(center_ids.distinct(), "vec_id", "left").fillna(
        {"is_center": False}
    )
    return flagged.select("vec_id", "is_center", "cluster_id", "distance")


def assign_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding the label of the nearest class centroid by cosine distance."""
    vectors = embedding_vectors(read_table(spark, data_dir, "embeddings"))
    labelled_vectors = vectors.dropna(subset="label").select(
        F.col("label").cast("long").alias("cluster_id"),
        "term_ids",
        F.when(has_vector(), F.col("embedding").cast("array<double>")).alias("weights"),
    )
    centers = Centers(snapshot(kmeans.cluster_sums(labelled_vectors)))
    nearest_label = F.col("cluster_id").cast("int").alias("nearest_label")
    return centers.nearest(vectors, ["vec_id"]).select(
        "vec_id", nearest_label, "distance"
    )
