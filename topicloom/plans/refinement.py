"""Jobs that recluster archived posts in the vector space of the published model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators import canopy, kmeans
from topicloom.operators.canopy import CanopySettings
from topicloom.operators.classifier import Classifier
from topicloom.operators.vectors import VECTOR_COLUMNS, store_vectors
from topicloom.plans.vocabulary import read_archived_posts
from topicloom.sources.models import read_published_model
from topicloom.workspace import run_concurrently, new_scratch_path, save, snapshot


def _load_classifier_and_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[Classifier, DataFrame]:
    classifier = Classifier(read_published_model(spark, data_dir))
    return classifier, classifier.vectors(
        read_archived_posts(spark, data_dir), ["post_id"]
    )


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one k-means iteration, updating each published center to the mean of its posts."""
    classifier, vectors = _load_classifier_and_vectors(spark, data_dir)
    return kmeans.move_centers(vectors, "post_id", classifier.centers)


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, iterations: int = 10
) -> DataFrame:
    """Retrain from the published centers so that cluster ids stay stable.

    Each iteration is checkpointed under a digest of the vectors and the initial centers. Reusing
    the ``out_dir`` of an interrupted run resumes it if both are unchanged, and restarts otherwise.
    """
    out_dir = out_dir or new_scratch_path(spark, "warm-start")
    classifier, vectors = _load_classifier_and_vectors(spark, data_dir)
    initial_assignments = classifier.centers.nearest(
        vectors, ["post_id"], VECTOR_COLUMNS
    ).drop("distance")
    initial_assignments = initial_assignments.withColumnRenamed(
        "cluster_id", "start_cluster_id"
    )
    materialized = snapshot(
        initial_assignments,
        digest=F.hex(F.bit_xor(F.xxhash64("post_id", *VECTOR_COLUMNS))),
    )
    vectors = materialized.frame
    initial_centers = classifier.model.centers
    initial_digest = initial_centers.agg(F.hex(kmeans.centers_digest())).first()[0]
    checkpoint_dir = (
        f"{out_dir}/iterations-{materialized.totals['digest']}-{initial_digest}"
    )
    centers = kmeans.fit(
        vectors, "post_id", initial_centers, iterations, checkpoint_dir
    )
    assignments = centers.nearest(vectors, ["post_id"], ["start_cluster_id"])
    saved_assignments, _ = run_concurrently(
        spark,
        lambda: save(assignments, f"{out_dir}/assignments", "overwrite"),
        lambda: save(centers.entries.frame, f"{out_dir}/centers", "overwrite"),
    )
    return saved_assignments


def kmeans_convergence(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Report per-iteration convergence metrics for a warm start, to help tune ``iterations``."""
    classifier, vectors = _load_classifier_and_vectors(spark, data_dir)
    steps = kmeans.trace(vectors, "post_id", classifier.centers, iterations)
    metrics = [
        (it.mean_distance, it.n_moved, it.n_clusters, it.largest_cluster)
        for it in steps
    ]
    # After convergence, pad the remaining iterations with the last result.
    metrics += (metrics[-1:] or [(None, 0, 0, 0)]) * (iterations - len(metrics))
    return spark.createDataFrame(
        [(round_no, *row) for round_no, row in enumerate(metrics, start=1)],
        "round_no int, mean_distance double, n_moved long, n_clusters long, largest_cluster long",
    )


def canopy_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: CanopySettings = CanopySettings(),
) -> DataFrame:
    """Assign posts to overlapping canopies and write the canopy means as initial ``centers``."""
    out_dir = out_dir or new_scratch_path(spark, "canopies")
    vectors = store_vectors(_load_classifier_and_vectors(spark, data_dir)[1])
    canopies = canopy.find_canopies(vectors, "post_id", settings)
    save(canopies.means, f"{out_dir}/centers")
    return canopies.coverage.withColumnRenamed("cluster_id", "center_post_id")
