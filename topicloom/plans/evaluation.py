"""Jobs that evaluate models by agreement with editor-assigned themes and by cluster separation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.agreement import compute_agreement_metrics
from topicloom.operators.classifier import Classifier
from topicloom.operators.silhouettes import compute_silhouettes
from topicloom.operators.vectors import VECTOR_COLUMNS
from topicloom.plans.vocabulary import read_archived_posts
from topicloom.sources.models import list_generations, read_generation
from topicloom.sources.registry import load_serving_model
from topicloom.sources.tables import read_table
from topicloom.workspace import snapshot


def score_models_on_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each model generation's clusters agree with the posts' themes.

    Each post uses its latest theme label, with ties broken by the maximum theme. Posts that
    a generation can't classify count as labelled but aren't scored.
    """
    labels_by_post = (
        read_table(spark, data_dir, "post_themes")
        .dropna(subset="theme")
        .groupBy("post_id")
    )
    latest_themes = labels_by_post.agg(
        F.max(F.struct("labelled_at", "theme"))["theme"].alias("theme")
    )
    labelled_posts = snapshot(
        read_archived_posts(spark, data_dir).join(latest_themes, "post_id")
    )

    generations = list_generations(read_table(spark, data_dir, "model_centroids"))
    counts = spark.createDataFrame(
        [], "generation long, cluster_id long, theme string, count long"
    )
    for generation in generations:
        classifier = Classifier(read_generation(spark, data_dir, generation))
        predictions = classifier.classify(
            labelled_posts.frame, ["post_id"], ["theme"]
        ).filter("status = 'ok'")
        contingency_table = predictions.groupBy(
            F.lit(generation).cast("long"), "cluster_id", "theme"
        ).count()
        counts = counts.union(snapshot(contingency_table.toDF(*counts.columns)).frame)
        classifier.release()

    all_generations = spark.createDataFrame(
        [(generation, labelled_posts.rows) for generation in generations],
        "generation long, n_labelled long",
    )
    metrics = compute_agreement_metrics(counts, "generation", "cluster_id", "theme")
    return all_generations.join(metrics, "generation", "left").fillna(
        0, ["n_scored", "n_clusters"]
    )


def post_silhouettes(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Compute the silhouette coefficient of each classified post.

    No labels are needed. Near 1 is a good fit; below 0, the nearest other cluster fits better.
    """
    classifier = Classifier(load_serving_model(spark, data_dir, registry_dir)).load()
    vectors = classifier.vectors(read_archived_posts(spark, data_dir), ["post_id"])
    assignments = classifier.centers.nearest(vectors, ["post_id"], VECTOR_COLUMNS)
    return compute_silhouettes(assignments.dropna(subset="cluster_id"), "post_id")
