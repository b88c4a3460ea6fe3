"""Jobs that classify archived posts with the published model and inspect its input features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.tokens import (
    count_serving_splits,
    serving_tokens,
    training_terms,
)
from topicloom.operators.classifier import Classifier
from topicloom.operators.layout import join_lookup
from topicloom.operators.nearest import Centers
from topicloom.operators.posts import deduplicate_by_max_text
from topicloom.operators.ranking import top
from topicloom.operators.shards import get_worker_assignments
from topicloom.operators.vectors import VECTOR_COLUMNS
from topicloom.plans.ingestion import convert_folder
from topicloom.plans.vocabulary import read_archived_posts
from topicloom.sources.models import read_latest_models, read_published_model
from topicloom.sources.registry import Registry, load_serving_model
from topicloom.sources.tables import read_table
from topicloom.workspace import (
    SizedDataFrame,
    measure_size,
    new_scratch_path,
    save,
    scratch_scope,
    snapshot,
)


def classified_posts(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.0,
    registry_dir: str | None = None,
) -> DataFrame:
    """Return ``(post_id, status, cluster_id, score)`` for archived posts without writing output."""
    classifier = Classifier(load_serving_model(spark, data_dir, registry_dir))
    return classifier.classify(
        read_archived_posts(spark, data_dir), ["post_id"], tolerance=tolerance
    )


def classify_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Assign every archived post to its nearest centroid and write the ``assignments``."""
    out_dir = out_dir or new_scratch_path(spark, "classified")
    with scratch_scope():
        classified = classified_posts(spark, data_dir, registry_dir=registry_dir)
        return save(classified, f"{out_dir}/assignments")


@scratch_scope()
def classify_folder(
    spark: SparkSession, landing_dir: str, registry_dir: str, out_dir: str
) -> DataFrame:
    """Convert a directory of JSON Lines posts and classify them with the registry's current model."""
    classifier = Classifier(Registry(spark, registry_dir).current_model())
    posts = deduplicate_by_max_text(convert_folder(spark, landing_dir, out_dir))
    return save(classifier.classify(posts, ["post_id"]), f"{out_dir}/assignments")


def approx_nearest_cluster(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Assign every archived post to a centroid at most ``tolerance`` farther than its nearest.

    Most posts are then compared only with the few centroids that weight their terms highest.
    """
    return classified_posts(spark, data_dir, tolerance)


def serving_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unnormalized TF-IDF weights that the classifier computes for each post."""
    vectorizer = Classifier(read_published_model(spark, data_dir)).vectorizer
    posts = read_archived_posts(spark, data_dir)
    tokens = serving_tokens(F.col("text"))
    return vectorizer.weigh(posts, ["post_id"], tokens).dropna(subset="term_id")


def _known_terms(spark: SparkSession, data_dir: str) -> SizedDataFrame:
    dictionary = read_published_model(spark, data_dir).dictionary
    return measure_size(dictionary.select("term", F.lit(True).alias("known")))


def serving_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each post's split segments, tokens, distinct tokens and in-vocabulary tokens."""
    text = F.col("text")
    count_cols = {
        "n_pieces": count_serving_splits(text),
        "n_tokens": F.size("tokens").cast("long"),
        "n_distinct": F.size(F.array_distinct("tokens")).cast("long"),
    }
    posts = read_archived_posts(spark, data_dir)
    tokenized = posts.withColumn("tokens", serving_tokens(text)).withColumns(count_cols)
    tokens = tokenized.select(
        "post_id", *count_cols, F.explode_outer("tokens").alias("term")
    )
    flagged = join_lookup(tokens, _known_terms(spark, data_dir), ["term"], "left")
    return flagged.groupBy("post_id", *count_cols).agg(
        F.count("known").alias("n_known")
    )


def unknown_token_ranking(
    spark: SparkSession, data_dir: str, count: int = 1000
) -> DataFrame:
    """Rank out-of-vocabulary tokens by post count, flagging those that match when lowercased."""
    known_terms = _known_terms(spark, data_dir)
    term = F.explode(F.array_distinct(serving_tokens(F.col("text")))).alias("term")
    by_term = read_archived_posts(spark, data_dir).select(term).groupBy("term")
    unknown = join_lookup(
        by_term.agg(F.count("*").alias("n_posts")), known_terms, ["term"], "anti"
    )
    ranked = top(unknown, [F.desc("n_posts"), F.asc("term")], count, "token_rank")
    lowercased = ranked.withColumns({"token": F.col("term"), "term": F.lower("term")})
    return join_lookup(lowercased, known_terms, ["term"], "left").select(
        "token",
        "token_rank",
        "n_posts",
        F.col("known").isNotNull().alias("known_if_lowered"),
    )


def _with_cluster(
    classifier: Classifier, posts: DataFrame, output_col: str
) -> DataFrame:
    """Add the cluster id as ``output_col``, keeping the text for reclassifying in the same pass."""
    classified = classifier.classify(posts, ["post_id"], ["text"])
    return classified.select("post_id", "text", F.col("cluster_id").alias(output_col))


def classify_with_training_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with training's lowercase unigrams and bigrams, flagging posts that change cluster."""
    classifier = Classifier(read_published_model(spark, data_dir))
    posts = _with_cluster(classifier, read_archived_posts(spark, data_dir), "usual_id")
    reclassified = classifier.classify(posts, ["post_id"], ["usual_id"], training_terms)
    is_changed = ~F.col("cluster_id").eqNullSafe(F.col("usual_id"))
    return reclassified.withColumn("changed", is_changed).drop("usual_id")


def classify_across_shards(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Return each post's best match across workers, flagging misses due to gaps in shard coverage.

    The best of the per-worker nearest centroids is the nearest of all served centroids, so a
    single search over those is enough for any number of workers.
    """
    model = load_serving_model(spark, data_dir, registry_dir)
    classifier = Classifier(model).load()
    worker_assignments = get_worker_assignments(
        read_table(spark, data_dir, "model_loads"), model.generation
    )
    owners = snapshot(
        worker_assignments.groupBy("cluster_id").agg(
            F.min("worker_id").alias("worker_id")
        )
    )
    served_centroids = Centers(
        measure_size(join_lookup(model.centers, owners, ["cluster_id"], "semi"))
    )

    vectors = classifier.vectors(read_archived_posts(spark, data_dir), ["post_id"])
    ideal = classifier.centers.nearest(vectors, ["post_id"], VECTOR_COLUMNS)
    matches = served_centroids.nearest(
        ideal.withColumnRenamed("cluster_id", "ideal"), ["post_id"], ["ideal"]
    )
    return join_lookup(matches, owners, ["cluster_id"], "left").select(
        "post_id",
        "worker_id",
        "cluster_id",
        F.col("distance").alias("score"),
        F.coalesce(F.col("cluster_id") != F.col("ideal"), F.lit(True)).alias("missed"),
    )


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by their pair of clusters under the previous and the latest model."""
    new_classifier, old_classifier = map(
        Classifier, read_latest_models(spark, data_dir, 2)
    )
    posts = _with_cluster(
        old_classifier, read_archived_posts(spark, data_dir), "old_cluster_id"
    )
    reclassified = new_classifier.classify(posts, ["post_id"], ["old_cluster_id"])
    transitions = reclassified.groupBy(
        "old_cluster_id", F.col("cluster_id").alias("new_cluster_id")
    )
    return transitions.agg(F.count("*").alias("n_posts"))
