"""Describe cluster centroids by their terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.sources.models import Model

# Centroid entries at or below this weight are too small to describe a cluster.
MIN_WORD_WEIGHT = 0.0001


def entries_with_words(model: Model) -> DataFrame:
    """Return all centroid entries with ``word``, the minimum term for the id or null if none."""
    words = model.dictionary.groupBy("term_id").agg(F.min("term").alias("word"))
    return model.centers.join(words, "term_id", "left")


def get_descriptive_words(model: Model) -> DataFrame:
    """Return ``(cluster_id, term_id, word, score)`` for entries above ``MIN_WORD_WEIGHT``."""
    significant = entries_with_words(model).filter(F.col("weight") > MIN_WORD_WEIGHT)
    return significant.select(
        "cluster_id", "term_id", "word", F.col("weight").alias("score")
    )


def descriptions(model: Model) -> DataFrame:
    """Return ``(cluster_id, words, json)`` for every cluster, with words sorted by term id.

    The arrays are bounded regardless of vocabulary size: a mean of unit vectors with ``m`` entries
    has at most ``sqrt(m) / MIN_WORD_WEIGHT`` weights above the threshold.
    """
    entry = F.struct("term_id", F.struct("word", "score").alias("shown"))
    by_cluster = get_descriptive_words(model).groupBy("cluster_id")
    word_lists = by_cluster.agg(
        F.sort_array(F.collect_list(entry))["shown"].alias("words")
    )
    all_clusters = model.cluster_ids.join(word_lists, "cluster_id", "left").withColumn(
        "words", F.coalesce("words", F.array())
    )
    payload = F.struct(F.col("cluster_id").alias("id"), "words")
    return all_clusters.withColumn(
        "json", F.to_json(payload, {"ignoreNullFields": "false"})
    )
