"""Jobs that report on the words, members, authors and titles of the published clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.classifier import Classifier
from topicloom.operators.descriptions import descriptions, get_descriptive_words
from topicloom.operators.layout import join_lookup
from topicloom.operators.posts import get_latest_posts
from topicloom.operators.ranking import top_per_group
from topicloom.plans.vocabulary import read_archived_posts
from topicloom.sources.models import Model, read_published_model
from topicloom.sources.registry import load_serving_model
from topicloom.sources.tables import read_table
from topicloom.workspace import measure_size, new_scratch_path, save, snapshot

# Response for a requested cluster id that is not in the model.
NO_SUCH_CLUSTER = "No Such Clusterid"
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _cluster_members(
    model: Model, texts: DataFrame, key: str, *passthrough_cols: str
) -> DataFrame:
    return (
        Classifier(model)
        .classify(texts, [key], passthrough_cols)
        .filter(F.col("status") == "ok")
    )


def _archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cluster_members(
        read_published_model(spark, data_dir),
        read_archived_posts(spark, data_dir),
        "post_id",
    )


def describe_model(model: Model, out_dir: str) -> DataFrame:
    """Write one JSON line per cluster to ``descriptions`` and return the descriptive words."""
    descriptions(model).select("json").write.text(f"{out_dir}/descriptions")
    return get_descriptive_words(model)


def cluster_words(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Return the weighted words of every cluster and write one JSON description per cluster."""
    model = load_serving_model(spark, data_dir, registry_dir)
    return describe_model(model, out_dir or new_scratch_path(spark, "cluster-words"))


def cluster_top_words(
    spark: SparkSession, data_dir: str, count: int = 10, registry_dir: str | None = None
) -> DataFrame:
    """Return the ``count`` highest-weighted words of each cluster."""
    words = get_descriptive_words(
        load_serving_model(spark, data_dir, registry_dir)
    ).dropna(subset="word")
    order_by = [F.desc("score"), F.asc("word")]
    ranked = top_per_group(words, "cluster_id", order_by, count, "word_rank")
    return ranked.select("cluster_id", "word_rank", "word", "score")


def describe_cluster_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Return the cluster's words for each logged ``/query`` request and write the ``replies``.

    Each cluster's description is computed once, regardless of how often it is requested.
    """
    payload = F.col("payload")
    cluster_id = F.when(payload.rlike(r"^[+-]?\d+\z"), payload.try_cast("int")).cast(
        "long"
    )
    requests = read_table(spark, data_dir, "service_requests").filter(
        F.col("endpoint") == "/query"
    )
    parsed_requests = requests.select("request_id", cluster_id.alias("cluster_id"))
    description_lookup = snapshot(
        descriptions(load_serving_model(spark, data_dir, registry_dir))
    )
    status = (
        F.when(F.col("cluster_id").isNull(), "bad_request")
        .when(F.col("words").isNull(), NO_SUCH_CLUSTER)
        .otherwise("ok")
    )
    results = join_lookup(
        parsed_requests, description_lookup, ["cluster_id"], "left"
    ).withColumn("status", status)
    replies = results.select("request_id", F.coalesce("json", "status").alias("reply"))
    save(replies, f"{out_dir or new_scratch_path(spark, 'described')}/replies")

    exploded = results.select("*", F.posexplode_outer("words").alias("at", "entry"))
    word_no = F.coalesce(F.col("at") + 1, F.lit(0)).alias("word_no")
    return exploded.select(
        "request_id", word_no, "status", "cluster_id", "entry.word", "entry.score"
    )


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cluster's post count, share and distance statistics, including empty clusters."""
    model = read_published_model(spark, data_dir)
    members = _cluster_members(model, read_archived_posts(spark, data_dir), "post_id")
    sizes = snapshot(
        members.groupBy("cluster_id").agg(
            F.count("*").alias("n_posts"),
            F.avg("score").alias("mean_score"),
            F.max("score").alias("max_score"),
        ),
        members=F.sum("n_posts"),
    )
    all_clusters = model.cluster_ids.join(sizes.frame, "cluster_id", "left").fillna(
        {"n_posts": 0}
    )
    share = F.col("n_posts") / (sizes.totals["members"] or 1)
    return all_clusters.select(
        "cluster_id", "n_posts", share.alias("share"), "mean_score", "max_score"
    )


def cluster_exemplars(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the ``count`` posts nearest to each centroid, fetching text only for those posts."""
    order_by = [F.asc("score"), F.asc("post_id")]
    members = _archive_members(spark, data_dir)
    exemplars = snapshot(
        top_per_group(members, "cluster_id", order_by, count, "post_rank")
    )
    raw_posts = join_lookup(
        read_table(spark, data_dir, "posts"), exemplars, ["post_id"], "semi"
    )
    with_text = exemplars.frame.join(get_latest_posts(raw_posts), "post_id")
    return with_text.select("cluster_id", "post_rank", "post_id", "score", "text")


def approx_cluster_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's median and 90th-percentile distance with mergeable sketches."""
    quantiles = F.percentile_approx("score", [0.5, 0.9], QUANTILE_ACCURACY)
    by_cluster = _archive_members(spark, data_dir).groupBy("cluster_id")
    return by_cluster.agg(
        F.count("*").alias("n_posts"),
        quantiles[0].alias("median_score"),
        quantiles[1].alias("p90_score"),
    )


def author_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's top cluster and share of its posts, to detect accounts flooding it."""
    author = F.max("author_id").alias("author_id")
    posts = get_latest_posts(read_table(spark, data_dir, "posts"), author)
    members = _cluster_members(
        read_published_model(spark, data_dir), posts, "post_id", "author_id"
    )
    counts = snapshot(members.groupBy("author_id", "cluster_id").count()).frame
    sizes = counts.groupBy(F.col("cluster_id").alias("top_cluster_id")).agg(
        F.sum("count").alias("size")
    )
    by_author = counts.dropna(subset="author_id").groupBy("author_id")
    profiles = by_author.agg(
        F.sum("count").alias("n_posts"),
        F.count("*").alias("n_clusters"),
        F.min_by("cluster_id", F.struct(-F.col("count"), "cluster_id")).alias(
            "top_cluster_id"
        ),
        F.max("count").alias("top_posts"),
    )
    share = (F.col("top_posts") / F.col("size")).alias("share_of_cluster")
    with_sizes = join_lookup(profiles, measure_size(sizes), ["top_cluster_id"])
    return with_sizes.select(*profiles.columns, share)


def label_clusters_with_titles(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Label each cluster with the encyclopedia titles whose fact posts are nearest its centroid."""
    facts = read_table(spark, data_dir, "title_memo").withColumnRenamed(
        "post_text", "text"
    )
    members = _cluster_members(read_published_model(spark, data_dir), facts, "title")
    related = members.filter(F.col("score") < 1)
    order_by = [F.asc("score"), F.asc("title")]
    ranked = top_per_group(related, "cluster_id", order_by, count, "title_rank")
    return ranked.select("cluster_id", "title_rank", "title", "score")
