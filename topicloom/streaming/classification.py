"""Streaming jobs that serve classification requests with hot-swappable models.

The available models are refreshed on every micro-batch, so a new generation is picked up without a
restart. Each request is served by exactly one generation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.classifier import Classifier
from topicloom.operators.layout import spread
from topicloom.operators.posts import parse_posts
from topicloom.sources.models import Model, read_published_model, read_generation
from topicloom.sources.registry import Registry
from topicloom.sources.tables import read_table, stream_table
from topicloom.sources.versioned import AppendTable
from topicloom.streaming.runner import Pace, run
from topicloom.workspace import run_concurrently, new_scratch_path, scratch_scope

REPLIES_SCHEMA = (
    "request_id long, post_id long, generation long, status string, cluster_id long, "
    "score double, reply string"
)


@dataclass(frozen=True)
class ModelRelease:
    """A model and the time it starts serving. If ``since`` is None, it applies to all requests."""

    model: Model
    since: datetime | None = None


def load_releases(spark: SparkSession, data_dir: str) -> list[ModelRelease]:
    """Return a release for each generation with centroids, starting at its first worker load."""
    with_centers = (
        read_table(spark, data_dir, "model_centroids").select("generation").distinct()
    )
    loads = read_table(spark, data_dir, "model_loads").join(
        with_centers, "generation", "semi"
    )
    return [
        ModelRelease(read_generation(spark, data_dir, generation), since)
        for generation, since in loads.groupBy("generation")
        .agg(F.min("loaded_at"))
        .collect()
    ]


def _serving_generation(releases: list[ModelRelease]) -> Column:
    """Return the highest generation released as of each request's ``received_at``."""
    candidates = [F.lit(None).cast("long")]
    for release in releases:
        released_at = F.lit((release.since or datetime.min).isoformat()).cast(
            "timestamp_ntz"
        )
        candidates.append(
            F.when(F.col("received_at") >= released_at, release.model.generation)
        )
    return F.array_max(F.array(*candidates))


def _build_reply_json() -> Column:
    """Build the JSON response body, with numbers serialized as strings."""
    result = F.struct(
        *(F.col(name).cast("string").alias(name) for name in ("cluster_id", "score"))
    )
    error = F.struct(F.col("status").alias("error"))
    return F.when(F.col("status") == "ok", F.to_json(result)).otherwise(
        F.to_json(error)
    )


class ClassificationResponder:
    """Appends one reply per request to ``replies``, using the models from ``get_releases``."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        get_releases: Callable[[], list[ModelRelease]],
    ):
        self.spark = spark
        self.releases = get_releases
        self.replies = AppendTable(spark, f"{out_dir}/replies", REPLIES_SCHEMA)
        self._loaded: dict[int, Classifier] = {}

    def _load(self, models: list[Model]) -> None:
        """Load ``models``, reusing those cached by the previous batch and evicting all others."""
        classifiers = {
            model.generation: self._loaded.pop(model.generation, None)
            or Classifier(model, off_driver=True)
            for model in models
        }
        self.unload()
        self._loaded = classifiers
        with scratch_scope(keep=True):
            run_concurrently(
                self.spark, *(classifier.load for classifier in classifiers.values())
            )

    def unload(self) -> None:
        """Release the loaded models' resources on the executors and in the shared folder."""
        while self._loaded:
            self._loaded.popitem()[1].centers.discard()

    def _answer(self, requests: DataFrame, releases: list[ModelRelease]) -> DataFrame:
        is_invalid = F.col("reason").isNotNull()
        generation = F.col("generation")
        required_generations = {
            row[0] for row in requests.select(generation).dropna().distinct().collect()
        }
        self._load(
            [
                release.model
                for release in releases
                if release.model.generation in required_generations
            ]
        )

        replies = requests.filter(is_invalid | generation.isNull()).select(
            "request_id",
            "post_id",
            generation,
            F.when(is_invalid, "bad_request").otherwise("no_model").alias("status"),
            F.lit(None).cast("long").alias("cluster_id"),
            F.lit(None).cast("double").alias("score"),
        )
        for generation_id, classifier in self._loaded.items():
            valid_requests = requests.filter(
                ~is_invalid & (generation == generation_id)
            )
            replies = replies.unionByName(
                classifier.classify(
                    valid_requests, ["request_id"], ["post_id", "generation"]
                )
            )
        return replies.withColumn("reply", _build_reply_json())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        releases = self.releases()
        raw_requests = spread(
            batch.filter(F.col("endpoint") == "/cluster_tweet"), "request_id"
        )
        parsed = parse_posts(raw_requests, "payload", "tweet")
        generation = _serving_generation(releases).alias("generation")
        requests = parsed.select(
            "request_id", "post_id", "text", "reason", generation
        ).persist()
        try:
            self.replies.commit(self._answer(requests, releases), batch_id)
        finally:
            requests.unpersist()


def serve_classification_requests(
    spark: SparkSession,
    data_dir: str,
    get_releases: Callable[[], list[ModelRelease]],
    out_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Process the request log as a stream and return all replies written so far."""
    out_dir = out_dir or new_scratch_path(spark, "replies")
    responder = ClassificationResponder(spark, out_dir, get_releases)
    requests = stream_table(spark, data_dir, "service_requests", pace.files_per_batch)
    run(requests, responder.process, out_dir, pace)
    responder.unload()
    return responder.replies.read()


def classify_request_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    registry_dir: str | None = None,
) -> DataFrame:
    """Classify requests with the latest model from the registry if given, else the model tables."""

    def get_latest_releases() -> list[ModelRelease]:
        if not registry_dir:
            return [ModelRelease(read_published_model(spark, data_dir))]
        registry = Registry(spark, registry_dir)
        manifest = registry.current()
        return [ModelRelease(registry.load(manifest))] if manifest else []

    return serve_classification_requests(
        spark, data_dir, get_latest_releases, out_dir, pace
    ).drop("generation", "reply")


def classify_model_swap_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Classify each request with the model serving at its event time, even if it is read late."""
    replies = serve_classification_requests(
        spark, data_dir, lambda: load_releases(spark, data_dir), out_dir, pace
    )
    return replies.drop("post_id", "reply")
