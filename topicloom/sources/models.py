"""Load clustering models by generation from the three model tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.sources.tables import read_table

# Corpus size used at serving time for models that don't record their own.
DEFAULT_CORPUS_SIZE = 2_000_000

DICTIONARY_SCHEMA = "term string, term_id long"
FREQUENCIES_SCHEMA = "term_id long, doc_count long"
CENTERS_SCHEMA = "cluster_id long, term_id long, weight double"

MODEL_TABLES = ("model_terms", "model_freqs", "model_centroids")


@dataclass(frozen=True)
class Model:
    """The data needed for classification. Term and cluster IDs are only valid within one model.

    ``analyser`` is the key in ``tokens.ANALYSERS`` that selects how this model tokenizes text.
    """

    generation: int | None
    dictionary: DataFrame
    frequencies: DataFrame
    centers: DataFrame
    corpus_size: int = DEFAULT_CORPUS_SIZE
    analyser: str = "serving"

    @property
    def cluster_ids(self) -> DataFrame:
        return self.centers.select("cluster_id").distinct()


def list_generations(table: DataFrame) -> list[int]:
    """Return a model table's generations in ascending order, one per training run."""
    return sorted(row[0] for row in table.select("generation").distinct().collect())


def read_generation(
    spark: SparkSession, data_dir: str, generation: int | None
) -> Model:
    """Read one generation from the model tables, or an empty model if ``generation`` is ``None``."""
    matches_generation = F.col("generation") == F.lit(generation)
    tables = (read_table(spark, data_dir, name) for name in MODEL_TABLES)
    return Model(
        generation,
        *(table.filter(matches_generation).drop("generation") for table in tables),
    )


def read_latest_models(spark: SparkSession, data_dir: str, count: int) -> list[Model]:
    """Read the latest ``count`` generations with centroids, newest first, padded with empty models."""
    generations = list_generations(read_table(spark, data_dir, "model_centroids"))[::-1]
    padded = generations + [None] * count
    return [
        read_generation(spark, data_dir, generation) for generation in padded[:count]
    ]


def read_published_model(spark: SparkSession, data_dir: str) -> Model:
    """Read the latest generation that has centroids."""
    return read_latest_models(spark, data_dir, 1)[0]


def cluster_id_lines(centers: DataFrame, *group_columns: str) -> DataFrame:
    """Format each distinct cluster ID per group as a text line: the ID followed by a tab."""
    cluster_ids = centers.select(*group_columns, "cluster_id").distinct()
    return cluster_ids.select(
        *group_columns, F.concat(F.col("cluster_id").cast("string"), F.lit("\t"))
    )
