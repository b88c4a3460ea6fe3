"""Jobs that exchange posts and models with Spark ML and with tools that use sequence files."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.ml_vectors import (
    to_count_vectorizer,
    to_ml_vector,
    from_ml_vectors,
)
from topicloom.operators.vectors import explode_vectors
from topicloom.operators.vocabulary import Pruning, learn_vectors
from topicloom.plans.vocabulary import read_archived_posts, write_vocabulary
from topicloom.sources import files
from topicloom.sources.models import list_generations
from topicloom.sources.sequence_files import read_sequence_files, write_sequence_files
from topicloom.sources.tables import read_table
from topicloom.workspace import run_concurrently, new_scratch_path, save, scratch_scope

IMPORTED_VOCABULARY_SCHEMA = (
    "generation long, term string, term_id long, doc_count long"
)


def export_posts(posts: DataFrame, folder: str) -> None:
    """Write posts with non-null text to sequence files, keyed by post id as a decimal string."""
    records = posts.dropna(subset="text").select(
        F.col("post_id").cast("string"), "text"
    )
    write_sequence_files(records, folder)


def import_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of sequence files with text keys and values."""
    return read_sequence_files(spark, folder, "record_key string, record_value string")


def exchange_post_sequence_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the archive as sequence files and return the records read back from them."""
    folder = f"{out_dir or new_scratch_path(spark, 'exchange')}/posts"
    export_posts(read_table(spark, data_dir, "posts"), folder)
    return import_posts(spark, folder)


def export_vocabulary(
    dictionary: DataFrame, frequencies: DataFrame, folder: str
) -> None:
    """Write a dictionary and its frequencies, dropping term ids that overflow the 32-bit format."""
    term_id = F.col("term_id").try_cast("int").alias("term_id")
    write_sequence_files(
        dictionary.select("term", term_id).dropna(), f"{folder}/dictionary"
    )
    write_sequence_files(
        frequencies.select(term_id, "doc_count").dropna(), f"{folder}/frequencies"
    )


def import_vocabularies(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Join the sequence files in ``generation=N`` subfolders into the ``vocabulary`` table."""
    generations = [
        int(name.removeprefix("generation="))
        for name in files.list_names(spark, folder)
    ]

    def read_all_generations(name: str, schema: str) -> DataFrame:
        generation_dfs = (
            read_sequence_files(
                spark, f"{folder}/generation={generation}/{name}", schema
            ).withColumn("generation", F.lit(generation))
            for generation in generations
        )
        return reduce(DataFrame.union, generation_dfs)

    vocabulary = spark.createDataFrame([], IMPORTED_VOCABULARY_SCHEMA)
    if generations:
        terms = read_all_generations("dictionary", "term string, term_id int")
        frequencies = read_all_generations("frequencies", "term_id int, doc_count long")
        vocabulary = terms.join(frequencies, ["generation", "term_id"], "left").to(
            vocabulary.schema
        )
    return save(vocabulary, f"{out_dir}/vocabulary")


def import_sequence_file_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every generation's vocabulary as sequence files, and import them into one table."""
    out_dir = out_dir or new_scratch_path(spark, "exchange")
    folder = f"{out_dir}/sequence_files"
    terms, frequencies = (
        read_table(spark, data_dir, name) for name in ("model_terms", "model_freqs")
    )

    def export_generation(generation: int) -> None:
        in_generation = F.col("generation") == generation
        export_vocabulary(
            terms.filter(in_generation),
            frequencies.filter(in_generation),
            f"{folder}/generation={generation}",
        )

    run_concurrently(
        spark,
        *(
            partial(export_generation, generation)
            for generation in list_generations(terms)
        ),
    )
    return import_vocabularies(spark, folder, out_dir)


def export_ml_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pruning: Pruning = Pruning(),
) -> DataFrame:
    """Write the archive's TF-IDF vectors for Spark ML and return their entries as read back.

    The ``features`` table has one ``SparseVector`` per post. The vocabulary is written next to it
    and, if non-empty and small enough to broadcast, also saved as the ``count_vectorizer`` model.
    """
    out_dir = out_dir or new_scratch_path(spark, "features")
    with scratch_scope():
        vocabulary, vectors = learn_vectors(
            read_archived_posts(spark, data_dir), pruning
        )
        features = to_ml_vector(vocabulary.terms.rows).alias("features")
        saved_features = save(
            vectors.frame.select("post_id", features), f"{out_dir}/features"
        )
        write_vocabulary(vocabulary, out_dir)
        if vocabulary.terms.rows and vocabulary.terms.fits_broadcast:
            to_count_vectorizer(vocabulary.terms).save(f"{out_dir}/count_vectorizer")
    return explode_vectors(from_ml_vectors(saved_features), "post_id")
