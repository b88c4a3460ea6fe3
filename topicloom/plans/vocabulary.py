"""Jobs that compute term statistics and training vectors for archived posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.arrays import adjacent_pairs, let, value_counts
from topicloom.functions.tokens import is_pair, tokenize_training_words
from topicloom.operators import sketches
from topicloom.operators.layout import join_lookup, spread
from topicloom.operators.posts import get_latest_posts
from topicloom.operators.vectors import explode_vectors
from topicloom.operators.vocabulary import (
    Pruning,
    Vocabulary,
    count_terms,
    learn_vectors,
    learn_vocabulary,
    significant_pairs,
)
from topicloom.sources.tables import read_table
from topicloom.workspace import SizedDataFrame, run_concurrently, new_scratch_path, save


def read_archived_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each archived post, partitioned by ``post_id``."""
    return get_latest_posts(read_table(spark, data_dir, "posts"))


def post_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in each post."""
    counts = F.inline(value_counts(tokenize_training_words(F.col("text")))).alias(
        "word", "occurrences"
    )
    return read_archived_posts(spark, data_dir).select("post_id", counts)


def word_document_frequency(
    spark: SparkSession, data_dir: str, pruning: Pruning = Pruning()
) -> DataFrame:
    """Compute each word's document frequency and whether training keeps or prunes it."""
    counts = count_terms(
        read_archived_posts(spark, data_dir), tokenize_training_words(F.col("text"))
    )
    words = counts.frame.withColumnRenamed("term", "word")
    return words.withColumn("verdict", pruning.verdict(F.col("df"), counts.corpus_size))


def bigram_likelihood(
    spark: SparkSession, data_dir: str, pruning: Pruning = Pruning()
) -> DataFrame:
    """Return the bigrams whose log-likelihood ratio is at least ``pruning.min_pair_llr``."""
    bigrams = let(tokenize_training_words(F.col("text")), adjacent_pairs)
    counts = count_terms(read_archived_posts(spark, data_dir), bigrams)
    significant_bigrams = significant_pairs(counts, pruning.min_pair_llr)
    return significant_bigrams.select("first_word", "second_word", "occurrences", "llr")


def write_vocabulary(vocabulary: Vocabulary, out_dir: str) -> None:
    """Overwrite the ``dictionary``, ``frequencies`` and ``corpus_size`` tables in ``out_dir``."""
    spark = vocabulary.dictionary.sparkSession
    corpus_size_df = spark.range(1, numPartitions=1).select(
        F.lit(vocabulary.corpus_size).cast("long").alias("corpus_size")
    )
    run_concurrently(
        spark,
        lambda: save(vocabulary.dictionary, f"{out_dir}/dictionary", "overwrite"),
        lambda: save(vocabulary.frequencies, f"{out_dir}/frequencies", "overwrite"),
        lambda: save(corpus_size_df, f"{out_dir}/corpus_size", "overwrite"),
    )


def build_dictionary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pruning: Pruning = Pruning(),
) -> DataFrame:
    """Write and return the words and bigrams left after pruning, with ids in term order."""
    vocabulary = learn_vocabulary(read_archived_posts(spark, data_dir), pruning)
    write_vocabulary(vocabulary, out_dir or new_scratch_path(spark, "dictionary"))
    is_bigram = is_pair(F.col("term")).alias("is_pair")
    return vocabulary.terms.frame.select("term", "term_id", "df", is_bigram)


def vectorize(
    posts: DataFrame, out_dir: str, pruning: Pruning = Pruning()
) -> tuple[Vocabulary, SizedDataFrame]:
    """Fit a vocabulary on already deduplicated ``posts``, and write it and their ``vectors``."""
    vocabulary, vectors = learn_vectors(posts, pruning, f"{out_dir}/vectors")
    write_vocabulary(vocabulary, out_dir)
    return vocabulary, vectors


def vectorize_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pruning: Pruning = Pruning(),
) -> DataFrame:
    """Write the archive's vocabulary and L2-normalized TF-IDF vectors, and return their entries."""
    out_dir = out_dir or new_scratch_path(spark, "vectors")
    vocabulary, vectors = vectorize(
        read_archived_posts(spark, data_dir), out_dir, pruning
    )
    entries = join_lookup(
        explode_vectors(vectors.frame, "post_id"), vocabulary.terms, ["term_id"]
    )
    return entries.select("post_id", "term", "term_id", "weight")


def approx_frequent_terms(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.005,
    error: float = 0.0005,
) -> DataFrame:
    """Preview stop words and hot keys: terms in roughly ``min_support`` of the posts or more."""
    return sketches.frequent_terms(
        read_archived_posts(spark, data_dir), min_support, error
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct words and bigrams by day, to size the next dictionary."""
    deliveries = read_table(spark, data_dir, "posts").select("landed_at", "text")
    return sketches.vocabulary_growth(spread(deliveries))
