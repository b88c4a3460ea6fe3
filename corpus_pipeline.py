"""Pipeline from raw documents to a tokenised training mix, built on ``topicloom.llm`` operators.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages but the last preserve the document schema. Every stage processes texts of any length
without truncation, passes through extra columns of any name (including their nulls), and returns
an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUT
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.names import unique_column_name
from topicloom.llm import sentence_pieces
from topicloom.llm.batches import configure_arrow_batch_size
from topicloom.llm.language_id import fit_language_model, filter_by_language
from topicloom.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from topicloom.llm.near_dedup import drop_near_duplicates
from topicloom.llm.substring_dedup import remove_repeated_passages
from topicloom.llm.tables import read_documents
from topicloom.session import build_session
from topicloom.sources import files
from topicloom.workspace import new_scratch_path, save, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labels and drop texts not mostly in known languages.

    A text is kept if its confidently classified passages give the known languages a combined score
    of at least 0.5, so it may be multilingual. Null, empty and letterless texts are dropped. Labels
    are used only for training: unlabelled documents are filtered like any other. Duplicate rows
    count once in training and are all kept or all dropped.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language(docs, fit_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id, then the smallest text.

    Rows that share an id are deduplicated to one row. Otherwise, rows with a null id or no words
    are kept.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur in an earlier document, and drop texts this leaves empty.

    ``n_chars`` is recomputed for modified rows. Other rows, including null and empty texts, pass
    through unchanged. Rows that share an id are not deduplicated against each other, and rows with
    a null id are excluded from matching.
    """
    configure_arrow_batch_size(spark)
    removed_col = unique_column_name("removed", docs)
    has_removals = F.size(removed_col) > 0
    deduped_df = remove_repeated_passages(docs, removed=removed_col).filter(
        ~has_removals | (F.col("text") != "")
    )
    n_chars = F.when(has_removals, F.length("text")).otherwise(F.col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).drop(removed_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, up to three times each, to match source weights 1, 2, 3, 1, ...

    A null source counts as its own source and sorts last. Upsampled copies keep the original id.
    Rows that share an id and source are sampled together, null and empty texts have zero weight,
    and ties are broken by a hash of the id.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids`` and add their count as ``n_tokens``.

    Existing columns with those names are overwritten. Null and empty texts produce no ids, and
    duplicate rows are preserved.
    """
    configure_arrow_batch_size(spark)
    encoded_df = sentence_pieces.encode(docs, sentence_pieces.load_model())
    return encoded_df.withColumn("n_tokens", F.array_size("ids").cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materialising each stage's output as Parquet.

    Given the ``out_dir`` of an interrupted run, resume after the last completed stage.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{out_dir}/{name}"
        if not files.exists(spark, path):
            staging_path = f"{out_dir}/_{name}-{uuid.uuid4().hex}"
            with scratch_scope():
                save(stage(spark, docs, sf_dir), staging_path)
            files.move(spark, staging_path, path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    arguments = parser.parse_args()
    print(f"{run(build_session(), arguments.data_dir, arguments.out_dir).count()} rows")
