"""Jobs that take ``(spark, data_dir)`` and apply a corpus operator to a full input table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm import sentence_pieces
from topicloom.llm.batches import encode_utf8
from topicloom.llm.conversations import (
    audit_conversations,
    repair_conversations,
    repaired_exchanges,
)
from topicloom.llm.embedding_dedup import find_near_duplicate_vectors
from topicloom.llm.fill_in_middle import fill_in_middle, restore_text
from topicloom.llm.fingerprints import Fingerprinter
from topicloom.llm.html_extraction import extract_main_text
from topicloom.llm.infilling_windows import fill_in_middle_by_window
from topicloom.llm.language_id import fit_language_model, identify_languages
from topicloom.llm.license_templates import BASE_PHRASES, TEMPLATES
from topicloom.llm.licenses import scan_licenses
from topicloom.llm.mixing import assign_cyclic_weights, plan_mix
from topicloom.llm.near_dedup import find_near_duplicate_groups
from topicloom.llm.quality import fit_quality, score_quality
from topicloom.llm.quality_filter import filter_by_quality, threshold_report
from topicloom.llm.sharding import ShardingSettings, assign_shards
from topicloom.llm.substring_dedup import remove_repeated_passages
from topicloom.llm.tables import read_corpus, read_documents
from topicloom.llm.text_statistics import with_statistics
from topicloom.operators.layout import join_skewed
from topicloom.workspace import snapshot

# Per-record storage overhead in a shard, in addition to the text itself.
RECORD_OVERHEAD_BYTES = 16
MIN_QUALITY_SCORE = 0.7


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors linked by cosine similarity >= 0.95, regardless of label."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).drop("n_rows")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    docs = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    lengths = F.transform("removed", lambda span: span["stop"] - span["start"])
    return docs.select(
        "doc_id",
        "text",
        F.size("removed").cast("long").alias("n_removed"),
        _array_sum(lengths).alias("removed_bytes"),
        "removed",
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses each document mentions, with word positions for the four most common."""
    base_template_ids = [TEMPLATES.index(template) for template in BASE_PHRASES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_template_ids)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_sum(base_matches["places"]).alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["last_word"]).alias("last_word"),
        F.array_join(F.sort_array(base_matches["label"]), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    sharding: ShardingSettings = ShardingSettings(shards=40),
) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts."""
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.unhex(F.sha2(encode_utf8("text"), 256)).alias("digest"),
    )
    docs = snapshot(docs).frame
    digest_groups = docs.groupBy("digest").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("n")
    )
    duplicate_edges = join_skewed(docs, digest_groups.filter(F.col("n") > 1), "digest")
    assignments = assign_shards(docs, duplicate_edges, sharding)
    return docs.join(assignments.drop("size"), "doc_id", "left").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a mix with source weights cycling 1, 2, 3."""
    docs = read_documents(spark, data_dir)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of them from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _fold_id(5) == 0)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _fold_id(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def piece_round_trips(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize and decode each document, returning digests of the token ids and decoded text."""
    model = sentence_pieces.load_model(model_path)
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return sentence_pieces.round_trip(docs, model).select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document, for use in estimating pairwise similarity."""
    return (
        Fingerprinter()
        .add_to(read_documents(spark, data_dir))
        .select("doc_id", "fingerprint")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_corpus(spark, data_dir, "pages", "page_id").select(
        "page_id", "url", "html"
    )
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after minimum-cost repair; ``step`` gives their order."""
    edits = repair_conversations(read_corpus(spark, data_dir, "conversations"))
    return edits.filter(F.col("edit") != "delete").select(
        "conv_id", "step", "role", "text", "edit"
    )


def conversation_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's defects, and the edits and cost of its minimum-cost repair."""
    return audit_conversations(read_corpus(spark, data_dir, "conversations"))


def conversation_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prompt-response pairs after minimum-cost repair, flagging whether both are intact."""
    return repaired_exchanges(read_corpus(spark, data_dir, "conversations"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of the labels from training."""
    held_out = _fold_id(4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    doc_stats = snapshot(with_statistics(docs)).frame
    model = fit_quality(
        doc_stats, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(doc_stats, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the documents kept per threshold, with precision and recall on held-out labels."""
    held_out_labels = read_corpus(spark, data_dir, "labels").filter(_fold_id(4) == 2)
    return threshold_report(document_quality(spark, data_dir), held_out_labels)


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that score at least 0.7 under a model trained on all labels."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    model = fit_quality(with_statistics(docs.select("doc_id", "text")), labels)
    return filter_by_quality(docs, model, MIN_QUALITY_SCORE)


def infilling_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and invert the fill-in-the-middle transform, returning digests of both texts."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each document's ``text`` with a line-level fill-in-the-middle training example."""
    docs = read_documents(spark, data_dir)
    return (
        fill_in_middle(docs)
        .withColumn("text", F.col("output"))
        .select(*docs.columns, "form")
    )


def infilled_windows(
    spark: SparkSession, data_dir: str, max_chars: int = 8192
) -> DataFrame:
    """Split documents into context-sized windows, each with a fill-in-the-middle ``text``."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return fill_in_middle_by_window(docs, max_chars).selectExpr(
        "doc_id", "window", "form", "output AS text"
    )
