"""End-to-end tests of the pipeline from documents to token IDs, on a corpus with injected defects."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS,
    SYLLABLES,
    generate_text,
    replace_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows
from topicloom.functions.names import named
from topicloom.llm.sentence_pieces import decode, load_model
from topicloom.workspace import save

LANGUAGES = list(SYLLABLES)
PASSAGE = generate_text("passage", 70)
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 150, LANGUAGES[doc_id % 3]) for doc_id in range(90)
}
INJECTED_DOCS = {
    100: None,
    101: "",
    102: "12 34",
    103: CLEAN_DOCS[0],
    104: replace_words(CLEAN_DOCS[3], 50),
    105: f"{generate_text(105, 150)} 1 {PASSAGE}",
    106: f"{generate_text(106, 150)} 2 {PASSAGE}",
    107: PASSAGE,
    108: generate_text(108, 30_000),
    109: " ".join(generate_text(109, 100, lang) for lang in LANGUAGES),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, LANGUAGES[doc_id % 3], "ab"[doc_id % 2], len(text))
        for doc_id, text in CLEAN_DOCS.items()
    ]
    rows += [
        rows[5],
        *((doc_id, text, None, None, None) for doc_id, text in INJECTED_DOCS.items()),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENTS))
    docs_df.write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    return folder


def after(spark, folder, stage, *columns):
    return collect_rows(spark.read.parquet(f"{folder}/out/{stage}").select(*columns))


def test_each_filter_removes_only_its_targeted_defects(spark, folder):
    for stage, expected_extra_ids in [
        ("language_id", [5, 103, 104, 105, 106, 107, 108, 109]),
        ("near_dedup", [105, 106, 107, 108, 109]),
        ("substring_dedup", [105, 106, 108, 109]),
    ]:
        retained_ids = [doc_id for (doc_id,) in after(spark, folder, stage, "doc_id")]
        assert sorted(retained_ids) == sorted([*CLEAN_DOCS, *expected_extra_ids])
    trimmed_text = INJECTED_DOCS[106].removesuffix(f" {PASSAGE}")
    rows = after(spark, folder, "substring_dedup", "doc_id", "text", "n_chars")
    docs_by_id = {doc_id: values for doc_id, *values in rows}
    assert docs_by_id[106] == [trimmed_text, len(trimmed_text)] and docs_by_id[105] == [
        INJECTED_DOCS[105],
        None,
    ]
    assert all(
        docs_by_id[doc_id] == [text, len(text)] for doc_id, text in CLEAN_DOCS.items()
    )


def test_tokenized_output_matches_source_mix(spark, folder):
    mixed_row_counts = Counter(after(spark, folder, "source_mix", "doc_id", "text"))
    words_by_source = Counter()
    for (doc_id, text), copies in mixed_row_counts.items():
        words_by_source[
            "ab"[doc_id % 2] if doc_id in CLEAN_DOCS else None
        ] += copies * len(text.split())
    assert words_by_source["b"] / words_by_source["a"] == pytest.approx(2, abs=0.05)
    decoded_df = decode(spark.read.parquet(f"{folder}/out/tokenize"), load_model())
    assert (
        Counter(collect_rows(decoded_df.select("doc_id", "text"))) == mixed_row_counts
    )


def test_all_stages_except_last_preserve_schema(spark, folder):
    input_dtypes = spark.read.parquet(f"{folder}/documents.parquet").dtypes
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert spark.read.parquet(f"{folder}/out/{name}").dtypes == input_dtypes


def test_all_stages_preserve_conflicting_columns_without_broadcast_joins(
    spark, folder, limit_broadcasts
):
    limit_broadcasts(1)
    extra_columns = ["a.b", "_key", "_salt", "_salts", "removed"]
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    docs_df = docs_df.withColumns(
        {name: F.lit(name) for name in [*extra_columns, "ids", "n_tokens"]}
    )
    for name, stage in corpus_pipeline.STAGES:
        docs_df = save(stage(spark, docs_df, str(folder)), f"{folder}/shuffled/{name}")
        compared_columns = ["doc_id", "n_tokens" if name == "tokenize" else "text"]
        assert_rows_equal(
            docs_df.select(compared_columns),
            after(spark, folder, name, *compared_columns),
        )
        assert set(collect_rows(docs_df.select(*map(named, extra_columns)))) == {
            tuple(extra_columns)
        }


def test_rerun_skips_completed_stages(spark, folder, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, str(folder), f"{folder}/out").count() > len(
        CLEAN_DOCS
    )


def test_handles_empty_input(spark, own_dir):
    table(spark, [], DOCUMENTS).write.parquet(f"{own_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, own_dir).count() == 0
