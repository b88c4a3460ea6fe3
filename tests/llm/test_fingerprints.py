"""Tests for document fingerprints against the exact Jaccard similarity of shingle sets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    jaccard,
    plain_shingles,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows, read_stored_rows
from topicloom.llm.fingerprints import Fingerprinter, as_hex
from topicloom.llm.queries import document_fingerprints


@pytest.mark.parametrize(
    "prints", [Fingerprinter(), Fingerprinter(bins=512, bits=1)], ids=str
)
@pytest.mark.parametrize("n_words", [12, 60, 1500])
def test_similarity_estimate_is_unbiased_regardless_of_empty_bins(
    spark, prints, n_words
):
    pairs = []
    for seed in range(120):
        words = generate_text(seed, n_words).split()
        n_shared = n_words * (seed % 3 + 3) // 6
        edited = [*words[:n_shared], generate_text(-seed - 1, n_words - n_shared)]
        pairs.append((" ".join(words), " ".join(edited)))
    df = table(spark, pairs, "one string, other string")
    df = df.withColumns({name: prints.of(F.col(name)) for name in df.columns})
    estimates = collect_rows(df.select(prints.likeness(F.col("one"), F.col("other"))))
    errors = np.ravel(estimates) - [
        jaccard(*map(plain_shingles, pair)) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.055


def test_short_texts_have_low_similarity_to_empty_text(spark):
    fingerprinter = Fingerprinter()
    texts_df = spark.range(300).select(F.col("id").cast("string").alias("text"))
    pairs_df = fingerprinter.add_to(texts_df).withColumn(
        "empty", fingerprinter.of(F.lit(""))
    )
    assert max(
        collect_rows(
            pairs_df.select(
                fingerprinter.likeness(F.col("fingerprint"), F.col("empty"))
            )
        )
    ) < (0.1,)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    texts = [
        None,
        "",
        " \n",
        "One  two",
        "one two",
        "two one",
        long_text,
        f"{long_text} {generate_text(2, 50_000)}",
    ]
    docs = with_conflicting_columns(table(spark, [(None, text) for text in texts]))
    result_df = Fingerprinter().add_to(docs.withColumn("fingerprint", F.lit(0)))
    hex_values = [
        value
        for (value,) in collect_rows(result_df.select(as_hex(F.col("fingerprint"))))
    ]
    assert [hex_values.index(value) for value in hex_values] == [0, 0, 0, 3, 3, 5, 6, 7]
    assert {len(value) for value in hex_values} == {256}
    assert collect_rows(Fingerprinter().add_to(table(spark, []))) == []


def test_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    plan = get_physical_plan(
        Fingerprinter().add_to(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))


def test_identical_texts_have_identical_fingerprints_on_shared_dataset(spark, data_dir):
    fingerprints = {
        doc_id: tuple(value)
        for doc_id, value in collect_rows(document_fingerprints(spark, data_dir))
    }
    texts = dict(read_stored_rows(data_dir, "documents", "doc_id", "text"))
    assert len({(texts[doc_id], fingerprints[doc_id]) for doc_id in texts}) == len(
        set(texts.values())
    )


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="power of two"):
        Fingerprinter(bins=100)
