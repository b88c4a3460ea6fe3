"""Tests for fill-in-the-middle against a reference implementation that slices decoded text."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, table, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    read_stored_rows,
)
from topicloom.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from topicloom.llm.queries import infilled_documents, infilling_round_trips
from topicloom.llm.queries_sql import INFILLING_ROUND_TRIPS
from topicloom.llm.utf8_index import MultibyteIndex

ADDED_COLUMNS = ["n", "form", "prefix_chars", "middle_chars", "output"]


def reference_infilling(doc_id, text, settings):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if settings.unit == "line" else text
    digest = sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_hashes, sample_hash, form_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in settings.marks)
        or sample_hash % 100 >= settings.percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    parts = dict(
        zip("psm", map("".join, (units[:start], units[end:], units[start:end])))
    )
    form = "spm" if form_hash % 100 < settings.spm_percent else "psm"
    output = "".join(settings.marks["psm".index(key)] + parts[key] for key in form)
    return len(units), form, len(parts["p"]), len(parts["m"]), output


@given(st.text())
def test_index_converts_all_offsets_and_stores_only_multibyte_characters(text):
    index = MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:i].encode()) for i in char_offsets])
    assert (index.to_bytes(char_offsets) == byte_offsets).all() and (
        index.to_chars(byte_offsets) == char_offsets
    ).all()
    assert len(index.byte_starts) == sum(not char.isascii() for char in text)


@pytest.mark.parametrize(
    "settings",
    [
        InfillingConfig(),
        InfillingConfig("char", 70, 20, 1, ("<pre>", "<suf>", "<|mid|>")),
        InfillingConfig("char"),
    ],
)
def test_edge_case_texts_match_reference_and_round_trip(spark, settings):
    rng = random.Random(0)
    fragments = [
        "a",
        "bc ",
        "\n",
        "\n",
        "\r\n",
        "é",
        "語",
        "😀",
        " ",
        "\0",
        "<",
        "S>",
        "<M",
        ">",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(500)]
    texts += [
        None,
        "",
        "\n",
        "x",
        "a<P>b",
        "<|mid|>",
        "é😀 line\n" * 300_000,
        "after\nit",
    ]
    rows = [
        *enumerate(texts, start=-5),
        (None, "no\nid\n"),
        (2**63 - 1, "a\nb"),
        (0, texts[5]),
    ]
    result_df = fill_in_middle(table(spark, rows), settings)
    result_df = result_df.select(
        "doc_id", *ADDED_COLUMNS, restore_text(F.col("output"), F.col("form"), settings)
    )
    expected = [
        (doc_id, *reference_infilling(doc_id, text, settings), text or "")
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df, expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_extra_columns_invalid_utf8_and_empty_input(spark):
    # The text is deliberately invalid UTF-8: its first character is missing two bytes.
    docs = spark.sql(
        "SELECT 1L doc_id, string(X'E2410A42') text, 'mine' cuts, 'old' form"
    )
    result_df = fill_in_middle(with_conflicting_columns(docs))
    assert sorted(result_df.columns) == sorted(
        ["doc_id", "text", "cuts", *CONFLICTING_COLUMN_NAMES, *ADDED_COLUMNS]
    )
    expected = ("mine", *reference_infilling(1, "�A\nB", InfillingConfig()))
    assert collect_rows(result_df.select("cuts", *ADDED_COLUMNS)) == [expected]
    assert collect_rows(fill_in_middle(table(spark, []))) == []
    assert collect_rows(fill_in_middle(table(spark, [(1, None)])).select("output")) == [
        ("",)
    ]


@pytest.mark.parametrize("wrong", [{"unit": "word"}, {"marks": ("aa", "<S>", "<M>")}])
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        InfillingConfig(**wrong)


def test_matches_reference_sql_on_shared_dataset(spark, data_dir):
    assert_matches_sql(
        infilling_round_trips(spark, data_dir), data_dir, INFILLING_ROUND_TRIPS
    )


def test_infilled_documents_preserve_columns_and_round_trip(spark, data_dir):
    infilled_df = infilled_documents(spark, data_dir)
    restored_df = infilled_df.withColumn(
        "text", restore_text(infilled_df["text"], infilled_df["form"])
    )
    assert_rows_equal(restored_df.drop("form"), read_stored_rows(data_dir, "documents"))
    assert infilled_df.filter("form = 'psm' AND startswith(text, '<P>')").count() > 0
