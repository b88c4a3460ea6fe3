"""Tests for windowed fill-in-the-middle. All texts built here are synthetic."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    read_stored_rows,
)
from topicloom.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from topicloom.llm.infilling_windows import fill_in_middle_by_window, split_into_windows
from topicloom.llm.queries import infilled_windows


def reference_windows(text, max_chars):
    while len(text) > max_chars:
        split_index = text.rfind("\n", 0, max_chars) + 1 or max_chars
        yield text[:split_index]
        text = text[split_index:]
    yield text


@given(st.text("a\né€😀"), st.integers(1, 9))
def test_byte_splitting_matches_code_point_splitting(text, max_chars):
    actual = [
        window.decode() for window in split_into_windows(text.encode(), max_chars)
    ]
    assert actual == list(reference_windows(text, max_chars))


@pytest.mark.parametrize("unit", ["line", "char"])
def test_edge_case_texts_fit_context_length_and_round_trip(spark, unit):
    long_text = "\n".join(generate_text(i, 6, "cc") for i in range(3000))
    texts = [None, "", "Short\ntext", "😀" * 1000, long_text, f"<M>\n{long_text[:900]}"]
    rows = [
        *enumerate(texts),
        (None, long_text[:900]),
        (2, texts[2]),
        (9, "Same line.\n" * 360),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("window", "windows", "own_id")}
    )
    infilled_df = fill_in_middle_by_window(docs, 209, InfillingConfig(unit))
    assert "Exchange" not in get_physical_plan(infilled_df)
    assert {*CONFLICTING_COLUMN_NAMES, "windows", "own_id"} < set(infilled_df.columns)

    restored_text = restore_text(F.col("output"), F.col("form"))
    expected = [
        (doc_id, window_index, window, window, True)
        for doc_id, text in rows
        for window_index, window in enumerate(reference_windows(text or "", 200))
    ]
    fits_context = F.length("output") <= 209
    assert_rows_equal(
        infilled_df.select("doc_id", "window", "text", restored_text, fits_context),
        expected,
    )
    assert infilled_df.filter("doc_id = 9").select("output").distinct().count() > 10
    assert collect_rows(
        infilled_df.filter("doc_id = 5 AND form = 'plain'").select("window")
    ) == [(0,)]
    unwindowed_df = fill_in_middle(
        docs.filter("doc_id < 3"), InfillingConfig(unit)
    ).select("doc_id", "output")
    assert_rows_equal(
        infilled_df.filter("doc_id < 3").select("doc_id", "output"),
        collect_rows(unwindowed_df),
    )


def test_handles_empty_input_and_rejects_too_short_context(spark):
    assert collect_rows(fill_in_middle_by_window(table(spark, []), 10)) == []
    with pytest.raises(ValueError, match="no room"):
        fill_in_middle_by_window(table(spark, []), 9)


def test_windows_reconstruct_original_texts_on_shared_dataset(spark, data_dir):
    windows_df = infilled_windows(spark, data_dir, 1000)
    texts = defaultdict(str)
    restored_df = windows_df.select(
        "doc_id", "window", restore_text(F.col("text"), F.col("form"))
    )
    for doc_id, _, window_text in sorted(collect_rows(restored_df)):
        texts[doc_id] += window_text
    source_rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    assert texts == {doc_id: text or "" for doc_id, text in source_rows}
