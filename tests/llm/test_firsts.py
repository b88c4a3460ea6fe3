"""Tests for finding the minimum id per duplicate key, on both the broadcast and shuffle paths."""

import pytest

from tests.llm.corpus import table
from tests.support import collect_rows
from topicloom.llm import firsts

SCHEMA = "key long, id long"


@pytest.mark.parametrize("max_hot_keys", [1, 10, 1 << 16])
def test_result_is_independent_of_hot_key_limit(spark, monkeypatch, max_hot_keys):
    monkeypatch.setattr(firsts, "MAX_HOT_KEYS", max_hot_keys)
    duplicate_rows = (
        [(0, i) for i in range(5, 105)]
        + [(i // 2, i) for i in range(2, 200)]
        + [(1, 3)]
    )
    unmatched_rows = [(-1, 7), (-2, 8), (-2, 8), (None, 1), (None, 2)]
    result_df = firsts.find_duplicates_with_min_id(
        table(spark, duplicate_rows + unmatched_rows, SCHEMA), "key"
    )
    assert sorted(collect_rows(result_df)) == sorted(
        (key, row_id, 2 * key or 5) for key, row_id in duplicate_rows
    )


def test_handles_empty_input(spark):
    assert (
        collect_rows(
            firsts.find_duplicates_with_min_id(table(spark, [], SCHEMA), "key")
        )
        == []
    )
