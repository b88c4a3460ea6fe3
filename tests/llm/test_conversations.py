"""Tests for conversation repair. All chat turns built here are synthetic."""

import random
from hashlib import sha256

import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.llm.plain_repair import reference_audits
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    read_stored_rows,
)
from topicloom.llm.conversations import (
    audit_conversations,
    repair_conversations,
    repaired_exchanges,
)
from topicloom.llm.queries import (
    conversation_audits,
    conversation_exchanges,
    repaired_conversations,
)
from topicloom.llm.turn_edits import EditCosts

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BATCH_ROWS_CONFIG_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set(BATCH_ROWS_CONFIG_KEY, "7")
    yield
    spark.conf.unset(BATCH_ROWS_CONFIG_KEY)


def test_random_conversations_match_exhaustive_search_across_batches(
    spark, tiny_batches
):
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "system", "tool", "agent", "", None]
    texts = [
        None,
        "",
        " \t\n",
        "Cut of",
        "Né",
        "Yes.",
        "No! \n",
        *(f"{i}?" for i in range(12)),
    ]
    rows = [
        (conv_id, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts))
        for conv_id in [None, *range(2**62, 2**62 + 400)]
        for _ in range(rng.randint(1, 7))
    ]
    turns_df = with_conflicting_columns(table(spark, rows, TURNS_SCHEMA))
    expected = reference_audits(rows)
    assert_rows_equal(audit_conversations(turns_df), expected)
    n_pairs = {
        conv_id: (len(audit) - audit.count("D")) // 2
        for conv_id, *_, audit, _ in expected
    }
    counts_df = repaired_exchanges(turns_df).groupBy("conv_id").count()
    assert_rows_equal(counts_df, [(conv_id, n) for conv_id, n in n_pairs.items() if n])


def test_worked_example_produces_expected_edits(spark):
    rows = [
        ("chat", 0, "system", "Be brief."),
        ("chat", 1, "assistant", "Hello."),
        ("chat", 2, "user", "Why"),
        ("chat", 2, "user", "Why"),
        ("chat", 5, "tool", "Because."),
        ("chat", 6, "user", "Thanks!"),
    ]
    turns_df = table(
        spark, rows, TURNS_SCHEMA.replace("conv_id long", "conv_id string")
    )
    assert [
        row[1:] for row in sorted(collect_rows(repair_conversations(turns_df)))
    ] == [
        (0, "keep", 0, "system", "system", "Be brief.", None, 0),
        (1, "insert", None, None, "user", "", None, 3),
        (2, "keep", 1, "assistant", "assistant", "Hello.", None, 0),
        (3, "keep", 2, "user", "user", "Why", "truncated", 3),
        (4, "delete", 2, "user", "user", "Why", "duplicate", 4),
        (5, "rerole", 5, "tool", "assistant", "Because.", None, 3),
        (6, "keep", 6, "user", "user", "Thanks!", None, 0),
        (7, "insert", None, None, "assistant", "", None, 3),
    ]
    assert [row[1:] for row in sorted(collect_rows(repaired_exchanges(turns_df)))] == [
        (0, "Be brief.", "", "Hello.", 3, False),
        (1, None, "Why", "Because.", 10, False),
        (2, None, "Thanks!", "", 3, False),
    ]
    high_insert_cost_df = audit_conversations(turns_df, EditCosts(insert=9))
    assert collect_rows(high_insert_cost_df.select("gaps", "cost", "audit")) == [
        (2, 17, "RKDDRR")
    ]


def test_first_edit_of_long_conversation_depends_on_last_turn(spark):
    # Turns with an unknown role fit either alternation, so only the ending determines the first edit.
    n_turns = 60_000
    rows = [
        (conv_id, turn, "tool", f"Line {turn}.")
        for conv_id in (1, 2)
        for turn in range(n_turns)
    ]
    rows += [
        (2, n_turns, "user", "So?"),
        *((conv_id, n_turns + 1, "assistant", "End.") for conv_id in (1, 2)),
    ]
    turns_df = table(spark, rows, TURNS_SCHEMA)
    result_df = audit_conversations(turns_df).select(
        "conv_id", "audit", "repaired_sha256"
    )
    (_, shifted_script, _), (_, aligned_script, digest) = sorted(
        collect_rows(result_df)
    )
    assert (
        shifted_script == f"D{'R' * (n_turns - 1)}K"
        and aligned_script == f"{'R' * n_turns}KK"
    )
    lines = [
        f"{('user', 'assistant')[turn % 2]}:{text}"
        for conv_id, turn, _, text in rows
        if conv_id == 2
    ]
    assert digest == sha256("\n".join(lines).encode()).hexdigest()
    assert get_physical_plan(audit_conversations(turns_df)).count("Exchange") == 1


def test_long_texts_are_compared_without_truncation(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, turn, "user", f"{long_text}{suffix}")
        for turn, suffix in enumerate([".", "!", "."])
    ]
    assert_rows_equal(
        audit_conversations(table(spark, rows, TURNS_SCHEMA)), reference_audits(rows)
    )


def test_handles_empty_input_and_rejects_zero_edit_cost(spark):
    assert collect_rows(repair_conversations(table(spark, [], TURNS_SCHEMA))) == []
    assert collect_rows(audit_conversations(table(spark, [], TURNS_SCHEMA))) == []
    assert collect_rows(repaired_exchanges(table(spark, [], TURNS_SCHEMA))) == []
    with pytest.raises(ValueError, match="positive"):
        EditCosts(insert=0)


def test_matches_reference_on_shared_dataset(spark, data_dir):
    expected = reference_audits(read_stored_rows(data_dir, "conversations"))
    assert_rows_equal(conversation_audits(spark, data_dir), expected)
    n_turns = sum(len(audit) - audit.count("D") for *_, audit, _ in expected)
    assert repaired_conversations(spark, data_dir).count() == n_turns


def test_exchanges_reconstruct_repaired_conversations(spark, data_dir):
    expected = reference_audits(read_stored_rows(data_dir, "conversations"))
    lines = {conv_id: [] for conv_id, *_ in expected}
    exchanges_df = conversation_exchanges(spark, data_dir).orderBy(
        "conv_id", "exchange"
    )
    for conv_id, _, system, prompt, response, _, is_complete in collect_rows(
        exchanges_df
    ):
        lines[conv_id] += [f"system:{system}"] if system else []
        lines[conv_id] += [f"user:{prompt}", f"assistant:{response}"]
        assert is_complete == all(
            text.rstrip().endswith((".", "!", "?")) for text in (prompt, response)
        )
    for conv_id, *_, digest in expected:
        assert sha256("\n".join(lines[conv_id]).encode()).hexdigest() == digest
