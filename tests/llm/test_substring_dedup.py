"""Tests for Gear-hash content-defined chunking and substring deduplication."""

import random
from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    replace_words,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_stored_rows
from topicloom.llm.gear_chunks import GEAR_TABLE, find_chunk_boundaries, gear_hashes
from topicloom.llm.queries import deduplicated_passages
from topicloom.llm.substring_dedup import remove_repeated_passages


@given(
    st.binary(max_size=200) | st.binary(max_size=9).map(lambda pattern: pattern * 30),
    st.integers(1, 30),
)
def test_chunks_end_at_local_maxima_of_rolling_hash(content, radius):
    rolling_hash, hashes = 0, []
    for byte in content:
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        hashes.append(rolling_hash)
    boundaries = [0]
    for i in range(radius, len(content) - radius):
        if (
            hashes[i] == max(hashes[i - radius : i + radius + 1])
            and i >= boundaries[-1] + radius
        ):
            boundaries.append(i + 1)
    assert gear_hashes(content).tolist() == hashes
    assert find_chunk_boundaries(content, radius).tolist() == [
        *boundaries,
        len(content),
    ]


def test_insertion_changes_only_adjacent_chunks():
    def get_chunks(content):
        return {
            content[start:stop]
            for start, stop in pairwise(find_chunk_boundaries(content, 24))
        }

    text = generate_text(1, 2000).encode()
    assert len(get_chunks(text)) > 200
    assert len(get_chunks(text) - get_chunks(text[:700] + b"x" + text[700:])) <= 3


def test_removes_entire_passage_from_all_but_first_document(spark):
    rows, expected = [], {}
    for passage_no in range(60):
        passage = generate_text(
            f"shared{passage_no}", 51, "aa bb cc".split()[passage_no % 3]
        )
        for copy_no in range(40 if passage_no == 0 else 3):
            doc_id = 1000 * copy_no + passage_no
            prefix = f"{generate_text(doc_id, copy_no + 9)} {doc_id}={copy_no}"
            suffix = f"{copy_no}={generate_text(-doc_id, 40)}"
            rows.append((doc_id, f"{prefix} {passage} {suffix}"))
            expected[doc_id] = f"{prefix}\n{suffix}" if copy_no else rows[-1][1]
    result_df = remove_repeated_passages(table(spark, rows))
    assert dict(collect_rows(result_df.select("doc_id", "text"))) == expected


def reference_dedup(rows):
    """Return each document's words, excluding 50-word windows seen in an earlier document."""
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(rows):
        words = text.split()
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        removed = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        }
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed
        ]
        seen.update(windows)
    return remaining_words


def test_near_duplicates_and_adjacent_repeats_match_reference(spark):
    rng, passages = random.Random(0), []
    for passage_no in range(40):
        passage = generate_text(f"damaged{passage_no}", 52)
        edge_positions = [2, 3, 4] if passage_no % 2 else [47, 48, 49]
        passages += [
            replace_words(passage, rng.choice(edge_positions)) for _ in range(4)
        ]
        passages += [passage] * 3
    halves = [generate_text("one half", 30), generate_text("other half", 30)]
    passages += [*halves, " ".join(halves)]
    texts = [
        f"{generate_text(i, 20)} <{i} {body} {i}> {generate_text(-i, 20)}"
        for i, body in enumerate(passages)
    ]
    # When a document was already duplicated in full, no run ends near a passage excerpted from it.
    full_text = generate_text("whole", 300)
    texts += [
        replace_words(full_text, 102),
        full_text,
        full_text,
        f"[ {' '.join(full_text.split()[100:151])} ]",
    ]
    rows = list(enumerate(texts))
    actual = collect_rows(
        remove_repeated_passages(table(spark, rows)).select("doc_id", "text")
    )
    assert {doc_id: text.split() for doc_id, text in actual} == reference_dedup(rows)


def test_removes_periodic_text_and_overlapping_repeats(spark):
    periodic_text = " ".join(["la di"] * 60)
    words = generate_text("pieced", 60).split()
    texts = [f"first {periodic_text} 1", " ".join(words[:45]), " ".join(words[15:])]
    later_texts = [f"the second {periodic_text} 2", " ".join(["[", *words, "]"])]
    actual = collect_rows(
        remove_repeated_passages(table(spark, enumerate(texts + later_texts)))
    )
    assert [text for _, text, _ in sorted(actual)] == [*texts, "the second\n2", "[\n]"]


def test_keeps_short_and_intra_document_repeats(spark):
    short_text = generate_text("line", 45)
    long_text = generate_text("long", 200)
    rows = [
        (1, f"{generate_text(1, 80)} 1 {short_text}"),
        (2, f" {generate_text(2, 80)} 2 {short_text} "),
    ]
    rows.append((3, f"{long_text} {long_text}"))
    assert sorted(collect_rows(remove_repeated_passages(table(spark, rows)))) == [
        (*row, []) for row in rows
    ]


def test_edge_case_rows_preserve_other_columns(spark, limit_broadcasts):
    limit_broadcasts(0)
    long_text = generate_text(1, 150_000)
    passage = generate_text(2, 100)
    unspaced = generate_text(3, 200, "cc").replace(" ", "")
    rows = [
        (1, long_text),
        (2, f"new {long_text}"),
        (3, passage),
        (3, passage),
        (4, passage),
        (4, passage),
    ]
    rows += [(4, "same id"), (None, passage), (5, None), (6, ""), (7, f"б{unspaced}б")]
    rows += [(8, f"ѱ{unspaced}в")]
    actual = collect_rows(
        remove_repeated_passages(with_conflicting_columns(table(spark, rows)))
    )
    expected = [
        long_text,
        "new",
        passage,
        passage,
        "",
        "",
        "same id",
        passage,
        None,
        "",
        rows[-2][1],
        "ѱ\nв",
    ]
    assert sorted((row[:2] for row in actual), key=repr) == sorted(
        ((doc_id, text) for (doc_id, _), text in zip(rows, expected)), key=repr
    )
    assert {row[2:-1] for row in actual} == {tuple(CONFLICTING_COLUMN_NAMES)}


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_passages(table(spark, []))) == []


def test_removes_fifty_word_repeats_from_shared_dataset(spark, data_dir):
    texts = dict(read_stored_rows(data_dir, "documents", "doc_id", "text"))
    seen, expected_ids = set(), set()
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").split()
        windows = {" ".join(words[i : i + 50]) for i in range(len(words) - 49)}
        if not seen.isdisjoint(windows):
            expected_ids.add(doc_id)
        seen |= windows
    actual = dict(
        collect_rows(deduplicated_passages(spark, data_dir).select("doc_id", "text"))
    )
    modified_ids = {doc_id for doc_id in texts if actual[doc_id] != texts[doc_id]}
    assert expected_ids and len(modified_ids ^ expected_ids) <= 0.02 * len(expected_ids)
