"""Tests for the prefix table against naive BPE, and for encode/decode against sentencepiece."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, read_stored_rows
from topicloom.llm.prefix_table import PrefixTableEncoder
from topicloom.llm.queries import piece_round_trips
from topicloom.llm.sentence_pieces import DEFAULT_MODEL, decode, encode, load_model


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 3)),
    st.text("aab?"),
)
def test_prefix_table_matches_naive_bpe_including_tied_scores(merges, text):
    scores = {"a": 0, "b": 0, **merges}
    tokens = list(text)
    while merge_positions := [
        i for i in range(len(tokens) - 1) if tokens[i] + tokens[i + 1] in scores
    ]:
        best_pos = max(merge_positions, key=lambda i: scores[tokens[i] + tokens[i + 1]])
        tokens[best_pos : best_pos + 2] = [tokens[best_pos] + tokens[best_pos + 1]]
    assert PrefixTableEncoder(scores).cut(text) == tokens


def test_edge_case_texts_encode_and_decode_like_sentencepiece(spark, library):
    rng = random.Random(1)
    fragments = [
        *"ae\n\r\t▁😀\0é梦𝔘�.",
        "<s>",
        "<0x41>",
        "the",
        "-" * 21,
        " ",
        " " * 7,
        " " * 33,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2000)]
    texts += [None, "", "ab" * 40_000, generate_text(1, 200_000, "bb")]
    model = load_model()
    for doc_id, ids, text in collect_rows(
        decode(encode(table(spark, enumerate(texts)), model), model)
    ):
        assert ids == library.encode(texts[doc_id] or "")
        assert text == library.decode(ids)


def test_arbitrary_ids_decode_like_sentencepiece(spark, library):
    rng = random.Random(2)
    token_ids = [0, 1, 2, 35, 130, 200, 230, 172, 259, 264, 28705, 31999]
    sequences = [rng.choices(token_ids, k=rng.randrange(6)) for _ in range(2000)]
    ids_df = table(
        spark,
        [(ids,) for ids in [*sequences, [None, -1, 99_999], None]],
        "ids array<int>",
    )
    expected = [*map(library.decode, sequences), library.decode([0, 0, 0]), None]
    assert [text for _, text in collect_rows(decode(ids_df, load_model()))] == expected


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark, library):
    model = load_model()
    docs_df = table(
        spark, [(None, "a", "old")] * 2, "doc_id long, text string, ids string"
    )
    expected = [(None, *CONFLICTING_COLUMN_NAMES, library.encode("a"))] * 2
    assert collect_rows(encode(with_conflicting_columns(docs_df), model)) == expected
    assert collect_rows(decode(encode(table(spark, []), model), model)) == []


def test_rejects_non_bpe_model(model_file, tmp_path):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="with BPE"):
        load_model(str(tmp_path / "unigram.model"))


def test_round_trips_match_sentencepiece_on_shared_dataset(spark, data_dir, library):
    expected = []
    for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text"):
        ids = library.encode(text or "")
        hash_inputs = ",".join(map(str, ids)), library.decode(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_rows_equal(piece_round_trips(spark, data_dir), expected)
