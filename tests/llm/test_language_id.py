"""Tests for the byte-level GRU and for language identification, including held-out accuracy."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    SYLLABLES,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_stored_rows
from topicloom.llm import byte_gru
from topicloom.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from topicloom.llm.queries import document_languages

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (generate_text(seed, 60, lang), lang) for seed in range(30) for lang in SYLLABLES
]
SHORT_TRAINING = byte_gru.TrainingConfig(steps=60)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "xx"), ("123", "xx"), ("unlabelled", None)]
    return fit_language_model(
        table(spark, EXAMPLES + invalid_rows, LABELLED_SCHEMA), training=SHORT_TRAINING
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = byte_gru.init_weights(4, 3, rng)
    weights = byte_gru.Weights(
        *(3.0 * param.astype(float) for param in initial_weights)
    )
    windows, text_indices = byte_gru.split_into_windows(
        [generate_text(1, 14).encode(), "né".encode()]
    )
    labels = text_indices * 2

    def compute_loss(trial_weights):
        probs = byte_gru.predict_positions(trial_weights, windows)[
            labels, :, np.arange(len(labels))
        ]
        return -np.log(probs[probs > 0]).mean()

    for name, gradient in (
        byte_gru.compute_gradients(weights, windows, labels)._asdict().items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        param = getattr(weights, name)
        plus, minus = (
            weights._replace(**{name: param + step}) for step in (delta, -delta)
        )
        assert (gradient * delta).sum() == pytest.approx(
            (compute_loss(plus) - compute_loss(minus)) / 2, rel=1e-4
        )


def reference_pooled_probabilities(weights, text):
    """Compute mean-pooled class probabilities with an unvectorised bidirectional GRU."""
    units = range(weights.inputs.shape[-1])
    labels = range(len(weights.bias))

    def softsign(value):
        return value / (1 + abs(value))

    def iter_hidden_states(window, direction):
        state = [0.0 for _ in units]
        for byte in window:
            input_proj, next_state = (
                weights.inputs[:, byte + direction * byte_gru.VOCAB_SIZE],
                [],
            )
            for unit in units:
                gate_weights = weights.recurrent[:, direction, :, unit]
                hidden_proj = [
                    sum(state[i] * gate[i] for i in units) for gate in gate_weights
                ]
                update, reset = (
                    (softsign(input_proj[k, unit] + hidden_proj[k]) + 1) / 2
                    for k in (0, 1)
                )
                candidate = softsign(input_proj[2, unit] + reset * hidden_proj[2])
                next_state.append((1 - update) * state[unit] + update * candidate)
            yield (state := next_state)

    pooled = np.zeros(len(labels))
    for start in range(0, len(text), byte_gru.WINDOW_BYTES):
        window = text[start : start + byte_gru.WINDOW_BYTES]
        reversed_window = [byte_gru.PADDING_SYMBOL] * (
            byte_gru.WINDOW_BYTES - len(window)
        ) + [*window[::-1]]
        for forward, backward in zip(
            iter_hidden_states(window, 0),
            list(iter_hidden_states(reversed_window, 1))[::-1],
        ):
            logits = weights.readout[0] @ forward + weights.readout[1] @ backward
            exp_logits = np.exp(logits + weights.bias[:, 0])
            pooled += exp_logits / exp_logits.sum() / len(text)
    return pooled


def test_pooled_probabilities_match_reference_forward_pass():
    weights = byte_gru.init_weights(3, 4, np.random.default_rng(1))
    texts = [
        generate_text(1, 30, "cc").encode(),
        b"",
        b"x",
        b"y" * byte_gru.WINDOW_BYTES,
    ]
    expected = np.array(
        [reference_pooled_probabilities(weights, text) for text in texts]
    )
    assert byte_gru.predict_texts(weights, texts) == pytest.approx(expected, abs=1e-5)


def test_breaks_ties_by_language_name_and_drops_low_confidence_text(spark, model):
    zero_readout_weights = model.weights._replace(
        readout=0 * model.weights.readout, bias=0 * model.weights.bias
    )
    uniform_model = LanguageModel(model.languages, zero_readout_weights)
    docs = table(spark, [(1, "any text")])
    assert collect_rows(identify_languages(docs, uniform_model)) == [
        (1, "any text", "aa", 0.3333)
    ]
    assert collect_rows(filter_by_language(docs, uniform_model)) == []


def test_keeps_multilingual_text_if_mostly_in_target_languages(spark, model):
    parts = (
        generate_text(1, 400, lang).encode()[:1500].decode(errors="ignore")
        for lang in SYLLABLES
    )
    docs = table(spark, [(1, " ".join(parts))])
    counts = [
        filter_by_language(docs, model, languages).count()
        for languages in (None, ["aa", "cc"], ["bb"])
    ]
    assert counts == [1, 1, 0]


def test_long_text_is_scored_without_truncation(spark, model):
    text = f"{generate_text('x', 20_000, 'aa')} {generate_text('y', 30_000, 'cc')}"
    byte_fraction = len(generate_text("y", 30_000, "cc").encode()) / len(text.encode())
    [(_, _, lang, score)] = collect_rows(
        identify_languages(table(spark, [(1, text)]), model)
    )
    assert lang == "cc" and score == pytest.approx(byte_fraction, abs=0.03)


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        *[(None, generate_text("new", 9, "bb"))] * 2,
    ]
    docs = with_conflicting_columns(table(spark, rows))
    predictions = collect_rows(
        identify_languages(docs, model).select("lang_pred", "score")
    )
    assert model.languages == ("aa", "bb", "cc")
    assert (
        predictions[:3] == [("und", 0.0)] * 3
        and predictions[3] == predictions[4]
        and predictions[3][0] == "bb"
    )
    assert (
        collect_rows(filter_by_language(docs, model))
        == [(*rows[-1], *CONFLICTING_COLUMN_NAMES)] * 2
    )
    assert (
        collect_rows(filter_by_language(docs, model, wanted=["aa", "und"], min_score=0))
        == []
    )
    assert collect_rows(identify_languages(table(spark, []), model)) == []


def test_training_is_invariant_to_row_order_and_duplicates(spark, model):
    retrained = fit_language_model(
        table(spark, EXAMPLES[::-1] * 2, LABELLED_SCHEMA), training=SHORT_TRAINING
    )
    assert all(
        (expected == actual).all()
        for expected, actual in zip(model.weights, retrained.weights)
    )


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    untrained_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    docs = table(spark, [(1, "a"), (2, "7")])
    assert {
        row[2:] for row in collect_rows(identify_languages(docs, untrained_model))
    } == {("und", 0.0)}
    assert collect_rows(filter_by_language(docs, untrained_model)) == [(1, "a")]


def test_held_out_accuracy_on_shared_dataset(spark, data_dir):
    source_rows = read_stored_rows(data_dir, "documents", "doc_id", "lang", "text")
    labels = {doc_id: lang for doc_id, lang, text in source_rows if lang and text}
    predictions = collect_rows(document_languages(spark, data_dir))
    assert len(predictions) == len(source_rows)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in predictions
    )
    is_correct = [
        lang == labels[doc_id]
        for doc_id, held_out, lang, _ in predictions
        if held_out and doc_id in labels
    ]
    assert np.mean(is_correct) > 0.95
