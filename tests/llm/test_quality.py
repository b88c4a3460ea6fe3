"""Tests for the quality classifier. Texts are synthetic; negatives are deliberately corrupted."""

import math
import zlib

import numpy as np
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
from tests.support import collect_rows, read_stored_rows
from topicloom.llm import quality
from topicloom.llm.kernel_ridge import (
    FourierFeatures,
    cross_validate,
    fit_isotonic,
    normal_equations,
)
from topicloom.llm.quality import QualityFitSettings, fit_quality, score_quality
from topicloom.llm.queries import document_quality
from topicloom.llm.text_statistics import (
    STATISTICS,
    TextStatisticsExtractor,
    with_statistics,
)

LABELS_SCHEMA = "doc_id long, quality int"
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " $$ "),
    lambda text: f"{text[:30]}\n" * 20,
]


def example(number):
    text = (
        generate_text(number, 20 + number % 150, ("aa", "bb", "cc")[number % 7 % 3])
        + "."
    )
    return (text, 1) if number % 2 else (TEXT_CORRUPTIONS[number % 3](text), 0)


def fit_test_model(spark, doc_ids):
    docs_df = table(spark, [(doc_id, example(doc_id)[0]) for doc_id in doc_ids])
    labels_df = table(
        spark, [(doc_id, example(doc_id)[1]) for doc_id in doc_ids], LABELS_SCHEMA
    )
    return fit_quality(with_statistics(docs_df), labels_df)


def test_text_statistics_match_hand_computed_values():
    actual = dict(
        zip(STATISTICS, TextStatisticsExtractor()("É a 12 $,\nÉ a 12 $,\nlong end."))
    )
    assert actual == pytest.approx(
        {
            "lower_share": 9 / 29,
            "upper_share": 2 / 29,
            "digit_share": 4 / 29,
            "space_share": 9 / 29,
            "sentence_end_share": 1 / 29,
            "pause_share": 2 / 29,
            "symbol_share": 2 / 29,
            "short_word_share": 0.4,
            "letterless_word_share": 0.4,
            "top_word_share": 0.1,
            "repeated_word_share": 0.4,
            "repeated_phrase_share": 1 / 7,
            "repeated_line_share": 1 / 3,
            "unfinished_line_share": 2 / 3,
            "log_words": math.log(11),
            "log_word_length": math.log(3),
            "log_line_words": math.log(13 / 3),
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1).of(points)
    assert np.abs(features @ features.T - kernel).max() < 0.02


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(1, 5)), min_size=1, max_size=9)
)
def test_isotonic_regression_matches_max_min_formula(bins):
    positives, negatives = np.array(bins, float).T
    counts = positives + negatives
    num_bins = len(bins)

    def positive_rate(first, last):
        return positives[first : last + 1].sum() / counts[first : last + 1].sum()

    expected = [
        max(
            min(positive_rate(first, last) for last in range(i, num_bins))
            for first in range(i + 1)
        )
        for i in range(num_bins)
    ]
    assert fit_isotonic(np.arange(num_bins), counts, positives).rates == pytest.approx(
        expected
    )


def test_distributed_fit_matches_local_fit_and_generalizes(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 50)
    model = fit_test_model(spark, range(300))
    texts, labels = zip(*map(example, range(300)))
    features = model.features.of(
        np.array([*map(TextStatisticsExtractor(), texts)], np.float32)
    )
    # The labels are noise-free, so the smallest penalty performs best.
    kernel = features @ features.T + min(QualityFitSettings().penalties) * np.eye(300)
    assert model.weights == pytest.approx(
        features.T @ np.linalg.solve(kernel, labels), abs=1e-7
    )

    test_df = table(spark, [(doc_id, example(doc_id)[0]) for doc_id in range(300, 500)])
    scores = collect_rows(
        score_quality(with_statistics(test_df), model).select("doc_id", "score")
    )
    assert (
        np.mean([(score >= 0.7) == example(doc_id)[1] for doc_id, score in scores])
        >= 0.98
    )


@pytest.mark.parametrize(
    ("noise", "best"), [(0.0, 0.01), (3.0, 10.0), (100.0, 10_000.0)]
)
def test_cross_validation_from_normal_equations_matches_per_fold_fits(noise, best):
    rng = np.random.default_rng(0)
    penalties = (10_000.0, 0.01, 10.0)
    features = rng.normal(size=(80, 30))
    targets = features @ rng.normal(size=30) + noise * rng.normal(size=80)
    fold_masks = [np.arange(80) % 4 == fold for fold in range(4)]

    def fit_ridge(holdout_mask, penalty):
        augmented = np.vstack(
            [features[~holdout_mask], math.sqrt(penalty) * np.eye(30)]
        )
        return np.linalg.lstsq(
            augmented, np.append(targets[~holdout_mask], np.zeros(30))
        )[0]

    def validation_error(penalty):
        return sum(
            ((features[mask] @ fit_ridge(mask, penalty) - targets[mask]) ** 2).sum()
            for mask in fold_masks
        )

    fold_equations = np.array(
        [normal_equations(features[mask], targets[mask]) for mask in fold_masks]
    )
    penalty, weights = cross_validate(fold_equations, penalties)
    assert penalty == min(penalties, key=validation_error) == best
    assert weights == pytest.approx(
        np.array([fit_ridge(mask, penalty) for mask in fold_masks])
    )


def test_does_not_overfit_noisy_labels(spark):
    flip_mask = np.random.default_rng(0).random(300) < 0.3
    labels_df = table(
        spark,
        [(i, example(i)[1] ^ int(flip_mask[i])) for i in range(300)],
        LABELS_SCHEMA,
    )
    stats_df = with_statistics(table(spark, [(i, example(i)[0]) for i in range(300)]))
    texts, true_labels = zip(*map(example, range(300, 700)))
    points = np.array([*map(TextStatisticsExtractor(), texts)])
    positive_rates = np.where(true_labels, 0.7, 0.3)

    def mean_squared_error(settings):
        model = fit_quality(stats_df, labels_df, settings)
        return np.mean(
            (model.features.of(points) @ model.weights - positive_rates) ** 2
        )

    assert mean_squared_error(QualityFitSettings()) < 0.7 * mean_squared_error(
        QualityFitSettings(penalties=(0.03,))
    )


def test_rejects_invalid_labels_and_settings(spark):
    stats_df = with_statistics(table(spark, [(1, "Five stars.")]))
    with pytest.raises(ValueError, match="outside 0 to 1"):
        fit_quality(stats_df, table(spark, [(1, 5)], LABELS_SCHEMA))
    for invalid_kwargs in (
        {"folds": 1},
        {"penalties": ()},
        {"penalties": (1, 0)},
        {"width": 0},
    ):
        with pytest.raises(ValueError):
            QualityFitSettings(**invalid_kwargs)


def test_handles_edge_case_rows(spark):
    texts = [None, "", " \n", "x", "😀", generate_text(1, 200_000), "Twice.", "Twice."]
    docs_df = table(spark, [*enumerate(texts), (None, "No id."), (7, "Twice.")])
    labels = [
        (0, 0),
        (5, 1),
        (5, 1),
        (6, 0),
        (6, 1),
        (7, 1),
        (3, None),
        (None, 1),
        (99, 0),
    ]
    stats_df = with_statistics(
        with_conflicting_columns(docs_df).withColumn("statistics", F.lit(1))
    )
    model = fit_quality(
        stats_df, with_conflicting_columns(table(spark, labels, LABELS_SCHEMA))
    )
    scored_df = score_quality(stats_df, model)
    assert sorted(scored_df.columns) == sorted(
        ["doc_id", "statistics", *CONFLICTING_COLUMN_NAMES]
    )
    scores = [score for (score,) in collect_rows(scored_df.select("score"))]
    assert len(scores) == 10 and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] and scores[6] == scores[7] == scores[9]


@pytest.mark.parametrize(
    ("numbers", "score"), [([], 0.5), ([1, 3, 5], 1.0), ([2], 0.0)]
)
def test_handles_empty_or_single_class_training_set(spark, numbers, score):
    model = fit_test_model(spark, numbers)
    stats_df = with_statistics(table(spark, [(1, "Any text.")]))
    assert collect_rows(score_quality(stats_df, model).select("score")) == [(score,)]
    assert collect_rows(score_quality(with_statistics(table(spark, [])), model)) == []


def test_predicts_held_out_labels_without_leakage(spark, data_dir, own_dir):
    actual = sorted(collect_rows(document_quality(spark, data_dir)))
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "quality"))
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for (doc_id,) in sorted(read_stored_rows(data_dir, "documents", "doc_id"))
    ]
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in actual
        if is_held_out and doc_id in labels
    }
    assert (
        np.mean([labels[doc_id] == predicted for doc_id, predicted in held_out.items()])
        >= 0.95
    )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in labels.items()
    ]
    table(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{own_dir}/labels.parquet"
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs_df.write.parquet(f"{own_dir}/documents.parquet")
    rerun_rows = sorted(collect_rows(document_quality(spark, own_dir)))
    assert [row[2] for row in rerun_rows] == pytest.approx(
        [row[2] for row in actual], abs=1e-5
    )
