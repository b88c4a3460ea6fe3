"""Tests for applying a quality model. Texts are synthetic; negatives are deliberately corrupted."""

import json

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.llm.test_quality import LABELS_SCHEMA, example, fit_test_model
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    read_stored_rows,
)
from topicloom.llm.quality import score_quality
from topicloom.llm.quality_filter import (
    filter_by_quality,
    load_model,
    save_model,
    threshold_report,
)
from topicloom.llm.queries import good_documents, quality_thresholds
from topicloom.llm.text_statistics import with_statistics


@pytest.fixture(scope="module")
def model(spark):
    return fit_test_model(spark, range(200))


def test_saved_model_round_trips_and_rejects_mismatched_statistics(
    spark, model, tmp_path
):
    path = tmp_path / "model.json"
    save_model(spark, model, str(path))
    loaded_model = load_model(spark, str(path))
    expected, actual = (
        (*m.features, m.weights, *m.calibration) for m in (model, loaded_model)
    )
    assert [array.tolist() for array in expected] == [
        array.tolist() for array in actual
    ]
    with pytest.raises(FileExistsError):
        save_model(spark, model, str(path))
    incompatible_path = tmp_path / "other.json"
    incompatible_path.write_text(
        json.dumps(json.loads(path.read_text()) | {"statistics": ["length"]})
    )
    with pytest.raises(ValueError, match="other text statistics"):
        load_model(spark, str(incompatible_path))


def test_filter_keeps_only_rows_at_or_above_threshold(spark, model):
    texts = [example(i)[0] for i in range(200, 260)] + [
        None,
        "",
        "😀",
        generate_text(1, 200_000),
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[3])]
    docs_df = with_conflicting_columns(table(spark, rows)).withColumn(
        "score", F.lit(-1)
    )
    scores = dict(
        collect_rows(
            score_quality(with_statistics(docs_df), model).select("doc_id", "score")
        )
    )
    for min_score in (0.7, min(scores.values())):
        filtered_df = filter_by_quality(docs_df, model, min_score)
        assert filtered_df.schema == docs_df.schema
        expected = [row for row in rows if scores[row[0]] >= min_score]
        assert_rows_equal(filtered_df.select("doc_id", "text"), expected)
    assert min(scores.values()) < 0.7 < max(scores.values())
    assert collect_rows(filter_by_quality(table(spark, []), model, 0.7)) == []
    assert "Exchange" not in get_physical_plan(
        filter_by_quality(spark.range(1).selectExpr("'a' text"), model, 0.7)
    )


def test_threshold_report_matches_hand_computed_values(spark):
    scores = [(1, 0.9), (1, 0.9), (2, 0.5), (3, 0.2), (4, 0.7), (5, None), (None, 0.6)]
    scored_df = with_conflicting_columns(
        table(spark, scores, "doc_id long, score double")
    )
    labels_df = table(
        spark,
        [(1, 1), (2, 0), (2, 1), (3, 0), (4, None), (5, 1), (None, 1)],
        LABELS_SCHEMA,
    )
    assert_rows_equal(
        threshold_report(scored_df, labels_df, [0, 0.5, 0.5, 1]),
        [
            (0.0, 6, 2.5 / 4, 2.5 / 3.5),
            (0.5, 5, 2.5 / 3, 2.5 / 3.5),
            (1.0, 0, None, 0.0),
        ],
    )
    assert collect_rows(threshold_report(scored_df.limit(0), labels_df)) == []


def test_quality_queries_are_accurate_on_shared_dataset(spark, data_dir):
    report = {
        row[0]: row[1:] for row in collect_rows(quality_thresholds(spark, data_dir))
    }
    documents = read_stored_rows(data_dir, "documents")
    assert report[0.0][0] == len(documents) and min(report[0.7][1:]) >= 0.95
    retained_rows = set(collect_rows(good_documents(spark, data_dir)))
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "quality"))
    is_correct = [
        (row in retained_rows) == labels[row[0]]
        for row in documents
        if row[0] in labels
    ]
    assert retained_rows < set(documents) and sum(is_correct) >= 0.95 * len(is_correct)
