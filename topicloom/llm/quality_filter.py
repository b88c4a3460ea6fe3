"""Save and load quality models, evaluate score thresholds and filter documents by quality."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.batches import pieces, encode_utf8
from topicloom.llm.kernel_ridge import Calibration, FourierFeatures
from topicloom.llm.quality import QualityModel
from topicloom.llm.text_statistics import STATISTICS, TextStatisticsExtractor
from topicloom.operators.layout import join_skewed
from topicloom.sources import files

DEFAULT_THRESHOLDS = tuple(step / 10 for step in range(11))


def save_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write a model atomically to a new JSON file."""
    payload = {
        "statistics": STATISTICS,
        "frequencies": model.features.frequencies.tolist(),
        "weights": model.weights.tolist(),
        "calibration": [values.tolist() for values in model.calibration],
    }
    files.write_text_atomic(spark, path, json.dumps(payload))


def load_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written by ``save_model``, rejecting one fitted on different statistics."""
    payload = json.loads(files.read_text(spark, path))
    if tuple(payload["statistics"]) != STATISTICS:
        raise ValueError(f"{path} was fitted on other text statistics; fit it again")
    return QualityModel(
        FourierFeatures(np.array(payload["frequencies"])),
        np.array(payload["weights"]),
        Calibration(*map(np.array, payload["calibration"])),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep rows whose full ``text`` would score at least ``min_score`` in ``score_quality``.

    Runs in a single pass with no shuffle and sends only the text column to Python. Null text is
    treated as empty, and empty and very long texts are scored normally. The threshold is inclusive,
    and duplicate rows are kept or dropped together. Rows are returned unchanged, and other columns
    may have any names. Empty input returns an empty DataFrame.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = TextStatisticsExtractor()
        for texts in batches:
            raw_scores = np.empty(len(texts))
            for chunk in pieces(texts):
                vectors = [
                    extractor(text.decode(errors="replace"))
                    for text in texts[chunk].to_pylist()
                ]
                raw_scores[chunk] = (
                    model.features.of(np.array(vectors, np.float32)) @ model.weights
                )
            yield pa.array(model.calibration.of(raw_scores).round(6))

    return docs.filter(score(encode_utf8("text")) >= min_score)


def threshold_report(
    scored: DataFrame,
    labels: DataFrame,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute row count, precision and recall per ``threshold`` from ``doc_id`` and ``score``.

    ``n_kept`` counts all rows at or above the threshold. ``precision`` and ``recall`` cover only
    rows with a ``quality`` label, and each is null when its denominator is 0. Pass only held-out
    labels. Multiple labels for an id are averaged, and null labels are ignored. Rows with a null
    score are never kept, duplicate rows are counted individually, and other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    mean_labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    joined = join_skewed(
        scored.select("doc_id", "score"), mean_labels, "doc_id", "left"
    )
    exploded = joined.withColumn(
        "threshold", F.explode(F.lit(sorted(set(map(float, thresholds)))))
    )
    is_kept = F.col("score") >= F.col("threshold")
    kept_label = F.when(is_kept, F.col("label"))
    return exploded.groupBy("threshold").agg(
        F.count_if(is_kept).alias("n_kept"),
        F.avg(kept_label).alias("precision"),
        F.try_divide(F.zeroifnull(F.sum(kept_label)), F.sum("label")).alias("recall"),
    )
