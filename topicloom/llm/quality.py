"""A quality classifier: kernel ridge regression over text statistics, calibrated to probabilities.

Training uses every labelled document. Each task accumulates per-fold normal equations for its rows,
and only those partial sums are shuffled. Excluding one fold's sums gives a model with that fold
held out, so penalty selection and calibration use out-of-fold scores and still cover every label.
The driver collects one matrix per fold and one histogram, whose sizes don't depend on the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.kernel_ridge import (
    Calibration,
    FourierFeatures,
    cross_validate,
    fit_isotonic,
    normal_equations,
    solve_ridge,
)
from topicloom.llm.text_statistics import STATISTICS
from topicloom.operators.layout import join_skewed
from topicloom.workspace import SizedDataFrame, scratch_scope, snapshot

# Each task emits several megabytes of partial sums, so give it enough rows to amortize that cost.
ROWS_PER_TASK = 50_000
ROW_BATCH_SIZE = 2048
# Histogram bins per unit of ridge score. Scores are clipped to [-1, 2] before binning.
SCORE_STEPS = 1000
# Lower bound on the standard deviation of statistics that are nearly constant in the training data.
MIN_STDDEV = 0.05


@dataclass(frozen=True)
class QualityFitSettings:
    """Training hyperparameters. The kernel ``width`` is in standard deviations of each statistic.

    The ridge penalty is chosen from ``penalties`` by cross-validation over ``folds`` folds. Noisy
    labels need a higher penalty.
    """

    frequencies: int = 256
    width: float = 5.0
    penalties: tuple[float, ...] = (0.03, 0.3, 3.0)
    folds: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError(
                "it takes two folds or more to score rows that a fit hasn't seen"
            )
        if (
            not self.penalties
            or min(self.frequencies, self.width, *self.penalties) <= 0
        ):
            raise ValueError(
                "the frequencies, the width and every penalty must be positive"
            )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model that maps a text's statistics to the probability of label 1."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration


@scratch_scope()
def fit_quality(
    described: DataFrame,
    labels: DataFrame,
    settings: QualityFitSettings = QualityFitSettings(),
) -> QualityModel:
    """Fit a model of ``quality`` (0 or 1 per ``doc_id``) on the output of ``with_statistics``.

    Null ids, null labels and labels with no matching document are ignored, as are other columns.
    Multiple labels for an id are averaged, and every row with that id is a training example.
    With no examples, the model scores every text 0.5; with one class, it always predicts that class.
    Raises ``ValueError`` if an example's label is outside [0, 1], since scores would no longer be
    probabilities.
    """
    mean_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    mean_labels = mean_labels.agg(F.avg("quality").alias("label"))
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    fold = F.pmod(F.xxhash64("statistics", F.lit(settings.seed)), F.lit(settings.folds))
    examples = join_skewed(
        described.select("doc_id", "statistics"), mean_labels, "doc_id"
    )
    examples = snapshot(
        examples.select("statistics", "label", fold.alias("fold")),
        strays=F.count_if(~F.col("label").between(0, 1)),
        **{
            name: F.stddev_pop(F.col("statistics")[i])
            for i, name in enumerate(STATISTICS)
        },
    )
    if examples.totals["strays"]:
        raise ValueError(
            f"{examples.totals['strays']} examples have a quality outside 0 to 1"
        )
    stddevs = np.array(
        [max(examples.totals[name] or 0, MIN_STDDEV) for name in STATISTICS]
    )
    features = FourierFeatures.draw(
        settings.width * stddevs, settings.frequencies, settings.seed
    )
    if not examples.rows:
        constant_calibration = Calibration(np.zeros(1), np.full(1, 0.5))
        return QualityModel(features, np.zeros(features.size), constant_calibration)

    fold_equations = _aggregate_normal_equations(examples, features, settings.folds)
    penalty, out_of_fold_weights = cross_validate(fold_equations, settings.penalties)
    calibration = _calibrate(examples.frame, features, out_of_fold_weights)
    return QualityModel(
        features, solve_ridge(fold_equations.sum(axis=0), penalty), calibration
    )


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace a ``score`` column in [0, 1] on the output of ``with_statistics``.

    Only the statistics are read, so identical texts get the same score, and null, empty and very
    long texts need no special handling. All rows and other columns are preserved. Empty input
    returns an empty DataFrame.
    """

    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        raw_scores = _ridge_scores(statistics, model.features, model.weights[None])[
            :, 0
        ]
        return pa.array(model.calibration.of(raw_scores).round(6))

    return described.withColumn("score", score("statistics"))


def _feature_blocks(
    statistics: pa.Array, features: FourierFeatures
) -> Iterator[tuple[slice, np.ndarray]]:
    vectors = statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
    for start in range(0, len(vectors), ROW_BATCH_SIZE):
        rows = slice(start, start + ROW_BATCH_SIZE)
        yield rows, features.of(vectors[rows])


def _ridge_scores(
    statistics: pa.Array, features: FourierFeatures, weights: np.ndarray
) -> np.ndarray:
    """Return uncalibrated ridge scores, with one column per row of ``weights``."""
    scores = np.empty((len(statistics), len(weights)))
    for rows, block in _feature_blocks(statistics, features):
        scores[rows] = block @ weights.T
    return scores


def _aggregate_normal_equations(
    examples: SizedDataFrame, features: FourierFeatures, folds: int
) -> np.ndarray:
    """Compute per-fold normal equations, shuffling by equation so one task reduces each."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((features.size, folds, features.size + 1))
        for batch in batches:
            labels = batch["label"].to_numpy()
            fold_ids = batch["fold"].to_numpy()
            for rows, block in _feature_blocks(batch["statistics"], features):
                for fold in np.unique(fold_ids[rows]):
                    in_fold = fold_ids[rows] == fold
                    sums[:, fold] += normal_equations(
                        block[in_fold], labels[rows][in_fold]
                    )
        terms = [equation.tobytes() for equation in sums]
        yield pa.record_batch({"equation": np.arange(features.size), "terms": terms})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for equation, terms in zip(*batch.to_pydict().values()):
                sums[equation] = sums.get(equation, 0) + np.frombuffer(terms)
        for equation, terms in sums.items():
            yield pa.record_batch({"equation": [equation], "terms": [terms.tobytes()]})

    schema = "equation long, terms binary"
    coalesced = examples.frame.coalesce(math.ceil(examples.rows / ROWS_PER_TASK))
    partial_sums = coalesced.mapInArrow(sum_partition, schema).repartition("equation")
    totals = (
        partial_sums.mapInArrow(merge_partial_sums, schema)
        .toArrow()
        .sort_by("equation")
    )
    terms = np.frombuffer(b"".join(totals["terms"].to_pylist()))
    return terms.reshape(features.size, folds, -1).swapaxes(0, 1)


def _calibrate(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> Calibration:
    """Fit an isotonic calibration from out-of-fold scores to the rate of positive labels."""

    @F.arrow_udf("double")
    def out_of_fold_score(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        scores = _ridge_scores(statistics, features, weights)
        return pa.array(scores[np.arange(len(fold)), fold.to_numpy()])

    binned = examples.select(
        _quantize_score(out_of_fold_score("statistics", "fold")).alias("step"), "label"
    )
    histogram = binned.groupBy("step").agg(F.count("*"), F.sum("label")).collect()
    bins, counts, positives = np.array(sorted(histogram)).T
    return fit_isotonic(bins / SCORE_STEPS, counts, positives)


def _quantize_score(score: Column) -> Column:
    return F.round(F.greatest(F.lit(-1), F.least(F.lit(2), score)) * SCORE_STEPS).cast(
        "int"
    )
