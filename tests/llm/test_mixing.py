"""Tests for balanced sampling with the cube method and for mixing sources to target sizes."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, table, with_conflicting_columns
from tests.support import collect_rows, read_stored_rows
from topicloom.llm import cube, mixing
from topicloom.llm.mixing import MixConfig, apply_mix, assign_cyclic_weights, plan_mix
from topicloom.llm.queries import source_mix

DOCS = "doc_id long, source string, text string"
WEIGHTS = "source string, weight double"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = rng.integers(4, size=40) ** 4
    probabilities = rng.random(40)
    sizes[:2] = 300, 900
    trials = np.array(
        [cube.run_flight_phase(probabilities, sizes, rng) for _ in range(1500)]
    )
    assert trials @ sizes == pytest.approx(probabilities @ sizes)
    assert trials.sum(axis=1) == pytest.approx(probabilities.sum())
    assert (trials % 1 > 0).sum(axis=1).max() <= cube.LANDING_UNITS
    assert trials.mean(axis=0) == pytest.approx(probabilities, abs=0.05)


def test_sample_stays_balanced_with_large_outlier():
    rng = np.random.default_rng(1)
    sizes = np.append(rng.lognormal(5.5, 1, 500).astype(int), 20_000)
    for _ in range(10):
        sample = cube.land(cube.run_flight_phase(np.full(501, 0.5), sizes, rng), sizes)
        assert sample @ sizes == pytest.approx(sizes.sum() / 2, rel=0.003)


def test_landing_phase_selects_balanced_sample():
    sample = cube.land(
        np.array([1, 0.5, 0.5, 0.5, 0.5, 0]), np.array([9, 1, 4, 6, 9, 9])
    )
    assert sample.tolist() == [1, 0, 1, 1, 0, 0]


def test_skewed_source_is_balanced_across_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 96)
    rng = random.Random(1)
    rows = [
        (i, "hot" if i % 3 else "cold", int(rng.lognormvariate(5, 1)))
        for i in range(3000)
    ]
    docs_df = table(spark, rows, "doc_id long, source string, tokens long")
    weights_df = table(spark, [("hot", 1), ("cold", 3)], WEIGHTS)
    plan, repartitioned_plan = (
        sorted(collect_rows(plan_mix(df, weights_df, size=F.col("tokens"))))
        for df in (docs_df, docs_df.repartition(7))
    )
    assert plan == repartitioned_plan and [row[:3] for row in plan] == rows
    for source, fraction in (("hot", 0.25), ("cold", 0.75)):
        _, _, sizes, _, targets, copies = map(
            np.array, zip(*(row for row in plan if row[1] == source))
        )
        rate = targets[0] / sizes.sum()
        assert targets[0] == pytest.approx(fraction * sum(size for _, _, size in rows))
        assert sizes @ copies == pytest.approx(targets[0], rel=0.005)
        assert copies.sum() == pytest.approx(rate * len(sizes), abs=6)
        assert set(copies) == {int(rate), int(rate) + 1}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 60, "b": 0, "é": 900, None: 30}
    docs_df = table(
        spark,
        [(i, source, " w\t" * sizes[source]) for i, source in enumerate(sizes)],
        DOCS,
    )
    weights_df = assign_cyclic_weights(docs_df)
    assert dict(collect_rows(weights_df)) == {"B": 1, "a": 2, "b": 3, "é": 1, None: 2}
    targets = dict(
        collect_rows(plan_mix(docs_df, weights_df).select("source", "target"))
    )
    assert targets == {"B": 30, "a": 180, "b": 0, "é": 700, None: 90}


def test_upsamples_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z " * 99_996),
        (2, "a", None),
    ]
    rows += [(3, "unweighted", "x " * 100_000)]
    docs_df = with_conflicting_columns(table(spark, rows, DOCS))
    weights_df = table(spark, [("a", 1), ("a", None), ("absent", 5)], WEIGHTS)
    row_counts = Counter(
        collect_rows(
            apply_mix(docs_df, plan_mix(docs_df, weights_df, MixConfig(seed=4)))
        )
    )
    assert row_counts == Counter(
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows[:-1]] * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "a", "")]])
def test_handles_input_without_words(spark, rows):
    docs_df = table(spark, rows, DOCS)
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df))
    assert sorted(collect_rows(plan_df)) == [
        (doc_id, source, 0, 0, 0, 0) for doc_id, source, _ in rows
    ]


def reference_targets(sizes):
    """Compute targets by water-filling: cap each source at 3x its size and redistribute the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {source: i % 3 + 1 for i, source in enumerate(sources)}, {}
    while True:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if level * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_source_mix_meets_reference_water_filling_targets(spark, data_dir):
    sizes = Counter()
    sampled_sizes = Counter()
    word_counts = {}
    for doc_id, source, text in read_stored_rows(
        data_dir, "documents", "doc_id", "source", "text"
    ):
        word_counts[doc_id] = len((text or "").encode().split())
        sizes[source] += word_counts[doc_id]
    targets = reference_targets(sizes)
    actual = collect_rows(source_mix(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(word_counts.items())
    for _, size, source_size, target, sampled_words, source, _ in actual:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert sampled_words <= 3 * size
        sampled_sizes[source] += sampled_words
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            row[1] for row in actual if row[5] == source
        )
