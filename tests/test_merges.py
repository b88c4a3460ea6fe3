"""Tests for which parts compaction rewrites or skips, and how lookups locate their buckets."""

import math
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, metered
from topicloom.sources import files, versioned
from topicloom.sources.lookup import NO_EMPTY_BUCKET_MARKER, LookupTable, keep_latest_by
from topicloom.sources.versioned import (
    UpsertTable,
    Part,
    list_complete_parts,
    plan_compaction,
)
from topicloom.workspace import measure_size

SCHEMA = "id long, version long"


@given(
    st.lists(
        st.integers(0, 12).flatmap(lambda exponent: st.integers(0, 10**exponent)),
        max_size=40,
    )
)
def test_compaction_plan_is_balanced_and_bounds_part_count(sizes):
    parts = [Part(i, i, "") for i in range(len(sizes))]
    groups = plan_compaction(parts, lambda part: sizes[part.first])
    compacted_parts = [part for group in groups for part in group]
    assert compacted_parts == sorted(set(compacted_parts))
    for group in groups:
        span = slice(group[0].first, group[-1].last + 1)
        assert group == parts[span]
        assert max(sizes[span]) <= versioned.MAX_COMPACTION_SHARE * sum(sizes[span])
    assert len(parts) - len(compacted_parts) + len(groups) <= 3 + 2 * math.log2(
        1 + sum(sizes)
    )


def test_compaction_plan_excludes_large_backfill():
    sizes = [3, 4, 10_000, 0, 5, 5]
    parts = [Part(i, i, "") for i in range(len(sizes))]
    assert plan_compaction(parts, lambda part: sizes[part.first]) == [
        parts[:2],
        parts[3:],
    ]


@pytest.mark.parametrize(
    "open_table",
    [
        lambda spark, path: UpsertTable(spark, path, SCHEMA, ["id"]),
        lambda spark, path: UpsertTable(
            spark, path, SCHEMA, ["id"], {"version": F.max}
        ),
        lambda spark, path: LookupTable(
            spark, path, SCHEMA, "id", keep_latest_by("id")
        ),
    ],
    ids=["replacing", "combining", "lookup"],
)
def test_compaction_on_commit_does_not_read_large_history(
    spark, out_dir, monkeypatch, open_table
):
    monkeypatch.setattr(versioned, "MERGE_FACTOR", 4)
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 1)
    table = open_table(spark, out_dir)
    latest_versions = {}

    def commit_range(version, first_id, last_id):
        df = spark.range(first_id, last_id + 1, numPartitions=1)
        table.commit(df.withColumn("version", F.lit(version)), version)
        latest_versions.update(dict.fromkeys(range(first_id, last_id + 1), version))

    commit_range(0, 2, 50_000)
    with metered(spark) as metrics:
        for version in range(1, 5):
            commit_range(version, version, version + 1)
    assert metrics["rows_read"] < 100
    assert [part[:2] for part in list_complete_parts(spark, out_dir)] == [
        (0, 0),
        (1, 3),
        (4, 4),
    ]
    assert len(list(Path(out_dir).iterdir())) == 3 and table.leftovers() == []

    reopened = open_table(spark, out_dir)
    assert_rows_equal(reopened.read(), latest_versions.items())
    if isinstance(reopened, LookupTable):
        result_df = reopened.rows_for(measure_size(spark.range(8)))
        assert_rows_equal(
            result_df, [(key, latest_versions[key]) for key in range(1, 8)]
        )


def test_lookup_skips_bucket_existence_checks_when_no_bucket_is_empty(
    spark, out_dir, limit_buckets, monkeypatch
):
    limit_buckets(4000)
    table = LookupTable(spark, out_dir, "id long", "id")
    keys = measure_size(spark.range(10))
    table.commit(spark.range(5000))
    checked_paths, original_exists = [], files.exists

    def spy_exists(spark, path):
        checked_paths.append(path)
        return original_exists(spark, path)

    monkeypatch.setattr(files, "exists", spy_exists)
    assert_rows_equal(table.rows_for(keys), zip(range(10)))
    assert not any("bucket=" in path for path in checked_paths)

    # A job may stop after the part is fully written but before its marker file is created.
    [marker] = Path(out_dir).glob(f"*/{NO_EMPTY_BUCKET_MARKER}")
    marker.unlink()
    assert_rows_equal(table.rows_for(keys), zip(range(10)))
    assert any("bucket=" in path for path in checked_paths)
