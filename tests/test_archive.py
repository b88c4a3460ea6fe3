"""Tests for archive retention: version expiry, file cleanup and crash recovery."""

from pathlib import Path

import pytest

from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    at,
    collect_rows,
)
from topicloom.plans.archive import PostArchive, expire_archive_versions
from topicloom.plans.archive_sql import ARCHIVE_VERSIONS
from topicloom.sources import files
from topicloom.sources.versioned import (
    UpsertTable,
    RetentionPolicy,
    VersionExpiredError,
)


def parse_file_ranges(paths):
    return sorted(tuple(map(int, Path(path).name.split("-")[:2])) for path in paths)


def make_keyed_table(spark, folder, kept_versions=2):
    return UpsertTable(
        spark,
        folder,
        "id long, v long",
        ["id"],
        None,
        RetentionPolicy(kept_versions, 2),
    )


def commit(table, version):
    df = table.spark.range(version, version + 2, numPartitions=1)
    table.commit(df.selectExpr("id", f"{version}L v"), version)


def content(version):
    return [(row_id, min(row_id, version)) for row_id in range(version + 2)]


def test_archive_matches_sql_and_has_no_obsolete_files(spark, data_dir, out_dir):
    report_df = expire_archive_versions(spark, data_dir, out_dir)
    assert_matches_sql(report_df, data_dir, ARCHIVE_VERSIONS)
    archive = PostArchive(spark, out_dir)
    latest_version = len(archive.days())
    assert archive.posts.leftovers() == [] and (0, 0) not in parse_file_ranges(
        Path(out_dir, "posts").iterdir()
    )
    with pytest.raises(VersionExpiredError):
        archive.read(latest_version - 3)
    with pytest.raises(LookupError):
        archive.read(latest_version + 1)


def test_handles_edge_case_deliveries_and_crash_between_commit_and_log_write(
    spark, own_dir, out_dir, monkeypatch
):
    add_rows(own_dir, posts=[])
    assert collect_rows(expire_archive_versions(spark, own_dir, out_dir)) == []
    deliveries = [
        (1, 0, "old"),
        (2, 1, None),
        (2, 1, None),
        (2, 24, ""),
        (3, 47.99, "é"),
    ]
    deliveries += [(3, 48, "b"), (3, 48, "a"), (2, 200, "new"), (3, 230, "b")]
    add_rows(
        own_dir,
        posts=[
            (post_id, None, None, at(hours), text)
            for post_id, hours, text in deliveries
        ],
    )

    original_commit = UpsertTable.commit

    def commit_then_crash(table, df, version):
        result = original_commit(table, df, version)
        assert version < 2, "made-up crash"
        return result

    with monkeypatch.context() as patch, pytest.raises(AssertionError, match="made-up"):
        patch.setattr(UpsertTable, "commit", commit_then_crash)
        expire_archive_versions(spark, own_dir, out_dir)
    assert_matches_sql(
        expire_archive_versions(spark, own_dir, out_dir), own_dir, ARCHIVE_VERSIONS
    )
    oldest_snapshot_df = PostArchive(spark, out_dir).read(3).drop("landed_at")
    assert_rows_equal(oldest_snapshot_df, [(1, "old"), (2, ""), (3, "b")])


def test_open_snapshot_of_retained_version_stays_readable_after_cleanup(spark, out_dir):
    table = make_keyed_table(spark, out_dir)
    snapshot_df = None
    for version in range(6):
        commit(table, version)
        if snapshot_df:
            assert_rows_equal(snapshot_df, content(version - 1))
        snapshot_df = make_keyed_table(spark, out_dir).read()
    assert parse_file_ranges(Path(out_dir).iterdir()) == [
        (0, 3),
        (4, 4),
        (4, 5),
        (5, 5),
    ]
    with pytest.raises(VersionExpiredError):
        table.read(before=4)
    with pytest.raises(VersionExpiredError):
        make_keyed_table(spark, out_dir, kept_versions=99).read(before=3)


def test_crash_during_cleanup_loses_no_data_and_rerun_lists_orphaned_files(
    spark, out_dir, monkeypatch
):
    table, remove_fns = make_keyed_table(spark, out_dir), [files.remove]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "remove", lambda *args: remove_fns.pop()(*args))
        for version in range(6):
            commit(table, version)

    table = make_keyed_table(spark, out_dir)
    assert_rows_equal(table.read(before=3), content(2))
    for version in range(table.newest_version(), 6):
        commit(table, version)
    assert_rows_equal(table.read(), content(5))
    assert parse_file_ranges(table.leftovers()) == [
        (0, 0),
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert all(Path(path).exists() for path in table.leftovers())
