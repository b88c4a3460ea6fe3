"""Tests for byte-range reads, using synthetic files and posts, some deliberately corrupted."""

import bz2
import gzip
import json
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_rows
from topicloom import cli
from topicloom.plans.line_index import (
    index_folder,
    read_indexed_lines,
    find_duplicate_deliveries,
)
from topicloom.sources import byte_ranges
from topicloom.sources.byte_ranges import read_ranges

RANGES_SCHEMA = "path string, byte_offset long, n_bytes int"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in, 1%" / "deep").mkdir(parents=True)
    return tmp_path / "in, 1%"


def test_ranges_match_slices_of_uncompressed_and_compressed_files(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(byte_ranges, "STRETCH_BYTES", 700)
    monkeypatch.setattr(byte_ranges, "BATCH_BYTES", 500)
    rng = random.Random(0)
    content = rng.randbytes(5000)
    compressors = {"deep/é": bytes, "a.gz": gzip.compress, "b.bz2": bz2.compress}
    for name, compress in compressors.items():
        (folder / name).write_bytes(compress(content))
    spans = {(rng.randrange(5200), rng.randrange(300)) for _ in range(60)}
    spans |= {(0, 5000), (0, 5001), (5000, 0), (5001, 0)}
    expected = [
        (
            name,
            offset,
            size,
            (
                content[offset : offset + size]
                if name in compressors and offset + size <= 5000
                else None
            ),
        )
        for name in [*compressors, "gone", "deep"]
        for offset, size in spans
    ]
    invalid_ranges = [(None, 0, 1), ("a.gz", None, 1), ("a.gz", -1, 1), ("a.gz", 0, -1)]
    ranges_df = spark.createDataFrame(
        [row[:3] for row in expected] * 2 + invalid_ranges, RANGES_SCHEMA
    )
    assert_rows_equal(read_ranges(ranges_df, str(folder)), expected)
    assert collect_rows(read_ranges(ranges_df.limit(0), str(folder))) == []


def test_large_file_is_split_across_partitions(spark, folder, monkeypatch):
    monkeypatch.setattr(byte_ranges, "STRETCH_BYTES", 80)
    offsets = range(0, 8000, 8)
    (folder / "large").write_bytes(
        b"".join(offset.to_bytes(8, "big") for offset in offsets)
    )
    ranges_df = spark.createDataFrame(
        [("large", offset, 8) for offset in offsets], RANGES_SCHEMA
    )
    actual = collect_rows(
        read_ranges(ranges_df, str(folder)).select("content", F.spark_partition_id())
    )
    assert sorted(int.from_bytes(content, "big") for content, _ in actual) == list(
        offsets
    )
    assert len({partition_id for _, partition_id in actual}) > 1


def test_rejects_path_traversal_and_unsupported_filesystems(spark, folder, monkeypatch):
    ranges_df = spark.createDataFrame([("../other", 0, 1)], RANGES_SCHEMA)
    with pytest.raises(PythonException, match="within the folder"):
        read_ranges(ranges_df, str(folder)).collect()
    monkeypatch.setattr(byte_ranges, "arrow_can_open", lambda uri: False)
    with pytest.raises(ValueError, match="can't seek"):
        read_ranges(ranges_df, str(folder))


def test_reads_indexed_lines_by_seek_and_by_scan(spark, folder, out_dir, monkeypatch):
    (folder / "marked").write_bytes("\ufeffé\r\n\ufeffkept\n\nlast".encode())
    (folder / "deep" / "broken").write_bytes(b"a\xffb\na\rb\r\r\n")
    (folder / "packed.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    (folder / "gone").write_bytes(b"soon\n")
    index_df = index_folder(spark, str(folder), out_dir)
    (folder / "gone").unlink()
    lines = {
        "marked": ["é", "\ufeffkept", "", "last"],
        "deep/broken": ["a\ufffdb", "a\rb\r"],
        "packed.gz": ["one", "two"],
        "gone": [None],
    }
    expected = [
        (name, *numbered_line)
        for name in lines
        for numbered_line in enumerate(lines[name], start=1)
    ]
    for can_seek in (True, False):
        monkeypatch.setattr(
            byte_ranges, "arrow_can_open", lambda uri, result=can_seek: result
        )
        result_df = read_indexed_lines(index_df.union(index_df), str(folder))
        assert_rows_equal(
            result_df.select("file_name", "line_no", "raw_line"), expected * 2
        )


def test_distinguishes_replays_from_edits_and_prints_traced_lines(
    spark, folder, out_dir, capsys
):
    feeds = {
        "a": [(1, "once"), (2, "é"), (3, "first"), (4, "lost"), *[(5, "hot")] * 300],
        "b": [(2, "é"), (3, "second")],
        "gone": [(4, "changed"), (6, "lost"), (6, "lost")],
    }
    lines = {
        name: [
            json.dumps({"id": post_id, "text": text}, ensure_ascii=name == "a")
            for post_id, text in posts
        ]
        for name, posts in feeds.items()
    }
    for name in feeds:
        (folder / name).write_bytes("\n".join([*lines[name], "bad", "bad"]).encode())
    cli.main(["index", str(folder), out_dir])
    cli.main(["watch-index", str(folder), f"{out_dir}/watched"])
    (folder / "gone").unlink()

    cli.main(["repeats", str(folder), out_dir, f"{out_dir}/repeats"])
    counts = {2: (2, 1), 3: (2, 2), 4: (2, 1), 5: (300, 1), 6: (2, 0)}
    expected = [
        (
            post_id,
            name,
            i + 1,
            None if name == "gone" else lines[name][i],
            *counts[post_id],
        )
        for name, posts in feeds.items()
        for i, (post_id, _) in enumerate(posts)
        if post_id in counts
    ]
    assert_rows_equal(
        spark.read.parquet(f"{out_dir}/repeats").drop("byte_offset"), expected
    )
    empty_index_df = spark.read.parquet(f"{out_dir}/index").limit(0)
    assert collect_rows(find_duplicate_deliveries(empty_index_df, str(folder))) == []

    cli.main(["trace", f"{out_dir}/watched", "4", "--landing-dir", str(folder)])
    printed_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("\t")
    ]
    assert printed_lines == [f"\t{lines['a'][3]}", "\t(no longer there)"]
