"""Tests for byte offsets of ingested lines, using synthetic files with deliberately corrupt lines."""

import bz2
import gzip
import re
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_rows_equal, get_physical_plan, collect_rows, run_sql
from topicloom import cli
from topicloom.plans import line_index
from topicloom.plans.ingestion_sql import LANDED_LINES
from topicloom.sources.line_offsets import SPLIT_BYTES, read_placed_lines
from topicloom.sources.lookup import LookupTable
from topicloom.streaming.line_index import watch_and_index


def reference_line_index(file_name, content):
    for line_number, line in enumerate(
        re.finditer(rb"[^\n]*\n|[^\n]+", content), start=1
    ):
        yield file_name, line.start(), line_number, len(
            line[0].removesuffix(b"\n").removesuffix(b"\r")
        )


@pytest.mark.parametrize("split_bytes", [SPLIT_BYTES, 97], ids=["whole", "in pieces"])
def test_line_offsets_match_reference(
    spark, data_dir, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(line_index, "STRETCH_BYTES", 1000)
    parsed_rows = collect_rows(
        run_sql(data_dir, f"SELECT raw_line, reason, post_id FROM ({LANDED_LINES})")
    )
    content = "".join(
        row[0] + ("\n", "\r\n")[i % 2] for i, row in enumerate(parsed_rows)
    ).encode()
    (tmp_path / "in, 1%" / "deep").mkdir(parents=True)
    (tmp_path / "in, 1%" / "deep" / "é 1%.json").write_bytes(content)

    index_df = line_index.index_folder(
        spark, f"{tmp_path}/in, 1%", f"{tmp_path}/out", split_bytes
    )
    entries = list(reference_line_index("deep/é 1%.json", content))
    assert_rows_equal(
        index_df,
        [(*entry, *row[1:]) for entry, row in zip(entries, parsed_rows, strict=True)],
    )
    invalid_rows = [
        (*entry[:2], reason, line)
        for entry, (line, reason, _) in zip(entries, parsed_rows)
        if reason
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/quarantine"), invalid_rows)


def test_index_handles_edge_case_files(spark, tmp_path, out_dir):
    valid_line = b'{"id": 1, "text": "a"}'
    contents = {
        "empty": b"",
        "blank": b"\n\r\n\n",
        "unended": valid_line + b"\n" + valid_line,
        "marked": b"\xef\xbb\xbf" + valid_line + b"\r\n" + valid_line + b"\n",
        "broken": b"\xff\xfe\n"
        + b"a\rb\r\r\n"
        + b"x" * 300_000
        + b"\n"
        + valid_line
        + b"\r\n",
        "packed.gz": (valid_line + b"\n") * 3,
    }
    (tmp_path / "in").mkdir()
    for name, content in {**contents, "_draft": valid_line}.items():
        (tmp_path / "in" / name).write_bytes(
            gzip.compress(content) if "." in name else content
        )
    cli.main(["index", str(tmp_path / "in"), out_dir])
    index_df = spark.read.parquet(f"{out_dir}/index")
    expected = [
        entry for file in contents.items() for entry in reference_line_index(*file)
    ]
    assert_rows_equal(index_df.drop("reason", "post_id"), expected)
    assert index_df.filter("post_id = 1").count() == 8


def test_convert_records_offsets_of_quarantined_lines(spark, tmp_path, out_dir):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "feed").write_bytes(
        '{"id": 1, "text": "é"}\r\n{"id": 2}\n{"id'.encode()
    )
    cli.main(["convert", str(tmp_path / "in"), out_dir, "--offsets"])
    assert_rows_equal(spark.read.parquet(f"{out_dir}/posts"), [(1, "é")])
    invalid_df = spark.read.parquet(f"{out_dir}/quarantine").select(
        "file_name", "byte_offset", "raw_line"
    )
    assert_rows_equal(invalid_df, [("feed", 25, '{"id": 2}'), ("feed", 35, '{"id')])


def test_line_reader_runs_in_jvm_and_rejects_bzip2(spark, tmp_path):
    lines_df = read_placed_lines(spark, str(tmp_path))
    assert collect_rows(lines_df) == [] and "Python" not in get_physical_plan(lines_df)
    (tmp_path / "feed.bz2").write_bytes(bz2.compress(b"{}\n"))
    with pytest.raises(Exception, match="unpack"):
        read_placed_lines(spark, str(tmp_path)).collect()


def test_stream_indexes_files_exactly_once_after_crash_and_supports_trace(
    spark, tmp_path, out_dir, monkeypatch, capsys
):
    input_dir, contents = tmp_path / "in, 1%", {}
    (input_dir / "deep").mkdir(parents=True)
    run_stream = partial(
        watch_and_index, spark, str(input_dir), out_dir, split_bytes=97
    )

    def write_input_file(name, post_ids, suffix=b""):
        contents[name] = (
            "".join(
                f'{{"id": {post_id}, "text": "é"}}\r\n' for post_id in post_ids
            ).encode()
            + suffix
        )
        (input_dir / name).write_bytes(contents[name])

    with pytest.raises(SystemExit, match="no index"):
        cli.main(["trace", out_dir, "7"])
    write_input_file("feed-1", range(1, 20), b'{"id')
    write_input_file("empty", [])
    run_stream()
    # If treated as glob patterns, these names would match the first file and ingest it again.
    write_input_file("feed-*", [7])
    write_input_file("feed-[1]", [30], b"\xff\n")
    write_input_file("deep/é {a,b}", [31, 7])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LookupTable, "_write", None)
        run_stream()

    # The invalid byte is on the file's last line, so it is measured as the UTF-8 replacement character.
    contents["feed-[1]"] = contents["feed-[1]"].decode(errors="replace").encode()
    expected = [
        entry for file in contents.items() for entry in reference_line_index(*file)
    ]
    assert_rows_equal(run_stream().drop("reason", "post_id"), expected)
    invalid_df = spark.read.parquet(f"{out_dir}/bad_lines/*").select(
        "file_name", "byte_offset"
    )
    assert_rows_equal(
        invalid_df, [("feed-1", len(contents["feed-1"]) - 4), ("feed-[1]", 26)]
    )
    cli.main(["trace", out_dir, "7", "99"])
    assert capsys.readouterr().out.splitlines()[-4:] == [
        "7\tdeep/é {a,b}\tline 2\tbyte 26",
        "7\tfeed-*\tline 1\tbyte 0",
        "7\tfeed-1\tline 7\tbyte 150",
        "3 rows",
    ]


def test_watch_records_offsets_of_quarantined_lines(spark, tmp_path, out_dir, capsys):
    (tmp_path / "in").mkdir()
    valid_line = '{"id": 1, "text": "é"}\n'
    for name, content in {
        "empty": "",
        "a": f"{valid_line}bad\n",
        "b": f"{valid_line}{valid_line}worse",
    }.items():
        (tmp_path / "in" / name).write_bytes(content.encode())
        cli.main(["watch", str(tmp_path / "in"), out_dir, "--offsets"])
    assert capsys.readouterr().out.splitlines() == ["0 rows", "1 rows", "1 rows"]
    invalid_df = spark.read.parquet(f"{out_dir}/quarantine/*").drop("reason")
    assert_rows_equal(invalid_df, [("a", 24, "bad"), ("b", 48, "worse")])
