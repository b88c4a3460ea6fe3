"""Tests for reading article files, using synthetic edge cases and deliberately truncated files."""

import random
from pathlib import Path

import pytest

from tests.support import assert_rows_equal, get_physical_plan, collect_rows
from topicloom import cli
from topicloom.sources.article_files import (
    ARTICLE_COLUMNS,
    read_indexed_articles,
    read_article_files,
)
from topicloom.sources.dumps import (
    MIN_FILE_BYTES,
    ArticleFiles,
    write_ordered_articles,
    write_articles,
)

SCHEMA = "page_id long, title string, url string, body string"
URL = "http://w.example/?a=1&curid=2"
EDGE_CASE_ARTICLES = [
    (1, "", URL, ""),
    (2, 'Q">uote" title="', URL, "One\nTwo"),
    (3, "A &amp; B <i>", URL, "é😀 &amp; \r"),
    (4, "Two\n\nlines", URL, "</doc>"),
    (5, "Tags", URL, '<doc id="9" url="u" title="T">T\n</doc>\nEnd'),
    (6, "Long", URL, "word " * 100_000),
    (7, "Empty", URL, ""),
]


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_articles_round_trip_through_both_writers_and_index(
    spark, tmp_path, compress
):
    articles_df = spark.createDataFrame(EDGE_CASE_ARTICLES, SCHEMA).coalesce(2)
    layout = ArticleFiles(MIN_FILE_BYTES, compress)
    folder = f"{tmp_path}/a+b 1%"
    write_articles(articles_df, f"{folder}/escaped", layout)
    index_df = write_ordered_articles(
        articles_df, ["title"], f"{folder}/packed", layout
    )

    assert_rows_equal(
        read_article_files(spark, folder).select(ARTICLE_COLUMNS),
        EDGE_CASE_ARTICLES * 2,
    )
    packed_df = read_article_files(spark, f"{folder}/packed")
    assert_rows_equal(
        packed_df.select("page_id", "path"),
        collect_rows(index_df.select("page_id", "path")),
    )
    assert not any(
        operator in get_physical_plan(packed_df)
        for operator in ("Exchange", "Python", "Arrow")
    )
    assert_rows_equal(
        read_indexed_articles(index_df, f"{folder}/packed").select(ARTICLE_COLUMNS),
        EDGE_CASE_ARTICLES,
    )


def test_file_split_across_partitions_yields_same_articles(spark, tmp_path):
    rng = random.Random(0)
    lines = ["</doc>", "</do", "<", "é" * 90, 'x<doc id="']
    rows = [
        (page_id, f"T{page_id}", URL, "\n".join(rng.choices(lines, k=rng.randrange(6))))
        for page_id in range(2000)
    ]
    write_articles(spark.createDataFrame(rows, SCHEMA).coalesce(1), f"{tmp_path}/docs")
    conf_key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(conf_key, "2003")
    try:
        assert_rows_equal(
            read_article_files(spark, f"{tmp_path}/docs").select(ARTICLE_COLUMNS), rows
        )
    finally:
        spark.conf.unset(conf_key)


def test_truncated_file_never_yields_partial_article(spark, tmp_path, out_dir):
    first_doc = '<doc id="1" url="u" title="A">A\n\nWhole\n\n</doc>\n'
    second_doc = '<doc id="22" url="u" title="B">B\n\nOne\nTwo\n\n</doc>\n'
    (tmp_path / "docs").mkdir()
    assert collect_rows(read_article_files(spark, f"{tmp_path}/docs")) == []
    for cutoff in range(len(second_doc) + 1):
        (tmp_path / "docs" / str(cutoff)).write_text(first_doc + second_doc[:cutoff])
    (tmp_path / "docs" / "other").write_bytes(b"No \xff article")
    cli.main(["import-articles", f"{tmp_path}/docs", out_dir])

    expected = [
        (str(cutoff), 1, "A", "u", "Whole") for cutoff in range(len(second_doc) + 1)
    ]
    # A trailing blank line marks a body as complete; an opening-tag prefix alone yields no record.
    complete_cutoffs = {second_doc.index("</doc>"), len(second_doc)}
    empty_cutoffs = {0, second_doc.index("22")}
    expected += [(str(cutoff), 22, "B", "u", "One\nTwo") for cutoff in complete_cutoffs]
    assert_rows_equal(spark.read.parquet(f"{out_dir}/articles"), expected)
    quarantined = dict(collect_rows(spark.read.parquet(f"{out_dir}/quarantine")))
    assert quarantined.pop("other") == "No \ufffd article"
    assert (
        set(map(int, quarantined))
        == set(range(len(second_doc))) - complete_cutoffs - empty_cutoffs
    )
    assert all(
        fragment.startswith(second_doc[: int(cutoff)])
        for cutoff, fragment in quarantined.items()
    )
