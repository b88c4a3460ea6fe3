"""Tests for order-preserving bin packing and the article files written from it."""

import bz2
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import plain_text
from tests.support import assert_rows_equal, read_stored_rows
from tests.test_dumps import page, reference_parse_page
from topicloom.operators import packing
from topicloom.sources import named_files
from topicloom.sources.dumps import ArticleFiles, file_path, write_articles


def reference_packing(sizes, capacity):
    bin_no, offset = 0, 0
    for size in sizes:
        if offset and offset + size > capacity:
            bin_no, offset = bin_no + 1, 0
        yield bin_no, offset
        offset += size


@pytest.mark.parametrize("fan_out", [4, packing.FAN_OUT])
def test_multilevel_packing_matches_sequential_packing(spark, monkeypatch, fan_out):
    monkeypatch.setattr(packing, "FAN_OUT", fan_out)
    # With equal sizes, chains of bin boundaries that start at different items never converge.
    sizes = (
        random.Random(0).choices([1, 5, 20, 33, 50, 99, 100, 101, 1700], k=60)
        + [30] * 200
    )
    rows = random.Random(1).sample(list(enumerate(sizes)), len(sizes))
    items_df = spark.createDataFrame(rows, "place long, size long")
    expected = [
        (*item, *slot)
        for item, slot in zip(enumerate(sizes), reference_packing(sizes, 100))
    ]
    assert_rows_equal(packing.pack_in_order(items_df, ["place"], "size", 100), expected)


def test_folders_and_files_are_named_sequentially(spark):
    paths = {
        0: "AA/wiki_00",
        199: "AB/wiki_99",
        2600: "BA/wiki_00",
        67_599: "ZZ/wiki_99",
        67_600: "AAA/wiki_00",
        (26**2 + 26**3) * 100 + 2705: "AABB/wiki_05",
    }
    numbers_df = spark.createDataFrame(zip(paths), "number long")
    assert_rows_equal(
        numbers_df.select("number", file_path(F.col("number"), ArticleFiles())),
        paths.items(),
    )


def reference_docs(folder):
    for dump_file, page_no, xml in sorted(read_stored_rows(folder, "dump_pages")):
        kind, page_id, title, text = reference_parse_page(xml)
        if kind == "article":
            lines = plain_text.compact_lines(
                plain_text.clean_wikitext(text, 1, False), False
            )
            url = f"http://wiki.example/wiki/index.php?curid={page_id}"
            body = "".join(f"{line}\n" for _, line in lines)
            doc = f'<doc id="{page_id}" url="{url}" title="{title}">{title}\n\n{body}\n</doc>\n'
            yield (dump_file, page_no, page_id), doc.encode()


def test_each_folder_holds_at_most_100_files(spark, tmp_path):
    articles_df = spark.range(130, numPartitions=1).selectExpr(
        "id AS page_id", "'T' AS title", "'u' AS url", "repeat('x', 110000) AS body"
    )
    write_articles(articles_df, str(tmp_path / "docs"), ArticleFiles(204_800))
    file_counts = {
        path.name: len(list(path.iterdir()))
        for path in tmp_path.glob("docs/*")
        if path.is_dir()
    }
    assert file_counts == {"0-AA": 100, "0-AB": 30}
    with pytest.raises(FileExistsError):
        write_articles(articles_df, str(tmp_path / "docs"))


def test_failed_write_leaves_no_output_and_can_be_retried(spark, tmp_path):
    def write(*paths):
        lines_df = spark.createDataFrame(
            [(path, "x") for path in paths], "path string, line string"
        )
        named_files.write_files(lines_df.coalesce(1), str(tmp_path / "out"))

    with pytest.raises(PySparkException, match="within the folder"):
        write("good", "../outside")
    assert not list(tmp_path.glob("out*"))
    write("good", "good")
    assert (tmp_path / "out" / "good").read_text() == "x\nx\n"
