import bz2
from pathlib import Path
from xml.etree import ElementTree

import pytest

from tests import plain_text
from tests.support import read_stored_rows
from topicloom.sources.dumps import ArticleFiles, write_articles


def page(page_id, title, text, extra_xml=""):
    revision = (
        f"<revision><id>9</id><text xml:space='preserve'>{text}</text></revision>"
    )
    return (
        f"<page>\n<title>{title}</title><id>{page_id}</id>{extra_xml}{revision}</page>"
    )


# Synthetic test data: malformed or unusual page elements.
EDGE_CASE_ELEMENTS = [
    page(1, " A &amp;amp; B ", " \n text &lt;b&gt; \n"),
    page(2, "Empty revisions", "last", "<revision><text/></revision><revision/>"),
    page(2, "Blank revision", "last", "<revision><text> </text></revision>"),
    page(3, "Moved", "x", "<redirect />"),
    page(4, ":Colon", "<![CDATA[<x>]]>"),
    page("x", "Bad id", "x"),
    page("1" * 19, "Long id", "x"),
    page(5, "Entity", "&nbsp;"),
    page(6, "Cut", "text")[:-20],
    page(7, "Trailing", "x") + "junk",
    page(8, "Twice", "x") * 2,
    page(9, "", "null"),
    page(10, "007", "1.50"),
    "<page><title>No id</title><revision><id>9</id></revision></page>",
    "<page><title>No text</title><id>011</id></page>",
    "<other><title>Wrong root</title><id>1</id></other>",
    "<page/>",
    "<page>  </page>",
    "<page>words</page>",
    "",
]


def reference_parse_page(xml):
    try:
        root = ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        return "malformed", None, None, None
    title = root.findtext("title")
    page_id = root.findtext("id", "")
    if root.tag != "page":
        return "malformed", None, None, None
    if title is None or not page_id.isdigit() or len(page_id) > 18:
        return "incomplete", None, None, None
    kind = "namespace" if ":" in title else "article"
    text = "".join(
        (element.text or "") + "\n" for element in root.findall("revision/text")
    )
    return (
        kind if root.find("redirect") is None else "redirect",
        int(page_id),
        title,
        text,
    )


def reference_articles(folder, as_html):
    for (xml,) in read_stored_rows(folder, "dump_pages", "page_xml"):
        kind, page_id, title, text = reference_parse_page(xml)
        if kind == "article":
            lines = plain_text.compact_lines(
                plain_text.clean_wikitext(text, 1, as_html), as_html
            )
            yield page_id, title, "\n".join(line for _, line in lines)


@pytest.mark.parametrize("compress", [False, True])
def test_files_respect_size_limit_except_for_single_oversized_article(
    spark, tmp_path, compress
):
    sizes = [30_000] * 10 + [150_000] + [30_000] * 10
    rows = [(page_id, "T", "u", "é" * size) for page_id, size in enumerate(sizes)]
    articles = spark.createDataFrame(
        rows, "page_id long, title string, url string, body string"
    )
    write_articles(
        articles.coalesce(2), str(tmp_path / "docs"), ArticleFiles(200 * 1024, compress)
    )
    files = [path.read_bytes() for path in tmp_path.rglob("wiki_*")]
    files = [bz2.decompress(content) if compress else content for content in files]
    assert len(files) <= 10 and sum(
        content.count(b"<doc ") for content in files
    ) == len(sizes)
    for content in files:
        assert content.count(b"<doc ") == content.count(b"</doc>\n")
        assert len(content) <= 200 * 1024 or content.count(b"<doc ") == 1


def test_large_size_limit_writes_single_file(spark, tmp_path):
    articles = spark.range(140, numPartitions=1).selectExpr(
        "id AS page_id", "'T' AS title", "'u' AS url", "repeat('x', 1000000) AS body"
    )
    write_articles(articles, str(tmp_path / "docs"), ArticleFiles(2**40))
    [output_file] = tmp_path.rglob("wiki_*")
    assert output_file.stat().st_size > 140_000_000


def test_rejects_size_limit_below_minimum():
    with pytest.raises(ValueError):
        ArticleFiles(max_bytes=200 * 1024 - 1)
