"""Jobs that convert wiki and HTML markup to plain text.

Each cleaning step is also a standalone job, so its effect on the raw pages can be inspected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions import html_markup, wiki_markup
from topicloom.functions.sections import compact_lines
from topicloom.operators.layout import spread
from topicloom.sources.tables import read_table
from topicloom.workspace import new_scratch_path, save


def _transform_pages(
    spark: SparkSession, data_dir: str, transform: Callable[[Column], Column]
) -> DataFrame:
    pages = spread(read_table(spark, data_dir, "wiki_pages"), "page_id")
    return pages.select("page_id", transform(F.col("wikitext")).alias("text"))


def clean_page_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all cleaning steps to every page and write the ``pages`` table."""
    cleaned = _transform_pages(spark, data_dir, wiki_markup.clean_wikitext)
    return save(cleaned, f"{out_dir or new_scratch_path(spark, 'cleaned')}/pages")


def compact_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paragraphs, titles and non-empty sections' headings of each cleaned page."""
    pages = _transform_pages(spark, data_dir, wiki_markup.clean_wikitext)
    lines = pages.select(
        "page_id", F.posexplode(compact_lines(F.col("text"))).alias("at", "line")
    )
    return lines.select(
        "page_id", (F.col("at") + 1).alias("line_no"), "line.kind", "line.text"
    )


def clean_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the HTML cleaning steps to raw web pages, an additional source of facts."""
    pages = spread(read_table(spark, data_dir, "pages"), "page_id")
    return pages.select("page_id", html_markup.clean_html(F.col("html")).alias("text"))


def markup_drop_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove templates, tables and preformatted lines."""
    return _transform_pages(spark, data_dir, wiki_markup.drop_nested)


def markup_expand_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace links with their display text."""
    return _transform_pages(spark, data_dir, wiki_markup.expand_links)


def markup_strip_emphasis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove bold markup and replace italic markup with quotes."""
    return _transform_pages(spark, data_dir, wiki_markup.strip_emphasis)


def markup_decode_entities(
    spark: SparkSession, data_dir: str, drop_astral: bool = False
) -> DataFrame:
    """Decode entities, even double-escaped ones; ``drop_astral`` drops code points above U+FFFF."""
    return _transform_pages(
        spark,
        data_dir,
        lambda text: html_markup.decode_entities(text, drop_astral=drop_astral),
    )


def markup_strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove comments, self-closing tags and formatting tags."""
    return _transform_pages(spark, data_dir, html_markup.strip_tags)


def markup_discard_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove tables, lists, forms, footnotes and galleries, including their content."""
    return _transform_pages(spark, data_dir, html_markup.discard_elements)


def markup_number_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace formulas and code with numbered placeholders."""
    return _transform_pages(spark, data_dir, html_markup.number_placeholders)


def markup_tidy_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace and punctuation."""
    return _transform_pages(spark, data_dir, html_markup.tidy)
