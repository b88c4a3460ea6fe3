"""Readers for files of ``doc`` elements, by full directory scan or by index lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.patterns import apply_replacements
from topicloom.sources import files
from topicloom.sources.byte_ranges import RANGE_COLUMNS, read_ranges
from topicloom.sources.dumps import ATTRIBUTE_ESCAPES

ARTICLE_COLUMNS = ["page_id", "title", "url", "body"]

_DOC_OPEN_PREFIX = '<doc id="'
_DOC_CLOSE_TAG = "</doc>\n"
# The title is repeated, unescaped, after the opening tag. The backreference uses this to find the
# end of an unescaped title attribute, even if it contains quotes.
_DOC_TAG_PATTERN = (
    r'(?s)\A<doc id="(\d{1,18})" url="([^"]*+)" title="((.*?)(?=">\4\n\n)|[^"<>]*+)">'
)
# Matches the position after a file's last closing tag when only a partial line follows it.
_TRUNCATED_TAIL_PATTERN = r"(?<=\n\n</doc>\n)(?=[^\n]*+\s*+\z)"


def read_article_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(path, page_id, title, url, body, remains)`` for each element under ``folder``.

    ``path`` is relative to ``folder``. Files may be compressed, and attributes may be escaped or
    unescaped. A malformed or truncated element has null article columns and its raw text in
    ``remains``, which is null for valid elements. Files are split only where one element closes
    and the next opens, so a body may contain either tag, and large files are read in parallel.
    There is no shuffle, and rows stay in the JVM.
    """
    reader = spark.read.schema("piece string").option(
        "lineSep", _DOC_CLOSE_TAG + _DOC_OPEN_PREFIX
    )
    records = reader.text(folder, recursiveFileLookup=True)
    record = F.make_valid_utf8("piece")
    open_prefix = F.when(record.rlike(r"\A\d"), _DOC_OPEN_PREFIX)
    close_tag = F.when(record.endswith("\n\n"), _DOC_CLOSE_TAG)
    element = F.explode(
        F.split(
            F.concat_ws("", open_prefix, record, close_tag), _TRUNCATED_TAIL_PATTERN
        )
    )
    full_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    path = F.substr(
        full_path, F.lit(len(files.qualify_path(spark, folder).rstrip("/")) + 2)
    )
    elements = records.select(path.alias("path"), element.alias("element"))
    parsed = _parse_doc_elements(elements.filter(F.col("element").rlike(r"\S")))
    corrupt_record = F.when(F.isnull("page_id"), F.col("element"))
    return parsed.select("path", *ARTICLE_COLUMNS, corrupt_record.alias("remains"))


def read_indexed_articles(index: DataFrame, folder: str) -> DataFrame:
    """Return ``(path, byte_offset, n_bytes, page_id, title, url, body)`` for distinct index rows.

    Only the indexed byte ranges are read. The article columns are null unless the range contains
    exactly one complete element.
    """
    element = F.make_valid_utf8(F.col("content").cast("string"))
    parsed = _parse_doc_elements(
        read_ranges(index, folder).withColumn("element", element)
    )
    return parsed.select(*RANGE_COLUMNS, *ARTICLE_COLUMNS)


def _parse_doc_elements(elements: DataFrame) -> DataFrame:
    """Parse ``element`` into ``ARTICLE_COLUMNS``, which are null if it is malformed."""
    groups = ("tag", "page_id", "url", "attribute", "repeated")
    extracted = elements.withColumns(
        {
            name: F.regexp_extract("element", _DOC_TAG_PATTERN, i)
            for i, name in enumerate(groups)
        }
    )
    attribute = F.col("attribute")
    title = F.when(attribute == F.col("repeated"), attribute).otherwise(
        _unescape_attribute(attribute)
    )
    with_title = extracted.withColumn("title", title)

    header = F.concat("tag", "title", F.lit("\n\n"))
    footer = f"\n{_DOC_CLOSE_TAG}"
    after_header = F.substr("element", F.length(header) + 1)
    is_closed = (after_header == footer) | after_header.endswith(f"\n{footer}")
    is_valid = (F.col("tag") != "") & F.col("element").startswith(header) & is_closed
    values = {
        "page_id": F.col("page_id").try_cast("long"),
        "title": F.col("title"),
        "url": _unescape_attribute(F.col("url")),
        "body": F.left(after_header, F.length(after_header) - len(footer) - 1),
    }
    return with_title.withColumns(
        {name: F.when(is_valid, value) for name, value in values.items()}
    )


def _unescape_attribute(attribute: Column) -> Column:
    return apply_replacements(
        attribute, [(entity, char) for char, entity in reversed(ATTRIBUTE_ESCAPES)]
    )
