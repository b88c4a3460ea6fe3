"""Read encyclopedia XML dumps and write articles as files of ``doc`` elements."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.patterns import apply_replacements
from topicloom.operators.packing import pack_in_order
from topicloom.sources.named_files import write_files
from topicloom.workspace import snapshot

MIN_FILE_BYTES = 200 * 1024
FILES_PER_FOLDER = 100
# Folder names have two letters, then three, and so on. These lengths cover any 63-bit file number.
FOLDER_NAME_LENGTHS = range(2, 13)

# Characters that must be escaped in XML attribute values.
ATTRIBUTE_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"))


@dataclass(frozen=True)
class ArticleFiles:
    """Output settings: the maximum uncompressed file size and whether to compress with bzip2."""

    max_bytes: int = 500 * 1024
    compress: bool = False

    def __post_init__(self):
        if self.max_bytes < MIN_FILE_BYTES:
            raise ValueError(
                f"the file size must be at least {MIN_FILE_BYTES // 1024} KB"
            )


def read_page_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(dump_file, page_xml)`` for every page element in a folder of dump files.

    Records are delimited by the opening page tag rather than the closing one. A large file can be
    read by many tasks, and a truncated page can't merge with the next one.
    """
    fragments = (
        spark.read.schema("piece string").option("lineSep", "<page").text(folder)
    )
    without_footer = F.regexp_replace(
        "piece", r"</page>\s*+(?:</[^<>]*+>\s*+)?\z", "</page>"
    )
    return fragments.filter(F.col("piece").rlike(r"^(?:\s*+/?>|\s++\w)")).select(
        F.col("_metadata.file_path").alias("dump_file"),
        F.concat(F.lit("<page"), F.make_valid_utf8(without_footer)).alias("page_xml"),
    )


def format_doc_element(escaped: bool = True) -> Column:
    """Format an article row as a ``doc`` element: opening tag, title, body and closing tag."""
    escapes = ATTRIBUTE_ESCAPES if escaped else ()
    url, title = (apply_replacements(F.col(name), escapes) for name in ("url", "title"))
    body = F.when(F.col("body") == "", "").otherwise(F.concat("body", F.lit("\n")))
    template = '<doc id="%s" url="%s" title="%s">%s\n\n%s\n</doc>'
    return F.format_string(template, "page_id", url, title, "title", body)


def file_path(file_number: Column, layout: ArticleFiles) -> Column:
    """Map a file number to a path: 0 is ``AA/wiki_00``, 100 is ``AB/wiki_00``, and ``AAA`` follows ``ZZ``."""
    folder_number = F.call_function("div", file_number, F.lit(FILES_PER_FOLDER))
    folder = None
    range_start = 0
    for length in FOLDER_NAME_LENGTHS:
        base26 = F.lpad(
            F.conv((folder_number - range_start).cast("string"), 10, 26), length, "0"
        )
        folder = F.when(folder_number >= range_start, base26).otherwise(folder)
        range_start += 26**length
    folder_name = F.translate(folder, (digits + ascii_uppercase)[:26], ascii_uppercase)
    template = "%s/wiki_%02d.bz2" if layout.compress else "%s/wiki_%02d"
    return F.format_string(template, folder_name, file_number % FILES_PER_FOLDER)


def write_ordered_articles(
    articles: DataFrame,
    sort_columns: list[str],
    folder: str,
    layout: ArticleFiles = ArticleFiles(),
) -> DataFrame:
    """Write articles ordered by ``sort_columns``, filling each file before starting the next.

    Returns the sort columns, ``page_id``, and each article's ``path`` and uncompressed
    ``byte_offset`` and ``n_bytes``. Nothing is escaped. Files are assigned from article sizes alone,
    so the text is only shuffled to join it to its assignment and to partition it for writing.
    """
    docs = articles.select(
        *sort_columns, "page_id", format_doc_element(escaped=False).alias("line")
    )
    docs = snapshot(
        docs.withColumn("n_bytes", F.octet_length("line").cast("long") + 1)
    ).frame
    assignments = snapshot(
        pack_in_order(docs.drop("line"), sort_columns, "n_bytes", layout.max_bytes)
    )
    path = file_path(F.col("bin"), layout).alias("path")
    hinted_assignments = (
        F.broadcast(assignments.frame)
        if assignments.fits_broadcast
        else assignments.frame
    )
    partitioned = (
        docs.select(*sort_columns, "line")
        .join(hinted_assignments, sort_columns)
        .repartition("bin")
    )
    lines = partitioned.sortWithinPartitions("bin", "offset").select(path, "line")
    write_files(lines, folder, layout.compress)
    offset = F.col("offset").alias("byte_offset")
    return assignments.frame.select(*sort_columns, "page_id", path, offset, "n_bytes")


def write_articles(
    articles: DataFrame, folder: str, layout: ArticleFiles = ArticleFiles()
) -> None:
    """Write ``(page_id, title, url, body)`` rows to size-limited files without splitting articles.

    To avoid a shuffle, each task writes its own files, 100 per folder, with the partition ID as the
    folder name prefix. An article that exceeds the size limit is written to its own file.
    """

    @F.arrow_udf("long")
    def assign_file_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_number, remaining_bytes = -1, 0
        for sizes in batches:
            file_numbers = []
            for size in sizes.to_pylist():
                if size > remaining_bytes:
                    file_number = file_number + 1
                    remaining_bytes = layout.max_bytes
                remaining_bytes -= size
                file_numbers.append(file_number)
            yield pa.array(file_numbers, pa.int64())

    file_number = assign_file_numbers.asNondeterministic()(F.octet_length("line") + 1)
    docs = articles.select(format_doc_element().alias("line")).withColumn(
        "file", file_number
    )
    path = F.concat_ws("-", F.spark_partition_id(), file_path(F.col("file"), layout))
    write_files(docs.withColumn("path", path), folder, layout.compress)
