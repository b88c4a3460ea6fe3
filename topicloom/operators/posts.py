"""Parse, validate and deduplicate JSON lines and repeated deliveries into one row per post."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions import strict_json
from topicloom.functions.arrays import let
from topicloom.functions.titles import negative_id
from topicloom.operators.layout import join_lookup
from topicloom.workspace import SizedDataFrame, snapshot

# The legacy crawler's line format: single quotes and no escaping.
LEGACY_CRAWLER_PATTERN = r"(?s)^\{ 'id' : '(\d{1,18})' , 'text' : '(.*)'\}\z"


def get_latest_posts(deliveries: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest delivery of each post, breaking ties by the greatest text.

    Null text is treated as empty. ``aggregates`` are computed over all deliveries of the post.
    """
    delivery = F.struct("landed_at", F.coalesce("text", F.lit("")).alias("text"))
    latest = deliveries.groupBy("post_id").agg(
        F.max(delivery).alias("latest"), *aggregates
    )
    return latest.select("*", "latest.*").drop("latest")


def deduplicate_by_max_text(records: DataFrame) -> DataFrame:
    """Deduplicate records that have no timestamp, keeping the greatest text for each post."""
    return records.groupBy("post_id").agg(F.max("text").alias("text"))


def _parse_post(document: Column, text_key: str) -> Column:
    def validate_fields(fields: Column) -> Column:
        id_value = fields["id"]
        text_value = fields[text_key]
        post_id = strict_json.as_long(id_value)
        text = strict_json.as_string(text_value)
        missing_text_reason = F.when(
            strict_json.has_key(document, text_key), "null_text"
        ).otherwise("no_text")
        reason = (
            F.when(document.isNull(), "malformed")
            .when(fields.isNull(), "not_object")
            .when(text_value.isNull(), missing_text_reason)
            .when(text.isNull(), "bad_text")
            .when(id_value.isNull(), "no_id")
            .when(post_id.isNull(), "bad_id")
        )
        return F.struct(
            reason.alias("reason"), post_id.alias("post_id"), text.alias("text")
        )

    return let(strict_json.members(document, "id", text_key), validate_fields)


def parse_posts(
    lines: DataFrame, column: str = "raw_line", text_key: str = "text"
) -> DataFrame:
    """Add ``post_id`` and ``text`` to valid JSON lines, and a rejection ``reason`` to invalid ones.

    A valid line is exactly one JSON object with an integer ``id`` and a string under ``text_key``.
    """
    post = let(
        strict_json.parse_document(F.col(column)),
        lambda document: _parse_post(document, text_key),
    )
    # Unpack through a generator so that downstream filters don't parse the line again.
    parsed = lines.select("*", F.inline(F.array(post)))
    is_valid = F.col("reason").isNull()
    return parsed.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in ("post_id", "text")}
    )


def filter_valid_posts(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "raw_line")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that failed validation, with their source location and reason."""
    return parsed.filter(F.col("reason").isNotNull()).drop("post_id", "text")


def parse_legacy_crawler_posts(lines: DataFrame) -> DataFrame:
    """Extract ``old_id`` and ``text`` from the lines that match the legacy crawler format."""
    return lines.filter(F.col("raw_line").rlike(LEGACY_CRAWLER_PATTERN)).select(
        "file_name",
        "line_offset",
        F.regexp_extract("raw_line", LEGACY_CRAWLER_PATTERN, 1)
        .try_cast("long")
        .alias("old_id"),
        F.regexp_extract("raw_line", LEGACY_CRAWLER_PATTERN, 2).alias("text"),
    )


class IdCollisionError(ValueError):
    """Raised when two titles hash to the same post id."""


def require_distinct_ids(titles: DataFrame) -> None:
    """Raise ``IdCollisionError`` if two of the distinct titles have the same ``negative_id``."""
    by_id = titles.groupBy(negative_id(F.col("title")))
    if collision := by_id.agg(F.count("*").alias("n")).filter(F.col("n") > 1).first():
        examples = (
            titles.filter(negative_id(F.col("title")) == collision[0])
            .select("title")
            .head(2)
        )
        raise IdCollisionError(
            f"the titles {examples[0].title!r} and {examples[1].title!r} get the same post id"
        )


def assign_unique_ids(
    df: DataFrame, key_cols: list[str], taken: DataFrame | None = None
) -> SizedDataFrame:
    """Assign each row a unique negative ``post_id`` that isn't already used in ``taken``.

    The id is a hash of the unique key ``key_cols``, so it is deterministic across runs. The rare
    rows that collide are rehashed, salted with the attempt number, until no collisions remain.
    """
    with_ids = snapshot(df.withColumn("post_id", negative_id(*map(F.col, key_cols))))
    for attempt in count(1):
        used_ids = (
            with_ids.frame.select(*key_cols, "post_id").distinct().select("post_id")
        )
        if taken is not None:
            used_ids = used_ids.union(
                taken.select("post_id").filter(F.col("post_id") < 0).distinct()
            )
        collisions = snapshot(
            used_ids.groupBy("post_id").count().filter(F.col("count") > 1)
        )
        if not collisions.rows:
            collisions.discard()
            return with_ids
        salted_id = negative_id(*map(F.col, key_cols), F.lit(attempt))
        post_id = F.when(F.col("count").isNull(), F.col("post_id")).otherwise(salted_id)
        flagged = join_lookup(with_ids.frame, collisions, ["post_id"], "left")
        with_ids = snapshot(flagged.withColumn("post_id", post_id).drop("count"))
