"""Sink that writes a stream's fact posts to a landing directory, at most one line per title."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.titles import negative_id
from topicloom.operators.posts import require_distinct_ids
from topicloom.sources import files, landing
from topicloom.sources.lookup import LookupTable, keep_latest_by
from topicloom.workspace import SizedDataFrame, measure_size, snapshot

POSTS_PER_FILE = 11
POSTS_SCHEMA = (
    "title string, post_id long, post_text string, from_memo boolean, version long"
)


def delivery_prefix(spark: SparkSession, out_dir: str) -> str:
    """Return the name prefix of the delivery directories written by the stream at ``out_dir``.

    The prefix is unique per stream because several streams may share a landing directory.
    """
    return (
        f"facts-{sha256(files.qualify_path(spark, out_dir).encode()).hexdigest()[:12]}-"
    )


class FactPostSink:
    """Commits fact posts to the ``posts`` table and delivers them to a landing directory.

    A post's ``version`` identifies the delivery containing its line. A deleted post has null text.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        landing_dir: str | None,
        posts_per_file: int,
    ):
        self.landing_dir = landing_dir or f"{out_dir}/landing"
        self.posts_per_file = posts_per_file
        self.prefix = delivery_prefix(spark, out_dir)
        self.posts = LookupTable(
            spark, f"{out_dir}/posts", POSTS_SCHEMA, "post_id", keep_latest_by("title")
        )

    def landed(self) -> DataFrame:
        """Return ``(title, post_id, post_text, from_memo)`` for posts in the landing directory."""
        return self.posts.read().dropna(subset="post_text").drop("version")

    def unlanded(self, titles: SizedDataFrame, version: int) -> SizedDataFrame:
        """Filter distinct titles to those no earlier version wrote. Raises on an id collision."""
        joined = self._with_earlier(titles.select("title"), version)
        return joined.narrowed(
            joined.frame.filter(F.col("post_text").isNull()).select("title")
        )

    def land(self, texts: DataFrame, version: int) -> None:
        """Commit and deliver ``(title, post_text, from_memo)`` rows. Idempotent across retries."""
        new_columns = {
            "post_id": negative_id(F.col("title")),
            "version": F.lit(version),
        }
        posts = self.posts.commit(texts.withColumns(new_columns), version).dropna(
            subset="post_text"
        )
        lines = landing.to_json_lines(posts.withColumnRenamed("post_text", "text"))
        landing.deliver(
            lines, self.landing_dir, self._delivery(version), self.posts_per_file
        )

    def revise(self, texts: SizedDataFrame, version: int) -> None:
        """Upsert the line for each distinct ``title``, or delete it if ``text`` is null.

        The new line is written before the old one is deleted, so a crash in between loses no post.
        """
        joined = self._with_earlier(texts, version).frame
        changed = joined.filter(~F.col("text").eqNullSafe(F.col("post_text")))
        self.land(
            changed.selectExpr("title", "text AS post_text", "false AS from_memo"),
            version,
        )
        superseded = measure_size(
            changed.dropna(subset="post_text"), versions=F.collect_set("version")
        )
        deliveries = [
            self._delivery(old_version) for old_version in superseded.totals["versions"]
        ]
        landing.withdraw(superseded.select("post_id"), self.landing_dir, deliveries)

    def _with_earlier(self, titles: SizedDataFrame, version: int) -> SizedDataFrame:
        post_ids = titles.select(negative_id(F.col("title")).alias("post_id"))
        joined = snapshot(
            titles.frame.join(self.posts.rows_for(post_ids, version), "title", "full")
        )
        require_distinct_ids(joined.frame)
        return joined

    def _delivery(self, version: int) -> str:
        return f"{self.prefix}{version:010d}"
