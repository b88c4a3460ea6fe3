"""The post archive: a versioned table with one version per day and a retention policy."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.posts import get_latest_posts
from topicloom.plans.ingestion import ARCHIVE_SCHEMA, get_posts_to_upsert
from topicloom.sources.tables import read_table
from topicloom.sources.versioned import (
    AppendTable,
    UpsertTable,
    RetentionPolicy,
    VersionExpiredError,
)
from topicloom.workspace import new_scratch_path, scratch_scope, snapshot

RETENTION_DAYS = 3
LOG_SCHEMA = "version_no long, landed_day date, n_inserted long, n_updated long"


class PostArchive:
    """A ``posts`` table with one row per post, and a ``log`` of each version's change counts.

    Version numbers start at 1. A commit writes only that day's posts. Parts are compacted in pairs,
    which keeps write amplification logarithmic and purges superseded texts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, kept_versions: int = RETENTION_DAYS
    ):
        retention = RetentionPolicy(kept_versions, merge_factor=2)
        self.posts = UpsertTable(
            spark, f"{folder}/posts", ARCHIVE_SCHEMA, ["post_id"], retention=retention
        )
        self.log = AppendTable(spark, f"{folder}/log", LOG_SCHEMA)

    def days(self) -> list[date]:
        """Return the sorted dates of all committed versions, including expired ones."""
        return sorted(day for (day,) in self.log.read().select("landed_day").collect())

    def read(self, version_no: int) -> DataFrame:
        """Read ``(post_id, landed_at, text)`` as of a version. Raises if it is expired or unknown."""
        latest_version = self.posts.newest_version()
        if latest_version is None or not 1 <= version_no <= latest_version + 1:
            raise LookupError(f"the archive has no version {version_no}")
        return self.posts.read(before=version_no).drop("outcome")

    @scratch_scope()
    def commit(self, raw_posts: DataFrame, day: date, version_no: int) -> None:
        """Upsert one day's posts as the next version. Safe to retry after an interruption."""
        incoming = snapshot(
            get_latest_posts(raw_posts), low=F.min("post_id"), high=F.max("post_id")
        )
        in_range = F.col("post_id").between(
            incoming.totals["low"], incoming.totals["high"]
        )
        existing = self.posts.rows_for(incoming.frame, in_range, before=version_no - 1)
        upserts = get_posts_to_upsert(incoming.frame, existing)
        log_entry = self.posts.commit(upserts, version_no - 1).agg(
            F.lit(version_no).alias("version_no"),
            F.lit(day).alias("landed_day"),
            F.count_if(F.col("outcome") == "inserted").alias("n_inserted"),
            F.count_if(F.col("outcome") == "updated").alias("n_updated"),
        )
        self.log.commit(log_entry, version_no - 1)

    def report(self) -> DataFrame:
        """Return the log with ``is_kept``, ``n_posts`` and ``text_bytes`` added.

        The sizes are measured by reading back each retained version.
        """
        sizes = [self._size(self.posts.empty, 0)]
        for version_no in range(len(self.days()), 0, -1):
            try:
                sizes.append(self._size(self.read(version_no), version_no))
            except VersionExpiredError:
                break
        log_with_sizes = self.log.read().join(
            reduce(DataFrame.union, sizes), "version_no", "left"
        )
        is_kept = F.col("n_posts").isNotNull().alias("is_kept")
        return log_with_sizes.select(
            *self.log.empty.columns, is_kept, "n_posts", "text_bytes"
        )

    @staticmethod
    def _size(posts: DataFrame, version_no: int) -> DataFrame:
        return posts.agg(
            F.lit(version_no).alias("version_no"),
            F.count("*").alias("n_posts"),
            F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("text_bytes"),
        )


def expire_archive_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    kept_versions: int = RETENTION_DAYS,
) -> DataFrame:
    """Commit each UTC day's posts as a version, expire old versions, and report on all of them.

    Given the ``out_dir`` of an earlier run, the job resumes after the last committed day, so run it
    only on complete days. It deletes only files written by the current run;
    ``PostArchive.posts.leftovers`` lists obsolete files from earlier runs.
    """
    archive = PostArchive(
        spark, out_dir or new_scratch_path(spark, "archive"), kept_versions
    )
    committed_days = archive.days()
    day = F.to_date("landed_at")
    raw_posts = read_table(spark, data_dir, "posts").select(
        "post_id", "landed_at", "text"
    )
    pending = (
        raw_posts.filter(day > committed_days[-1]) if committed_days else raw_posts
    ).withColumn("day", day)
    with scratch_scope():
        # Range-partition and sort by day so that reading one day skips the data of the others.
        by_day = pending.repartitionByRange("day", "post_id").sortWithinPartitions(
            "day"
        )
        by_day = snapshot(by_day, days=F.collect_set("day"))
        for version_no, batch_day in enumerate(
            sorted(by_day.totals["days"]), start=len(committed_days) + 1
        ):
            archive.commit(
                by_day.frame.filter(F.col("day") == batch_day), batch_day, version_no
            )
    return archive.report()
