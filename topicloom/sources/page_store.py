"""Persistent store of wiki pages whose lookup and upsert costs don't grow with its size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.titles import redirect_target
from topicloom.functions.wiki_markup import clean_wikitext
from topicloom.operators.knowledge import TITLES_PER_TOPIC, titles_by_topic
from topicloom.operators.layout import join_similar_size, filter_by_keys, spread
from topicloom.operators.ranking import top_per_group
from topicloom.sources import files
from topicloom.sources.chain_ends import RedirectChainTable
from topicloom.sources.lookup import LookupTable, keep_latest_by
from topicloom.sources.tables import SCHEMAS
from topicloom.sources.versioned import AppendTable
from topicloom.workspace import (
    SizedDataFrame,
    run_concurrently,
    measure_size,
    scratch_scope,
    snapshot,
)

# Each page records its source: either a `fetch_id` or a file fingerprint (`stamp`).
PAGES_SCHEMA = (
    f"{SCHEMAS['wiki_pages']}, fetch_id long, stamp long, target string, is_relinked boolean, "
    "version long"
)
TOPICS_SCHEMA = "topic string, title string"


class NoPageStore(LookupError):
    """Raised when a folder contains no page store with a committed version."""


class PageStore:
    """One edition (full build) of the store, in a numbered subfolder. Supports a single writer.

    Three lookup tables hold the pages by title, the final redirect target of each title, and the
    titles matching each topic. Getting a title's text therefore takes two lookups, regardless of
    redirect chain length. Each write adds a version to all three tables. The source file
    fingerprints are committed last, and only then does the version become visible to readers.
    """

    def __init__(self, spark: SparkSession, edition_dir: str):
        self.edition = edition_dir
        self._pages = LookupTable(
            spark,
            f"{edition_dir}/pages",
            PAGES_SCHEMA,
            "title",
            keep_latest_by("title"),
        )
        self._chains = RedirectChainTable(spark, f"{edition_dir}/chains")
        self._topics = LookupTable(
            spark,
            f"{edition_dir}/topics",
            TOPICS_SCHEMA,
            "topic",
            _top_titles_per_topic,
        )
        self._stamps = AppendTable(spark, f"{edition_dir}/stamps", "stamp long")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PageStore:
        """Open the latest edition in ``folder`` that has a committed version."""
        for name in reversed(files.list_names(spark, folder)):
            if (store := cls(spark, f"{folder}/{name}")).n_versions():
                return store
        raise NoPageStore(f"{folder} holds no page store")

    @classmethod
    @scratch_scope()
    def of(cls, pages: DataFrame, folder: str) -> PageStore:
        """Sync the store in ``folder`` with a file-backed DataFrame of pages and return it.

        Only new files are read. If a previously ingested file was modified or deleted, pages may
        need to be removed, so a new edition is built. ``open`` returns the previous edition until
        that rebuild completes.
        """
        spark = pages.sparkSession
        pages_with_metadata = _with_file_metadata(pages)
        editions = files.list_names(spark, folder)
        if editions and (store := cls(spark, f"{folder}/{editions[-1]}"))._catch_up(
            pages_with_metadata
        ):
            return store
        store = cls(spark, f"{folder}/{len(editions):06d}")
        store.add(pages_with_metadata)
        return store

    def n_versions(self) -> int:
        """Return the number of committed versions."""
        latest_version = self._stamps.newest_version()
        return 0 if latest_version is None else latest_version + 1

    @scratch_scope()
    def add(self, pages: DataFrame, fingerprints: DataFrame | None = None) -> None:
        """Upsert pages that are new or newer than the stored ones. Input titles must be unique.

        Ties on ``stored_at`` go to the page without a ``fetch_id``, then to the higher
        ``fetch_id``. This makes the upsert idempotent and independent of arrival order.
        """
        version = self._recover()
        self._commit(self._newer(pages, version), version, fingerprints)

    def titles_for(self, topics: SizedDataFrame) -> DataFrame:
        """Return ``(topic, title)`` rows for the first titles that have ``topic`` as a prefix."""
        return self._topics.rows_for(topics, self.n_versions())

    def follow(self, titles: SizedDataFrame) -> tuple[DataFrame, DataFrame]:
        """Resolve redirects for the titles found in the store, and read each target page once.

        The first DataFrame has ``(title, status, final_title, hops)``, with ``status`` as in
        ``redirects.resolve_redirect_chains``; ``final_title`` and ``hops`` are null unless it is
        ``resolved``. The second has ``(final_title, wikitext)``.
        """
        before = self.n_versions()
        redirects = snapshot(
            _to_resolved_redirects(self._chains.by_title.rows_for(titles, before))
        )
        pages = self._pages.rows_for(
            redirects.select(F.col("final_title").alias("title")), before
        )
        return redirects.frame, spread(pages, "title").selectExpr(
            "title AS final_title", "wikitext"
        )

    def look_up(self, titles: SizedDataFrame) -> DataFrame:
        """Return the redirect results of ``follow`` with each target page's plain ``text``."""
        redirects, pages = self.follow(titles)
        texts = pages.select(
            "final_title", clean_wikitext(F.col("wikitext")).alias("text")
        )
        joined = join_similar_size(redirects, snapshot(texts), ["final_title"], "left")
        return joined.select(*redirects.columns, "text")

    def listing(self) -> DataFrame:
        """Return every title with its redirect result (see ``follow``) and its own ``wikitext``."""
        before = self.n_versions()
        texts = self._pages.read(before).select("title", "wikitext")
        return _to_resolved_redirects(self._chains.by_title.read(before)).join(
            texts, "title"
        )

    def _catch_up(self, pages: DataFrame) -> bool:
        """Ingest new files, or return False if an ingested file was modified or deleted."""
        self._recover()
        ingested_files = self._stamps.read()
        source_files = snapshot(pages.select("stamp", "time").distinct())
        if not ingested_files.join(source_files.frame, "stamp", "anti").isEmpty():
            return False
        new_files = snapshot(
            source_files.frame.join(ingested_files, "stamp", "anti"),
            since=F.min("time"),
        )
        if new_files.rows or not self.n_versions():
            # Spark applies this filter to the file listing, so older files are never opened.
            recent_pages = pages.filter(F.col("time") >= new_files.totals["since"])
            self.add(
                filter_by_keys(recent_pages, new_files.select("stamp")), new_files.frame
            )
        return True

    def _recover(self) -> int:
        """Finish any commit interrupted after writing its pages, and return the next version."""
        version = self.n_versions()
        if self._pages.newest_version() != version:
            return version
        self._commit(self._pages.empty, version)
        return version + 1

    def _newer(self, pages: DataFrame, version: int) -> DataFrame:
        derived_columns = {
            "target": redirect_target(F.col("wikitext")),
            "version": F.lit(version),
        }
        if not version:
            return pages.withColumns({**derived_columns, "is_relinked": F.lit(True)})
        incoming = snapshot(pages.withColumns(derived_columns))
        titles = measure_size(incoming.frame.select("title"))
        existing = self._pages.rows_for(titles, version).select(
            "title", _recency_key().alias("held"), F.col("target").alias("held_target")
        )
        is_new = F.isnull("held")
        joined = incoming.frame.join(existing, "title", "left")
        upserts = joined.filter(is_new | (_recency_key() > F.col("held")))
        has_same_target = F.col("target").eqNullSafe(F.col("held_target"))
        return upserts.withColumn("is_relinked", is_new | ~has_same_target)

    def _commit(
        self, pages: DataFrame, version: int, fingerprints: DataFrame | None = None
    ) -> None:
        """Commit a version. Only new titles and changed targets update chains and topics."""
        committed_pages = self._pages.commit(pages, version)
        changed_links = committed_pages.filter("is_relinked")
        run_concurrently(
            pages.sparkSession,
            lambda: self._chains.add(
                measure_size(changed_links.select("title", "target")), version
            ),
            lambda: self._topics.commit(titles_by_topic(changed_links), version),
        )
        if fingerprints is None:
            fingerprints = committed_pages.select("stamp").dropna().distinct()
        self._stamps.commit(fingerprints, version)


def _with_file_metadata(pages: DataFrame) -> DataFrame:
    """Add the source file's fingerprint (``stamp``), its mtime (``time``) and a null ``fetch_id``.

    The fingerprint is a hash of the file's path, size and modification time.
    """
    path, size, mtime = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    return pages.select(
        "*",
        F.xxhash64(path, size, mtime).alias("stamp"),
        F.unix_micros(mtime).alias("time"),
        F.lit(None).cast("long").alias("fetch_id"),
    )


def _recency_key() -> Column:
    return F.struct("stored_at", F.isnull("fetch_id").alias("is_from_file"), "fetch_id")


def _top_titles_per_topic(listed: DataFrame) -> DataFrame:
    return top_per_group(
        listed.distinct(), "topic", [F.asc("title")], TITLES_PER_TOPIC, "rank"
    )


def _to_resolved_redirects(chains: DataFrame) -> DataFrame:
    is_resolved = F.col("status") == "resolved"
    return chains.replace(
        {"ready": "resolved", "waiting": "missing"}, subset="status"
    ).select(
        "title",
        "status",
        F.when(is_resolved, F.col("end")).alias("final_title"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
    )
