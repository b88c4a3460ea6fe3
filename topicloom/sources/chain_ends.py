"""Incrementally resolve redirect chains as pages arrive in any order.

Each stored title points directly to the end of its chain (path compression), so no chain is
traversed twice. A batch looks up the titles whose chains end at one of its pages and connects the
segments by pointer jumping. This takes a constant number of lookups, and a number of joins that is
logarithmic in the number of new links in the chain.

Replacing a redirect invalidates the chains that passed through it. Those chains share its previous
end and have a higher hop count, so only titles matching both conditions are re-resolved from their
own targets. Direct redirects to an end are indexed separately: a popular article has many of them,
and they are never invalidated this way. Each cycle has its own end, so fixing one cycle doesn't
require reading the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators import redirects
from topicloom.operators.layout import join_lookup, join_similar_size, join_skewed
from topicloom.sources.lookup import LookupTable, keep_latest_by
from topicloom.workspace import SizedDataFrame, run_concurrently, snapshot

SCHEMA = (
    "title string, target string, status string, end string, hops long, version long"
)


class RedirectChainTable:
    """Stores each page title's redirect ``target`` and the ``status`` and ``end`` of its chain.

    A chain is ``ready`` if it ends at an article, or ``waiting`` if it ends at a title whose page
    hasn't arrived yet. In both cases ``hops`` is the number of redirects. Otherwise it is a
    ``cycle``, and its end is the smallest title in the cycle.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.by_title = LookupTable(
            spark, f"{folder}/titles", SCHEMA, "title", keep_latest_by("title")
        )
        # This reverse index retains stale entries, so its results are checked against by_title.
        self._by_end = LookupTable(
            spark,
            f"{folder}/ends",
            "list string, title string",
            "list",
            lambda df: df.distinct(),
        )

    def add(self, links: SizedDataFrame, version: int) -> DataFrame:
        """Upsert pages, each given as a ``title`` and, for redirects, a ``target``.

        Returns the rows of all titles whose chains may have changed or end at a replaced page.
        """
        first_hop_columns = F.col("target").alias("next"), _own_hop_count().alias(
            "hops"
        )
        edges = links.select("title", "target", *first_hop_columns)
        if version:
            affected = self._leading_to(links, version).join(
                links.frame, "title", "anti"
            )
            edges = snapshot(edges.frame.union(affected))
        resolved = self._follow(edges, version).withColumn("version", F.lit(version))
        index_entries = resolved.dropna(subset="target").withColumn(
            "list", _list_column_name(F.col("hops") == 1)
        )
        updated, _ = run_concurrently(
            resolved.sparkSession,
            lambda: self.by_title.commit(resolved, version),
            lambda: self._by_end.commit(index_entries, version),
        )
        return updated

    def _leading_to(self, links: SizedDataFrame, version: int) -> DataFrame:
        """Return the stored titles affected by the links, each with its furthest valid ``next``."""
        replaced_redirects = self.by_title.rows_for(links, version).dropna(
            subset="target"
        )
        ends = replaced_redirects.select("end", "hops", F.lit(False).alias("has_come"))
        ends = ends.union(
            links.frame.select("title", F.lit(None), F.lit(True))
        ).groupBy("end")
        ends = snapshot(
            ends.agg(F.min("hops").alias("cut"), F.max("has_come").alias("has_come"))
        )
        # Direct redirects are only needed when the end's own page is in this batch.
        index_keys = F.array_distinct(
            F.array(
                _list_column_name(F.lit(False)), _list_column_name(F.col("has_come"))
            )
        )
        lookup_keys = ends.frame.select(F.explode(index_keys).alias("list"))
        titles = self._by_end.rows_for(
            SizedDataFrame(lookup_keys, 2 * ends.rows, 2 * ends.size, {}), version
        )
        candidates = join_lookup(
            self.by_title.rows_for(snapshot(titles), version), ends, ["end"]
        )
        is_invalidated = (F.col("status") == "cycle") | (F.col("hops") > F.col("cut"))
        return candidates.filter(is_invalidated | F.col("has_come")).select(
            "title",
            "target",
            F.when(is_invalidated, F.col("target"))
            .otherwise(F.col("end"))
            .alias("next"),
            F.when(is_invalidated, _own_hop_count())
            .otherwise(F.col("hops"))
            .alias("hops"),
        )

    def _follow(self, edges: SizedDataFrame, version: int) -> DataFrame:
        """Follow ``next`` to each chain's end, using stored ends for titles outside ``edges``."""
        batch_titles = edges.select(
            F.col("title").alias("next"), F.isnull("next").alias("is_last")
        )
        stored = self.by_title.rows_for(
            edges.select(F.col("next").alias("title")), version
        ).select(
            F.col("title").alias("next"),
            F.struct("status", "end", "hops").alias("stored"),
        )
        joined = join_similar_size(edges.frame, batch_titles, ["next"], "left")
        stored_chain = F.when(F.isnull("is_last"), F.col("stored"))
        status = (
            F.when(F.isnull("next") | F.col("is_last"), "ready")
            .when(~F.col("is_last"), "open")
            .otherwise(F.coalesce(stored_chain["status"], F.lit("waiting")))
        )
        initial_pointers = join_skewed(joined, stored, "next", "left").select(
            "title",
            "target",
            F.coalesce(stored_chain["end"], "next", "title").alias("reached"),
            status.alias("status"),
            (F.col("hops") + F.coalesce(stored_chain["hops"], F.lit(0))).alias("hops"),
        )
        return redirects.jump_to_ends(initial_pointers, "title").withColumns(
            {
                "end": F.col("reached"),
                "hops": F.when(F.col("status") != "cycle", F.col("hops")),
            }
        )


def _list_column_name(is_direct: Column) -> Column:
    """Build the reverse index key for the direct or indirect redirects to an ``end``."""
    return F.concat(F.when(is_direct, "direct:").otherwise("far:"), "end")


def _own_hop_count() -> Column:
    return F.isnotnull("target").cast("long")
