"""Resolve redirect chains by pointer jumping.

In each iteration, every redirect replaces its pointer with its target's pointer, doubling the
distance covered. A chain of any length is therefore resolved in a logarithmic number of joins,
and only redirects take part in them.

Each pointer also tracks the minimum key on its path. If both halves of a path have the same
minimum, the path has completed a cycle and that key is the cycle's minimum. The same joins thus
detect cycles and give each one a canonical id, shared by all chains that lead into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.titles import redirect_target
from topicloom.operators.layout import join_similar_size
from topicloom.workspace import SizedDataFrame, snapshot


def _snapshot_pointers(pointers: DataFrame) -> SizedDataFrame:
    return snapshot(pointers, open=F.count_if(F.col("status") == "open"))


def _extract_links(pages: DataFrame) -> SizedDataFrame:
    target = redirect_target(F.col("wikitext")).alias("target")
    return snapshot(pages.select("page_id", "title", target))


def _initial_pointers(links: SizedDataFrame) -> DataFrame:
    """Return each redirect's direct target and a status showing whether the chain ends there."""
    targets = links.frame.select(
        F.col("title").alias("target"),
        F.col("page_id").alias("reached"),
        F.when(F.col("target").isNull(), "resolved").otherwise("open").alias("status"),
    )
    redirects = links.frame.filter(F.col("target").isNotNull())
    first_hops = join_similar_size(
        redirects, links.narrowed(targets), ["target"], "left"
    )
    return first_hops.fillna({"status": "missing"}).select(
        "page_id",
        "title",
        "target",
        "reached",
        "status",
        F.lit(1).cast("long").alias("hops"),
    )


def _jump_pointers(pointers: SizedDataFrame, key: str) -> DataFrame:
    is_open = F.col("status") == "open"
    successor = F.col("onward")
    successors = pointers.select(
        F.col(key).alias("reached"),
        F.struct("reached", "status", "hops", "least").alias("onward"),
    )
    is_cycle = F.col("least") == successor["least"]
    updates = {
        "reached": F.when(is_cycle, F.col("least")).otherwise(successor["reached"]),
        "status": F.when(is_cycle, "cycle").otherwise(successor["status"]),
        "hops": F.col("hops") + successor["hops"],
        "least": F.least("least", successor["least"]),
    }
    advanced = join_similar_size(
        pointers.frame.filter(is_open), successors, ["reached"]
    ).withColumns(updates)
    return pointers.frame.filter(~is_open).unionByName(advanced.drop("onward"))


def jump_to_ends(first_hops: DataFrame, key: str) -> DataFrame:
    """Follow each row with status ``open`` to the end of its chain, joining ``reached`` to ``key``.

    The row inherits the final ``status`` and ``reached`` values, and ``hops`` are summed. A chain
    that enters a cycle gets status ``cycle``, with ``reached`` set to the cycle's minimum key; its
    hop count is meaningless. Other columns are unchanged.
    """
    pointers = _snapshot_pointers(first_hops.withColumn("least", F.col(key)))
    if not pointers.totals["open"]:
        return pointers.frame.drop("least")

    # Finished rows only take part in the joins if an open row points to them.
    is_open = F.col("status") == "open"
    finished = pointers.frame.filter(~is_open)
    pending = pointers.frame.filter(is_open)
    endpoints = finished.join(
        pending.select(F.col("reached").alias(key)).distinct(), key, "semi"
    )
    pointers = _snapshot_pointers(
        pending.unionByName(endpoints).withColumn("walks", is_open)
    )
    while pointers.totals["open"]:
        previous = pointers
        pointers = _snapshot_pointers(_jump_pointers(pointers, key))
        previous.discard()
    return finished.unionByName(pointers.frame.filter("walks").drop("walks")).drop(
        "least"
    )


def resolve_redirect_chains(pages: DataFrame) -> DataFrame:
    """Return ``(page_id, title, status, final_page_id, hops)`` for every page.

    The status is ``resolved``, ``missing`` if the chain points to a page that doesn't exist, or
    ``cycle``. A page that isn't a redirect resolves to itself.
    """
    links = _extract_links(pages)
    is_resolved = F.col("status") == "resolved"
    redirects = jump_to_ends(_initial_pointers(links).drop("target"), "page_id").select(
        "page_id",
        "title",
        "status",
        F.when(is_resolved, F.col("reached")).alias("final_page_id"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
    )
    articles = links.frame.filter(F.col("target").isNull())
    return redirects.union(
        articles.select("page_id", "title", F.lit("resolved"), "page_id", F.lit(0))
    )


def find_broken_redirects(pages: DataFrame) -> DataFrame:
    """Summarize unresolved redirects by root cause as ``(status, culprit, n_titles, first_title)``.

    ``culprit`` is the ``missing`` title, or the minimum title in a ``cycle``. ``n_titles`` counts
    the pages whose chains fail there, and ``first_title`` is the minimum of their titles.
    """
    first_hops = _initial_pointers(_extract_links(pages)).selectExpr(
        "title", "target AS reached", "status", "hops"
    )
    unresolved = jump_to_ends(first_hops, "title").filter(F.col("status") != "resolved")
    return unresolved.groupBy("status", F.col("reached").alias("culprit")).agg(
        F.count("*").alias("n_titles"), F.min("title").alias("first_title")
    )
