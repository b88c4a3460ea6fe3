"""Greedy maximal independent set of a graph, by node priority.

The result matches the sequential algorithm, which visits nodes in order and selects each one that
has no selected neighbour. Each round selects, in parallel, all nodes with no undecided earlier
neighbour. A random order needs a logarithmic number of rounds; see Blelloch, Fineman and Shun,
"Greedy Sequential Maximal Independent Set and Matching are Parallel on Average" (2012).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.layout import join_skewed
from topicloom.workspace import SizedDataFrame, snapshot


def left_out(edges: SizedDataFrame) -> DataFrame:
    """Return each ``node`` excluded from the independent set, given ``(earlier, later)`` edges."""
    excluded = edges.frame.select(F.col("later").alias("node")).limit(0)
    active_edges = edges.select("earlier", "later")
    while active_edges.rows:
        blocked_nodes = active_edges.frame.select(
            F.col("later").alias("earlier")
        ).distinct()
        edges_from_selected = join_skewed(
            active_edges.frame, blocked_nodes, "earlier", "anti"
        )
        newly_excluded = snapshot(edges_from_selected.select("later").distinct()).frame
        remaining = join_skewed(active_edges.frame, newly_excluded, "later", "anti")
        remaining = snapshot(
            join_skewed(remaining, newly_excluded.toDF("earlier"), "earlier", "anti")
        )
        active_edges.discard()
        excluded = excluded.union(newly_excluded)
        active_edges = remaining
    return excluded
