"""Approximate frequent items and distinct counts, with a known error and much less shuffling."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.tokens import is_pair, training_terms
from topicloom.workspace import snapshot

# Sketches have 2^14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def frequent_terms(posts: DataFrame, min_support: float, max_error: float) -> DataFrame:
    """Return ``(term, df_estimate)`` for terms in at least a ``min_support`` fraction of the posts.

    Uses lossy counting: each batch drops the terms found in at most a ``max_error`` fraction of its
    posts, so the long tail is never shuffled. Estimates never overcount, and undercount by at most
    ``max_error`` of all posts. No term with support below ``min_support - max_error`` is reported.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = pc.value_counts(batch.column(0).flatten()).flatten()
            term_counts = pa.record_batch({"term": terms, "posts": counts})
            yield term_counts.filter(pc.greater(counts, max_error * batch.num_rows))

    # Add the empty term to every post as a sentinel, so its count is the total number of posts.
    post_terms = F.array_union(training_terms(F.col("text")), F.array(F.lit("")))
    partial_counts = posts.select(post_terms.alias("held")).mapInArrow(
        count_batches, "term string, posts long"
    )
    counts = snapshot(
        partial_counts.groupBy("term").agg(F.sum("posts").alias("df_estimate")),
        posts=F.max("df_estimate"),
    )
    threshold = (min_support - max_error) * (counts.totals["posts"] or 0)
    return counts.frame.filter(
        (F.col("term") != "") & (F.col("df_estimate") >= threshold)
    )


def vocabulary_growth(deliveries: DataFrame) -> DataFrame:
    """Return the cumulative row count and approximate distinct word and pair counts for each day.

    A single scan builds daily HyperLogLog sketches; only those few rows enter the cumulative window.
    """
    terms = deliveries.select(
        F.to_date("landed_at").alias("landed_day"),
        F.posexplode_outer(training_terms(F.col("text"))).alias("at", "term"),
    )
    term = F.col("term")
    daily_sketches = terms.groupBy("landed_day").agg(
        F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("rows"),
        F.hll_sketch_agg(F.when(~is_pair(term), term), SKETCH_BITS).alias("words"),
        F.hll_sketch_agg(F.when(is_pair(term), term), SKETCH_BITS).alias("pairs"),
    )
    cumulative_window = Window.orderBy("landed_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_sketches.select(
        "landed_day",
        F.sum("rows").over(cumulative_window).alias("n_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_estimate"
            )
            for name in ("words", "pairs")
        ),
    )
