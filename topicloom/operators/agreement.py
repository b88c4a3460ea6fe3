"""Agreement metrics between two clusterings of the same items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.scores import DECIMALS


def compute_agreement_metrics(
    counts: DataFrame, group_col: str, cluster_col: str, label_col: str
) -> DataFrame:
    """Return ``(group_col, n_scored, n_clusters, purity, nmi, ari)`` from a contingency table.

    ``counts`` has a ``count`` per cluster and label. Purity is the fraction of items that have
    their cluster's most frequent label. ``nmi`` is the mutual information normalized by the mean of
    the two entropies, and ``ari`` is the adjusted Rand index. Both are 1 when their denominator is
    0, and all three metrics are null for fewer than two items.
    """

    def aggregate_class_stats(name: str, *keys: str) -> DataFrame:
        """Count the classes defined by ``keys`` in each group and sum their size statistics."""
        classes = counts.groupBy(group_col, *keys).agg(
            F.sum("count").alias("size"), F.max("count").alias("commonest")
        )
        size = F.col("size").cast("double")
        totals = F.struct(
            F.count("*").alias("classes"),
            F.sum("size").alias("items"),
            F.sum("commonest").alias("commonest"),
            F.sum(size * F.ln(size)).alias("spread"),
            F.sum(size * (size - 1) / 2).alias("pairs"),
        )
        return classes.groupBy(group_col).agg(totals.alias(name))

    n = F.col("both.items")

    def entropy(name: str) -> Column:
        return F.ln(n) - F.col(f"{name}.spread") / n

    entropy_sum = entropy("clusters") + entropy("labels")
    nmi = F.when(
        F.col("both.classes") > 1,
        F.abs(2 * (entropy_sum - entropy("both")) / entropy_sum),
    )

    cluster_pairs = F.col("clusters.pairs")
    label_pairs = F.col("labels.pairs")
    expected_pairs = cluster_pairs * (label_pairs / (n / 2 * (n - 1)))
    ari = F.try_divide(
        F.col("both.pairs") - expected_pairs,
        (cluster_pairs + label_pairs) / 2 - expected_pairs,
    )

    scores = {"purity": F.col("clusters.commonest") / n, "nmi": nmi, "ari": ari}
    joined = aggregate_class_stats("both", cluster_col, label_col).join(
        aggregate_class_stats("clusters", cluster_col), group_col
    )
    return joined.join(aggregate_class_stats("labels", label_col), group_col).select(
        group_col,
        n.alias("n_scored"),
        F.col("clusters.classes").alias("n_clusters"),
        *(
            F.when(n > 1, F.round(F.coalesce(score, F.lit(1.0)), DECIMALS)).alias(name)
            for name, score in scores.items()
        ),
    )
