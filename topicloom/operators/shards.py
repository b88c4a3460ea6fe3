"""Assignment of a model's centers to workers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_centroid_ids(centroid_list: Column) -> Column:
    """Parse a comma-separated list into distinct ids; null if it is empty or any id is invalid."""
    trimmed = F.transform(F.split(centroid_list, ","), lambda token: F.trim(token))
    tokens = F.array_remove(trimmed, "")
    is_valid = (F.size(tokens) > 0) & F.forall(
        tokens, lambda token: token.rlike(r"^\d{1,18}\z")
    )
    return F.when(is_valid, F.array_distinct(tokens.try_cast("array<long>")))


def get_worker_assignments(loads: DataFrame, generation: int | None) -> DataFrame:
    """Return ``(worker_id, cluster_id)`` from each worker's latest valid load request for the generation."""
    requests = loads.filter(F.col("generation") == F.lit(generation)).withColumn(
        "ids", parse_centroid_ids(F.col("centroid_list"))
    )
    by_worker = requests.dropna(subset="ids").groupBy("worker_id")
    assignments = by_worker.agg(F.max_by("ids", "load_id").alias("ids"))
    return assignments.select("worker_id", F.explode("ids").alias("cluster_id"))
