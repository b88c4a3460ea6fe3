"""Assign documents to balanced shards that co-locate linked documents, using label propagation.

Linked documents start in random shards. In each round they request a move to the shard containing
most of their neighbours, and each shard accepts the moves with the highest gain, up to a quota that
keeps it within capacity. Unlinked documents then even out the shard sizes. See Ugander and
Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).

Only totals per pair of shards are collected to the driver. Neighbour counts are pre-aggregated
before each shuffle, and the join types let Spark split partitions skewed by high-degree documents.
"""

from __future__ import annotations

import itertools
import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.ordering import long_array, range_index, with_group_prefix_sum
from topicloom.workspace import SizedDataFrame, scratch_scope, snapshot

# Unlinked documents are assigned in waves, largest first, split at these fractions of capacity.
WAVE_FRACTIONS = (1 / 8, 1 / 48)
# Propagation has converged after this many consecutive rounds without more intra-shard links.
MAX_IDLE_ROUNDS = 4
_ASSIGNMENT_COLUMNS = ("doc_id", "size", "shard")


@dataclass(frozen=True)
class ShardingSettings:
    """The number of shards, and how far linked documents may push a shard above the mean size.

    Propagation runs until it converges. If the ``rounds`` limit stops it earlier, a warning is
    logged: the shards are still balanced, but more links may be cut than necessary.
    """

    shards: int
    slack: float = 0.01
    rounds: int | None = None


def assign_shards(
    docs: DataFrame, links: DataFrame, settings: ShardingSettings
) -> DataFrame:
    """Return ``doc_id``, ``size``, a 0-based ``shard`` and a contiguous 0-based ``slot`` per shard.

    ``docs`` has ``doc_id`` and ``size``, and ``links`` has ``doc_id`` and ``other_id`` in either
    order; other columns are ignored. No shard exceeds its capacity by more than the largest
    document. A connected component larger than a shard is split. Documents move individually, so
    components that each nearly fill a shard may also remain split.

    Rows with the same id, including null, are merged and their sizes summed. A null or negative
    size counts as 0. Links are deduplicated; self-links and links to null or unknown ids are
    ignored. Ties are broken by a hash of the ids, so the result is deterministic. Empty input
    produces empty output.
    """
    size = F.sum(F.greatest("size", F.lit(0))).cast("long").alias("size")
    with scratch_scope() as scope:
        edges = snapshot(_symmetrize_edges(links)).frame
        degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
        nodes = docs.groupBy("doc_id").agg(size).join(degrees, "doc_id", "left")
        nodes = snapshot(nodes, total=F.sum("size"))
        mean_size = (nodes.totals["total"] or 0) / settings.shards
        capacity = int(mean_size * (1 + settings.slack))

        assigned = _propagate_labels(
            nodes.frame.dropna(subset="degree"), edges, capacity, settings
        )
        unlinked = nodes.frame.filter(F.isnull("degree")).drop("degree")
        assigned = _assign_remaining_docs(
            assigned, nodes.narrowed(unlinked), capacity, settings.shards
        )

        with_slots = with_group_prefix_sum(
            assigned, nodes.rows, F.lit(1), "doc_id", "shard"
        )
        result = with_slots.select(*_ASSIGNMENT_COLUMNS, F.col("before").alias("slot"))
        return scope.keep(snapshot(result)).frame


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    reverse_edge = F.struct(
        F.col("other_id").alias("doc_id"), F.col("doc_id").alias("other_id")
    )
    valid_links = links.filter(F.col("doc_id") != F.col("other_id"))
    return valid_links.select(
        F.inline(F.array(F.struct("doc_id", "other_id"), reverse_edge))
    ).distinct()


def _propagate_labels(
    linked: DataFrame, edges: DataFrame, capacity: int, settings: ShardingSettings
) -> DataFrame:
    """Start from a random assignment and move documents until no move request can be accepted.

    At that point, shards that reject requests are marked as full, and their documents may move to
    their neighbours' shards instead. Oscillating moves stop after ``MAX_IDLE_ROUNDS``.
    """
    assigned = linked.withColumn(
        "shard", F.pmod(F.hash("doc_id"), F.lit(settings.shards))
    )
    state = None
    full_shards = set()
    max_local_edges = 0
    last_progress_round = 0
    for round_index in itertools.count():
        requests = _with_move_requests(
            assigned, edges, sorted(full_shards), round_index
        )
        previous_state = state
        state = snapshot(requests, at_home=F.coalesce(F.sum("at_home"), F.lit(0)))
        if previous_state:
            previous_state.discard()
        if state.totals["at_home"] > max_local_edges:
            max_local_edges = state.totals["at_home"]
            last_progress_round = round_index
        quotas, can_move = _compute_quotas(state.frame, capacity, settings.shards)
        assigned = state.frame.select(*_ASSIGNMENT_COLUMNS, "degree")
        if round_index - last_progress_round >= MAX_IDLE_ROUNDS or (
            not can_move and full_shards.issuperset(quotas)
        ):
            break
        if round_index == settings.rounds:
            logging.getLogger(__name__).warning(
                "shards haven't settled after %d rounds", round_index
            )
            break
        if can_move:
            assigned = _apply_moves(state, quotas, settings.shards).select(
                *assigned.columns
            )
        else:
            full_shards = full_shards.union(quotas)
            last_progress_round = round_index
    return assigned.select(*_ASSIGNMENT_COLUMNS)


def _with_move_requests(
    assigned: DataFrame, edges: DataFrame, full_shards: list[int], round_index: int
) -> DataFrame:
    """Add ``at_home`` (same-shard neighbours), any ``target`` shard with more, and a move ``rank``.

    Two neighbours requesting each other's shard would swap forever, so a document only follows a
    neighbour with higher priority. Priority favours a shard not in ``full_shards``, then higher
    degree, then a per-round hash. Moves rank by highest gain, then small groups before large ones.
    """

    def priority(id_col: str, shard_col: str) -> Column:
        tiebreaker = F.xxhash64(id_col, F.lit(round_index)).alias("draw")
        return F.struct(
            (~F.col(shard_col).isin(full_shards)).alias("has_room"),
            "degree",
            tiebreaker,
        )

    neighbours = assigned.selectExpr("doc_id AS other_id", "shard AS target", "degree")
    votes = edges.join(neighbours, "other_id").groupBy("doc_id", "target")
    votes = votes.agg(
        F.count("*").alias("n"), F.max(priority("other_id", "target")).alias("lead")
    )
    has_higher_priority = F.col("lead") > priority("doc_id", "shard")
    doc_votes = votes.join(assigned, "doc_id", "right").groupBy(
        *_ASSIGNMENT_COLUMNS, "degree"
    )
    doc_votes = doc_votes.agg(
        F.sum(F.when(F.col("target") == F.col("shard"), F.col("n")).otherwise(0)).alias(
            "at_home"
        ),
        F.max(F.when(has_higher_priority, F.struct("n", "lead", "target"))).alias(
            "best"
        ),
    )
    gain = F.col("best.n") - F.col("at_home")
    rank = F.floor(F.log2("best.lead.degree")) - 64 * F.floor(F.log2(gain))
    target = F.when(gain > 0, F.col("best.target"))
    return doc_votes.select(
        *_ASSIGNMENT_COLUMNS,
        "degree",
        "at_home",
        target.alias("target"),
        rank.alias("rank"),
    )


def _compute_quotas(
    requests: DataFrame, capacity: int, num_shards: int
) -> tuple[dict[int, int], bool]:
    """Return the size quota of each oversubscribed shard, and whether any shard can accept a move.

    A shard can accept its free capacity plus its outflow, which depends on the other shards'
    quotas. Quotas therefore start at the full requested size and are reduced to a fixed point.
    """
    flows = requests.groupBy("shard", F.coalesce("target", "shard")).agg(
        F.sum("size"), F.count("*")
    )
    source, target, size, count = (
        np.array(sorted(flows.collect()), np.int64).reshape(-1, 4).T
    )
    free_capacity = capacity - np.bincount(source, size, num_shards)
    move_size = size * (source != target)
    granted = requested = np.bincount(target, move_size, num_shards)
    while True:
        outflow = np.bincount(
            source, move_size * (granted / np.maximum(requested, 1))[target], num_shards
        )
        previous, granted = granted, np.clip(free_capacity + outflow, 0, granted)
        if (previous - granted).max() <= 1e-6 * capacity:
            break
    request_counts = np.bincount(target, count * (source != target), num_shards)
    quotas = {
        shard: int(granted[shard])
        for shard in np.flatnonzero(granted < requested).tolist()
    }
    return quotas, bool(
        ((request_counts > 0) & (granted * request_counts >= requested)).any()
    )


def _apply_moves(
    state: SizedDataFrame, quotas: dict[int, int], num_shards: int
) -> DataFrame:
    """Move documents to their target shards, in rank order up to the quota where there is one."""
    quota = F.get(
        long_array([quotas.get(shard) for shard in range(num_shards)]), F.col("target")
    )
    resolved = state.frame.filter(quota.isNull())
    if quotas:
        queue = state.frame.filter(quota.isNotNull())
        queue = with_group_prefix_sum(
            queue, state.rows, F.col("size"), "doc_id", "target", "rank"
        )
        within_quota = F.col("before") + F.col("size") <= quota
        queue = queue.withColumn("target", F.when(within_quota, F.col("target"))).drop(
            "before"
        )
        resolved = resolved.unionByName(snapshot(queue).frame)
    return resolved.withColumn("shard", F.coalesce("target", "shard")).drop(
        "target", "rank"
    )


def _assign_remaining_docs(
    assigned: DataFrame, loose: SizedDataFrame, capacity: int, num_shards: int
) -> DataFrame:
    """Assign the unlinked (``loose``) documents, large ones first, so small ones balance the shards.

    Documents that overflow a shard, due to the random initialization or a lower outflow than
    expected, are reassigned along with them.
    """
    loads = _shard_loads(assigned, num_shards)
    pending = loose.frame
    if loads.max() > capacity:
        cumulative = snapshot(
            with_group_prefix_sum(
                assigned, loose.rows, F.col("size"), "doc_id", "shard"
            )
        )
        fits = (F.col("before") + F.col("size") <= capacity) | (F.col("before") == 0)
        assigned = cumulative.frame.filter(fits).select(*_ASSIGNMENT_COLUMNS)
        pending = pending.union(cumulative.frame.filter(~fits).select(*pending.columns))
        loads = _shard_loads(assigned, num_shards)

    wave = sum(
        (F.col("size") < capacity * fraction).cast("int") for fraction in WAVE_FRACTIONS
    )
    wave_totals = pending.groupBy(wave).agg(F.count("*"), F.sum("size")).collect()
    for i, (wave_id, num_docs, total_size) in enumerate(sorted(wave_totals)):
        loads = _shard_loads(assigned, num_shards) if i else loads
        newly_assigned = _water_fill(
            pending.filter(wave == wave_id), num_docs, total_size, loads
        )
        assigned = assigned.union(snapshot(newly_assigned).frame)
    return assigned


def _shard_loads(assigned: DataFrame, num_shards: int) -> np.ndarray:
    size_by_shard = dict(assigned.groupBy("shard").agg(F.sum("size")).collect())
    return np.array([size_by_shard.get(shard, 0) for shard in range(num_shards)], float)


def _water_fill(
    docs: DataFrame, num_docs: int, total_size: int, loads: np.ndarray
) -> DataFrame:
    """Assign documents at random by water-filling: raise the least loaded shards to equal load."""
    levels = (total_size + np.sort(loads).cumsum()) / np.arange(1, len(loads) + 1)
    allocations = np.maximum(levels.min() - loads, 0)
    starts = (allocations.cumsum() - allocations).round().astype(np.int64).tolist()
    queue = docs.withColumn("queue", F.lit(0))
    queue = with_group_prefix_sum(queue, num_docs, F.col("size"), "doc_id", "queue")
    midpoint = F.col("before") + F.shiftright("size", 1)
    return queue.select("doc_id", "size", range_index(starts, midpoint).alias("shard"))
