"""Approximate nearest-centre search using champion lists, with a guaranteed tolerance.

A term's champion list holds the few centres in which it has the largest weight. A vector is
compared only with the champions of its terms, so the cost is independent of the number of centres.
The best candidate is scored exactly and accepted if no other centre can be nearer by more than the
tolerance. Otherwise the vector falls back to the exhaustive search.

``ChampionLists`` implements this within a task, for broadcast centres. ``assign_by_champion_lists``
implements it with joins, for centres of any size. Both round weights and candidate scores before
comparing them and break ties by lowest id, so they select the same centre.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.scores import DECIMALS, cosine_distance
from topicloom.operators.center_index import CenterIndex, to_cosine_distances
from topicloom.operators.layout import join_lookup
from topicloom.operators.ranking import top_per_group
from topicloom.operators.sparse_rows import SparseRows
from topicloom.operators.vectors import VECTOR_COLUMNS, explode_vectors
from topicloom.workspace import SizedDataFrame, snapshot

CHAMPIONS_PER_TERM = 4


class ChampionLists:
    """The champion lists of an index, and each term's largest absolute non-champion weight."""

    def __init__(self, index: CenterIndex, tolerance: float):
        self.index, self.tolerance = index, tolerance
        term_rows = index.cells // index.k
        magnitudes = np.abs(index.weights)
        heaviest_first = np.lexsort((-magnitudes.round(DECIMALS), term_rows))
        rank = np.arange(len(magnitudes)) - index.starts[term_rows]
        cutoff_idx = heaviest_first[rank == CHAMPIONS_PER_TERM]
        self.cutoffs = np.bincount(
            term_rows[cutoff_idx], magnitudes[cutoff_idx], len(index.term_ids)
        )
        champion_idx = np.sort(heaviest_first[rank < CHAMPIONS_PER_TERM])
        self.lists = index._replace(
            starts=np.searchsorted(champion_idx, index.starts),
            cells=index.cells[champion_idx],
            weights=index.weights[champion_idx],
        )

    def _leaders(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's best candidate column and an upper bound on other similarities."""
        matched, term_rows = self.lists.locate(vectors)
        non_champion_bound = np.abs(matched.weights) * self.cutoffs[term_rows]
        source_idx, columns, weights = self.lists.entries(term_rows)
        pairs, pair_idx = np.unique(
            matched.rows[source_idx] * self.index.k + columns, return_inverse=True
        )
        scores = np.bincount(
            pair_idx,
            matched.weights[source_idx] * weights - non_champion_bound[source_idx],
        )
        scores = scores.round(DECIMALS)
        rows, columns = np.divmod(pairs, self.index.k)

        def max_per_row(values: np.ndarray) -> np.ndarray:
            result = np.zeros(vectors.n_rows)
            np.maximum.at(result, rows, values)
            return result

        best_pairs = np.flatnonzero(scores == max_per_row(scores)[rows])
        unique_rows, first_idx = np.unique(rows[best_pairs], return_index=True)
        best_columns = np.zeros(vectors.n_rows, np.int64)
        best_columns[unique_rows] = columns[best_pairs[first_idx]]
        second_best_scores = max_per_row(
            np.where(columns == best_columns[rows], 0.0, scores)
        )
        return best_columns, matched.total(non_champion_bound) + second_best_scores

    def nearest(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the column of a centre within tolerance of the nearest, and its exact distance."""
        columns, upper_bound = self._leaders(vectors)
        weights = self.index.weights_at(vectors.term_ids, columns[vectors.rows])
        similarity = vectors.total(vectors.weights * weights)
        distance = to_cosine_distances(similarity)
        fallback_rows = np.flatnonzero(similarity < upper_bound - self.tolerance)
        columns[fallback_rows], distance[fallback_rows] = self.index.nearest(
            vectors.take(fallback_rows)
        )
        return columns, distance


def assign_by_champion_lists(
    vectors: DataFrame,
    keys: list[str],
    centers: SizedDataFrame,
    min_cluster_id: int,
    tolerance: float,
) -> DataFrame:
    """Return ``(keys, cluster_id, distance)`` for the vectors whose best candidate is accepted.

    ``centers`` must be L2-normalized, and ``min_cluster_id`` is the lowest of their ids.
    """
    candidates = snapshot(
        _with_best_candidate(
            vectors, keys, _build_champion_lists(centers.frame), min_cluster_id
        )
    ).frame
    entries = _explode_vectors(candidates, *keys, "cluster_id", "ceiling")
    joined = join_lookup(entries, centers, ["cluster_id", "term_id"], "left")
    dot_product = F.coalesce(F.sum(F.col("own_weight") * F.col("weight")), F.lit(0.0))
    scored = joined.groupBy(*keys, "cluster_id", "ceiling").agg(
        dot_product.alias("similarity")
    )
    similarity = F.col("similarity")
    accepted = scored.filter(similarity >= F.col("ceiling") - tolerance)
    return accepted.select(
        *keys, "cluster_id", cosine_distance(similarity).alias("distance")
    )


def _explode_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    return explode_vectors(vectors, *columns).withColumnRenamed("weight", "own_weight")


def _build_champion_lists(centers: DataFrame) -> SizedDataFrame:
    """Return each term's ``champions`` and ``cutoff``, its largest absolute non-champion weight."""
    magnitude = F.abs("weight")
    is_champion = F.col("place") <= CHAMPIONS_PER_TERM
    order = [F.round(magnitude, DECIMALS).desc(), F.asc("cluster_id")]
    ranked = top_per_group(centers, "term_id", order, CHAMPIONS_PER_TERM + 1, "place")
    champion = F.when(is_champion, F.struct("cluster_id", "weight", "place"))
    cutoff = F.max(F.when(is_champion, 0.0).otherwise(magnitude)).alias("cutoff")
    by_term = ranked.groupBy("term_id")
    return snapshot(by_term.agg(F.collect_list(champion).alias("champions"), cutoff))


def _with_best_candidate(
    vectors: DataFrame,
    keys: list[str],
    champion_lists: SizedDataFrame,
    min_cluster_id: int,
) -> DataFrame:
    """Add the best candidate ``cluster_id`` and ``ceiling``, an upper bound on other similarities."""
    joined = join_lookup(_explode_vectors(vectors, *keys), champion_lists, ["term_id"])
    non_champion_bound = F.abs("own_weight") * F.col("cutoff")
    negated_score = F.sum(non_champion_bound - F.col("own_weight") * F.col("weight"))
    pairs = joined.select("*", F.inline("champions")).groupBy(*keys, "cluster_id")
    scored = pairs.agg(
        F.round(negated_score, DECIMALS).alias("lag"),
        F.sum(F.when(F.col("place") == 1, non_champion_bound)).alias("outsiders"),
    )
    ranked = scored.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("lag", "cluster_id"))).alias("field"),
        F.sum("outsiders").alias("outsiders"),
    )
    best = F.get("field", 0)
    second_best = F.get("field", 1)
    best_cluster_id = F.when(best["lag"] <= 0, best["cluster_id"]).otherwise(
        min_cluster_id
    )
    upper_bound = F.coalesce("outsiders", F.lit(0.0)) + F.greatest(
        -second_best["lag"], F.lit(0.0)
    )
    return vectors.join(ranked, keys, "left").select(
        *keys,
        *VECTOR_COLUMNS,
        best_cluster_id.alias("cluster_id"),
        upper_bound.alias("ceiling"),
    )
