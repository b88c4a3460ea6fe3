"""Naive reference implementations of clustering. Vectors are dicts mapping term ID to weight."""

import math
import random
from collections import defaultdict

import numpy as np


def group_vectors_by_owner(entries):
    """Build one vector per owner from ``(owner, term_id, weight)`` rows."""
    vectors = defaultdict(dict)
    for owner, term_id, weight in entries:
        vectors[owner][term_id] = weight
    return dict(vectors)


def unit(vector):
    norm = math.hypot(*vector.values())
    return {term: weight / norm for term, weight in vector.items()}


def mean(vectors):
    centroid = defaultdict(float)
    for vector in vectors:
        for term, weight in unit(vector).items():
            centroid[term] += weight / len(vectors)
    return dict(centroid)


def distance(left, right):
    dot_product = sum(weight * right.get(term, 0.0) for term, weight in left.items())
    return round(
        1 - dot_product / math.hypot(*left.values()) / math.hypot(*right.values()), 9
    )


def compute_distances(vectors, centers):
    """Return the sorted IDs of the nonzero centers and each vector's cosine distances to them."""
    cluster_ids = sorted(
        cluster_id for cluster_id, center in centers.items() if any(center.values())
    )
    weights_by_term = defaultdict(lambda: np.zeros(len(cluster_ids)))
    for i, cluster_id in enumerate(cluster_ids):
        for term, weight in unit(centers[cluster_id]).items():
            weights_by_term[term][i] = weight
    return cluster_ids, {
        key: np.round(
            1
            - sum(
                weight * weights_by_term[term] for term, weight in unit(vector).items()
            ),
            9,
        )
        for key, vector in vectors.items()
    }


def assign(vectors, centers):
    """Return ``(cluster_id, distance)`` of the nearest center for each vector."""
    cluster_ids, distances = compute_distances(vectors, centers)
    return {
        key: (cluster_ids[row.argmin()], float(row.min()))
        for key, row in distances.items()
    }


def compute_cluster_means(vectors, assignments):
    members = defaultdict(list)
    for key, cluster_id in assignments.items():
        members[cluster_id].append(vectors[key])
    return {cluster_id: mean(group) for cluster_id, group in members.items()}


def kmeans(vectors, centers, iterations):
    """Run k-means and return the initial assignments followed by those after each iteration."""
    history = [assign(vectors, centers)]
    for _ in range(iterations):
        assignments = {key: cluster_id for key, (cluster_id, _) in history[-1].items()}
        centers = centers | compute_cluster_means(vectors, assignments)
        history.append(assign(vectors, centers))
    return history


def canopy_means(vectors, centers, loose):
    center_ids, distances = compute_distances(vectors, centers)
    return {
        center_id: mean(
            [vectors[key] for key, row in distances.items() if row[i] < loose]
        )
        for i, center_id in enumerate(center_ids)
    }


def cost(vectors, assignments):
    """Return the mean cosine distance from each vector to its cluster centroid."""
    centers = compute_cluster_means(vectors, assignments)
    return np.mean(
        [
            distance(vectors[key], centers[cluster_id])
            for key, cluster_id in assignments.items()
        ]
    )


def shuffled(assignments):
    return dict(
        zip(
            assignments,
            random.Random(0).sample(list(assignments.values()), len(assignments)),
        )
    )
