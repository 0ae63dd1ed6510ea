"""In-memory weighted k-means for the bounded set of candidate centers sampled during initialization."""

from __future__ import annotations

import numpy as np

from strayflow.functions.distances import (
    assign,
    distance_to_each,
    update_centers,
    nearest_cluster,
    sum_by_cluster,
)

_TRIALS_PER_CENTER = 4


def fit_local_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    max_iter: int,
    seed: int,
    restarts: int = 1,
) -> np.ndarray:
    """Run k-means ``restarts`` times on ``points`` (dims, rows) and return the lowest-cost centers.

    Fewer than ``k`` centers are returned if there are not enough distinct points.
    """
    rng = np.random.default_rng(seed)
    center_sets = [
        _run_lloyd_iterations(
            points, weights, _init_kmeans_plus_plus(points, weights, k, rng), max_iter
        )
        for _ in range(restarts)
    ]
    return min(center_sets, key=lambda centers: assign(points, centers)[1] @ weights)


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize centers with greedy k-means++ (Arthur and Vassilvitskii).

    Each step samples a few candidates in proportion to their cost and adds the one that minimizes the total cost.
    """
    center_indices = [rng.choice(len(weights), p=weights / weights.sum())]
    distances = distance_to_each(points, points.T[center_indices])[0]
    while len(center_indices) < k and distances.any():
        candidate_indices = (
            distances
            * weights
            / rng.exponential(size=(_TRIALS_PER_CENTER, len(weights)))
        ).argmax(axis=1)
        candidate_distances = np.minimum(
            distances, distance_to_each(points, points.T[candidate_indices])
        )
        best_candidate = (candidate_distances @ weights).argmin()
        center_indices.append(candidate_indices[best_candidate])
        distances = candidate_distances[best_candidate]
    return points.T[center_indices]


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray, max_iter: int
) -> np.ndarray:
    weighted_points = points * weights
    for _ in range(max_iter):
        cluster_ids = nearest_cluster(points, centers)
        sums = sum_by_cluster(weighted_points, cluster_ids, len(centers))
        previous_centers = centers
        centers = update_centers(
            sums, np.bincount(cluster_ids, weights, len(centers)), centers
        )
        if np.array_equal(previous_centers, centers):
            break
    return centers
