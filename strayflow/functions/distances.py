"""Squared Euclidean distances between a batch of vectors and a small set of cluster centers.

``vectors`` has shape (dims, rows), so each dimension is contiguous across the batch. ``centers`` has shape
(clusters, dims).

A threshold is the score of an actual row, and flood attacks duplicate that row many times, so equal vectors must get
bit-identical scores regardless of batch or position. Scores are therefore summed in a fixed order: by dimension, then
by one-hot block. The faster matrix product has batch-dependent rounding error, so it is only used to prune centers that
are clearly not the nearest.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from strayflow.functions.indicators import IndicatorVectors, Vectors

_ERROR_PER_SLOT = 32 * float(np.finfo(np.float64).eps)


def distance_to_assigned(
    vectors: Vectors, centers: np.ndarray, cluster_ids: np.ndarray
) -> np.ndarray:
    """Return each row's squared distance to the center assigned to it in ``cluster_ids``."""
    if isinstance(vectors, IndicatorVectors):
        numeric_distances = distance_to_assigned(
            vectors.numbers, centers[:, vectors.numeric_slots], cluster_ids
        )
        return sum(
            (
                lookup[cluster_ids, codes]
                for lookup, codes in vectors.block_distances(centers)
            ),
            numeric_distances,
        )
    distances = np.zeros(vectors.shape[1])
    with np.errstate(over="ignore"):
        diffs = np.take(centers.T, cluster_ids, axis=1)
        diffs -= vectors
        diffs *= diffs
        for squared_diff in diffs:
            distances += squared_diff
    return distances


def distance_to_each(vectors: Vectors, centers: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between centers and rows, with shape (clusters, rows)."""
    if isinstance(vectors, IndicatorVectors):
        numeric_distances = distance_to_each(
            vectors.numbers, centers[:, vectors.numeric_slots]
        )
        return sum(
            (lookup[:, codes] for lookup, codes in vectors.block_distances(centers)),
            numeric_distances,
        )
    distances = np.zeros((len(centers), vectors.shape[1]))
    with np.errstate(over="ignore"):
        for row_coords, center_coords in zip(vectors, centers.T):
            distances += np.square(center_coords[:, None] - row_coords)
    return distances


def _approximate_distance_terms(
    vectors: Vectors, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's squared norm and per-center offsets, whose sum approximates the squared distance."""
    if isinstance(vectors, IndicatorVectors):
        onehot_counts = sum(
            codes < block.stop - block.start
            for block, codes in zip(vectors.blocks, vectors.ranks)
        )
        squared_norms = onehot_counts + np.einsum(
            "sr,sr->r", vectors.numbers, vectors.numbers
        )
        offsets = vectors.products(-2 * centers)
    else:
        squared_norms = np.einsum("sr,sr->r", vectors, vectors)
        offsets = (-2 * centers) @ vectors
    offsets += np.square(centers).sum(axis=1)[:, None]
    return squared_norms, offsets


def nearest_cluster_per_set(
    vectors: Vectors, center_sets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Compute :func:`nearest_cluster` for several sets of centers with a single matrix product."""
    assignments = []
    with np.errstate(over="ignore", invalid="ignore"):
        squared_norms, all_offsets = _approximate_distance_terms(
            vectors, np.vstack(center_sets)
        )
        for centers, offsets in zip(
            center_sets, _split_by_center_set(all_offsets, center_sets)
        ):
            min_offsets = offsets.min(axis=0)
            is_candidate = offsets <= min_offsets + _ERROR_PER_SLOT * vectors.shape[
                0
            ] * (2 * squared_norms + min_offsets)
            center_ids = np.arange(len(centers), dtype=np.min_scalar_type(len(centers)))
            # With a single candidate, summing the candidate ids gives its id and is far cheaper than argmax.
            cluster_ids = (
                (is_candidate * center_ids[:, None])
                .sum(axis=0, dtype=center_ids.dtype)
                .astype(np.intp)
            )
            ambiguous_rows = np.flatnonzero(
                is_candidate.sum(axis=0, dtype=center_ids.dtype) != 1
            )
            if len(ambiguous_rows):
                cluster_ids[ambiguous_rows] = distance_to_each(
                    vectors.take(ambiguous_rows, axis=1), centers
                ).argmin(axis=0)
            assignments.append(cluster_ids)
    return assignments


def _split_by_center_set(
    stacked: np.ndarray, center_sets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return np.split(stacked, np.cumsum([len(centers) for centers in center_sets])[:-1])


def nearest_cluster(vectors: Vectors, centers: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest center, breaking ties by lowest index."""
    return nearest_cluster_per_set(vectors, [centers])[0]


def approximate_nearest_distance(vectors: Vectors, centers: np.ndarray) -> np.ndarray:
    """Approximate each row's squared distance to its nearest center, for use as a sampling weight.

    The result is 0 only for rows that coincide with a center.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        squared_norms, offsets = _approximate_distance_terms(vectors, centers)
        distances = squared_norms + offsets.min(axis=0)
        imprecise_rows = np.flatnonzero(
            ~(distances > _ERROR_PER_SLOT * vectors.shape[0] * squared_norms)
        )
    if len(imprecise_rows):
        distances[imprecise_rows] = assign(
            vectors.take(imprecise_rows, axis=1), centers
        )[1]
    return distances


def assign(vectors: Vectors, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest center and the squared distance to it."""
    cluster_ids = nearest_cluster(vectors, centers)
    return cluster_ids, distance_to_assigned(vectors, centers, cluster_ids)


def nearest_with_ties(
    vectors: np.ndarray, points: np.ndarray, tie_factor: float
) -> tuple[np.ndarray, ...]:
    """Return the row indices, point indices and squared distances of each row's nearest points, including ties.

    A point is tied if its squared distance is at most ``tie_factor`` times the row's minimum.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        squared_norms, offsets = _approximate_distance_terms(vectors, points)
        min_offsets = offsets.min(axis=0)
        tolerance = (_ERROR_PER_SLOT * len(vectors) + tie_factor - 1) * (
            2 * squared_norms + min_offsets
        )
        candidate_indices, row_indices = np.nonzero(
            ~(offsets > min_offsets + tolerance)
        )
    distances = np.zeros(len(row_indices))
    for row_coords, point_coords in zip(vectors, points.T):
        distances += np.square(
            point_coords[candidate_indices] - row_coords[row_indices]
        )
    min_distances = np.full(vectors.shape[1], np.inf)
    np.minimum.at(min_distances, row_indices, distances)
    is_tied = distances <= min_distances[row_indices] * tie_factor
    return row_indices[is_tied], candidate_indices[is_tied], distances[is_tied]


def sum_by_cluster(
    vectors: Vectors, cluster_ids: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the sum of each cluster's vectors, with shape (clusters, dims)."""
    if isinstance(vectors, IndicatorVectors):
        return vectors.sums(
            cluster_ids, sum_by_cluster(vectors.numbers, cluster_ids, num_clusters)
        )
    return (cluster_ids == np.arange(num_clusters)[:, None]).astype(float) @ vectors.T


def count_and_sum(
    vectors: Vectors, center_sets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return a matrix per center set, with one row per center: the count of its assigned vectors, then their sum."""
    return [
        np.column_stack(
            [
                np.bincount(cluster_ids, minlength=k),
                sum_by_cluster(vectors, cluster_ids, k),
            ]
        )
        for cluster_ids, k in zip(
            nearest_cluster_per_set(vectors, center_sets), map(len, center_sets)
        )
    ]


def update_centers(
    sums: np.ndarray, counts: np.ndarray, previous_centers: np.ndarray
) -> np.ndarray:
    """Recompute each center as the mean of its assigned vectors. Empty clusters keep their previous center."""
    return np.divide(
        sums, counts[:, None], out=previous_centers.copy(), where=counts[:, None] > 0
    )
