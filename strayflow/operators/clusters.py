"""Cluster profiles and clustering quality metrics."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.functions.distances import (
    assign,
    distance_to_each,
    update_centers,
    nearest_cluster,
    sum_by_cluster,
)
from strayflow.operators.detector import Detector
from strayflow.operators.kmeans import compute_cluster_costs
from strayflow.operators.scoring import score_with_each
from strayflow.operators.training_set import TrainingSet
from strayflow.operators.vector_blocks import VectorBlock
from strayflow.runtime import create_local_dataframe, materialize


def center_table(vectors: TrainingSet, centers: np.ndarray) -> DataFrame:
    """Return one row per center, with the number of vectors assigned to it and the sum of their squared distances."""
    (stats,) = compute_cluster_costs(vectors, [centers])
    return create_local_dataframe(
        vectors.blocks.sparkSession,
        zip(range(len(centers)), centers.tolist(), stats.row_counts, stats.costs),
        "cluster_no int, center array<double>, row_count bigint, wssse double",
    )


def clustering_costs(df: DataFrame, detectors: Mapping[str, Detector]) -> DataFrame:
    """Compute each detector's within-cluster sum of squares and number of empty clusters in one pass."""
    totals = (
        score_with_each(df, detectors)
        .groupBy("model_name", "cluster_no")
        .agg(F.count("*"), F.sum("sq_dist"))
    )
    stats_by_model = defaultdict(list)
    for name, _, row_count, cost in sorted(totals.collect()):
        stats_by_model[name].append((row_count, cost))
    report = []
    for name, detector in detectors.items():
        cluster_stats = stats_by_model[name]
        row_count = sum(count for count, _ in cluster_stats)
        wssse = float(sum(cost for _, cost in cluster_stats))
        report.append(
            (name, detector.k, row_count, wssse, detector.k - len(cluster_stats))
        )
    schema = (
        "model_name string, k int, row_count bigint, wssse double, empty_clusters int"
    )
    return create_local_dataframe(df.sparkSession, report, schema)


def cluster_profiles(scores: DataFrame, k: int) -> DataFrame:
    """Summarize size, spread, anomalies and most frequent ``service`` for all ``k`` clusters, including empty ones."""
    service_stats = scores.groupBy("cluster_no", "service").agg(
        F.expr("count(*) AS members"),
        F.expr("count_if(is_anomaly) AS flagged"),
        F.expr("sum(sq_dist) AS cost"),
        F.expr("max(sq_dist) AS farthest"),
    )
    cluster_stats = service_stats.groupBy("cluster_no").agg(
        F.expr("sum(members) AS row_count"),
        F.expr("sum(flagged)"),
        F.expr("sum(cost) / sum(members)"),
        F.expr("max(farthest)"),
        F.expr("min(struct(-members, service)).service"),
    )
    rows = cluster_stats.collect()
    total = sum(row.row_count for row in rows)
    profiles = {
        cluster: (row_count, row_count / total, *stats)
        for cluster, row_count, *stats in rows
    }
    return create_local_dataframe(
        scores.sparkSession,
        [
            (cluster, *profiles.get(cluster, (0, 0.0, 0, None, None, None)))
            for cluster in range(k)
        ],
        "cluster_no int, row_count bigint, row_share double, anomaly_count bigint, mean_sq_dist double, "
        "max_sq_dist double, top_service string",
    )


def cluster_label_mix(scores: DataFrame) -> DataFrame:
    """Count rows and anomalies per cluster and exact ``label``, with each pair's share of its cluster and label."""
    counts = materialize(
        scores.groupBy("cluster_no", "label").agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(is_anomaly) AS flagged_rows"),
        )
    )
    # With k clusters, both the broadcast table and each label's window partition have at most k rows.
    sizes = counts.groupBy("cluster_no").agg(F.expr("sum(row_count) AS cluster_rows"))
    return counts.join(F.broadcast(sizes), "cluster_no").selectExpr(
        *counts.columns,
        "row_count / cluster_rows AS cluster_share",
        "row_count / sum(row_count) OVER (PARTITION BY label) AS label_share",
    )


def _aggregate_clusters(
    vectors: TrainingSet, centers: np.ndarray, prev_centers: np.ndarray | None = None
):
    """Return each cluster's size, cost, vector sum, and number of vectors reassigned to it since ``prev_centers``."""

    def compute_block_stats(block: VectorBlock):
        clusters, distances = assign(block.vectors, centers)
        reassigned = clusters != (
            clusters
            if prev_centers is None
            else nearest_cluster(block.vectors, prev_centers)
        )
        stats = [
            np.bincount(clusters, weights, len(centers))
            for weights in (None, distances, reassigned)
        ]
        yield 0, np.column_stack(
            [*stats, sum_by_cluster(block.vectors, clusters, len(centers))]
        )

    totals = vectors.aggregate(compute_block_stats).get(
        0, np.zeros((len(centers), 3 + centers.shape[1]))
    )
    return totals[:, 0], totals[:, 1], totals[:, 3:], totals[:, 2]


def convergence_trace(
    vectors: TrainingSet, centers: np.ndarray, max_iter: int = 20
) -> DataFrame:
    """Run k-means from ``centers`` to convergence or ``max_iter``, reporting cost and reassigned rows per iteration."""
    trace, prev_centers = [], None
    for iteration in range(max_iter + 1):
        counts, costs, sums, reassigned = _aggregate_clusters(
            vectors, centers, prev_centers
        )
        reassigned_rows = None if prev_centers is None else int(reassigned.sum())
        trace.append((iteration, costs.sum(), reassigned_rows))
        if reassigned_rows == 0:
            break
        prev_centers = centers
        centers = update_centers(sums, counts, centers)
    return create_local_dataframe(
        vectors.blocks.sparkSession,
        trace,
        "iteration int, wssse double, moved_rows bigint",
    )


def silhouettes(vectors: TrainingSet, centers: np.ndarray) -> DataFrame:
    """Compute the exact mean silhouette of each non-empty cluster using squared Euclidean distance, in two passes.

    Pairwise distances are not needed: a row's mean squared distance to a cluster's rows equals its squared distance to
    their centroid plus their own mean squared distance to that centroid.
    """
    counts, costs, sums, _ = _aggregate_clusters(vectors, centers)
    means = update_centers(sums, counts, centers)
    variances = np.maximum(
        costs / np.maximum(counts, 1) - np.square(means - centers).sum(axis=1), 0
    )
    variances[counts == 0] = np.inf

    def sum_silhouettes(block: VectorBlock):
        clusters = nearest_cluster(block.vectors, centers)
        assigned_indices = (clusters, np.arange(len(clusters)))
        sizes = counts[clusters]
        mean_distances = distance_to_each(block.vectors, means) + variances[:, None]
        intra_dist = mean_distances[assigned_indices] * sizes / np.maximum(sizes - 1, 1)
        mean_distances[assigned_indices] = np.inf
        inter_dist = mean_distances.min(axis=0)
        scale = np.maximum(intra_dist, inter_dist)
        is_defined = (sizes > 1) & np.isfinite(inter_dist) & (scale > 0)
        coefficients = np.divide(
            inter_dist - intra_dist,
            scale,
            out=np.zeros(len(clusters)),
            where=is_defined,
        )
        yield 0, np.bincount(clusters, coefficients, len(centers))[None, :]

    totals = vectors.aggregate(sum_silhouettes)
    return create_local_dataframe(
        vectors.blocks.sparkSession,
        [
            (cluster, int(size), totals[0][0, cluster] / size)
            for cluster, size in enumerate(counts)
            if size
        ],
        "cluster_no int, row_count bigint, silhouette double",
    )
