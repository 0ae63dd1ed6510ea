"""Test queries that fit cluster centers. All other outputs must be consistent with the fitted centers."""

import math
from datetime import timedelta
from functools import partial
from hashlib import md5
from itertools import pairwise

import numpy as np
import pytest

from strayflow.queries import clustering, lifecycle, live_feed, variants
from strayflow.schema import TEXT_FEATURES
from tests.support import brute_force
from tests.support.brute_force import (
    assert_report_consistent,
    assert_sampled_threshold,
    assert_converged,
    feature_matrix,
    find_nearest_centers,
    quantile,
    compute_scores,
)
from tests.support.compare import assert_same_rows


@pytest.fixture
def run(spark, filled_tables):
    return lambda query: sorted(query(spark, filled_tables.folder).collect())


@pytest.fixture
def labeled(filled_tables):
    return filled_tables.hashed("labeled")


@pytest.fixture
def holdout(filled_tables):
    return filled_tables.hashed("holdout")


@pytest.fixture
def live(filled_tables):
    return filled_tables.hashed("live")


@pytest.fixture
def onehot(filled_tables):
    return feature_matrix(filled_tables.onehot("labeled"))


@pytest.fixture
def onehot_scores(filled_tables):
    vocabulary_sizes = filled_tables.query(
        "SELECT feature FROM vocabulary"
    ).feature.value_counts()
    return partial(
        brute_force.compute_onehot_scores,
        widths=[vocabulary_sizes[name] - 1 for name in TEXT_FEATURES],
    )


def assert_trained_on_sample(row, vectors, score_fn=compute_scores):
    assert_converged(vectors, row.centers)
    assert_sampled_threshold(
        row.threshold, score_fn(vectors, row.centers), len(vectors) / 10
    )


def assert_trained_on_all(row, vectors):
    assert_converged(vectors, row.centers)
    assert (row.train_rows, row.threshold) == (
        len(vectors),
        quantile(compute_scores(vectors, row.centers), 0.95),
    )


def test_split_train_evaluate(run, filled_tables, labeled):
    (row,) = run(lifecycle.split_train_evaluate)
    vectors = feature_matrix(labeled)
    assert row.train_rows + row.test_rows == len(labeled)
    assert row.skipped_rows == len(
        filled_tables.query("SELECT 1 FROM labeled_connections")
    ) - len(labeled)
    assert_converged(vectors, row.centers, gain=0.10)
    assert_sampled_threshold(
        row.threshold, compute_scores(vectors, row.centers), row.train_rows / 10
    )
    total_counts = brute_force.compute_confusion_counts(
        labeled.is_attack, compute_scores(vectors, row.centers) > row.threshold
    )
    for test_count, total_count in zip([row.tp, row.tn, row.fp, row.fn], total_counts):
        assert abs(test_count - 0.4 * total_count) <= 5 * math.sqrt(0.24 * total_count)
    assert run(lifecycle.split_train_evaluate) == [row]


def test_train_then_evaluate(run, live, holdout):
    (row,) = run(lifecycle.train_then_evaluate)
    assert row.train_rows == len(live)
    assert_trained_on_sample(row, feature_matrix(live))
    assert_report_consistent(row, holdout.is_attack, feature_matrix(holdout))


def test_train_save_reload_score(run, labeled, live):
    rows = run(lifecycle.train_save_reload_score)
    centers, (threshold,) = [row.center for row in rows], {
        row.threshold for row in rows
    }
    assert_converged(feature_matrix(labeled), centers)
    assert_sampled_threshold(
        threshold, compute_scores(feature_matrix(labeled), centers), len(labeled) / 10
    )
    clusters, distances = find_nearest_centers(feature_matrix(live), centers)
    for row in rows:
        cluster_distances = distances[clusters == row.cluster_no]
        assert (row.scored_rows, row.anomaly_count) == (
            len(cluster_distances),
            (cluster_distances > threshold).sum(),
        )


def test_onehot_train_score(run, filled_tables, onehot, onehot_scores):
    (row,) = run(lifecycle.onehot_train_score)
    assert_trained_on_sample(row, onehot, onehot_scores)
    live_pdf = filled_tables.onehot("live")
    encoded_pdf = live_pdf[live_pdf.features.notna()]
    anomalies_pdf = encoded_pdf.assign(
        score=onehot_scores(feature_matrix(encoded_pdf), row.centers)
    ).query("score > @row.threshold")
    examples_pdf = anomalies_pdf.drop_duplicates("conn_id").head(10)
    assert (row.dims, row.scored_rows, row.unseen_rows) == (
        onehot.shape[1],
        len(encoded_pdf),
        len(live_pdf) - len(encoded_pdf),
    )
    assert row.anomaly_count == len(anomalies_pdf)
    assert (row.example_ids, row.example_scores) == (
        list(examples_pdf.conn_id),
        list(examples_pdf.score),
    )


def test_onehot_calibrate(run, onehot, onehot_scores):
    (row,) = run(lifecycle.onehot_calibrate)
    assert (row.train_rows, row.dims) == onehot.shape
    assert abs(row.sample_rows - 0.15 * len(onehot)) <= 5 * math.sqrt(
        0.15 * 0.85 * len(onehot)
    )
    assert_converged(onehot, row.centers)
    assert_sampled_threshold(
        row.threshold, onehot_scores(onehot, row.centers), row.sample_rows, share=0.90
    )
    assert row.rows_above == (onehot_scores(onehot, row.centers) > row.threshold).sum()


def test_onehot_center_projection(run, onehot):
    rows = run(lifecycle.onehot_center_projection)
    centers = [row.center for row in rows]
    assert_converged(onehot, centers)
    assert [[row.x, row.y] for row in rows] == [center[:2] for center in centers]
    assert [row.row_count for row in rows] == list(
        np.bincount(find_nearest_centers(onehot, centers)[0], minlength=6)
    )


def compute_expected_center_rows(vectors, centers):
    clusters, distances = find_nearest_centers(vectors, centers)
    return [
        (
            cluster,
            list(center),
            int((clusters == cluster).sum()),
            float(distances[clusters == cluster].sum()),
        )
        for cluster, center in enumerate(centers)
    ]


def test_kmeans_fit(run, labeled):
    rows = run(clustering.kmeans_fit)
    vectors = feature_matrix(labeled)
    centers = np.array([row.center for row in rows])
    assert_converged(vectors, centers)
    assert (centers >= vectors.min(axis=0)).all() and (
        centers <= vectors.max(axis=0)
    ).all()
    assert_same_rows(rows, compute_expected_center_rows(vectors, centers))


def test_refine_saved_centers(run, filled_tables, labeled):
    vectors, (centers, _) = feature_matrix(labeled), filled_tables.model("primary")
    for _ in range(10):
        centers = brute_force.run_kmeans_iteration(vectors, centers)
    threshold = float(quantile(compute_scores(vectors, centers), 0.95))
    assert_same_rows(
        run(lifecycle.refine_saved_centers),
        [(*row, threshold) for row in compute_expected_center_rows(vectors, centers)],
    )


def test_convergence_trace(run, filled_tables, labeled):
    vectors, (centers, _) = feature_matrix(labeled), filled_tables.model("candidate")
    expected, previous_clusters = [], None
    while len(expected) <= 20 and (not expected or expected[-1][2] != 0):
        clusters, distances = find_nearest_centers(vectors, centers)
        reassigned_count = (
            None
            if previous_clusters is None
            else int((clusters != previous_clusters).sum())
        )
        expected.append((len(expected), float(distances.sum()), reassigned_count))
        previous_clusters = clusters
        centers = brute_force.run_kmeans_iteration(vectors, centers)
    assert_same_rows(run(clustering.convergence_trace), expected)


def test_cluster_silhouette_matches_pairwise_computation(run, filled_tables, labeled):
    vectors = feature_matrix(labeled)
    clusters, _ = find_nearest_centers(vectors, filled_tables.model("primary")[0])
    sizes = np.bincount(clusters)
    silhouettes = np.zeros(len(vectors))
    for index, cluster in enumerate(clusters):
        distance_sums = np.bincount(
            clusters, ((vectors - vectors[index]) ** 2).sum(axis=1)
        )
        if sizes[cluster] > 1:
            intra_cluster_dist = distance_sums[cluster] / (sizes[cluster] - 1)
            nearest_cluster_dist = min(
                distance_sums[other] / sizes[other]
                for other in np.flatnonzero(sizes)
                if other != cluster
            )
            silhouettes[index] = (nearest_cluster_dist - intra_cluster_dist) / max(
                intra_cluster_dist, nearest_cluster_dist
            )
    expected = [
        (
            int(cluster),
            int(sizes[cluster]),
            float(silhouettes[clusters == cluster].mean()),
        )
        for cluster in np.flatnonzero(sizes)
    ]
    assert_same_rows(run(clustering.cluster_silhouette), expected)


@pytest.mark.parametrize(
    ("query", "values", "never_rises"),
    [
        (clustering.sweep_k, list(range(2, 11)), False),
        (clustering.sweep_init_steps, [2, 5, 10, 20], False),
        (clustering.sweep_restarts, [1, 3, 5, 10], True),
        (clustering.sweep_max_iter, [10, 20, 50, 100], True),
    ],
)
def test_sweeps(run, onehot, query, values, never_rises):
    rows = run(query)
    assert [row[0] for row in rows] == values
    for row in rows:
        assert_converged(onehot, row.centers, k=row.asDict().get("k", 6))
        assert row.wssse == pytest.approx(
            compute_scores(onehot, row.centers).sum(), rel=1e-9
        )
        assert row.wssse <= compute_scores(onehot, [onehot.mean(axis=0)]).sum()
        assert 1 <= row.asDict().get("best_run", 1) <= row[0]
    assert not never_rises or all(
        current.wssse <= previous.wssse for previous, current in pairwise(rows)
    )


def test_choose_cluster_count(run, onehot, onehot_scores):
    rows = run(clustering.choose_cluster_count)
    (chosen,) = [row for row in rows if row.chosen]
    assert [row.k for row in rows] == list(range(2, 11))
    assert chosen.elbow_depth == max(row.elbow_depth for row in rows)
    assert_converged(onehot, chosen.centers, k=chosen.k)
    assert_sampled_threshold(
        chosen.threshold, onehot_scores(onehot, chosen.centers), len(onehot) / 10
    )


def test_compare_encodings(run, filled_tables, labeled, holdout, onehot, onehot_scores):
    onehot_test_pdf = filled_tables.onehot("holdout")
    is_encoded = onehot_test_pdf.features.notna()
    inputs = {
        "hashed": (feature_matrix(labeled), holdout[is_encoded]),
        "onehot": (onehot, onehot_test_pdf[is_encoded]),
    }
    rows = run(variants.compare_encodings)
    assert [row.encoding for row in rows] == list(inputs)
    for row in rows:
        train_vectors, test_pdf = inputs[row.encoding]
        assert_converged(train_vectors, row.centers)
        assert (row.dims, row.test_rows) == (train_vectors.shape[1], len(test_pdf))
        score_fn = onehot_scores if row.encoding == "onehot" else compute_scores
        assert row.threshold == quantile(score_fn(train_vectors, row.centers), 0.95)
        is_anomaly = score_fn(feature_matrix(test_pdf), row.centers) > row.threshold
        assert [row.tp, row.tn, row.fp, row.fn] == brute_force.compute_confusion_counts(
            holdout.is_attack[is_encoded], is_anomaly
        )


def test_standardized_train_evaluate(run, labeled, holdout):
    (row,) = run(variants.standardized_train_evaluate)
    raw_vectors = feature_matrix(labeled)
    stddevs = np.where(
        np.ptp(raw_vectors, axis=0) > 0, raw_vectors.std(axis=0, ddof=1), np.inf
    )
    train_vectors, test_vectors = (
        (feature_matrix(pdf) - raw_vectors.mean(axis=0)) / stddevs
        for pdf in (labeled, holdout)
    )
    assert_converged(train_vectors, row.centers)
    assert row.threshold == pytest.approx(
        quantile(compute_scores(train_vectors, row.centers), 0.95), rel=1e-9
    )
    assert_report_consistent(row, holdout.is_attack, test_vectors)


def test_benign_only_train_evaluate(run, labeled, holdout):
    (row,) = run(variants.benign_only_train_evaluate)
    assert_trained_on_all(row, feature_matrix(labeled[labeled.label == "normal."]))
    assert_report_consistent(row, holdout.is_attack, feature_matrix(holdout))


def test_per_service_detectors(run, labeled, live):
    rows = run(variants.per_service_detectors)
    assert [row.service for row in rows] == sorted(set(labeled.service))
    cost = next_cost = 0.0
    for row in rows:
        train_vectors = feature_matrix(labeled[labeled.service == row.service])
        service_pdf = live[live.service == row.service]
        assert len(row.centers) == min(6, len(np.unique(train_vectors, axis=0)))
        assert (row.train_rows, row.threshold) == (
            len(train_vectors),
            quantile(compute_scores(train_vectors, row.centers), 0.95),
        )
        anomaly_count = (
            (
                compute_scores(feature_matrix(service_pdf), row.centers) > row.threshold
            ).sum()
            if len(service_pdf)
            else 0
        )
        assert (row.live_rows, row.anomaly_count) == (len(service_pdf), anomaly_count)
        cost += compute_scores(train_vectors, row.centers).sum()
        next_cost += compute_scores(
            train_vectors, brute_force.run_kmeans_iteration(train_vectors, row.centers)
        ).sum()
    assert next_cost >= 0.9 * cost


def test_cross_validate_detector(run, labeled):
    rows = run(variants.cross_validate_detector)
    assert [row.fold for row in rows] == list(range(5))
    for row in rows:
        in_fold = labeled.conn_id % 5 == row.fold
        assert_trained_on_all(row, feature_matrix(labeled[~in_fold]))
        assert_report_consistent(
            row, labeled.is_attack[in_fold], feature_matrix(labeled[in_fold])
        )


def test_weekly_retrain_backtest(run, live):
    deduplicated_pdf = live.drop_duplicates("conn_id")
    week_starts = deduplicated_pdf.received_date.map(
        lambda day: (day - timedelta(days=day.weekday())).date()
    )
    vectors_by_week = {
        week: feature_matrix(week_pdf)
        for week, week_pdf in deduplicated_pdf.groupby(week_starts)
    }
    rows = run(variants.weekly_retrain_backtest)
    assert [row.week_start for row in rows] == [
        week for week in vectors_by_week if week - timedelta(weeks=1) in vectors_by_week
    ]
    for row in rows:
        assert_trained_on_all(row, vectors_by_week[row.week_start - timedelta(weeks=1)])
        week_scores = compute_scores(vectors_by_week[row.week_start], row.centers)
        assert (row.scored_rows, row.anomaly_count) == (
            len(week_scores),
            (week_scores > row.threshold).sum(),
        )


def test_train_on_sample(run, labeled):
    (row,) = run(variants.train_on_sample)
    hash_buckets = labeled.conn_id.map(
        lambda key: int(md5(f"sample:42:{key}".encode()).hexdigest()[:8], 16) % 10_000
    )
    sample = feature_matrix(labeled[hash_buckets < 1000])
    all_scores = compute_scores(feature_matrix(labeled), row.centers)
    assert_trained_on_all(row, sample)
    assert (row.scored_rows, row.anomaly_count) == (
        len(all_scores),
        (all_scores > row.threshold).sum(),
    )
    assert [row.train_wssse, row.wssse] == pytest.approx(
        [compute_scores(sample, row.centers).sum(), all_scores.sum()], rel=1e-9
    )


def test_detect_vector_outliers(run, filled_tables):
    (row,) = run(variants.detect_vector_outliers)
    valid_pdf = filled_tables.query(
        "SELECT vec_id, embedding::DOUBLE[] AS features FROM embeddings "
        "WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64 ORDER BY vec_id"
    )
    distances = compute_scores(feature_matrix(valid_pdf), row.centers)
    outlier_ids = list(valid_pdf.vec_id[distances > row.threshold])
    assert_trained_on_all(row, feature_matrix(valid_pdf))
    assert row.wssse == pytest.approx(distances.sum())
    assert (row.anomaly_count, row.example_ids) == (len(outlier_ids), outlier_ids[:10])


def test_stream_center_updates(run, filled_tables, live):
    centers, threshold = filled_tables.model("primary")
    inliers = [[] for _ in centers]
    anomaly_counts = [0] * len(centers)
    for _, batch_pdf in live.groupby("received_date"):
        for vector, cluster, distance in zip(
            feature_matrix(batch_pdf),
            *find_nearest_centers(feature_matrix(batch_pdf), centers),
        ):
            if distance > threshold:
                anomaly_counts[cluster] += 1
            else:
                inliers[cluster].append(vector)
        centers = [
            np.mean(members, axis=0) if members else center
            for members, center in zip(inliers, centers)
        ]
    expected = [
        (i, list(center), len(inliers[i]), anomaly_counts[i])
        for i, center in enumerate(centers)
    ]
    assert_same_rows(run(live_feed.stream_center_updates), expected)
