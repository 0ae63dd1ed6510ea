"""Tests for k-means training: single models, batched fits, tuning, and per-group models."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from strayflow.errors import EmptySampleError
from strayflow.operators import joins, kmeans
from strayflow.operators import training_set as training_sets
from strayflow.operators.clusters import silhouettes
from strayflow.operators.encoders import OneHotEncoder, PassthroughEncoder
from strayflow.operators.kmeans import (
    FitSpec,
    KMeansSettings,
    compute_cluster_costs,
    fit_centers,
    fit_many,
)
from strayflow.operators.per_group import score_per_group, train_per_group
from strayflow.operators.training import Calibration, train_detector
from strayflow.operators.training_set import cached_training_set
from strayflow.operators.tuning import compute_elbow_depths, sweep
from strayflow.operators.vector_blocks import pack_blocks, unpack_blocks
from strayflow.runtime import create_local_dataframe
from tests.support import brute_force
from tests.support.compare import capture_job_ids
from tests.support.records import make_dataframe, traffic

POINT_ENCODER = PassthroughEncoder("point", 2)
BLOB_CENTERS = np.array(
    [[0, 0], [0, 100], [100, 0], [100, 100], [300, -50], [1e4, 1e4]]
)


def table(spark, points, groups=None):
    groups = [""] * len(points) if groups is None else groups
    return create_local_dataframe(
        spark,
        zip(groups, np.asarray(points, float).tolist()),
        "name string, point array<double>",
    )


def make_blobs(sizes=(900, 300, 100, 50, 20, 3)):
    return np.repeat(BLOB_CENTERS, sizes, axis=0) + np.random.default_rng(1).normal(
        size=(sum(sizes), 2)
    )


def make_lognormal_points(count=2000):
    return np.random.default_rng(2).lognormal(size=(count, 2))


def test_pack_unpack_round_trip_is_lossless(spark):
    feature_values = [
        [0, 1, 1],
        [0, 2, 255],
        [0.07, 0.29, 2.55],
        [256, -1, 2**24],
        [0.071, 2**24 + 1, -1e308],
        [5e-324, 0, 1],
    ]
    points = np.tile(np.array(feature_values).T, (901, 1))
    blocks = pack_blocks(
        table(spark, points).coalesce(1), PassthroughEncoder("point", 6)
    ).toArrow()
    unpacked = [
        block.vectors
        for block in unpack_blocks(blocks.to_batches(), PassthroughEncoder("point", 6))
    ]
    np.testing.assert_array_equal(np.hstack(unpacked).T, points)
    assert len(unpacked) == 2 and blocks["payload"].nbytes < points.nbytes / 2


def test_fit_recovers_imbalanced_clusters(spark):
    with cached_training_set(table(spark, make_blobs()), POINT_ENCODER) as vectors:
        centers = fit_centers(vectors)
    clusters, distances = brute_force.find_nearest_centers(BLOB_CENTERS, centers)
    assert sorted(clusters) == list(range(6)) and distances.max() < 4


def test_cost_and_silhouette_match_spark_ml(spark):
    df = table(spark, make_lognormal_points())
    features_df = df.select(array_to_vector("point").alias("features"))
    model = KMeans(k=6, maxIter=10, initSteps=5, seed=42).fit(features_df)
    ml_centers = np.array(model.clusterCenters())
    with cached_training_set(df, POINT_ENCODER) as vectors:
        actual_cost, ml_cost = compute_cluster_costs(
            vectors, [fit_centers(vectors), ml_centers]
        )
        mean_silhouette = (
            sum(
                row.row_count * row.silhouette
                for row in silhouettes(vectors, ml_centers).collect()
            )
            / 2000
        )
    assert ml_cost.row_counts == model.summary.clusterSizes
    assert actual_cost.wssse <= 1.05 * ml_cost.wssse
    assert mean_silhouette == pytest.approx(
        ClusteringEvaluator().evaluate(model.transform(features_df))
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 6])
def test_duplicate_points_yield_one_center_per_distinct_vector(spark, distinct):
    points = np.repeat(1000.0 ** np.arange(distinct), 200)[:, None] * [1, 1]
    with cached_training_set(table(spark, points), POINT_ENCODER) as vectors:
        centers = fit_centers(vectors, KMeansSettings(init_steps=1))
    np.testing.assert_allclose(np.sort(centers[:, 0]), np.unique(points))


def test_fit_many_matches_individual_fits(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "FITS_PER_PASS", 2)
    fit_specs = [
        FitSpec(KMeansSettings(k=2, max_iter=2, init_steps=1), {"a"}),
        FitSpec(KMeansSettings(k=4, max_iter=3, init_steps=2)),
        FitSpec(KMeansSettings(k=3, max_iter=2, init_steps=1), {"b"}),
    ]
    with cached_training_set(
        table(spark, make_lognormal_points(400), "ab" * 200),
        POINT_ENCODER,
        F.col("name"),
    ) as vectors:
        for spec, centers in zip(fit_specs, fit_many(vectors, fit_specs), strict=True):
            np.testing.assert_array_equal(
                centers, fit_centers(vectors.only(spec.parts), spec.settings)
            )


def test_tree_aggregation_matches_direct_merge(spark, monkeypatch):
    settings = KMeansSettings(max_iter=2, init_steps=2)
    with cached_training_set(
        table(spark, make_lognormal_points()).repartition(9), POINT_ENCODER
    ) as vectors:
        expected = fit_centers(vectors, settings)
        monkeypatch.setattr(training_sets, "MERGE_FAN_IN", 2)
        np.testing.assert_allclose(fit_centers(vectors, settings), expected, rtol=1e-12)


def test_fit_is_deterministic_after_cache_eviction(spark):
    settings = KMeansSettings(max_iter=2, init_steps=2)
    with cached_training_set(
        table(spark, make_lognormal_points()).coalesce(1),
        POINT_ENCODER,
        Calibration(fraction=0.5).part(),
    ) as vectors:
        sampled = vectors.only(["sampled"])
        expected = fit_centers(sampled, settings)
        spark.catalog.clearCache()
        np.testing.assert_array_equal(fit_centers(sampled, settings), expected)


def test_warm_started_max_iter_sweep_matches_fit_from_scratch(spark):
    base_settings = KMeansSettings(init_steps=1)
    with cached_training_set(
        table(spark, make_lognormal_points()), POINT_ENCODER
    ) as vectors:
        results = sweep(vectors, "max_iter", [1, 4], base_settings)
        np.testing.assert_array_equal(
            results[4].centers, fit_centers(vectors, KMeansSettings(6, 4, 1))
        )
    assert results[4].wssse < results[1].wssse


@pytest.mark.parametrize(
    ("costs", "elbow"), [([100, 50, 10, 9, 8, 7], 4), ([5, 5, 5], 2), ([0], 2)]
)
def test_elbow_has_max_depth(costs, elbow):
    depths = compute_elbow_depths(dict(enumerate(costs, 2)))
    assert max(depths, key=depths.get) == elbow


@pytest.mark.parametrize("points", [[[0, 0], [1, 1]], [[0, 0], [99, 99]]])
def test_silhouette_is_zero_for_singletons_or_single_cluster(spark, points):
    with cached_training_set(table(spark, points), POINT_ENCODER) as vectors:
        assert {
            row.silhouette for row in silhouettes(vectors, BLOB_CENTERS).collect()
        } == {0}


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_trains_one_detector_per_group_regardless_of_size(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    groups = {
        "large": make_blobs(),
        "small": make_lognormal_points(80) - 500,
        "": np.array([[7.0, 7.0]] * 2),
    }
    train_df = table(
        spark,
        np.vstack(list(groups.values())),
        [name for name in groups for _ in groups[name]],
    )
    detectors_df = train_per_group(train_df, "name", POINT_ENCODER)
    assert detectors_df.count() == len(groups)
    for name, train_rows, centers, threshold in detectors_df.collect():
        brute_force.assert_converged(groups[name], centers)
        assert train_rows == len(groups[name])
        assert threshold == brute_force.quantile(
            brute_force.compute_scores(groups[name], centers), 0.95
        )
    live_df = table(
        spark, [[0, 0], [0, 0], [7, 7], [0, 0]], ["large", "small", "", "other"]
    )
    flags_df = score_per_group(live_df, "name", detectors_df, POINT_ENCODER).select(
        "name", "is_anomaly"
    )
    assert dict(flags_df.collect()) == {"large": False, "small": True, "": False}


def test_per_group_training_matches_individual_fits_with_bounded_job_count(spark):
    settings = KMeansSettings(k=2, max_iter=2, init_steps=1)
    df = table(
        spark,
        make_lognormal_points(),
        [str(max(0, i - 500) % 300) for i in range(2000)],
    )
    with capture_job_ids(spark) as job_ids:
        centers_by_group = {
            row.name: row.centers
            for row in train_per_group(df, "name", POINT_ENCODER, settings).collect()
        }
    assert len(centers_by_group) == 300 and len(job_ids) < 60
    with cached_training_set(df, POINT_ENCODER, F.col("name")) as vectors:
        for name in ("0", "7"):
            np.testing.assert_array_equal(
                centers_by_group[name], fit_centers(vectors.only([name]), settings)
            )


def test_fit_keeps_high_cardinality_one_hot_features_sparse(spark):
    df = spark.range(40_000).selectExpr("string(id) AS name", "1000 * (id % 2) AS size")
    encoder = OneHotEncoder(
        {"name": [str(i) for i in range(40_000)]}, features=["name", "size"]
    )
    with cached_training_set(df, encoder) as vectors:
        assert (
            vectors.blocks.selectExpr("sum(length(payload))").first()[0] < 20 * 40_000
        )
        centers = fit_centers(vectors, KMeansSettings(k=2, max_iter=2, init_steps=1))
    low_center, high_center = centers[np.argsort(centers[:, -1])]
    np.testing.assert_allclose(
        [low_center[:2], high_center[:2], high_center[-2:]],
        [[1 / 20_000, 0], [0, 1 / 20_000], [0, 1000]],
    )


def test_training_unpersists_cached_data(spark):
    spark.catalog.clearCache()
    train_detector(make_dataframe(spark, traffic(200)), kmeans=KMeansSettings(2, 1, 1))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize(
    ("count", "message"), [(0, "no scorable rows"), (3, "larger fraction")]
)
def test_empty_sample_raises_descriptive_error(spark, count, message):
    with pytest.raises(EmptySampleError, match=message):
        train_detector(
            make_dataframe(spark, traffic(count)),
            calibration=Calibration(fraction=1e-9),
        )


@pytest.mark.parametrize(
    "build",
    [
        lambda: KMeansSettings(k=0),
        lambda: Calibration(1.5),
        lambda: Calibration(0.9, 0),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError, match="must"):
        build()
