"""Migrate a detector saved by a legacy Spark version to the current feature hashing, so that every job can use it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow.operators.detector import Detector
from strayflow.operators.encoders import HashedEncoder
from strayflow.operators.encoding import VectorBatch, encode, map_vectors
from strayflow.operators.scoring import score
from strayflow.runtime import create_local_dataframe
from strayflow.schema import TEXT_FEATURES
from strayflow.sources.connections import Source, load_connections
from strayflow.sources.legacy_models import load_legacy_detector
from strayflow.sources.model_folder import save_detector


def migrate_detector(
    spark: SparkSession,
    legacy_path: str,
    training: Source,
    traffic: Source,
    model_path: str,
    spark_version: int = 1,
) -> DataFrame:
    """Convert and save the detector, and report per cluster how the predictions on ``traffic`` change.

    Tokens that collide in a legacy hash bucket may map to different buckets under the current hash, so weights cannot
    be remapped directly. Each centre's bucket values are instead recomputed as the mean over its assigned ``training``
    rows, or 0 if it has none. Numeric slots, cluster numbers and the threshold are preserved. The legacy folder is not
    modified.
    """
    legacy_detector = load_legacy_detector(
        spark, legacy_path, spark_version=spark_version
    )
    new_detector, train_rows = _rehash_detector(
        load_connections(spark, training), legacy_detector
    )
    save_detector(spark, new_detector, model_path)
    changes = {
        cluster: counts
        for cluster, *counts in _compare_predictions(
            load_connections(spark, traffic), legacy_detector, new_detector
        ).collect()
    }
    return create_local_dataframe(
        spark,
        [
            (
                cluster,
                center,
                new_detector.threshold,
                train_rows[cluster],
                *changes.get(cluster, (0, 0, 0, 0)),
            )
            for cluster, center in enumerate(new_detector.centers.tolist())
        ],
        "cluster_no int, center array<double>, threshold double, train_rows bigint, live_rows bigint, "
        "anomaly_count bigint, moved_rows bigint, changed_flags bigint",
    )


def _rehash_detector(
    train_df: DataFrame, legacy_detector: Detector
) -> tuple[Detector, list[int]]:
    counts_df = (
        score(train_df, legacy_detector, TEXT_FEATURES)
        .groupBy("cluster_no", *TEXT_FEATURES)
        .agg(F.expr("count(*) AS rows"))
    )
    hashed_df = encode(counts_df, HashedEncoder(TEXT_FEATURES), ["cluster_no", "rows"])
    bucket_means_df = (
        hashed_df.selectExpr(
            "cluster_no", "rows", "posexplode(features) AS (bucket, tokens)"
        )
        .groupBy("cluster_no", "bucket")
        .agg(F.expr("sum(rows)"), F.expr("sum(rows * tokens) / sum(rows)"))
    )
    text_slots = np.r_[
        tuple(legacy_detector.encoder.slots[name] for name in TEXT_FEATURES)
    ]
    centers = legacy_detector.centers.copy()
    train_rows = [0] * legacy_detector.k
    centers[:, text_slots] = 0
    for cluster, bucket, row_count, mean in bucket_means_df.collect():
        centers[cluster, text_slots[bucket]], train_rows[cluster] = mean, row_count
    return Detector(centers, legacy_detector.threshold), train_rows


def _compare_predictions(
    traffic_df: DataFrame, legacy_detector: Detector, new_detector: Detector
) -> DataFrame:
    """Count rows, new-detector anomalies, reassigned rows and changed flags per legacy cluster in a single scan."""

    def compare_batch(batch: VectorBatch):
        row_indices = np.flatnonzero(batch.scorable)
        legacy_clusters, _, legacy_flags = legacy_detector.score_vectors(
            legacy_detector.encoder.encode(batch.kept).take(row_indices, axis=1)
        )
        new_clusters, _, new_flags = new_detector.score_vectors(
            batch.vectors.take(row_indices, axis=1)
        )
        yield row_indices, [
            legacy_clusters,
            new_flags,
            new_clusters != legacy_clusters,
            new_flags != legacy_flags,
        ]

    legacy_inputs = [
        column.alias(f"old_{index}")
        for index, column in enumerate(legacy_detector.encoder.inputs())
    ]
    comparison_ddl = "cluster_no int, flagged boolean, moved boolean, changed boolean"
    comparison_df = map_vectors(
        traffic_df, new_detector.encoder, legacy_inputs, comparison_ddl, compare_batch
    )
    return comparison_df.groupBy("cluster_no").agg(
        F.count("*"), *map(F.count_if, ("flagged", "moved", "changed"))
    )
