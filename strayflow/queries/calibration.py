"""Queries for train/test splits, sampling and threshold calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayflow.files import join_path
from strayflow.functions.columns import received_date
from strayflow.operators import sampling, thresholds
from strayflow.operators.scoring import score, score_distinct
from strayflow.plans.scoring import recalibrate_threshold
from strayflow.queries import PRIMARY_MODEL
from strayflow.runtime import new_scratch_path
from strayflow.sources.model_catalog import ModelCatalog
from strayflow.sources.model_folder import THRESHOLD_FILE
from strayflow.sources.stored_table import StoredTable
from strayflow.sources.tables import read_table

CANDIDATE_PERCENTS = (50, 90, 95, 99)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each labelled record to the training set (60%) or the test set."""
    labeled_df = read_table(spark, data_dir, "labeled_connections")
    return sampling.random_split(labeled_df.select("conn_id", "label"), key="conn_id")


def keyed_split_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the split and calibration sample by MD5 hash of the ID, so that any tool can reproduce them."""
    return sampling.portable_split(
        read_table(spark, data_dir, "labeled_connections").select("conn_id"), "conn_id"
    )


def calibration_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a 10% random sample of the labelled records."""
    sample_df = sampling.bernoulli_sample(
        read_table(spark, data_dir, "labeled_connections"), key="conn_id"
    )
    model = ModelCatalog.open(spark, data_dir).uncalibrated(PRIMARY_MODEL)
    return score(sample_df, model, ["conn_id"]).select("conn_id", "sq_dist")


def calibrate_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate the primary model's threshold on a sample of the live feed and write it to a file."""
    model = ModelCatalog.open(spark, data_dir).uncalibrated(PRIMARY_MODEL)
    path = join_path(new_scratch_path(spark, "threshold"), THRESHOLD_FILE)
    return recalibrate_threshold(
        read_table(spark, data_dir, "live_connections"), model, path
    )


def exact_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact candidate thresholds over all live scores, with the alert count for each."""
    model = ModelCatalog.open(spark, data_dir).uncalibrated(PRIMARY_MODEL)
    scores_df = score(read_table(spark, data_dir, "live_connections"), model)
    return thresholds.compute_exact_thresholds(scores_df, CANDIDATE_PERCENTS)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate candidate thresholds over all live scores in one pass."""
    model = ModelCatalog.open(spark, data_dir).uncalibrated(PRIMARY_MODEL)
    scores_df = score(read_table(spark, data_dir, "live_connections"), model)
    return thresholds.estimate_thresholds(scores_df, CANDIDATE_PERCENTS)


def approx_weekly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily quantile sketches of the live scores and estimate weekly thresholds from only those sketches."""
    model = ModelCatalog.open(spark, data_dir).uncalibrated(PRIMARY_MODEL)
    scores_df = score(
        read_table(spark, data_dir, "live_connections"), model, [received_date()]
    )
    sketch_table = StoredTable(spark, new_scratch_path(spark, "sketches"))
    sketch_table.add(thresholds.build_daily_sketches(scores_df))
    return thresholds.estimate_weekly_thresholds(sketch_table.read())


def cluster_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate per-cluster thresholds for the primary model on the labelled records and count live anomalies."""
    model = ModelCatalog.open(spark, data_dir).uncalibrated(PRIMARY_MODEL)
    training_scores_df = score(
        read_table(spark, data_dir, "labeled_connections"), model
    )
    live_scores_df = score(read_table(spark, data_dir, "live_connections"), model)
    return thresholds.compute_cluster_thresholds(
        training_scores_df, live_scores_df, model.k
    )


def sensor_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate an exact threshold per sensor and compare its alerts with those of the primary threshold."""
    detector = ModelCatalog.open(spark, data_dir).detector(PRIMARY_MODEL)
    scores_df = score_distinct(
        read_table(spark, data_dir, "live_connections"), detector, ["sensor_id"]
    )
    return thresholds.compute_thresholds_by_key(scores_df, "sensor_id")


def rolling_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate daily on a rolling window of the previous seven days and count each day's anomalies."""
    model = ModelCatalog.open(spark, data_dir).uncalibrated(PRIMARY_MODEL)
    scores_df = score_distinct(
        read_table(spark, data_dir, "live_connections"), model, [received_date()]
    )
    return thresholds.compute_rolling_thresholds(scores_df)
