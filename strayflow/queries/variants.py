"""Queries for alternative training strategies and detector stability checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayflow.functions.columns import is_attack
from strayflow.plans import experiments
from strayflow.sources.tables import read_table

EMBEDDING_DIMS = 64


def compare_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train detectors with hashed and one-hot features and compare them on the same holdout set."""
    labeled_df = read_table(spark, data_dir, "labeled_connections")
    return experiments.compare_encodings(
        labeled_df, read_table(spark, data_dir, "holdout_connections")
    )


def standardized_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate on standardized features, so that byte counts do not dominate the distance."""
    labeled_df = read_table(spark, data_dir, "labeled_connections")
    return experiments.run_holdout_trial(
        labeled_df, read_table(spark, data_dir, "holdout_connections"), standardize=True
    )


def benign_only_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on benign records only, so that frequent attacks cannot form their own cluster, then evaluate."""
    benign_df = read_table(spark, data_dir, "labeled_connections").filter(~is_attack())
    return experiments.run_holdout_trial(
        benign_df, read_table(spark, data_dir, "holdout_connections")
    )


def per_service_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one detector per service and score each live connection with the detector for its service."""
    labeled_df = read_table(spark, data_dir, "labeled_connections")
    return experiments.train_and_score_per_service(
        labeled_df, read_table(spark, data_dir, "live_connections")
    )


def cross_validate_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stability of the detector's metrics with five-fold cross-validation."""
    return experiments.cross_validate(
        read_table(spark, data_dir, "labeled_connections")
    )


def weekly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining: train on each week of live data and count the following week's anomalies."""
    return experiments.backtest_weekly_retraining(
        read_table(spark, data_dir, "live_connections")
    )


def train_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a reproducible 10% sample of the labelled records, then evaluate cost and alerts on the full set."""
    return experiments.train_on_sample(
        read_table(spark, data_dir, "labeled_connections")
    )


def detect_vector_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same outlier detection on a table of precomputed embeddings."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return experiments.detect_vector_outliers(
        embeddings_df, "vec_id", "embedding", EMBEDDING_DIMS
    )
