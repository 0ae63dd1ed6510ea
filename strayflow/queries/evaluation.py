"""Queries that evaluate the attack detection performance of saved detectors on labelled records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayflow.functions.columns import is_attack
from strayflow.operators import clusters, curves, evaluation
from strayflow.operators.scoring import score
from strayflow.plans import operating_points
from strayflow.queries import CANDIDATE_MODEL, PRIMARY_MODEL
from strayflow.sources.model_catalog import ModelCatalog
from strayflow.sources.tables import read_table


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all valid saved models on the holdout set."""
    detectors = ModelCatalog.open(spark, data_dir).sound_detectors()
    return evaluation.compare_detectors(
        read_table(spark, data_dir, "holdout_connections"), detectors
    )


def quantile_sweep_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detection and false positive metrics for thresholds from the 80th to the 99th percentile."""
    model = ModelCatalog.open(spark, data_dir).uncalibrated(PRIMARY_MODEL)
    labeled_df = read_table(spark, data_dir, "labeled_connections")
    holdout_df = read_table(spark, data_dir, "holdout_connections")
    return operating_points.sweep_quantiles(
        labeled_df, holdout_df, model, range(80, 100)
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximizes F1 on the labelled records and evaluate it on the holdout set."""
    model = ModelCatalog.open(spark, data_dir).uncalibrated(PRIMARY_MODEL)
    labeled_df = read_table(spark, data_dir, "labeled_connections")
    return operating_points.tune_for_f1(
        labeled_df, read_table(spark, data_dir, "holdout_connections"), model
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall, false positive rate and precision on the holdout set at every possible threshold."""
    model = ModelCatalog.open(spark, data_dir).uncalibrated(PRIMARY_MODEL)
    return curves.roc_curve(
        score(read_table(spark, data_dir, "holdout_connections"), model, [is_attack()])
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the primary and candidate models by exact ROC AUC and average precision."""
    catalog = ModelCatalog.open(spark, data_dir)
    detectors = {
        name: catalog.uncalibrated(name) for name in (PRIMARY_MODEL, CANDIDATE_MODEL)
    }
    return curves.ranking_quality(
        read_table(spark, data_dir, "holdout_connections"), detectors
    )


def detection_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the holdout attacks detected and missed by the primary model, by label and attack family."""
    detector = ModelCatalog.open(spark, data_dir).detector(PRIMARY_MODEL)
    scores_df = score(
        read_table(spark, data_dir, "holdout_connections"), detector, ["label"]
    )
    labeled_df = read_table(spark, data_dir, "labeled_connections")
    return evaluation.detection_by_label(
        scores_df, labeled_df, read_table(spark, data_dir, "attack_types")
    )


def metrics_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the primary model's holdout metrics by protocol and service, with subtotals."""
    detector = ModelCatalog.open(spark, data_dir).detector(PRIMARY_MODEL)
    holdout_df = read_table(spark, data_dir, "holdout_connections")
    return evaluation.metrics_by_service(
        score(holdout_df, detector, ["protocol_type", "service", is_attack()])
    )


def cluster_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate clusters and training labels to identify attacks close to a cluster centre."""
    detector = ModelCatalog.open(spark, data_dir).detector(PRIMARY_MODEL)
    return clusters.cluster_label_mix(
        score(read_table(spark, data_dir, "labeled_connections"), detector, ["label"])
    )
