"""Model lifecycle queries: training, saving, loading, recalibration and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayflow.errors import InvalidModelError
from strayflow.files import join_path
from strayflow.plans import onehot, scoring, training
from strayflow.queries import CANDIDATE_MODEL, PRIMARY_MODEL
from strayflow.runtime import new_scratch_path
from strayflow.sources.model_catalog import ModelCatalog
from strayflow.sources.model_folder import (
    THRESHOLD_FILE,
    load_detector,
    read_center_slots,
    save_detector,
)
from strayflow.sources.tables import read_table


def _new_result_path(spark: SparkSession) -> str:
    return join_path(new_scratch_path(spark, "report"), "results.txt")


def split_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 60% of the labelled records, evaluate on the remaining 40%, and save the detector."""
    labeled_df = read_table(spark, data_dir, "labeled_connections")
    return training.split_train_evaluate(
        spark, labeled_df, new_scratch_path(spark, "model")
    )


def train_then_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the unlabelled live feed, evaluate on the holdout set, and save the detector."""
    live_df = read_table(spark, data_dir, "live_connections")
    holdout_df = read_table(spark, data_dir, "holdout_connections")
    return training.train_then_evaluate(
        spark, live_df, holdout_df, new_scratch_path(spark, "model")
    )


def score_pretrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the primary model to a directory, score the live feed with it, and write the anomaly count."""
    model_dir = new_scratch_path(spark, "model")
    save_detector(
        spark, ModelCatalog.open(spark, data_dir).detector(PRIMARY_MODEL), model_dir
    )
    live_df = read_table(spark, data_dir, "live_connections")
    return scoring.score_pretrained(
        spark,
        live_df,
        model_dir,
        join_path(model_dir, THRESHOLD_FILE),
        _new_result_path(spark),
    )


def evaluate_pretrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the primary model on the holdout set and write the ten-metric report."""
    detector = ModelCatalog.open(spark, data_dir).detector(PRIMARY_MODEL)
    holdout_df = read_table(spark, data_dir, "holdout_connections")
    return scoring.evaluate_pretrained(
        spark, holdout_df, detector, _new_result_path(spark)
    )


def train_save_reload_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled records, save and reload the model, and summarize live scores by cluster."""
    model_dir = new_scratch_path(spark, "model")
    training_result = training.train_and_save(
        spark, read_table(spark, data_dir, "labeled_connections"), model_dir
    )
    if load_detector(spark, model_dir) != training_result.detector:
        raise InvalidModelError(
            f"the model in {model_dir} differs from the one that was just saved there"
        )
    return scoring.score_by_cluster(
        spark,
        read_table(spark, data_dir, "live_connections"),
        model_dir,
        _new_result_path(spark),
    )


def onehot_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a one-hot detector on the labelled records, count the live anomalies and show the first ten."""
    labeled_df = read_table(spark, data_dir, "labeled_connections")
    return onehot.train_and_score(
        spark, labeled_df, read_table(spark, data_dir, "live_connections")
    )


def onehot_calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a one-hot detector and set its threshold to the 0.90 score quantile of a 15% sample."""
    return onehot.train_and_calibrate(
        spark, read_table(spark, data_dir, "labeled_connections")
    )


def onehot_center_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the one-hot model and return the first two coordinates of each cluster centre for plotting."""
    return onehot.project_centers(
        spark, read_table(spark, data_dir, "labeled_connections")
    )


def recalibrate_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, calibrate and evaluate reproducibly, reusing the primary model's centres instead of refitting."""
    model = ModelCatalog.open(spark, data_dir).uncalibrated(PRIMARY_MODEL)
    labeled_df = read_table(spark, data_dir, "labeled_connections")
    return training.recalibrate_evaluate(
        labeled_df, model, new_scratch_path(spark, "model")
    )


def refine_saved_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the primary model on the labelled records with a warm start, then recalibrate and save it."""
    model = ModelCatalog.open(spark, data_dir).uncalibrated(PRIMARY_MODEL)
    labeled_df = read_table(spark, data_dir, "labeled_connections")
    return training.refine_detector(labeled_df, model, new_scratch_path(spark, "model"))


def check_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved model is valid for scoring, along with any validation errors."""
    return ModelCatalog.open(spark, data_dir).audit()


def save_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a model directory from the candidate to the primary model and return its centres by vector slot."""
    catalog = ModelCatalog.open(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    save_detector(spark, catalog.detector(CANDIDATE_MODEL), model_dir)
    save_detector(spark, catalog.detector(PRIMARY_MODEL), model_dir)
    return read_center_slots(spark, model_dir)
