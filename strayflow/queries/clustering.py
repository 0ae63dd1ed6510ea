"""Queries for k-means training, hyperparameter tuning and cluster evaluation on the labelled records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayflow.operators import clusters
from strayflow.operators.encoders import HashedEncoder
from strayflow.operators.kmeans import fit_centers
from strayflow.operators.training_set import cached_training_set
from strayflow.plans import tuning
from strayflow.queries import CANDIDATE_MODEL, PRIMARY_MODEL
from strayflow.runtime import new_scratch_path
from strayflow.sources.model_catalog import ModelCatalog
from strayflow.sources.tables import read_table


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=6) on the hashed vectors and return each cluster's centre, size and cost."""
    with cached_training_set(
        read_table(spark, data_dir, "labeled_connections"), HashedEncoder()
    ) as vectors:
        return clusters.center_table(vectors, fit_centers(vectors))


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster sum of squares for each valid saved model."""
    detectors = ModelCatalog.open(spark, data_dir).sound_detectors()
    return clusters.clustering_costs(
        read_table(spark, data_dir, "labeled_connections"), detectors
    )


def sweep_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elbow curve: the clustering cost for each k from 2 to 10."""
    return tuning.sweep_setting(
        read_table(spark, data_dir, "labeled_connections"), "k", tuning.CLUSTER_COUNTS
    )


def sweep_init_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the number of initialization steps affects the clustering cost."""
    return tuning.sweep_setting(
        read_table(spark, data_dir, "labeled_connections"), "init_steps", [2, 5, 10, 20]
    )


def sweep_max_iter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the iteration limit affects the clustering cost."""
    return tuning.sweep_setting(
        read_table(spark, data_dir, "labeled_connections"),
        "max_iter",
        [10, 20, 50, 100],
    )


def sweep_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lowest clustering cost reached with 1, 3, 5 and 10 restarts."""
    return tuning.sweep_restarts(
        read_table(spark, data_dir, "labeled_connections"), [1, 3, 5, 10]
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the number of clusters with the elbow method and save the final detector."""
    labeled_df = read_table(spark, data_dir, "labeled_connections")
    return tuning.choose_cluster_count(labeled_df, new_scratch_path(spark, "model"))


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cost and reassignments until convergence, starting from the candidate model's centres."""
    initial_model = ModelCatalog.open(spark, data_dir).uncalibrated(CANDIDATE_MODEL)
    with cached_training_set(
        read_table(spark, data_dir, "labeled_connections"), initial_model.encoder
    ) as vectors:
        return clusters.convergence_trace(vectors, initial_model.centers)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the primary model's clusters."""
    model = ModelCatalog.open(spark, data_dir).uncalibrated(PRIMARY_MODEL)
    with cached_training_set(
        read_table(spark, data_dir, "labeled_connections"), model.encoder
    ) as vectors:
        return clusters.silhouettes(vectors, model.centers)
