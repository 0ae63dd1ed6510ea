"""Queries for feature profiling, feature hashing and one-hot encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayflow.files import join_path
from strayflow.functions.columns import is_attack
from strayflow.operators import categories, drift, profiling
from strayflow.operators.encoders import HashedEncoder
from strayflow.operators.encoding import encode
from strayflow.plans.onehot import encode_with_saved
from strayflow.runtime import new_scratch_path
from strayflow.sources.model_folder import save_encoder
from strayflow.sources.tables import read_table


def tokenize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each categorical value in the live feed is tokenized and hashed."""
    return categories.tokenize_values(read_table(spark, data_dir, "live_connections"))


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hash collisions between training tokens and the amount of traffic they affect."""
    return categories.bucket_collisions(
        read_table(spark, data_dir, "labeled_connections")
    )


def hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the labelled records as hashed feature vectors, preserving their labels."""
    encoded_df = encode(
        read_table(spark, data_dir, "labeled_connections"),
        HashedEncoder(),
        ["conn_id", "label"],
    )
    return encoded_df.select("conn_id", "features", "label", is_attack())


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the training values of each categorical feature by frequency, as the one-hot encoder does."""
    return categories.rank_vocabulary(
        read_table(spark, data_dir, "labeled_connections")
    )


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each labelled record's three categorical values with their vocabulary indices."""
    labeled_df = read_table(spark, data_dir, "labeled_connections")
    return categories.index_values(
        labeled_df, categories.rank_vocabulary(labeled_df), ["conn_id"]
    )


def onehot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the one-hot encoder to the labelled records and encode them."""
    labeled_df = read_table(spark, data_dir, "labeled_connections")
    return encode(labeled_df, categories.fit_onehot(labeled_df), ["conn_id"])


def onehot_encoder_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training vocabulary, then reload it to encode the holdout set."""
    path = join_path(new_scratch_path(spark, "encoder"), "encoder.json")
    save_encoder(
        spark,
        categories.fit_onehot(read_table(spark, data_dir, "labeled_connections")),
        path,
    )
    return encode_with_saved(read_table(spark, data_dir, "holdout_connections"), path)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the live protocols, services and flags that are missing from the training vocabulary."""
    labeled_df = read_table(spark, data_dir, "labeled_connections")
    return categories.unseen_values(
        labeled_df, read_table(spark, data_dir, "live_connections")
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric training features and show which of them dominate the unscaled distance."""
    return profiling.profile_numeric_features(
        read_table(spark, data_dir, "labeled_connections")
    )


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality and tail quantiles over the entire live feed."""
    return profiling.sketch_features(read_table(spark, data_dir, "live_connections"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each feature's training and live distributions."""
    labeled_df = read_table(spark, data_dir, "labeled_connections")
    return drift.feature_drift(
        labeled_df, read_table(spark, data_dir, "live_connections")
    )
