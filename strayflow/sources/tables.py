"""Read the standard tables in a data directory, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayflow import files
from strayflow.schema import FEATURES_DDL

_LABELED_DDL = f"conn_id bigint, {FEATURES_DDL}, label string"

TABLE_SCHEMAS = {
    "labeled_connections": _LABELED_DDL,
    "holdout_connections": _LABELED_DDL,
    "live_connections": (
        f"conn_id bigint, sensor_id bigint, started_at timestamp_ntz, received_at timestamp_ntz, {FEATURES_DDL}"
    ),
    "verdicts": "verdict_id bigint, conn_id bigint, decided_at timestamp_ntz, label string",
    "capture_lines": "file_name string, line_no bigint, line_text string",
    "saved_models": "model_name string, metadata_json string, threshold_text string",
    "model_centers": "model_name string, cluster_no int, center array<double>",
    "legacy_models": "model_name string, metadata_json string, threshold_text string",
    "legacy_centers": "model_name string, cluster_no bigint, center array<double>",
    "attack_types": "attack_name string, attack_family string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        files.join_path(data_dir, f"{name}.parquet")
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    # Use a glob pattern so that the path can be either a single file or a directory.
    return reader.parquet(files.join_path(data_dir, f"{{{name}}}.parquet"))
