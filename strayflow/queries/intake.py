"""Data quality checks for raw and typed input before it reaches a detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayflow.operators.capture_checks import check_widths, infer_types
from strayflow.operators.profiling import find_unscorable_connections
from strayflow.plans.captures import quarantine_lines
from strayflow.runtime import new_scratch_path
from strayflow.sources.tables import read_table


def check_capture_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify captures as labelled, unlabelled or invalid by column count, and count ragged lines."""
    return check_widths(read_table(spark, data_dir, "capture_lines"))


def quarantine_capture_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed raw lines and return them with their rejection reasons."""
    return quarantine_lines(
        read_table(spark, data_dir, "capture_lines"),
        new_scratch_path(spark, "quarantine"),
    )


def infer_capture_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each capture's column types, revealing where invalid values widen a numeric column to string."""
    return infer_types(read_table(spark, data_dir, "capture_lines"))


def find_unscorable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the live connections that cannot be encoded as vectors, along with their invalid features."""
    return find_unscorable_connections(
        read_table(spark, data_dir, "live_connections"), ["conn_id", "sensor_id"]
    )
