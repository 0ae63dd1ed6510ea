"""Queries that run the streaming jobs until all available live feed files have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayflow.queries import PRIMARY_MODEL
from strayflow.runtime import new_scratch_path
from strayflow.sources.model_catalog import ModelCatalog
from strayflow.sources.tables import read_table, stream_table
from strayflow.streaming.alerts import AnomalyAlerts, AnomalyBursts
from strayflow.streaming.centers import replay_backlog
from strayflow.streaming.sensors import HourlyAnomalyRates, SensorThresholds
from strayflow.streaming.verdicts import VerdictMetrics

# Per-core input limit for each micro-batch, so that a failure during a backlog reprocesses at most one batch.
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def _batch_bytes(spark: SparkSession) -> int:
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _read_rate_limited_stream(
    spark: SparkSession, data_dir: str, table: str = "live_connections"
) -> DataFrame:
    return stream_table(spark, data_dir, table, _batch_bytes(spark))


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit exactly one alert per anomalous connection."""
    detector = ModelCatalog.open(spark, data_dir).detector(PRIMARY_MODEL)
    return AnomalyAlerts(
        _read_rate_limited_stream(spark, data_dir),
        detector,
        new_scratch_path(spark, "alerts"),
    ).catch_up()


def stream_anomaly_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's alerts into bursts, so that an attack is reported as a single incident."""
    detector = ModelCatalog.open(spark, data_dir).detector(PRIMARY_MODEL)
    return AnomalyBursts(
        _read_rate_limited_stream(spark, data_dir),
        detector,
        new_scratch_path(spark, "bursts"),
    ).catch_up()


def stream_hourly_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly traffic and anomaly counts per sensor, updating them as late records arrive."""
    detector = ModelCatalog.open(spark, data_dir).detector(PRIMARY_MODEL)
    return HourlyAnomalyRates(
        _read_rate_limited_stream(spark, data_dir),
        detector,
        new_scratch_path(spark, "rates"),
    ).catch_up()


def stream_sensor_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running threshold estimate per sensor without storing individual scores."""
    model = ModelCatalog.open(spark, data_dir).uncalibrated(PRIMARY_MODEL)
    return SensorThresholds(
        _read_rate_limited_stream(spark, data_dir),
        model,
        new_scratch_path(spark, "thresholds"),
    ).catch_up()


def stream_verdict_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the streams of analyst verdicts and scored connections, and maintain daily detection metrics."""
    detector = ModelCatalog.open(spark, data_dir).detector(PRIMARY_MODEL)
    live_df = _read_rate_limited_stream(spark, data_dir)
    verdicts_df = _read_rate_limited_stream(spark, data_dir, "verdicts")
    return VerdictMetrics(
        live_df, verdicts_df, detector, new_scratch_path(spark, "verdicts")
    ).catch_up()


def stream_center_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the primary model's centres for each day of the feed, using only unflagged traffic."""
    detector = ModelCatalog.open(spark, data_dir).detector(PRIMARY_MODEL)
    backlog_df = read_table(spark, data_dir, "live_connections")
    return replay_backlog(
        backlog_df, detector, new_scratch_path(spark, "centers"), _batch_bytes(spark)
    ).result()
