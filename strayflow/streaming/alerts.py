"""Emit per-connection anomaly alerts and group them into bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from strayflow.operators.detector import Detector
from strayflow.operators.scoring import score_distinct
from strayflow.sources.screening import build_skipped_column
from strayflow.streaming.job import StreamJob, UpsertJob


class AnomalyAlerts(StreamJob):
    """Appends exactly one alert per flagged connection, however late or often it arrives.

    Unscorable connections go to another partition of the same exactly-once file sink, so the feed is read once.
    """

    def __init__(self, stream_df: DataFrame, detector: Detector, job_dir: str):
        super().__init__(stream_df.sparkSession, job_dir)
        passthrough_cols = [
            "sensor_id",
            "started_at",
            "service",
            build_skipped_column(stream_df, detector.encoder),
        ]
        events_df = score_distinct(
            stream_df,
            detector,
            passthrough_cols,
            anomalies_only=True,
            keep_unscorable=True,
        )
        self._events = events_df.selectExpr(
            "*", "IF(is_anomaly, 'alert', 'skipped') AS outcome"
        ).drop("is_anomaly")

    def _writer(self) -> DataStreamWriter:
        return (
            self._events.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", self._path("table"))
        )

    def _stored(self, outcome: str) -> DataFrame:
        events_df = self.spark.read.schema(self._events.schema).parquet(
            self._path("table")
        )
        return events_df.filter(F.col("outcome") == outcome)

    def result(self) -> DataFrame:
        """Return one row per alert."""
        return self._stored("alert").drop("outcome", "skipped")

    def skipped(self) -> DataFrame:
        """Return the unscorable connections, with the skip reason and the full record."""
        return self._stored("skipped").select("conn_id", "skipped.*")


class AnomalyBursts(UpsertJob):
    """Sessionizes each sensor's alerts into bursts; a gap of more than ``gap_minutes`` starts a new one.

    The stream keeps one aggregate per sensor and ``gap_minutes``-wide time bucket (``cell``). All alerts in a bucket
    belong to the same burst, so bursts can be derived from the buckets alone. A late alert updates one bucket and may
    merge two bursts, which a watermarked session window could not do. State size is bounded regardless of alert
    volume: by default a sensor has at most 144 buckets per day.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        detector: Detector,
        job_dir: str,
        gap_minutes: int = 10,
    ):
        timestamped_df = stream_df.filter("started_at IS NOT NULL")
        alerts_df = score_distinct(
            timestamped_df, detector, ["sensor_id", "started_at"], anomalies_only=True
        )
        time_bucket = F.expr(
            f"(started_at - TIMESTAMP_NTZ '0001-01-01') div INTERVAL {gap_minutes} MINUTES AS cell"
        )
        buckets_df = alerts_df.groupBy("sensor_id", time_bucket).agg(
            F.expr("min(started_at) AS first_started"),
            F.expr("max(started_at) AS last_started"),
            F.expr("count(*) AS anomaly_count"),
            F.expr("max(sq_dist) AS max_sq_dist"),
        )
        super().__init__(buckets_df, ["sensor_id", "cell"], job_dir)
        self._gap_minutes = gap_minutes

    def result(self) -> DataFrame:
        """Return one row per burst."""
        window_sql = "OVER (PARTITION BY sensor_id ORDER BY cell)"
        starts_new_burst = f"first_started > lag(last_started) {window_sql} + INTERVAL {self._gap_minutes} MINUTES"
        buckets_df = (
            super().result().selectExpr("*", f"{starts_new_burst} AS after_gap")
        )
        sessionized_df = buckets_df.selectExpr(
            "*", f"count_if(after_gap) {window_sql} AS burst_no"
        )
        bursts_df = sessionized_df.groupBy("sensor_id", "burst_no").agg(
            F.expr("min(first_started) AS first_started"),
            F.expr("max(last_started) AS last_started"),
            F.expr("sum(anomaly_count) AS anomaly_count"),
            F.expr("max(max_sq_dist) AS max_sq_dist"),
        )
        return bursts_df.drop("burst_no")
