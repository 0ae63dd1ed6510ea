"""Streaming metrics per sensor. Both jobs partially aggregate before the shuffle to avoid skew from busy sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.functions.columns import sql_double
from strayflow.operators.detector import Detector
from strayflow.operators.scoring import score, score_distinct
from strayflow.operators.training import DEFAULT_QUANTILE
from strayflow.streaming.job import UpsertJob

# Limits the relative rank error of each sensor's estimated threshold to 1/200.
_SUMMARY_ACCURACY = 200

# Avoid ``date_trunc``, which converts through the session time zone and shifts hours in a daylight saving gap.
_HOUR_START_SQL = "timestampadd(HOUR, hour(started_at), CAST(CAST(started_at AS date) AS timestamp_ntz)) AS hour_start"


class HourlyAnomalyRates(UpsertJob):
    """Counts distinct connections and anomalies per sensor and ``started_at`` hour, including late-arriving rows."""

    def __init__(self, connections: DataFrame, detector: Detector, base_dir: str):
        scores = score_distinct(
            connections.filter("started_at IS NOT NULL"),
            detector,
            ["sensor_id", F.expr(_HOUR_START_SQL)],
        )
        hourly_metrics = scores.groupBy("sensor_id", "hour_start").agg(
            F.expr("count(*) AS scored_rows"),
            F.expr("count_if(is_anomaly) AS anomaly_count"),
            F.expr("count_if(is_anomaly) / count(*) AS anomaly_rate"),
            F.expr("max(sq_dist) AS max_sq_dist"),
        )
        super().__init__(hourly_metrics, ["sensor_id", "hour_start"], base_dir)


class SensorThresholds(UpsertJob):
    """Maintains a running threshold estimate per sensor. State holds only a quantile sketch of a few kilobytes."""

    def __init__(
        self,
        connections: DataFrame,
        detector: Detector,
        base_dir: str,
        quantile: float = DEFAULT_QUANTILE,
    ):
        threshold_expr = F.expr(
            f"percentile_approx(sq_dist, {sql_double(quantile)}, {_SUMMARY_ACCURACY}) AS threshold"
        )
        scores = score(connections, detector, ["sensor_id"])
        thresholds = scores.groupBy("sensor_id").agg(
            F.expr("count(*) AS scored_rows"), threshold_expr
        )
        super().__init__(thresholds, ["sensor_id"], base_dir)
