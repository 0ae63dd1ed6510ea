"""A daily detection report from two streams: scored connections and analysts' verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.functions.columns import is_attack, received_date
from strayflow.functions.metrics import (
    CONFUSION_COLUMNS,
    confusion_counts,
    with_classification_metrics,
)
from strayflow.operators.detector import Detector
from strayflow.operators.evaluation import CONFUSION_DDL
from strayflow.operators.joins import lookup_join
from strayflow.operators.scoring import score
from strayflow.runtime import cached, scratch_scope
from strayflow.sources.stored_table import StoredTable, get_latest_versions
from strayflow.streaming.job import UpsertJob, batch_name


class VerdictMetrics(UpsertJob):
    """Matches each connection to its latest verdict, in either arrival order, and maintains metrics per received date.

    The streams are unioned and aggregated by ``conn_id`` instead of joined. This keeps one small state row per
    connection, collapses duplicates and superseded verdicts before the shuffle, and handles revisions as updates.
    """

    def __init__(
        self,
        connections: DataFrame,
        verdicts: DataFrame,
        detector: Detector,
        base_dir: str,
    ):
        predictions = score(connections, detector, ["conn_id", received_date()]).select(
            "conn_id", "received_date", "is_anomaly"
        )
        labels = verdicts.select(
            "conn_id",
            F.struct("decided_at", "verdict_id", is_attack()).alias("verdict"),
        )
        matched = (
            predictions.unionByName(labels, allowMissingColumns=True)
            .groupBy("conn_id")
            .agg(
                F.expr("max(received_date) AS received_date"),
                F.expr("max(is_anomaly) AS is_anomaly"),
                F.expr("max(verdict).is_attack AS is_attack"),
            )
            .filter("is_anomaly IS NOT NULL AND is_attack IS NOT NULL")
        )
        super().__init__(matched, ["conn_id"], base_dir)
        self._steps = StoredTable(
            self.spark, self._path("report"), f"received_date date, {CONFUSION_DDL}"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the daily count deltas before the batch's connections, so that replays are idempotent."""
        with scratch_scope(self.spark), cached(batch_df):
            signed_rows = batch_df.withColumn("sign", F.lit(1))
            if self._table.exists():
                signed_rows = signed_rows.unionByName(
                    self._earlier_versions(batch_df).withColumn("sign", F.lit(-1))
                )
            counts = signed_rows.groupBy("received_date", "sign").agg(
                *confusion_counts()
            )
            deltas = counts.selectExpr(
                "received_date",
                *(f"sign * {name} AS {name}" for name in CONFUSION_COLUMNS),
            )
            self._steps.add(deltas, batch_name(batch_id))
            super()._store(batch_df, batch_id)

    def _earlier_versions(self, batch_df: DataFrame) -> DataFrame:
        """Return the latest stored version of each updated connection, pruning files by ID and date range."""
        history = self._table.history()
        for name in ("conn_id", "received_date"):
            history = history.filter(
                F.col(name).between(*batch_df.agg(F.min(name), F.max(name)).first())
            )
        return get_latest_versions(
            lookup_join(history, batch_df.select("conn_id"), ["conn_id"], "left_semi"),
            ["conn_id"],
        )

    def result(self) -> DataFrame:
        """Return one row of classification metrics per received date that has a labeled connection."""
        sums = (F.sum(name).alias(name) for name in CONFUSION_COLUMNS)
        return with_classification_metrics(
            self._steps.read().groupBy("received_date").agg(*sums)
        )
