"""Incrementally maintained tables for scores, alerts and analyst labels.

Each batch is named, and writes are idempotent and atomic: committed batches are skipped on rerun and interrupted ones
leave no visible data, so a scheduler can safely retry them. Upserts append new row versions, and reads return the
latest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow.functions.columns import is_attack, received_date
from strayflow.operators.detector import SCORE_COLUMNS, Detector
from strayflow.operators.joins import lookup_join, selective_join
from strayflow.operators.scoring import score_distinct
from strayflow.runtime import materialize, scratch_scope
from strayflow.schema import FEATURES, FEATURES_DDL
from strayflow.sources.stored_table import StoredTable, get_latest_versions
from strayflow.sources.tables import TABLE_SCHEMAS


class ScoreTable:
    """Incrementally loaded table with one score per connection."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(
            spark,
            path,
            f"conn_id bigint, received_date date, sensor_id bigint, {SCORE_COLUMNS}",
        )

    def add_load(self, name: str, batch_df: DataFrame, detector: Detector) -> None:
        """Score and append the connections that are not yet in the table. Batches may overlap."""
        if self._table.has(name):
            return
        with scratch_scope(batch_df.sparkSession):
            if self._table.exists():
                batch_df = lookup_join(
                    batch_df, self._already_scored(batch_df), ["conn_id"], "left_anti"
                )
            self._table.add(
                score_distinct(batch_df, detector, [received_date(), "sensor_id"]), name
            )

    def read(self) -> DataFrame:
        """Return the scores from all committed batches."""
        return self._table.read()

    def _already_scored(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's already scored IDs. There are usually few, which avoids shuffling its wide rows.

        Duplicates share a received date, so Parquet statistics can prune all files outside the batch's date range.
        """
        ids_df = batch_df.select("conn_id", received_date())
        min_date, max_date = ids_df.selectExpr(
            "min(received_date)", "max(received_date)"
        ).first()
        existing_ids_df = (
            self.read()
            .filter(F.col("received_date").between(min_date, max_date))
            .select("conn_id")
        )
        return materialize(
            existing_ids_df.join(ids_df.select("conn_id").distinct(), "conn_id")
        )


class AlertTable:
    """Connections flagged by any model, with their alert status under the latest model."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "conn_id bigint, sensor_id bigint, status string, old_sq_dist double, new_sq_dist double"
        self._table = StoredTable(spark, path, schema)

    def apply_model(self, name: str, history_df: DataFrame, detector: Detector) -> None:
        """Score ``history_df`` and upsert alerts by ``conn_id`` with status ``new``, ``kept`` or ``cleared``."""
        open_alerts_df = (
            self.read()
            .filter("status != 'cleared'")
            .selectExpr("conn_id", "new_sq_dist AS old_sq_dist")
        )
        scores_df = score_distinct(
            history_df, detector, ["sensor_id"], anomalies_only=not self._table.exists()
        )
        updates_df = scores_df.join(open_alerts_df, "conn_id", "left").filter(
            "is_anomaly OR old_sq_dist IS NOT NULL"
        )
        status_expr = "CASE WHEN NOT is_anomaly THEN 'cleared' WHEN old_sq_dist IS NULL THEN 'new' ELSE 'kept' END"
        columns = [
            "conn_id",
            "sensor_id",
            f"{status_expr} AS status",
            "old_sq_dist",
            "sq_dist AS new_sq_dist",
        ]
        self._table.add(updates_df.selectExpr(*columns), name)

    def read(self) -> DataFrame:
        """Return the latest record for each connection that has ever been flagged."""
        return get_latest_versions(self._table.history(), ["conn_id"])


class LabeledTraffic:
    """Live connections with their features and latest analyst verdict, ready for model evaluation.

    The latest verdict is chosen by ``decided_at``, with ties broken by the highest ID, regardless of batch order.
    """

    def __init__(self, spark: SparkSession, path: str, unmatched_path: str):
        verdict_ddl = "verdict_id bigint, decided_at timestamp_ntz, label string, is_attack boolean"
        schema = f"conn_id bigint, sensor_id bigint, {verdict_ddl}, {FEATURES_DDL}"
        self._table = StoredTable(spark, path, schema)
        self._unmatched = StoredTable(spark, unmatched_path, TABLE_SCHEMAS["verdicts"])

    def add_verdicts(
        self, name: str, verdicts: DataFrame, connections_df: DataFrame
    ) -> None:
        """Upsert a batch of verdicts, writing those with no match in ``connections_df`` to the unmatched table.

        Connections are scanned once, skipping files whose ID range does not overlap the batch's.
        """
        if self._table.has(name):
            return
        with scratch_scope(verdicts.sparkSession):
            latest_df = verdicts.groupBy("conn_id").agg(
                F.expr("max(struct(decided_at, verdict_id, label)) AS verdict")
            )
            latest_df = materialize(
                latest_df.select("conn_id", "verdict.*").select("*", is_attack())
            )
            in_id_range = F.col("conn_id").between(
                *latest_df.selectExpr("min(conn_id)", "max(conn_id)").first()
            )
            candidates_df = connections_df.filter(in_id_range).select(
                "conn_id", "sensor_id", *FEATURES
            )
            matched_df = materialize(
                selective_join(candidates_df, latest_df, ["conn_id"]).dropDuplicates(
                    ["conn_id"]
                )
            )
            self._unmatched.add(
                lookup_join(
                    verdicts, matched_df.select("conn_id"), ["conn_id"], "left_anti"
                ),
                name,
            )
            self._table.add(matched_df, name)

    def read(self) -> DataFrame:
        """Return the latest record for each connection that has a verdict."""
        return get_latest_versions(
            self._table.history(), ["conn_id"], ["decided_at", "verdict_id"]
        )

    def unmatched(self) -> DataFrame:
        """Return verdicts that had no matching connection at ingestion. They can be resubmitted as a new batch."""
        return get_latest_versions(self._unmatched.history(), ["verdict_id"])
