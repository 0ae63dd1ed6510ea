"""Score CSV captures as they arrive in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from strayflow.operators.capture_checks import rejected_lines
from strayflow.operators.detector import Detector
from strayflow.plans.captures import score_lines, summarize_captures
from strayflow.runtime import cached, scratch_scope
from strayflow.sources.captures import number_lines, scan_text
from strayflow.sources.reports import write_report
from strayflow.sources.stored_table import StoredTable
from strayflow.streaming.job import StreamJob, batch_name

_SUMMARY_SCHEMA = "file_name string, width int, refused boolean, scored_rows bigint, rejected_lines bigint, anomaly_count bigint"


class CaptureScoring(StreamJob):
    """Validates and scores each capture once, quarantines rejected lines, and keeps ``results.txt`` up to date.

    Captures must appear in ``input_dir`` atomically, for example by being moved there.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, detector: Detector, job_dir: str
    ):
        super().__init__(spark, job_dir)
        self._inbox = str(input_dir)
        self._detector = detector
        self.result_path = self._path("results.txt")
        self.per_file = StoredTable(spark, self._path("files"), _SUMMARY_SCHEMA)
        self.quarantine = StoredTable(spark, self._path("quarantine"))

    def _writer(self) -> DataStreamWriter:
        return scan_text(self.spark.readStream, self._inbox).writeStream.foreachBatch(
            self._process
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            captures = number_lines(batch_df, self._inbox)
            with cached(score_lines(captures.lines, self._detector)) as scored_df:
                self.per_file.add(summarize_captures(scored_df), batch_name(batch_id))
                self.quarantine.add(rejected_lines(scored_df), batch_name(batch_id))
        write_report(
            self.spark,
            self.result_path,
            {"anomaly_count": self.result().first().anomaly_count},
        )

    def result(self) -> DataFrame:
        """Return one row of totals across all captures processed so far."""
        sum_exprs = [
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("scored_rows", "rejected_lines", "anomaly_count")
        ]
        return self.per_file.read().selectExpr(
            "count(*) AS file_count", "count_if(refused) AS refused_files", *sum_exprs
        )
