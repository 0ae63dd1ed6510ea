"""Jobs that read a folder of raw CSV captures. Malformed files and lines are quarantined without failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow.errors import StrayflowError
from strayflow.functions.columns import is_attack
from strayflow.operators.capture_checks import (
    WIDTH_IS_ACCEPTED,
    valid_records,
    parse_lines,
    rejected_lines,
)
from strayflow.operators.detector import Detector
from strayflow.operators.encoders import HashedEncoder
from strayflow.operators.joins import lookup_join
from strayflow.operators.kmeans import KMeansSettings
from strayflow.operators.scoring import score
from strayflow.operators.training import Calibration
from strayflow.operators.training_set import cached_training_set
from strayflow.plans.training import (
    build_evaluation_report,
    assign_split_part,
    train_and_test,
)
from strayflow.runtime import cached, materialize, scratch_scope, run_concurrently
from strayflow.schema import FEATURES
from strayflow.sources.captures import read_captures
from strayflow.sources.model_folder import save_detector
from strayflow.sources.stored_table import StoredTable

_LINE_KEY = ["file_name", "line_no"]


def _filter_to_input_files(stored_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    return lookup_join(
        stored_df,
        materialize(lines_df.select("file_name").distinct()),
        ["file_name"],
        "left_semi",
    )


def quarantine_lines(lines_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Upsert the rejected lines of ``lines_df`` into the quarantine table and return the table.

    The update is idempotent and independent of input order. If a quarantined line is resubmitted with changes, the
    table is replaced with a version without the stale entry, so repaired lines are no longer listed.
    """
    with scratch_scope(lines_df.sparkSession):
        return _update_quarantine(lines_df, rejected_lines(lines_df), quarantine_path)


def _update_quarantine(
    lines_df: DataFrame, rejected_df: DataFrame, quarantine_path: str
) -> DataFrame:
    table = StoredTable(lines_df.sparkSession, quarantine_path, rejected_df.schema)
    if not table.exists():
        table.add(rejected_df)
        return table.read()

    rejected_df = materialize(rejected_df)
    stored_df = table.read()
    previous_df = materialize(_filter_to_input_files(stored_df, lines_df))
    matched_df = materialize(
        lookup_join(lines_df.select(_LINE_KEY), previous_df, _LINE_KEY)
    )
    stale_df = matched_df.subtract(rejected_df)
    new_df = rejected_df.subtract(matched_df)
    if not stale_df.isEmpty():
        table.replace(
            stored_df.join(stale_df, _LINE_KEY, "left_anti").unionByName(new_df)
        )
    elif not new_df.isEmpty():
        table.add(new_df)
    return table.read()


def load_captures(
    spark: SparkSession, folder: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Append new valid records to a typed table and return the table. Reloading a file is idempotent.

    A capture may be resubmitted with added or repaired lines. If a previously loaded line has changed, the capture is
    treated as a different file with the same name, and the load fails before anything is written.
    """
    with scratch_scope(spark):
        lines_df = read_captures(spark, folder)
        table = StoredTable(spark, table_path, valid_records(lines_df).schema)
        new_df = (
            _filter_new_lines(lines_df, table.read()) if table.exists() else lines_df
        )
        run_concurrently(
            spark,
            lambda: table.add(valid_records(new_df)),
            lambda: quarantine_lines(lines_df, quarantine_path),
        )
    return table.read()


def _filter_new_lines(lines_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    content_hash = F.xxhash64(*FEATURES, "label")
    loaded_df = materialize(
        _filter_to_input_files(stored_df, lines_df).select(
            *_LINE_KEY, content_hash.alias("loaded_as")
        )
    )
    changed_df = parse_lines(lookup_join(lines_df, loaded_df, _LINE_KEY)).filter(
        content_hash != F.col("loaded_as")
    )
    if conflict := changed_df.select(_LINE_KEY).first():
        raise StrayflowError(
            f"the table has another capture called {conflict.file_name!r}: line {conflict.line_no} differs; "
            "rename the file, or load a folder above it so that its name has more of its path"
        )
    return lookup_join(lines_df, loaded_df.select(_LINE_KEY), _LINE_KEY, "left_anti")


def score_lines(lines_df: DataFrame, detector: Detector) -> DataFrame:
    """Add ``is_anomaly`` to each line. Only unscorable lines retain their raw text, so the result is cheap to cache."""
    unparsed_text = F.expr(f"IF({FEATURES[0]} IS NULL, line_text, NULL) AS line_text")
    scores_df = score(
        parse_lines(lines_df),
        detector,
        [*_LINE_KEY, unparsed_text, "width"],
        keep_unscorable=True,
    )
    return scores_df.drop("cluster_no", "sq_dist")


def summarize_captures(scored_lines_df: DataFrame) -> DataFrame:
    """Aggregate :func:`score_lines` output by file: width, ``refused`` flag, and scored, rejected and anomaly counts."""
    return scored_lines_df.groupBy("file_name", "width").agg(
        F.expr(f"NOT {WIDTH_IS_ACCEPTED} AS refused"),
        F.expr("count(is_anomaly) AS scored_rows"),
        F.expr("count_if(line_text != '') AS rejected_lines"),
        F.expr("count_if(is_anomaly) AS anomaly_count"),
    )


def score_captures(
    spark: SparkSession,
    folder: str,
    detector: Detector,
    result_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Score every capture and return the per-file summary from :func:`summarize_captures`.

    Overwrites the text table at ``result_path`` with one line per accepted file: the file name, a tab and
    ``anomaly_count=N``.
    """
    with cached(score_lines(read_captures(spark, folder), detector)) as scored_lines_df:
        summary_df = materialize(summarize_captures(scored_lines_df))
        quarantine_lines(scored_lines_df, quarantine_path)
    results_df = summary_df.filter("NOT refused").select(
        F.format_string("%s\tanomaly_count=%d", "file_name", "anomaly_count")
    )
    StoredTable(spark, result_path, file_format="text").replace(
        results_df.toDF("value")
    )
    return summary_df


def train_evaluate_captures(
    spark: SparkSession,
    folder: str,
    model_path: str,
    quarantine_path: str,
    kmeans: KMeansSettings = KMeansSettings(),
    calibration: Calibration = Calibration(),
) -> DataFrame:
    """Train on a folder's unlabelled captures, evaluate on its labelled captures, and save the detector."""

    def quarantine_and_count(lines_df: DataFrame) -> int:
        rejected_df = materialize(rejected_lines(lines_df))
        _update_quarantine(lines_df, rejected_df, quarantine_path)
        return rejected_df.count()

    part = assign_split_part(F.col("labeled"), calibration)
    with scratch_scope(spark):
        lines_df = read_captures(spark, folder)
        with cached_training_set(
            valid_records(lines_df), HashedEncoder(), part, [is_attack()]
        ) as vectors:
            (training_result, confusion), rejected_count = run_concurrently(
                spark,
                lambda: train_and_test(vectors, kmeans, calibration),
                lambda: quarantine_and_count(lines_df),
            )
    save_detector(spark, training_result.detector, model_path)
    row_counts = {
        "train_rows": training_result.train_rows,
        "test_rows": confusion.rows,
        "rejected_lines": rejected_count,
    }
    return build_evaluation_report(
        spark, row_counts, training_result.detector, confusion
    )
