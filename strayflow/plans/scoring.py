"""Batch scoring jobs that use a saved detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow.operators.detector import Detector
from strayflow.operators.evaluation import evaluate, metrics_table
from strayflow.operators.scoring import get_anomaly_vectors, score
from strayflow.operators.training import Calibration, compute_threshold
from strayflow.runtime import cached, create_local_dataframe
from strayflow.sources.connections import Source, load_connections
from strayflow.sources.model_folder import load_detector, save_threshold
from strayflow.sources.reports import METRIC_TITLES, write_report
from strayflow.sources.screening import Screening, score_with_skipped
from strayflow.sources.stored_table import StoredTable


def score_pretrained(
    spark: SparkSession,
    traffic: Source,
    model_path: str,
    threshold_path: str | None,
    result_path: str,
    screening: Screening = Screening(),
) -> DataFrame:
    """Count the anomalies in ``traffic`` under a saved detector, and write ``anomaly_count=N`` to ``result_path``.

    The threshold comes from ``threshold_path``, or from the model's own folder if that is None. Labels are ignored.
    """
    return count_anomalies(
        spark,
        traffic,
        load_detector(spark, model_path, threshold_path),
        result_path,
        screening,
    )


def count_anomalies(
    spark: SparkSession,
    traffic: Source,
    detector: Detector,
    result_path: str,
    screening: Screening = Screening(),
) -> DataFrame:
    """Like :func:`score_pretrained`, but with a loaded detector. Screening and counting share one input scan."""
    df = load_connections(spark, traffic)
    scores_df = score_with_skipped(df, detector)
    with cached(scores_df.select("skipped", "is_anomaly")) as predictions_df:
        screening.settle(predictions_df, "traffic")
        count_exprs = [
            "count(is_anomaly)",
            "count_if(is_anomaly IS NULL)",
            "count_if(is_anomaly)",
        ]
        scored_count, skipped_count, anomaly_count = predictions_df.selectExpr(
            *count_exprs
        ).first()
    write_report(spark, result_path, {"anomaly_count": anomaly_count})
    schema = "scored_rows bigint, skipped_rows bigint, threshold double, anomaly_count bigint"
    return create_local_dataframe(
        spark,
        [(scored_count, skipped_count, detector.threshold, anomaly_count)],
        schema,
    )


def score_by_cluster(
    spark: SparkSession, traffic: Source, model_path: str, result_path: str
) -> DataFrame:
    """Load a saved detector, count the rows and anomalies per cluster, and write the total anomaly count."""
    detector = load_detector(spark, model_path)
    scores_df = score(load_connections(spark, traffic), detector)
    counts_df = scores_df.groupBy("cluster_no").agg(
        F.count("*"), F.count_if("is_anomaly")
    )
    counts_by_cluster = {cluster: counts for cluster, *counts in counts_df.collect()}
    write_report(
        spark,
        result_path,
        {
            "anomaly_count": sum(
                anomaly_count for _, anomaly_count in counts_by_cluster.values()
            )
        },
    )
    return create_local_dataframe(
        spark,
        [
            (
                cluster,
                center,
                detector.threshold,
                *counts_by_cluster.get(cluster, (0, 0)),
            )
            for cluster, center in enumerate(detector.centers.tolist())
        ],
        "cluster_no int, center array<double>, threshold double, scored_rows bigint, anomaly_count bigint",
    )


def evaluate_pretrained(
    spark: SparkSession, records: Source, detector: Detector, report_path: str
) -> DataFrame:
    """Write and return a ``metric``/``value`` report: ten metrics for labelled input, otherwise the anomaly count."""
    df = load_connections(spark, records)
    if "label" in df.columns:
        metrics = metrics_table(spark, [(evaluate(df, detector),)]).first()
        report = {title: metrics[name] for name, title in METRIC_TITLES.items()}
    else:
        report = {"anomaly_count": score(df, detector).filter("is_anomaly").count()}
    write_report(spark, report_path, report)
    return create_local_dataframe(
        spark,
        [(name, float(value)) for name, value in report.items()],
        "metric string, value double",
    )


def recalibrate_threshold(
    df: DataFrame,
    detector: Detector,
    threshold_path: str,
    calibration: Calibration = Calibration(),
) -> DataFrame:
    """Compute a new threshold from a sample of current traffic, save it, and count the rows that exceed it."""
    scores_df = score(df, detector, [calibration.is_sampled().alias("in_sample")])
    with cached(scores_df.select("in_sample", "sq_dist")) as distances_df:
        cutoff = compute_threshold(
            distances_df.filter("in_sample"), calibration.quantile
        )
        scored_count, anomaly_count = distances_df.agg(
            F.count("*"), F.count_if(F.col("sq_dist") > cutoff.value)
        ).first()
    save_threshold(df.sparkSession, cutoff.value, threshold_path)
    schema = (
        "scored_rows bigint, sample_rows bigint, threshold double, rows_above bigint"
    )
    return create_local_dataframe(
        df.sparkSession,
        [(scored_count, cutoff.total_rows, cutoff.value, anomaly_count)],
        schema,
    )


def export_anomalies(df: DataFrame, detector: Detector, table_path: str) -> DataFrame:
    """Overwrite the table at ``table_path`` with the anomalous rows, their vectors and any labels, and return it."""
    label_cols = ["label"] if "label" in df.columns else []
    anomalies_df = get_anomaly_vectors(df, detector, ["conn_id", *label_cols])
    table = StoredTable(df.sparkSession, table_path)
    table.replace(
        anomalies_df.select("conn_id", "features", "cluster_no", "sq_dist", *label_cols)
    )
    return table.read()
