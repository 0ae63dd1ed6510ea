"""Write reports as ``metric=value`` text lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from strayflow import files

# Display name for each metric column, in report order.
METRIC_TITLES = {
    "tp": "TP",
    "tn": "TN",
    "fp": "FP",
    "fn": "FN",
    "anomaly": "Anomaly",
    "false_positive_rate": "False Positive Rate",
    "accuracy": "Accuracy",
    "precision": "Precision",
    "recall": "Recall",
    "f1_score": "F1-score",
}


def write_report(
    spark: SparkSession, path: str, metrics: Mapping[str, int | float]
) -> None:
    """Write one line per metric to ``path``, overwriting any existing report. Counts are written as integers."""
    files.write_text(
        spark, path, "".join(f"{name}={value}\n" for name, value in metrics.items())
    )
