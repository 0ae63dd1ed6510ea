"""Classification metrics. Attacks are the positive class, and a ratio with a zero denominator evaluates to 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OUTCOMES = {
    "tp": "is_attack AND is_anomaly",
    "tn": "NOT is_attack AND NOT is_anomaly",
    "fp": "NOT is_attack AND is_anomaly",
    "fn": "is_attack AND NOT is_anomaly",
}
CONFUSION_COLUMNS = tuple(_OUTCOMES)

_RATIOS = {
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "accuracy": ("tp + tn", "tp + tn + fp + fn"),
    "f1_score": ("2 * tp", "2 * tp + fp + fn"),
    "false_positive_rate": ("fp", "fp + tn"),
}


def ratio(numerator: str, denominator: str) -> str:
    """Build a SQL expression for ``numerator / denominator`` as a double, defaulting to 0 when undefined."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def confusion_counts() -> list[Column]:
    """Return the ``tp``, ``tn``, ``fp`` and ``fn`` aggregates over the ``is_attack`` and ``is_anomaly`` columns."""
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _OUTCOMES.items()
    ]


def with_classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``anomaly`` (flagged row count), precision, recall, accuracy, F1 and FPR to confusion matrix counts."""
    metric_exprs = [f"{ratio(*terms)} AS {name}" for name, terms in _RATIOS.items()]
    return counts_df.selectExpr("*", "tp + fp AS anomaly", *metric_exprs)
