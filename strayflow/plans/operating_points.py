"""Jobs that trade off detection rate against false positives, with thresholds evaluated on a separate test set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strayflow.functions.columns import is_attack
from strayflow.operators.curves import best_f1_threshold
from strayflow.operators.detector import Detector
from strayflow.operators.evaluation import (
    compute_confusion_at_thresholds,
    evaluate,
    metrics_table,
)
from strayflow.operators.scoring import score
from strayflow.operators.thresholds import compute_exact_thresholds


def sweep_quantiles(
    train_df: DataFrame,
    test_df: DataFrame,
    detector: Detector,
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute test metrics at each given percentile of the training scores. Each DataFrame is scored once."""
    threshold_rows = compute_exact_thresholds(
        score(train_df, detector), percentiles
    ).collect()
    confusion_matrices = compute_confusion_at_thresholds(
        score(test_df, detector, [is_attack()]),
        [row.threshold for row in threshold_rows],
    )
    report_rows = [
        (row.percent, row.threshold, confusion)
        for row, confusion in zip(threshold_rows, confusion_matrices)
    ]
    return metrics_table(
        test_df.sparkSession, report_rows, "percent int, threshold double"
    )


def tune_for_f1(
    train_df: DataFrame, test_df: DataFrame, detector: Detector
) -> DataFrame:
    """Return the threshold that maximizes training F1 and its test metrics. Empty without labelled training rows."""
    report_rows = []
    if best := best_f1_threshold(score(train_df, detector, [is_attack()])):
        threshold, train_f1 = best
        report_rows.append(
            (threshold, train_f1, evaluate(test_df, detector.with_threshold(threshold)))
        )
    return metrics_table(
        test_df.sparkSession, report_rows, "threshold double, train_f1 double"
    )
