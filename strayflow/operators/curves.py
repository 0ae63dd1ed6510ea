"""Exact detection curves over every distinct score. Inputs have the columns ``sq_dist`` and ``is_attack``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.functions.columns import is_attack
from strayflow.functions.metrics import ratio
from strayflow.operators.detector import Detector
from strayflow.operators.running_totals import add_running_totals
from strayflow.operators.scoring import score_with_each
from strayflow.runtime import create_local_dataframe, scratch_scope


def _steps(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the ``attacks`` and ``benign`` rows at each distinct score, and the ``tp`` and ``fp`` strictly above it."""
    counts = scores.groupBy(*group_cols, "sq_dist").agg(
        F.expr("count_if(is_attack) AS attacks"),
        F.expr("count_if(NOT is_attack) AS benign"),
    )
    totals = add_running_totals(counts, ["sq_dist"], ["attacks", "benign"], group_cols)
    return totals.selectExpr(
        "*",
        "attacks_total - attacks_so_far AS tp",
        "benign_total - benign_so_far AS fp",
    )


def roc_curve(scores: DataFrame) -> DataFrame:
    """Compute the ROC curve and precision, using each distinct score as a threshold."""
    return _steps(scores).selectExpr(
        "tp + fp AS flagged_rows",
        "sq_dist AS threshold",
        "tp",
        "fp",
        f"{ratio('tp', 'attacks_total')} AS recall",
        f"{ratio('fp', 'benign_total')} AS false_positive_rate",
        f"{ratio('tp', 'tp + fp')} AS precision",
    )


def best_f1_threshold(scores: DataFrame) -> tuple[float, float] | None:
    """Return ``(threshold, f1)`` for the score that maximizes F1, breaking ties by the highest score."""
    with scratch_scope(scores.sparkSession):
        candidates = _steps(scores).selectExpr(
            "sq_dist", f"{ratio('2 * tp', 'tp + fp + attacks_total')} AS f1"
        )
        best = candidates.orderBy(F.desc("f1"), F.desc("sq_dist")).first()
    return best and (best.sq_dist, best.f1)


def ranking_quality(
    labeled_df: DataFrame, detectors: Mapping[str, Detector]
) -> DataFrame:
    """Compute each detector's ROC AUC (ties count half) and average precision. Both are null if a class is empty."""
    agg_exprs = (
        F.expr("sum(attacks)"),
        F.expr("sum(benign)"),
        F.expr(
            "try_divide(sum(attacks * (benign_so_far - benign / 2)), double(sum(attacks)) * sum(benign))"
        ),
        F.when(
            F.expr("sum(benign) > 0"),
            F.expr(
                "try_divide(sum(attacks * ((tp + attacks) / (tp + fp + attacks + benign))), sum(attacks))"
            ),
        ),
    )
    with scratch_scope(labeled_df.sparkSession):
        threshold_counts = _steps(
            score_with_each(labeled_df, detectors, [is_attack()]), ["model_name"]
        )
        metrics = {
            row.model_name: row
            for row in threshold_counts.groupBy("model_name").agg(*agg_exprs).collect()
        }
    return create_local_dataframe(
        labeled_df.sparkSession,
        [metrics.get(name, (name, 0, 0, None, None)) for name in detectors],
        "model_name string, attack_rows bigint, benign_rows bigint, roc_auc double, average_precision double",
    )
