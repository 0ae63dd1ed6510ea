"""Evaluate predictions against labels. Inputs are score tables with ``is_anomaly`` and ``is_attack`` or ``label``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow.functions.columns import is_attack, is_scorable, sql_double
from strayflow.functions.metrics import (
    CONFUSION_COLUMNS,
    confusion_counts,
    with_classification_metrics,
)
from strayflow.operators.detector import Detector
from strayflow.operators.joins import lookup_join
from strayflow.operators.scoring import score, score_with_each
from strayflow.runtime import create_local_dataframe, materialize
from strayflow.schema import BENIGN_LABEL

CONFUSION_DDL = ", ".join(f"{name} bigint" for name in CONFUSION_COLUMNS)


class ConfusionMatrix(NamedTuple):
    """Binary classification counts, with attacks as the positive class."""

    tp: int = 0
    tn: int = 0
    fp: int = 0
    fn: int = 0

    @property
    def rows(self) -> int:
        """The total number of evaluated rows."""
        return sum(self)


def compute_confusion(scores: DataFrame) -> ConfusionMatrix:
    """Compute the confusion matrix in a single pass."""
    return ConfusionMatrix(*scores.agg(*confusion_counts()).first())


def compute_confusion_by_key(
    scores: DataFrame, key: str
) -> dict[object, ConfusionMatrix]:
    """Compute a confusion matrix for each value of a low-cardinality ``key``, such as model or fold."""
    return {
        value: ConfusionMatrix(*counts)
        for value, *counts in scores.groupBy(key).agg(*confusion_counts()).collect()
    }


def evaluate(labeled_df: DataFrame, detector: Detector) -> ConfusionMatrix:
    """Score labelled records and return the confusion matrix. Rows that cannot be encoded are excluded."""
    return compute_confusion(score(labeled_df, detector, [is_attack()]))


def metrics_table(
    spark: SparkSession, rows: Sequence[Sequence], prefix_ddl: str = ""
) -> DataFrame:
    """Build a metrics report from tuples of the ``prefix_ddl`` column values followed by a :class:`ConfusionMatrix`."""
    schema = ", ".join(filter(None, [prefix_ddl, CONFUSION_DDL]))
    return with_classification_metrics(
        create_local_dataframe(
            spark, [(*prefix, *counts) for *prefix, counts in rows], schema
        )
    )


def compare_detectors(
    labeled_df: DataFrame, detectors: Mapping[str, Detector]
) -> DataFrame:
    """Compute each detector's metrics, keyed by ``model_name``, in a single pass over the records."""
    confusion_by_model = compute_confusion_by_key(
        score_with_each(labeled_df, detectors, [is_attack()]), "model_name"
    )
    rows = [
        (name, confusion_by_model.get(name, ConfusionMatrix())) for name in detectors
    ]
    return metrics_table(labeled_df.sparkSession, rows, "model_name string")


def compute_confusion_at_thresholds(
    scores: DataFrame, thresholds: Sequence[float]
) -> list[ConfusionMatrix]:
    """Compute a confusion matrix for each ``sq_dist`` threshold in a single pass."""
    exprs = [
        F.expr(f"count_if(sq_dist > {sql_double(threshold)})")
        for threshold in thresholds
    ]
    class_counts = {
        label: counts
        for label, *counts in scores.groupBy("is_attack")
        .agg(F.count("*"), *exprs)
        .collect()
    }
    zeros = [0] * (1 + len(thresholds))
    (positives, *tp_counts), (negatives, *fp_counts) = class_counts.get(
        True, zeros
    ), class_counts.get(False, zeros)
    return [
        ConfusionMatrix(tp, negatives - fp, fp, positives - tp)
        for tp, fp in zip(tp_counts, fp_counts)
    ]


def metrics_by_service(scores: DataFrame) -> DataFrame:
    """Compute metrics per protocol and service, per protocol, and overall; ``grain`` identifies the rollup level."""
    keys = ["protocol_type", "service"]
    counts_df = scores.groupBy(*keys).agg(*confusion_counts())
    # A rollup of empty input returns no rows, so add a row of zeros to ensure the report has a grand total.
    zeros_df = create_local_dataframe(
        scores.sparkSession, [ConfusionMatrix()], CONFUSION_DDL
    )
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'service' WHEN 1 THEN 'protocol' ELSE 'all' END AS grain"
    )
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in CONFUSION_COLUMNS]
    rollup_df = (
        counts_df.unionByName(zeros_df, allowMissingColumns=True)
        .rollup(*keys)
        .agg(grain, *sum_exprs)
    )
    report_df = rollup_df.filter("grain = 'all' OR tp + tn + fp + fn > 0")
    return with_classification_metrics(
        report_df.select("grain", *keys, *CONFUSION_COLUMNS)
    )


def detection_by_label(
    scores: DataFrame, training_df: DataFrame, attack_types: DataFrame
) -> DataFrame:
    """Report the flagged share of each label and its attack family, and whether the label appeared in training."""
    label_counts = scores.groupBy("label").agg(
        F.expr("count(*) AS row_count"), F.expr("count_if(is_anomaly) AS flagged_rows")
    )
    family_lookup = attack_types.selectExpr(
        "concat(attack_name, '.') AS label", "attack_family"
    )
    seen_df = (
        training_df.filter(is_scorable())
        .selectExpr("label AS trained_label", "true AS in_training")
        .distinct()
    )
    report_df = materialize(
        label_counts.join(family_lookup, "label", "left")
        .join(seen_df, F.expr("label <=> trained_label"), "left")
        .selectExpr(
            "label",
            f"IF(label <=> '{BENIGN_LABEL}', 'benign', coalesce(attack_family, 'unknown')) AS attack_family",
            "in_training IS NOT NULL AS in_training",
            "row_count",
            "flagged_rows",
            "flagged_rows / row_count AS flagged_share",
        )
    )
    family_shares = report_df.groupBy("attack_family").agg(
        F.expr("sum(flagged_rows) / sum(row_count) AS family_share")
    )
    return lookup_join(report_df, family_shares, ["attack_family"]).select(
        *report_df.columns, "family_share"
    )
