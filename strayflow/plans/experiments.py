"""Detector variants and validation experiments. All calibrate on the full training set, so only the fit is random."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.functions.columns import is_attack, week_start
from strayflow.operators.categories import fit_onehot
from strayflow.operators.encoders import Encoder, HashedEncoder, PassthroughEncoder
from strayflow.operators.encoding import with_ranks
from strayflow.operators.evaluation import (
    CONFUSION_DDL,
    ConfusionMatrix,
    compute_confusion_by_key,
    evaluate,
    metrics_table,
)
from strayflow.operators.joins import deduplicate_by_key
from strayflow.operators.kmeans import FitSpec, KMeansSettings
from strayflow.operators.per_group import score_per_group, train_per_group
from strayflow.operators.sampling import SAMPLE_FRACTION, portable_sample
from strayflow.operators.scoring import score
from strayflow.operators.training import FULL_CALIBRATION, train_detector, train_many
from strayflow.operators.training_set import cached_training_set
from strayflow.operators.triage import first_anomalies
from strayflow.plans.training import build_evaluation_report
from strayflow.runtime import cached, create_local_dataframe, run_concurrently
from strayflow.schema import FEATURES

_MODEL_DDL = "centers array<array<double>>, threshold double"


def run_holdout_trial(
    train_df: DataFrame,
    test_df: DataFrame,
    kmeans: KMeansSettings = KMeansSettings(),
    standardize: bool = False,
) -> DataFrame:
    """Train on hashed, optionally standardized features from ``train_df`` and evaluate on ``test_df``."""
    detector, train_rows, _ = train_detector(
        train_df, kmeans=kmeans, calibration=FULL_CALIBRATION, standardize=standardize
    )
    confusion = evaluate(test_df, detector)
    row_counts = {"train_rows": train_rows, "test_rows": confusion.rows}
    return build_evaluation_report(
        train_df.sparkSession, row_counts, detector, confusion
    )


def compare_encodings(
    train_df: DataFrame, test_df: DataFrame, kmeans: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Train detectors on hashed and one-hot features, and evaluate them on the test rows that both can encode."""
    spark = train_df.sparkSession
    onehot_encoder = fit_onehot(train_df)
    encodable_df = (
        with_ranks(test_df, onehot_encoder)
        .filter(~onehot_encoder.has_unseen_value())
        .to(test_df.schema)
    )

    def run_trial(name: str, encoder: Encoder) -> tuple:
        detector = train_detector(train_df, encoder, kmeans, FULL_CALIBRATION).detector
        confusion = evaluate(encodable_df, detector)
        return (
            name,
            encoder.dims,
            detector.centers.tolist(),
            detector.threshold,
            confusion.rows,
            *confusion,
        )

    trials = run_concurrently(
        spark,
        lambda: run_trial("hashed", HashedEncoder()),
        lambda: run_trial("onehot", onehot_encoder),
    )
    return create_local_dataframe(
        spark,
        trials,
        f"encoding string, dims int, {_MODEL_DDL}, test_rows bigint, {CONFUSION_DDL}",
    )


def cross_validate(
    labeled_df: DataFrame,
    fold_count: int = 5,
    kmeans: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Run k-fold cross-validation, assigning folds by ``conn_id`` modulo ``fold_count``.

    The records are encoded once, and the fits for all folds share each pass over the data.
    """
    folds = [str(fold) for fold in range(fold_count)]
    with cached_training_set(
        labeled_df, HashedEncoder(), F.pmod("conn_id", fold_count), [is_attack()]
    ) as vectors:
        training_results = train_many(
            vectors, [FitSpec(kmeans, set(folds) - {fold}) for fold in folds]
        )
        scoring_specs = [
            (result.detector, {fold}) for result, fold in zip(training_results, folds)
        ]
        confusion_by_fold = compute_confusion_by_key(
            vectors.score_with_each(scoring_specs), "model_no"
        )
    report_rows = []
    for fold, (detector, train_rows, _) in enumerate(training_results):
        confusion = confusion_by_fold.get(fold, ConfusionMatrix())
        report_rows.append(
            (
                fold,
                train_rows,
                confusion.rows,
                detector.centers.tolist(),
                detector.threshold,
                confusion,
            )
        )
    return metrics_table(
        labeled_df.sparkSession,
        report_rows,
        f"fold int, train_rows bigint, test_rows bigint, {_MODEL_DDL}",
    )


def backtest_weekly_retraining(
    live_df: DataFrame, kmeans: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Score each week's deduplicated connections with a detector trained only on the previous calendar week."""
    connections_df = deduplicate_by_key(
        live_df.select("conn_id", week_start("received_at"), *FEATURES), "conn_id"
    )
    with cached_training_set(
        connections_df, HashedEncoder(), F.col("week_start"), shuffled=True
    ) as vectors:
        row_counts = {
            date.fromisoformat(week): row_count
            for week, row_count in vectors.part_sizes().items()
        }
        weeks = [
            week
            for week in sorted(row_counts)
            if week - timedelta(weeks=1) in row_counts
        ]
        training_results = train_many(
            vectors,
            [FitSpec(kmeans, {str(week - timedelta(weeks=1))}) for week in weeks],
        )
        scores_df = vectors.score_with_each(
            [
                (result.detector, {str(week)})
                for result, week in zip(training_results, weeks)
            ]
        )
        anomaly_counts = dict(
            scores_df.groupBy("model_no").agg(F.count_if("is_anomaly")).collect()
        )
    return create_local_dataframe(
        live_df.sparkSession,
        [
            (
                week,
                train_rows,
                detector.centers.tolist(),
                detector.threshold,
                row_counts[week],
                anomaly_counts[model_no],
            )
            for model_no, (week, (detector, train_rows, _)) in enumerate(
                zip(weeks, training_results)
            )
        ],
        f"week_start date, train_rows bigint, {_MODEL_DDL}, scored_rows bigint, anomaly_count bigint",
    )


def train_and_score_per_service(
    train_df: DataFrame, live_df: DataFrame, kmeans: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Train one detector per service, and count each service's live rows and anomalies."""
    detectors_df = train_per_group(train_df, "service", kmeans=kmeans)
    counts_df = (
        score_per_group(live_df, "service", detectors_df)
        .groupBy("service")
        .agg(
            F.expr("count(*) AS live_rows"),
            F.expr("count_if(is_anomaly) AS anomaly_count"),
        )
    )
    return detectors_df.join(counts_df, "service", "left").fillna(
        0, ["live_rows", "anomaly_count"]
    )


def train_on_sample(
    df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    kmeans: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Train on a portable sample, and report the sample's WSSSE alongside the full dataset's WSSSE and anomaly count."""
    sample_df = portable_sample(df, "conn_id", fraction, kmeans.seed)
    detector, train_rows, _ = train_detector(
        sample_df, kmeans=kmeans, calibration=FULL_CALIBRATION
    )
    sample_stats, full_stats = run_concurrently(
        df.sparkSession,
        score(sample_df, detector).selectExpr("sum(sq_dist)").first,
        score(df, detector)
        .selectExpr("count(*)", "sum(sq_dist)", "count_if(is_anomaly)")
        .first,
    )
    return create_local_dataframe(
        df.sparkSession,
        [
            (
                train_rows,
                detector.centers.tolist(),
                detector.threshold,
                *sample_stats,
                *full_stats,
            )
        ],
        f"train_rows bigint, {_MODEL_DDL}, train_wssse double, scored_rows bigint, wssse double, anomaly_count bigint",
    )


def detect_vector_outliers(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    dims: int,
    kmeans: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Train on precomputed vectors, count the outliers among them, and report the ten lowest outlier keys."""
    detector, train_rows, _ = train_detector(
        df, PassthroughEncoder(vector_col, dims), kmeans, FULL_CALIBRATION
    )
    with cached(score(df, detector, [key_col])) as scores_df:
        totals = scores_df.selectExpr("sum(sq_dist)", "count_if(is_anomaly)").first()
        example_ids = [
            row[key_col] for row in first_anomalies(scores_df, key_col).collect()
        ]
    return create_local_dataframe(
        df.sparkSession,
        [
            (
                train_rows,
                detector.centers.tolist(),
                detector.threshold,
                *totals,
                example_ids,
            )
        ],
        f"train_rows bigint, {_MODEL_DDL}, wssse double, anomaly_count bigint, "
        f"example_ids array<{dict(df.dtypes)[key_col]}>",
    )
