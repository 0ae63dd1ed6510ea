"""Jobs that train, evaluate and save a detector."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow.functions.columns import is_attack
from strayflow.operators.clusters import center_table
from strayflow.operators.detector import Detector
from strayflow.operators.encoders import HashedEncoder
from strayflow.operators.evaluation import (
    ConfusionMatrix,
    compute_confusion,
    compute_confusion_by_key,
    metrics_table,
)
from strayflow.operators.kmeans import KMeansSettings, fit_centers, refine_centers
from strayflow.operators.quantiles import compute_lower_quantiles
from strayflow.operators.sampling import TRAIN_FRACTION, is_test_row, portable_split
from strayflow.operators.scoring import score
from strayflow.operators.training import (
    DEFAULT_QUANTILE,
    SAMPLED,
    UNSAMPLED,
    Calibration,
    TrainingResult,
    calibrate,
    compute_threshold,
)
from strayflow.operators.training_set import TrainingSet, cached_training_set
from strayflow.runtime import cached
from strayflow.sources.connections import Source, load_connections
from strayflow.sources.model_folder import save_detector
from strayflow.sources.screening import Screening, build_skipped_column

_TEST_PART = "test"


def build_evaluation_report(
    spark: SparkSession,
    row_counts: Mapping[str, int],
    detector: Detector,
    confusion: ConfusionMatrix,
) -> DataFrame:
    """Build a one-row report of the given row counts, the detector's ``centers`` and ``threshold``, and its metrics."""
    prefix_ddl = ", ".join(
        [
            *(f"{name} bigint" for name in row_counts),
            "centers array<array<double>>, threshold double",
        ]
    )
    report_row = (
        *row_counts.values(),
        detector.centers.tolist(),
        detector.threshold,
        confusion,
    )
    return metrics_table(spark, [report_row], prefix_ddl)


def assign_split_part(is_test: Column, calibration: Calibration) -> Column:
    """Return a column assigning each row to the test part or a training part, for :func:`train_and_test`."""
    return F.when(is_test, _TEST_PART).otherwise(calibration.part())


def train_and_test(
    vectors: TrainingSet, kmeans: KMeansSettings, calibration: Calibration
) -> tuple[TrainingResult, ConfusionMatrix]:
    """Train on the training split and evaluate on the test split.

    ``vectors`` must be split by :func:`assign_split_part` and include ``is_attack``.
    """
    train_vectors = vectors.only([SAMPLED, UNSAMPLED])
    training_result = calibrate(
        train_vectors, fit_centers(train_vectors, kmeans), calibration.quantile
    )
    return training_result, compute_confusion(
        vectors.only([_TEST_PART]).score(training_result.detector)
    )


def _screen_and_train(
    df: DataFrame,
    screening: Screening,
    kmeans: KMeansSettings,
    calibration: Calibration,
) -> TrainingResult:
    with screening.encoded(df, "training", HashedEncoder(), calibration.part()) as (
        vectors,
        _,
    ):
        return calibrate(vectors, fit_centers(vectors, kmeans), calibration.quantile)


def split_train_evaluate(
    spark: SparkSession,
    labeled: Source,
    model_path: str,
    screening: Screening = Screening(),
    kmeans: KMeansSettings = KMeansSettings(),
    calibration: Calibration = Calibration(),
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Randomly split labelled records into training and test sets, then train, evaluate and save the detector.

    Attacks remain in the training set: labels are used only for evaluation.
    """
    df = load_connections(spark, labeled, labeled=True)
    part = assign_split_part(
        is_test_row(train_fraction, kmeans.seed, "conn_id"), calibration
    )
    with screening.encoded(df, "labeled", HashedEncoder(), part, [is_attack()]) as (
        vectors,
        skipped_count,
    ):
        training_result, confusion = train_and_test(vectors, kmeans, calibration)
    save_detector(spark, training_result.detector, model_path)
    row_counts = {
        "skipped_rows": skipped_count,
        "train_rows": training_result.train_rows,
        "test_rows": confusion.rows,
    }
    return build_evaluation_report(
        spark, row_counts, training_result.detector, confusion
    )


def train_and_save(
    spark: SparkSession,
    training: Source,
    model_path: str,
    screening: Screening = Screening(),
    kmeans: KMeansSettings = KMeansSettings(),
    calibration: Calibration = Calibration(),
) -> TrainingResult:
    """Train a detector on hashed features from the entire input and save it. Labels are ignored."""
    training_result = _screen_and_train(
        load_connections(spark, training), screening, kmeans, calibration
    )
    save_detector(spark, training_result.detector, model_path)
    return training_result


def train_then_evaluate(
    spark: SparkSession,
    training: Source,
    test: Source,
    model_path: str,
    screening: Screening = Screening(),
    kmeans: KMeansSettings = KMeansSettings(),
    calibration: Calibration = Calibration(),
) -> DataFrame:
    """Train a detector, evaluate it on a separate labelled test set, and save it. Each input is read once."""
    test_df = load_connections(spark, test, labeled=True)
    training_result = _screen_and_train(
        load_connections(spark, training), screening, kmeans, calibration
    )
    scores_df = score(
        test_df,
        training_result.detector,
        [build_skipped_column(test_df), is_attack()],
        keep_unscorable=True,
    )
    with cached(
        scores_df.select("skipped", "is_attack", "is_anomaly")
    ) as predictions_df:
        screening.settle(predictions_df, "test")
        confusion = compute_confusion(predictions_df.filter("is_anomaly IS NOT NULL"))
    save_detector(spark, training_result.detector, model_path)
    row_counts = {"train_rows": training_result.train_rows, "test_rows": confusion.rows}
    return build_evaluation_report(
        spark, row_counts, training_result.detector, confusion
    )


def recalibrate_evaluate(
    labeled_df: DataFrame,
    detector: Detector,
    model_path: str,
    calibration: Calibration = Calibration(),
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Calibrate a threshold for pretrained centres on a portable split and sample, then evaluate and save the detector.

    Every step is deterministic, so the results can be reproduced with any tool.
    """
    spark = labeled_df.sparkSession
    split_df = portable_split(
        labeled_df, "conn_id", train_fraction, calibration.fraction, calibration.seed
    )
    with cached(
        score(split_df, detector, ["side", "in_sample", is_attack()])
    ) as scores_df:
        cutoff = compute_threshold(scores_df.filter("in_sample"), calibration.quantile)
        confusion_by_split = compute_confusion_by_key(
            scores_df.withColumn("is_anomaly", F.col("sq_dist") > cutoff.value), "side"
        )
    save_detector(spark, detector.with_threshold(cutoff.value), model_path)
    train_confusion, test_confusion = (
        confusion_by_split.get(split, ConfusionMatrix()) for split in ("train", "test")
    )
    prefix_ddl = (
        "train_rows bigint, test_rows bigint, sample_rows bigint, threshold double"
    )
    return metrics_table(
        spark,
        [
            (
                train_confusion.rows,
                test_confusion.rows,
                cutoff.total_rows,
                cutoff.value,
                test_confusion,
            )
        ],
        prefix_ddl,
    )


def refine_detector(
    df: DataFrame,
    detector: Detector,
    model_path: str,
    iterations: int = 10,
    quantile: float = DEFAULT_QUANTILE,
) -> DataFrame:
    """Warm-start k-means from the detector's centres, so that cluster numbers stay stable, and recalibrate.

    Returns the new centres with their cluster sizes and costs. If there are no scorable rows, the threshold is null
    and the detector is not saved.
    """
    with cached_training_set(df, detector.encoder) as vectors:
        refined_detector = Detector(
            refine_centers(vectors, detector.centers, iterations),
            encoder=detector.encoder,
        )
        with cached(vectors.score(refined_detector).select("sq_dist")) as distances_df:
            threshold = next(
                (
                    cutoff.value
                    for cutoff in compute_lower_quantiles(
                        distances_df, "sq_dist", [quantile]
                    )
                ),
                None,
            )
        centers_df = center_table(vectors, refined_detector.centers)
    if threshold is not None:
        save_detector(
            df.sparkSession, refined_detector.with_threshold(threshold), model_path
        )
    return centers_df.withColumn("threshold", F.lit(threshold).cast("double"))
