"""Jobs that use one-hot features, which avoid hash collisions but require a fitted vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayflow.functions.columns import is_scorable
from strayflow.operators.categories import fit_onehot
from strayflow.operators.clusters import center_table
from strayflow.operators.encoding import encode
from strayflow.operators.kmeans import KMeansSettings, fit_centers
from strayflow.operators.training import Calibration, calibrate
from strayflow.operators.training_set import cached_training_set
from strayflow.operators.triage import first_anomalies
from strayflow.runtime import create_local_dataframe, temporary_table
from strayflow.sources.connections import Source, load_connections
from strayflow.sources.model_folder import load_encoder
from strayflow.sources.screening import Screening, score_with_skipped

# Uses a larger sample and a lower quantile than the default, flagging about 10% of the training traffic.
SENSITIVE_CALIBRATION = Calibration(quantile=0.90, fraction=0.15)


def train_and_score(
    spark: SparkSession,
    training: Source,
    traffic: Source,
    screening: Screening = Screening(),
    kmeans: KMeansSettings = KMeansSettings(),
    calibration: Calibration = Calibration(),
) -> DataFrame:
    """Train a one-hot detector, then count the anomalies in ``traffic`` and report the first ten.

    ``traffic`` is encoded with the training vocabulary. Rows with unseen categories are counted and screened.
    """
    train_df = load_connections(spark, training)
    traffic_df = load_connections(spark, traffic)
    with screening.encoded(
        train_df, "training", fit_onehot(train_df), calibration.part()
    ) as (vectors, _):
        detector = calibrate(
            vectors, fit_centers(vectors, kmeans), calibration.quantile
        ).detector
    with temporary_table(
        score_with_skipped(traffic_df, detector, ["conn_id"]).drop("cluster_no")
    ) as scores_df:
        screening.settle(scores_df, "traffic")
        count_exprs = [
            "count(sq_dist)",
            "count_if(skipped.reason = 'unseen_value')",
            "count_if(is_anomaly)",
        ]
        scored_count, unseen_count, anomaly_count = scores_df.selectExpr(
            *count_exprs
        ).first()
        examples = dict(first_anomalies(scores_df).collect())
    model_params = (detector.centers.tolist(), detector.threshold)
    return create_local_dataframe(
        spark,
        [
            (
                detector.encoder.dims,
                scored_count,
                unseen_count,
                *model_params,
                anomaly_count,
                list(examples),
                list(examples.values()),
            )
        ],
        "dims int, scored_rows bigint, unseen_rows bigint, centers array<array<double>>, threshold double, "
        "anomaly_count bigint, example_ids array<bigint>, example_scores array<double>",
    )


def train_and_calibrate(
    spark: SparkSession,
    labeled: Source,
    screening: Screening = Screening(),
    kmeans: KMeansSettings = KMeansSettings(),
    calibration: Calibration = SENSITIVE_CALIBRATION,
) -> DataFrame:
    """Train a one-hot detector and count the training rows that score above its threshold."""
    df = load_connections(spark, labeled, labeled=True)
    with screening.encoded(df, "training", fit_onehot(df), calibration.part()) as (
        vectors,
        _,
    ):
        detector, train_rows, sample_rows = calibrate(
            vectors, fit_centers(vectors, kmeans), calibration.quantile
        )
        anomaly_count = vectors.score(detector).filter("is_anomaly").count()
    return create_local_dataframe(
        spark,
        [
            (
                train_rows,
                detector.encoder.dims,
                detector.centers.tolist(),
                sample_rows,
                detector.threshold,
                anomaly_count,
            )
        ],
        "train_rows bigint, dims int, centers array<array<double>>, sample_rows bigint, threshold double, "
        "rows_above bigint",
    )


def project_centers(
    spark: SparkSession, labeled: Source, kmeans: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Fit centres on one-hot features and return their first two raw coordinates as ``x`` and ``y`` for plotting."""
    df = load_connections(spark, labeled, labeled=True)
    with cached_training_set(df, fit_onehot(df)) as vectors:
        centers_df = center_table(vectors, fit_centers(vectors, kmeans))
    return centers_df.selectExpr(
        "cluster_no", "center", "center[0] AS x", "center[1] AS y", "row_count"
    )


def encode_with_saved(df: DataFrame, encoder_path: str) -> DataFrame:
    """Encode scorable rows with a saved vocabulary. Rows with ``unseen_features`` get a null vector."""
    encoder = load_encoder(df.sparkSession, encoder_path)
    passthrough_cols = ["conn_id", encoder.unseen_features().alias("unseen_features")]
    return encode(
        df.filter(is_scorable()), encoder, passthrough_cols, keep_unscorable=True
    )
