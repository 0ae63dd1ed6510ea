"""Hyperparameter tuning jobs for k-means. They use one-hot features to match the final model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strayflow.operators.categories import fit_onehot
from strayflow.operators.kmeans import KMeansSettings
from strayflow.operators.training import Calibration, calibrate
from strayflow.operators.training_set import cached_training_set
from strayflow.operators.tuning import (
    SWEEP_SETTINGS,
    select_best_restarts,
    compute_elbow_depths,
    sweep,
)
from strayflow.runtime import create_local_dataframe
from strayflow.sources.model_folder import save_detector

CLUSTER_COUNTS = range(2, 11)

_OUTCOME_DDL = "centers array<array<double>>, wssse double"


def sweep_setting(
    df: DataFrame,
    setting: str,
    values: Sequence[int],
    base_settings: KMeansSettings = SWEEP_SETTINGS,
) -> DataFrame:
    """Sweep a :class:`KMeansSettings` field, returning one row per value with the fitted ``centers`` and ``wssse``."""
    with cached_training_set(df, fit_onehot(df)) as vectors:
        fit_results = sweep(vectors, setting, values, base_settings)
    report_rows = [
        (value, centers.tolist(), wssse)
        for value, (centers, wssse) in fit_results.items()
    ]
    return create_local_dataframe(
        df.sparkSession, report_rows, f"{setting} int, {_OUTCOME_DDL}"
    )


def sweep_restarts(
    df: DataFrame,
    run_counts: Sequence[int],
    base_settings: KMeansSettings = SWEEP_SETTINGS,
) -> DataFrame:
    """Return one row per ``runs`` value, with the lowest-WSSSE fit among that many differently seeded restarts."""
    with cached_training_set(df, fit_onehot(df)) as vectors:
        best_fits = select_best_restarts(vectors, run_counts, base_settings)
    report_rows = [
        (runs, best_run, centers.tolist(), wssse)
        for runs, (best_run, (centers, wssse)) in best_fits.items()
    ]
    return create_local_dataframe(
        df.sparkSession, report_rows, f"runs int, best_run int, {_OUTCOME_DDL}"
    )


def choose_cluster_count(
    df: DataFrame,
    model_path: str,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    base_settings: KMeansSettings = SWEEP_SETTINGS,
    calibration: Calibration = Calibration(),
) -> DataFrame:
    """Select k with the elbow method, calibrate that fit, and save it as the final detector.

    Returns the full cost curve. Only the ``chosen`` row has ``centers`` and a ``threshold``.
    """
    with cached_training_set(df, fit_onehot(df), calibration.part()) as vectors:
        fit_results = sweep(vectors, "k", sorted(cluster_counts), base_settings)
        elbow_depths = compute_elbow_depths(
            {k: result.wssse for k, result in fit_results.items()}
        )
        best_k = max(elbow_depths, key=elbow_depths.get)
        detector = calibrate(
            vectors, fit_results[best_k].centers, calibration.quantile
        ).detector
    save_detector(df.sparkSession, detector, model_path)
    chosen_fields = {best_k: (True, detector.centers.tolist(), detector.threshold)}
    return create_local_dataframe(
        df.sparkSession,
        [
            (
                k,
                result.wssse,
                elbow_depths[k],
                *chosen_fields.get(k, (False, None, None)),
            )
            for k, result in fit_results.items()
        ],
        "k int, wssse double, elbow_depth double, chosen boolean, centers array<array<double>>, threshold double",
    )
