"""Detector training: fit cluster centers, then calibrate the threshold on the training scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.errors import EmptySampleError
from strayflow.functions.draws import DEFAULT_SEED, uniform_draw
from strayflow.operators.detector import Detector
from strayflow.operators.encoders import Encoder, HashedEncoder
from strayflow.operators.kmeans import FitSpec, KMeansSettings, fit_centers, fit_many
from strayflow.operators.quantiles import (
    OrderStatistic,
    compute_grouped_quantiles,
    compute_lower_quantiles,
)
from strayflow.operators.sampling import SAMPLE_FRACTION
from strayflow.operators.training_set import TrainingSet, cached_training_set
from strayflow.runtime import cached

DEFAULT_QUANTILE = 0.95

# Training set part labels for calibration. Centers are fitted on both parts; only the sampled part is scored.
SAMPLED, UNSAMPLED = "sampled", "unsampled"


@dataclass(frozen=True)
class Calibration:
    """Threshold settings: use the ``quantile`` of the scores in a random ``fraction`` of the training rows."""

    quantile: float = DEFAULT_QUANTILE
    fraction: float = SAMPLE_FRACTION
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not (0 <= self.quantile <= 1 and 0 < self.fraction <= 1):
            raise ValueError(
                f"quantile must lie from 0 to 1, and fraction above 0 and up to 1: {self}"
            )

    def is_sampled(self) -> Column:
        """Return a predicate for the calibration sample. Rows are sampled independently, including duplicates."""
        return uniform_draw("sample", self.seed) < self.fraction

    def part(self) -> Column:
        """Return a column that assigns each row to the sampled or unsampled part of the training set."""
        return F.when(self.is_sampled(), SAMPLED).otherwise(UNSAMPLED)


FULL_CALIBRATION = Calibration(fraction=1.0)


class TrainingResult(NamedTuple):
    """A trained detector, with its training and calibration row counts."""

    detector: Detector
    train_rows: int
    sample_rows: int


def compute_threshold(
    scores: DataFrame, quantile: float = DEFAULT_QUANTILE
) -> OrderStatistic:
    """Compute the exact quantile of ``sq_dist``. Raises :class:`EmptySampleError` if there are no scores."""
    with cached(scores.select("sq_dist")) as distances_df:
        order_stats = compute_lower_quantiles(distances_df, "sq_dist", [quantile])
    if not order_stats:
        raise EmptySampleError(
            "the calibration sample is empty; supply more scorable rows or a larger fraction"
        )
    return order_stats[0]


def calibrate(
    training_set: TrainingSet, centers: np.ndarray, quantile: float = DEFAULT_QUANTILE
) -> TrainingResult:
    """Build a calibrated detector from fitted centers. ``training_set`` must be split by :meth:`Calibration.part`."""
    if not len(centers):
        raise EmptySampleError("there are no scorable rows to train on")
    detector = Detector(centers, encoder=training_set.encoder)
    threshold = compute_threshold(
        training_set.only([SAMPLED]).score(detector), quantile
    )
    return TrainingResult(
        detector.with_threshold(threshold.value),
        sum(training_set.part_sizes().values()),
        threshold.total_rows,
    )


def train_detector(
    df: DataFrame,
    encoder: Encoder | None = None,
    kmeans: KMeansSettings = KMeansSettings(),
    calibration: Calibration = Calibration(),
    standardize: bool = False,
) -> TrainingResult:
    """Train a detector on the scorable rows of ``df``, using unscaled hashed vectors by default. Labels are ignored."""
    with cached_training_set(
        df, encoder or HashedEncoder(), calibration.part()
    ) as encoded:
        training_set = encoded.standardized() if standardize else encoded
        return calibrate(
            training_set, fit_centers(training_set, kmeans), calibration.quantile
        )


def train_many(
    training_set: TrainingSet,
    fit_specs: Sequence[FitSpec],
    quantile: float = DEFAULT_QUANTILE,
) -> list[TrainingResult]:
    """Train one detector per spec in shared passes over the data, calibrating each on all of its training rows."""
    center_sets = fit_many(training_set, fit_specs)
    if not all(map(len, center_sets)):
        raise EmptySampleError("one of the detectors has no scorable rows to train on")
    detectors = [
        Detector(centers, encoder=training_set.encoder) for centers in center_sets
    ]
    scores_df = training_set.score_with_each(
        [(detector, spec.parts) for detector, spec in zip(detectors, fit_specs)]
    )
    with cached(scores_df.select("model_no", "sq_dist")) as distances_df:
        thresholds = sorted(
            compute_grouped_quantiles(
                distances_df, ["model_no"], "sq_dist", [quantile]
            ).collect()
        )
    return [
        TrainingResult(
            detector.with_threshold(threshold.value),
            threshold.total_rows,
            threshold.total_rows,
        )
        for detector, threshold in zip(detectors, thresholds, strict=True)
    ]
