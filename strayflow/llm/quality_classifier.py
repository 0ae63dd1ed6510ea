"""Score text quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a multivariate Gaussian over transformed text statistics. Fitting takes one aggregation over
the labelled rows, and scoring is a column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.llm.corpus import is_held_out, select_texts
from strayflow.llm.gaussians import (
    inverse_cholesky,
    mean_and_covariance,
    moment_sums,
    squared_distance,
)
from strayflow.llm.text_statistics import STATISTICS, statistic_vector, with_counts
from strayflow.runtime import materialize

_DIMS = len(STATISTICS)
# Keeps the covariance invertible when a feature is constant across the labelled texts.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian parameters for one class: mean, inverse Cholesky factor of the covariance, and log(prior * peak density)."""

    mean: np.ndarray
    factor: np.ndarray
    log_peak: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> ClassDensity:
        factor = inverse_cholesky(covariance)
        return cls(mean, factor, math.log(prior) + float(np.log(np.diag(factor)).sum()))


@dataclass(frozen=True)
class Discriminant:
    """A binary classifier holding the class densities for labels 0 (``poor``) and 1 (``good``)."""

    poor: ClassDensity
    good: ClassDensity

    def score(self, features: DataFrame) -> DataFrame:
        """Replace the ``vector`` column with ``score``, the posterior probability of label 1."""
        df, log_densities = features, []
        for name, density in (("poor", self.poor), ("good", self.good)):
            param_columns = {
                f"{name}_mean": F.lit(density.mean),
                f"{name}_factor": F.lit(density.factor.ravel()),
            }
            df = df.withColumns(param_columns)
            log_densities.append(
                density.log_peak
                - squared_distance(len(density.mean), *param_columns) / 2
            )
        log_poor, log_good = log_densities
        return df.select(
            *features.drop("vector").columns,
            (1 / (1 + F.exp(log_poor - log_good))).alias("score"),
        )


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a feature ``vector`` computed from the text only."""
    return with_counts(select_texts(docs)).select(
        "doc_id", statistic_vector(STATISTICS).alias("vector")
    )


def fit_discriminant(
    examples: DataFrame,
    dims: int = _DIMS,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> Discriminant:
    """Fit the classifier on rows with a feature ``vector`` and a ``label`` of 0 or 1.

    Each class covariance is shrunk towards the pooled within-class covariance by ``pooling``, then towards the overall
    feature variances by ``shrinkage``. If either class is missing, every score is the smoothed prior of label 1.
    """
    class_moments = np.zeros((2, math.comb(dims + 2, 2)))
    for label, moments in (
        examples.filter("label IN (0, 1)")
        .groupBy("label")
        .agg(moment_sums(dims))
        .collect()
    ):
        class_moments[int(label)] = moments
    class_counts = class_moments[:, 0]
    priors = (class_counts + 1) / (class_counts.sum() + 2)
    if not class_counts.all():
        return Discriminant(
            *(ClassDensity.of(np.zeros(dims), np.eye(dims), prior) for prior in priors)
        )

    means, covariances = zip(
        *(mean_and_covariance(sums, dims) for sums in class_moments)
    )
    within_cov = np.average(covariances, axis=0, weights=class_counts)
    variances = np.diag(
        np.diag(mean_and_covariance(class_moments.sum(axis=0), dims)[1])
    )
    pooled_covs = ((1 - pooling) * cov + pooling * within_cov for cov in covariances)
    shrunk_covs = (
        (1 - shrinkage) * cov + shrinkage * variances + _MIN_VARIANCE * np.eye(dims)
        for cov in pooled_covs
    )
    return Discriminant(*map(ClassDensity.of, means, shrunk_covs, priors))


def classify_quality(
    docs: DataFrame, labels: DataFrame, folds: int = 5, cutoff: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 if ``score >= cutoff``) for each row of ``docs``.

    ``labels`` must have ``doc_id`` and ``quality``. Training excludes the held-out fold (one of ``folds``), rows with
    null ids, and labels other than 0 and 1. Duplicate labels count once, and conflicting labels both count.
    Null texts are scored as empty, texts are never truncated, and identical texts get identical scores. Extra
    columns are ignored. With no labels every score is 0.5, and with no documents the result is empty.
    """
    features = materialize(extract_text_features(docs)).withColumn(
        "held_out", is_held_out(folds)
    )
    distinct_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(quality) AS label"
    ).distinct()
    model = fit_discriminant(
        features.filter("NOT held_out").join(distinct_labels, "doc_id")
    )
    return model.score(features).withColumn(
        "predicted", (F.col("score") >= cutoff).cast("int")
    )
