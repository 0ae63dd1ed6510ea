"""Spark aggregates and expressions for the mean, covariance and Mahalanobis distance of the ``vector`` array column."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def moment_sums(dims: int) -> Column:
    """Aggregate the count, sums and sums of products into one array. Partial results can be added element-wise."""
    terms = ["1D", *(f"vector[{i}]" for i in range(dims))]
    sum_exprs = (
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.triu_indices(dims + 1))
    )
    return F.expr(f"array({', '.join(sum_exprs)})")


def mean_and_covariance(sums: np.ndarray, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance from the :func:`moment_sums` of at least one row."""
    moments = np.zeros((dims + 1, dims + 1))
    moments[np.triu_indices(dims + 1)] = sums / sums[0]
    moments += np.triu(moments, 1).T
    mean = moments[0, 1:]
    return mean, moments[1:, 1:] - np.outer(mean, mean)


def inverse_cholesky(covariance: np.ndarray) -> np.ndarray:
    """Return the lower triangular whitening matrix, which decorrelates deviations and scales them to unit variance."""
    return np.tril(np.linalg.inv(np.linalg.cholesky(covariance)))


def squared_distance(dims: int, mean: str = "mean", factor: str = "factor") -> Column:
    """Compute the squared Mahalanobis distance from columns holding the mean and flattened :func:`inverse_cholesky`."""
    whitened = (
        " + ".join(
            f"{factor}[{i * dims + j}] * (vector[{j}] - {mean}[{j}])"
            for j in range(i + 1)
        )
        for i in range(dims)
    )
    return F.expr(" + ".join(f"pow({term}, 2)" for term in whitened))
