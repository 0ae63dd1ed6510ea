"""NumPy reference implementations of the detector's calculations, and invariant checks for fitted detectors."""

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest


def feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    """Stack the ``features`` column into a matrix with one vector per row."""
    return np.stack(pdf.features.to_list())


def find_nearest_centers(vectors: np.ndarray, centers) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest center index and score (squared distance), using exhaustive search."""
    distances = np.array(
        [
            np.cumsum((vectors - center) ** 2, axis=1)[:, -1]
            for center in np.array(centers)
        ]
    )
    return distances.argmin(axis=0), distances.min(axis=0)


def compute_scores(vectors: np.ndarray, centers) -> np.ndarray:
    return find_nearest_centers(vectors, centers)[1]


def compute_onehot_scores(
    vectors: np.ndarray, centers, widths: list[int]
) -> np.ndarray:
    """Compute bit-exact scores for vectors with one-hot blocks of the given widths after the first element.

    Differs from :func:`compute_scores` only in summation order: numeric features first, then for each block the
    active element, the elements before it, and the elements after it in reverse order.
    """
    blocks = list(pairwise(np.cumsum([1, *widths])))
    distances = []
    for center in np.array(centers):
        squared_diffs = (vectors - center) ** 2
        total = np.cumsum(
            np.delete(squared_diffs, slice(1, 1 + sum(widths)), axis=1), axis=1
        )[:, -1]
        for start, end in (block for block in blocks if block[1] > block[0]):
            onehot = vectors[:, start:end]
            block_diffs = squared_diffs[:, start:end]
            suffix_mask = np.cumsum(onehot, axis=1)
            before = np.cumsum(block_diffs * (1 - suffix_mask), axis=1)
            after = np.cumsum((block_diffs * (suffix_mask - onehot))[:, ::-1], axis=1)
            total = total + (
                (block_diffs * onehot).sum(axis=1) + before[:, -1] + after[:, -1]
            )
        distances.append(total)
    np.testing.assert_allclose(
        np.min(distances, axis=0), compute_scores(vectors, centers), rtol=1e-12
    )
    return np.min(distances, axis=0)


def run_kmeans_iteration(vectors: np.ndarray, centers) -> np.ndarray:
    """Return the updated centers after one k-means iteration."""
    assignments, _ = find_nearest_centers(vectors, centers)
    return np.array(
        [
            vectors[assignments == i].mean(axis=0) if i in assignments else center
            for i, center in enumerate(centers)
        ]
    )


def quantile(values, share: float) -> float:
    return np.sort(values)[math.floor(min(max(share, 0), 1) * (len(values) - 1))]


def compute_confusion_counts(y_true, y_pred) -> list[int]:
    y_true, y_pred = np.asarray(y_true), np.asarray(y_pred)
    return [
        int(mask.sum())
        for mask in (
            y_true & y_pred,
            ~y_true & ~y_pred,
            ~y_true & y_pred,
            y_true & ~y_pred,
        )
    ]


def assert_converged(
    vectors: np.ndarray, centers, k: int = 6, gain: float = 0.05
) -> None:
    """Assert that there are k distinct centers, data permitting, and that another iteration barely reduces the cost."""
    assert (
        len(np.unique(centers, axis=0))
        == len(centers)
        == min(k, len(np.unique(vectors, axis=0)))
    )
    assert (
        compute_scores(vectors, run_kmeans_iteration(vectors, centers)).sum()
        >= (1 - gain) * compute_scores(vectors, centers).sum()
    )


def assert_sampled_threshold(
    threshold: float, all_scores, sample_size: float, share: float = 0.95
) -> None:
    """Assert that the threshold is an observed score within sampling error of the ``share`` quantile."""
    tolerance = 1.5 / math.sqrt(sample_size)
    assert threshold in all_scores
    assert (
        quantile(all_scores, share - tolerance)
        <= threshold
        <= quantile(all_scores, share + tolerance)
    )


def assert_within_rank_error(
    estimate: float, values, share: float, error: float
) -> None:
    sorted_values = np.sort(values)
    rank = math.floor(share * (len(sorted_values) - 1))
    tolerance = math.ceil(error * len(sorted_values)) + 1
    assert (
        sorted_values[max(rank - tolerance, 0)]
        <= estimate
        <= sorted_values[min(rank + tolerance, len(sorted_values) - 1)]
    )


def assert_report_consistent(report, y_true, vectors: np.ndarray) -> None:
    """Assert that the report's confusion counts and metrics match those recomputed from its centers and threshold."""
    tp, tn, fp, fn = compute_confusion_counts(
        y_true, compute_scores(vectors, report.centers) > report.threshold
    )
    assert (
        report.test_rows,
        report.tp,
        report.tn,
        report.fp,
        report.fn,
        report.anomaly,
    ) == (len(vectors), tp, tn, fp, fn, tp + fp)
    fractions = [
        (tp, tp + fp),
        (tp, tp + fn),
        (tp + tn, len(vectors)),
        (2 * tp, 2 * tp + fp + fn),
        (fp, fp + tn),
    ]
    metrics = [
        report.precision,
        report.recall,
        report.accuracy,
        report.f1_score,
        report.false_positive_rate,
    ]
    assert metrics == pytest.approx(
        [
            numerator / denominator if denominator else 0
            for numerator, denominator in fractions
        ]
    )
