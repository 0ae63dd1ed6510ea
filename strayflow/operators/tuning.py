"""K-means hyperparameter sweeps. All fits in a sweep share their passes over one cached training set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from strayflow.operators.kmeans import (
    FitSpec,
    KMeansSettings,
    compute_cluster_costs,
    fit_centers,
    fit_many,
    refine_centers,
)
from strayflow.operators.training_set import TrainingSet

SWEEP_SETTINGS = KMeansSettings(max_iter=20)


class FitResult(NamedTuple):
    """Final cluster centers and the within-cluster sum of squares evaluated against those exact centers."""

    centers: np.ndarray
    wssse: float


def _evaluate_centers(
    training_set: TrainingSet, center_sets: Sequence[np.ndarray]
) -> list[FitResult]:
    return [
        FitResult(centers, cost.wssse)
        for centers, cost in zip(
            center_sets, compute_cluster_costs(training_set, center_sets)
        )
    ]


def sweep(
    training_set: TrainingSet,
    param_name: str,
    values: Sequence[int],
    base_settings: KMeansSettings = SWEEP_SETTINGS,
) -> dict[int, FitResult]:
    """Fit one model per value of a hyperparameter: ``k``, ``init_steps``, ``seed`` or ``max_iter``."""
    if param_name == "max_iter":
        return _sweep_max_iter(training_set, sorted(values), base_settings)
    fit_specs = [
        FitSpec(replace(base_settings, **{param_name: value})) for value in values
    ]
    return dict(
        zip(values, _evaluate_centers(training_set, fit_many(training_set, fit_specs)))
    )


def _sweep_max_iter(
    training_set: TrainingSet, limits: Sequence[int], base_settings: KMeansSettings
) -> dict[int, FitResult]:
    """Sweep ``max_iter``, warm-starting each fit from the previous one since they share the same initialization."""
    center_sets = [
        fit_centers(training_set, replace(base_settings, max_iter=limits[0]))
    ]
    for prev_limit, limit in pairwise(limits):
        converged = len(center_sets) > 1 and np.array_equal(
            center_sets[-1], center_sets[-2]
        )
        center_sets.append(
            center_sets[-1]
            if converged
            else refine_centers(
                training_set,
                center_sets[-1],
                limit - prev_limit,
                base_settings.tolerance,
            )
        )
    return dict(zip(limits, _evaluate_centers(training_set, center_sets)))


def select_best_restarts(
    training_set: TrainingSet,
    run_counts: Sequence[int],
    base_settings: KMeansSettings = SWEEP_SETTINGS,
) -> dict[int, tuple[int, FitResult]]:
    """For each count n, return the 1-based index and result of the lowest-cost run of the first n (earliest if tied)."""
    results = list(
        sweep(
            training_set,
            "seed",
            range(base_settings.seed, base_settings.seed + max(run_counts)),
            base_settings,
        ).values()
    )
    return {
        run_count: min(enumerate(results[:run_count], 1), key=lambda run: run[1].wssse)
        for run_count in run_counts
    }


def compute_elbow_depths(costs: Mapping[int, float]) -> dict[int, float]:
    """Compute how far the cost at each k lies below the line joining the curve's endpoints; the maximum is the elbow.

    Both axes are normalized to [0, 1] (Satopaa et al., "Finding a Kneedle in a Haystack", 2011).
    """
    min_k, max_k = min(costs), max(costs)
    cost_reduction = costs[min_k] - costs[max_k]
    if cost_reduction <= 0:
        return dict.fromkeys(costs, 0.0)
    return {
        k: (costs[min_k] - cost) / cost_reduction - (k - min_k) / (max_k - min_k)
        for k, cost in costs.items()
    }
