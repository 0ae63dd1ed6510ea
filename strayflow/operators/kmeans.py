"""Euclidean k-means implemented as a series of aggregations over a cached training set.

``pyspark.ml.clustering.KMeans`` fits one model from a random initialization. These jobs also need to warm-start from
saved centres and to fit many models at once (a parameter sweep, five folds, one per week). Each pass over the data is
therefore shared by all active fits, so nine models need no more scans than one.

Initialization uses k-means|| (Bahmani et al., "Scalable K-Means++", VLDB 2012), in the variant that samples a fixed
number of rows per step. This takes one pass per step and bounds the data collected from the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from strayflow.functions.distances import (
    assign,
    count_and_sum,
    update_centers,
    approximate_nearest_distance,
)
from strayflow.functions.draws import DEFAULT_SEED
from strayflow.functions.indicators import dense
from strayflow.functions.small_kmeans import fit_local_kmeans
from strayflow.operators.training_set import PartFilter, TrainingSet, includes_part
from strayflow.operators.vector_blocks import VectorBlock

# Maximum number of fits that share a pass, which bounds the centres sent to each task. Any more run in later batches.
FITS_PER_PASS = 1024

_SAMPLES_PER_CENTER = 2
_CANDIDATE_ITERATIONS = 30
_CANDIDATE_RESTARTS = 5


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters. A fit stops early once no centre would move further than ``tolerance``."""

    k: int = 6
    max_iter: int = 10
    init_steps: int = 5
    seed: int = DEFAULT_SEED
    tolerance: float = 1e-4

    def __post_init__(self):
        if (
            min(self.k, self.init_steps) < 1
            or min(self.max_iter, self.seed, self.tolerance) < 0
        ):
            raise ValueError(
                f"k and init_steps must be positive and no setting may be negative: {self}"
            )


class FitSpec(NamedTuple):
    """The settings for one model and the parts of the training set to fit it on."""

    settings: KMeansSettings
    parts: PartFilter = None


class ClusterSums(NamedTuple):
    """The count and sum of the vectors assigned to each cluster."""

    counts: np.ndarray
    sums: np.ndarray


class ClusterCosts(NamedTuple):
    """The vector count and sum of squared distances to the centre for each cluster."""

    row_counts: list[int]
    costs: list[float]

    @property
    def wssse(self) -> float:
        """The total within-cluster sum of squares."""
        return float(sum(self.costs))


def fit_centers(
    vectors: TrainingSet, settings: KMeansSettings = KMeansSettings()
) -> np.ndarray:
    """Fit one model and return its centres. There are fewer than k only if there are fewer than k distinct vectors."""
    return fit_many(vectors, [FitSpec(settings)])[0]


def fit_many(vectors: TrainingSet, specs: Sequence[FitSpec]) -> list[np.ndarray]:
    """Fit several models using shared passes over the data, and return the centres of each."""
    center_sets = []
    for start in range(0, len(specs), FITS_PER_PASS):
        batch = specs[start : start + FITS_PER_PASS]
        parts = (
            None
            if any(spec.parts is None for spec in batch)
            else set().union(*(spec.parts for spec in batch))
        )
        batch_vectors = vectors.only(parts)
        center_sets += _run_lloyd_iterations(
            batch_vectors, batch, _init_centers(batch_vectors, batch)
        )
    return center_sets


def refine_centers(
    vectors: TrainingSet, centers: np.ndarray, max_iter: int, tolerance: float = 0.0
) -> np.ndarray:
    """Warm-start from ``centers`` and run up to ``max_iter`` iterations, preserving cluster IDs."""
    return _run_lloyd_iterations(
        vectors,
        [FitSpec(KMeansSettings(max_iter=max_iter, tolerance=tolerance))],
        [centers],
    )[0]


def compute_cluster_costs(
    vectors: TrainingSet, center_sets: Sequence[np.ndarray]
) -> list[ClusterCosts]:
    """Compute per-cluster counts and costs for several sets of centres in a single pass over all vectors."""

    def compute_block_costs(block: VectorBlock):
        for fit_id, centers in enumerate(center_sets):
            clusters, distances = assign(block.vectors, centers)
            yield fit_id, np.array(
                [
                    np.bincount(clusters, weights, len(centers))
                    for weights in (None, distances)
                ]
            )

    totals = vectors.aggregate(compute_block_costs)
    stats = [
        totals.get(fit_id, np.zeros((2, len(centers))))
        for fit_id, centers in enumerate(center_sets)
    ]
    return [
        ClusterCosts(counts.astype(np.int64).tolist(), costs.tolist())
        for counts, costs in stats
    ]


def _compute_cluster_sums(
    vectors: TrainingSet,
    specs: Sequence[FitSpec],
    center_sets: Mapping[int, np.ndarray],
) -> dict[int, ClusterSums]:
    def sum_block(block: VectorBlock):
        fit_ids = [
            fit_id
            for fit_id in center_sets
            if includes_part(specs[fit_id].parts, block.part)
        ]
        if fit_ids:
            yield from zip(
                fit_ids,
                count_and_sum(
                    block.vectors, [center_sets[fit_id] for fit_id in fit_ids]
                ),
            )

    return {
        fit_id: ClusterSums(stats[:, 0], stats[:, 1:])
        for fit_id, stats in vectors.aggregate(sum_block).items()
    }


def _run_lloyd_iterations(
    vectors: TrainingSet,
    specs: Sequence[FitSpec],
    initial_centers: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Run Lloyd's algorithm, repeatedly moving each centre to the mean of its assigned vectors."""
    centers = list(initial_centers)
    unconverged = {
        fit_id for fit_id, center_set in enumerate(initial_centers) if len(center_set)
    }
    for iteration in range(max(spec.settings.max_iter for spec in specs)):
        active = {
            fit_id: centers[fit_id]
            for fit_id in unconverged
            if iteration < specs[fit_id].settings.max_iter
        }
        if not active:
            break
        unconverged = set()
        for fit_id, (counts, sums) in _compute_cluster_sums(
            vectors, specs, active
        ).items():
            new_centers = update_centers(sums, counts, centers[fit_id])
            if (
                np.linalg.norm(new_centers - centers[fit_id], axis=1).max()
                > specs[fit_id].settings.tolerance
            ):
                centers[fit_id] = new_centers
                unconverged.add(fit_id)
    return centers


def _init_centers(vectors: TrainingSet, specs: Sequence[FitSpec]) -> list[np.ndarray]:
    """Run k-means|| initialization: sample candidates, weight them by cluster size, and cluster them locally."""
    candidates = [np.empty((0, vectors.encoder.dims))] * len(specs)
    pending = dict(enumerate(candidates))
    step = 0
    while pending:
        samples = _sample_candidates(vectors, specs, pending, step)
        pending = {}
        for fit_id, rows in samples.items():
            settings = specs[fit_id].settings
            candidates[fit_id] = np.unique(
                np.vstack([candidates[fit_id], rows]), axis=0
            )
            # Duplicates of one vector can fill a whole sample; continue until there are k candidates or none remain.
            if step < settings.init_steps or len(candidates[fit_id]) < settings.k:
                pending[fit_id] = candidates[fit_id]
        step += 1

    initial_centers = list(candidates)
    nonempty_candidates = {
        fit_id: points for fit_id, points in enumerate(candidates) if len(points)
    }
    for fit_id, (counts, sums) in _compute_cluster_sums(
        vectors, specs, nonempty_candidates
    ).items():
        settings = specs[fit_id].settings
        is_nonempty = counts > 0
        cluster_means = sums[is_nonempty].T / counts[is_nonempty]
        initial_centers[fit_id] = fit_local_kmeans(
            cluster_means,
            counts[is_nonempty],
            settings.k,
            _CANDIDATE_ITERATIONS,
            settings.seed,
            _CANDIDATE_RESTARTS,
        )
    return initial_centers


def _sample_candidates(
    vectors: TrainingSet,
    specs: Sequence[FitSpec],
    candidates: Mapping[int, np.ndarray],
    step: int,
) -> dict[int, np.ndarray]:
    """Sample rows weighted by squared distance to the nearest candidate. Step 0 samples one row uniformly.

    A row's priority is its weight divided by an exponential variate. The highest-priority rows form a weighted sample
    without replacement (Efraimidis and Spirakis), and partial samples can be merged across tasks.
    """
    sizes = {
        fit_id: _SAMPLES_PER_CENTER * specs[fit_id].settings.k if step else 1
        for fit_id in candidates
    }
    max_size = max(sizes.values())

    def take_top(*samples: np.ndarray) -> np.ndarray:
        rows = np.vstack(samples)
        return rows[np.argsort(-rows[:, 0], kind="stable")[:max_size]]

    def sample_block(block: VectorBlock):
        row_count = block.vectors.shape[1]
        for fit_id, points in candidates.items():
            if includes_part(specs[fit_id].parts, block.part):
                rng = np.random.default_rng(
                    [specs[fit_id].settings.seed, step, block.block_id]
                )
                weights = (
                    approximate_nearest_distance(block.vectors, points) if step else 1.0
                )
                priorities = weights / rng.exponential(size=row_count)
                top_idx = np.argpartition(-priorities, min(max_size, row_count) - 1)[
                    :max_size
                ]
                top_idx = top_idx[priorities[top_idx] > 0]
                if len(top_idx):
                    yield fit_id, take_top(
                        np.column_stack(
                            [priorities[top_idx], dense(block.vectors, top_idx).T]
                        )
                    )

    return {
        fit_id: sample[: sizes[fit_id], 1:]
        for fit_id, sample in vectors.aggregate(sample_block, take_top).items()
    }
