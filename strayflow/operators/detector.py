"""The anomaly detector: an encoder, k-means centers in its vector space, and a threshold on squared distance."""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

import numpy as np

from strayflow.errors import InvalidModelError
from strayflow.functions.distances import assign
from strayflow.operators.encoders import Encoder, HashedEncoder

SCORE_COLUMNS = "cluster_no int, sq_dist double, is_anomaly boolean"


@dataclass(frozen=True, eq=False)
class Detector:
    """A compact k-means anomaly detection model. The default threshold is infinite, so it flags nothing."""

    centers: np.ndarray
    threshold: float = math.inf
    encoder: Encoder = field(default_factory=HashedEncoder)

    def __post_init__(self):
        centers = np.array(self.centers, dtype=np.float64)
        if (
            centers.shape[1:] != (self.encoder.dims,)
            or not len(centers)
            or not np.isfinite(centers).all()
        ):
            raise InvalidModelError(
                f"a detector needs one or more centres of {self.encoder.dims} finite values"
            )
        object.__setattr__(self, "centers", centers)

    def __eq__(self, other: object) -> bool:
        """Compare centers, threshold and encoder. Equal detectors produce identical scores and anomaly flags."""
        return (
            isinstance(other, Detector)
            and np.array_equal(self.centers, other.centers)
            and (self.threshold, self.encoder) == (other.threshold, other.encoder)
        )

    @property
    def k(self) -> int:
        """The number of cluster centers."""
        return len(self.centers)

    def with_threshold(self, threshold: float) -> Detector:
        """Return a copy of this detector with the given threshold."""
        return replace(self, threshold=float(threshold))

    def score_vectors(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Compute the :data:`SCORE_COLUMNS` for a batch. A score equal to the threshold is not an anomaly."""
        clusters, distances = assign(vectors, self.centers)
        return [clusters.astype(np.int32), distances, distances > self.threshold]
