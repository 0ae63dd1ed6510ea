"""Validate saved detectors, regardless of storage format.

A model has three artifacts: JSON metadata that declares ``k``, numbered centers, and text whose first line is the
threshold. It is valid if ``k`` is a positive integer, the centers are numbered exactly 0 to k-1 and are finite vectors
of the encoder's dimension, and the threshold parses as a finite decimal number.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from strayflow.errors import InvalidModelError
from strayflow.operators.detector import Detector
from strayflow.operators.encoders import Encoder

STATUS_VALID = "sound"
# Matches a first line that is a decimal number (group 1), optionally surrounded by spaces.
THRESHOLD_PATTERN = (
    r"\A *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *(?![^\r\n])"
)

_MAX_K = 2**31 - 1

NumberedCenters = Sequence[tuple[int, Sequence[float | None]]]


class ModelValidationResult(NamedTuple):
    """A model's parsed values and its status: the first validation failure, or ``'sound'`` if valid."""

    k: int | None
    center_count: int
    threshold: float | None
    status: str


def parse_metadata(text: str) -> dict:
    """Parse the metadata into a dictionary, which is empty if the text is not a JSON object."""

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    try:
        metadata = json.loads(text, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return {}
    return metadata if isinstance(metadata, dict) else {}


def parse_threshold(text: str) -> float | None:
    """Parse the first line as a finite decimal number, ignoring surrounding spaces. Return None if invalid."""
    match = re.match(THRESHOLD_PATTERN, text)
    return float(match[1]) if match and math.isfinite(float(match[1])) else None


def find_center_defect(centers: NumberedCenters, k: int, dims: int) -> str | None:
    """Return the failure status for the centers of a model with ``k`` clusters, or None if they are valid."""
    if (
        not centers
        or len(centers) != k
        or sorted(cluster_no for cluster_no, _ in centers) != list(range(k))
    ):
        return "missing_centers"
    if any(
        len(center) != dims or None in center or not all(map(math.isfinite, center))
        for _, center in centers
    ):
        return "bad_center"
    return None


def validate_model(
    metadata_json: str, centers: NumberedCenters, threshold_text: str, dims: int
) -> ModelValidationResult:
    """Validate a model's metadata, centers and threshold, in that order."""
    k = parse_metadata(metadata_json).get("k")
    threshold = parse_threshold(threshold_text)
    if type(k) is not int or not 0 < k <= _MAX_K:
        return ModelValidationResult(None, len(centers), threshold, "bad_metadata")
    status = find_center_defect(centers, k, dims) or (
        "bad_threshold" if threshold is None else STATUS_VALID
    )
    return ModelValidationResult(k, len(centers), threshold, status)


def build_validated_detector(
    name: str,
    metadata_json: str,
    centers: NumberedCenters,
    threshold_text: str,
    encoder: Encoder,
) -> Detector:
    """Build a detector from its artifacts. Raises ``InvalidModelError`` if validation fails."""
    result = validate_model(metadata_json, centers, threshold_text, encoder.dims)
    if result.status != STATUS_VALID:
        raise InvalidModelError(f"model {name!r} is not sound: {result.status}")
    return Detector(
        [center for _, center in sorted(centers)], result.threshold, encoder
    )
