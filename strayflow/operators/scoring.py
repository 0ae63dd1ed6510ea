"""Anomaly scoring for batch and streaming DataFrames. Scoring itself never shuffles."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strayflow.operators.detector import SCORE_COLUMNS, Detector
from strayflow.operators.encoders import HashedEncoder
from strayflow.operators.encoding import (
    PassthroughColumns,
    VectorBatch,
    as_lists,
    map_vectors,
)


def _make_batch_scorer(detector: Detector):
    def score_batch(batch: VectorBatch):
        indices = np.flatnonzero(batch.scorable)
        yield indices, [
            column[indices] for column in detector.score_vectors(batch.vectors)
        ]

    return score_batch


def score(
    df: DataFrame,
    detector: Detector,
    keep: PassthroughColumns = (),
    keep_unscorable: bool = False,
) -> DataFrame:
    """Score each row, returning the ``keep`` columns followed by ``cluster_no``, ``sq_dist`` and ``is_anomaly``.

    Rows that cannot be encoded are dropped, or get null score columns if ``keep_unscorable`` is set.
    """
    return map_vectors(
        df,
        detector.encoder,
        keep,
        SCORE_COLUMNS,
        _make_batch_scorer(detector),
        keep_unscorable,
    )


def score_distinct(
    df: DataFrame,
    detector: Detector,
    keep: PassthroughColumns = (),
    anomalies_only: bool = False,
    keep_unscorable: bool = False,
) -> DataFrame:
    """Like :func:`score`, but deduplicate redelivered connections by ``conn_id``, which becomes the first column.

    Deduplication runs after scoring, when rows are narrow. Each batch is deduplicated locally first, which reduces
    even a hot key before the shuffle. In a streaming query, previously seen IDs are kept as state;
    ``anomalies_only`` filters out non-anomalous connections before they reach the state store.
    """
    scores_df = map_vectors(
        df,
        detector.encoder,
        ["conn_id", *keep],
        SCORE_COLUMNS,
        _make_batch_scorer(detector),
        keep_unscorable,
        thin_copies=True,
    )
    return (
        scores_df.filter("is_anomaly IS NOT FALSE") if anomalies_only else scores_df
    ).dropDuplicates(["conn_id"])


def score_with_each(
    df: DataFrame, detectors: Mapping[str, Detector], keep: PassthroughColumns = ()
) -> DataFrame:
    """Return one row per scorable row and ``model_name``. The input is read and encoded once for all detectors."""
    encoders = [detector.encoder for detector in detectors.values()] or [
        HashedEncoder()
    ]
    if any(encoder != encoders[0] for encoder in encoders):
        raise ValueError(
            "detectors that share a pass over the input must share their encoder"
        )

    def score_batch(batch: VectorBatch):
        indices = np.flatnonzero(batch.scorable)
        for name, detector in detectors.items():
            scores = [
                column[indices] for column in detector.score_vectors(batch.vectors)
            ]
            yield indices, [pa.repeat(name, len(indices)), *scores]

    return map_vectors(
        df, encoders[0], keep, f"model_name string, {SCORE_COLUMNS}", score_batch
    )


def get_anomaly_vectors(
    df: DataFrame, detector: Detector, keep: PassthroughColumns = ()
) -> DataFrame:
    """Return anomalies with ``features``, ``cluster_no`` and ``sq_dist``, filtering out other vectors in each task."""

    def filter_anomalies(batch: VectorBatch):
        clusters, distances, is_anomaly = detector.score_vectors(batch.vectors)
        for indices, vectors in batch.spelled_out(
            np.flatnonzero(is_anomaly & batch.scorable)
        ):
            yield indices, [as_lists(vectors), clusters[indices], distances[indices]]

    added_schema = "features array<double>, cluster_no int, sq_dist double"
    return map_vectors(df, detector.encoder, keep, added_schema, filter_anomalies)
