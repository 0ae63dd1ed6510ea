"""Tests for distance scoring, anomaly flags, and evaluation metrics."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from strayflow.errors import InvalidModelError
from strayflow.functions.columns import is_attack
from strayflow.functions.distances import assign
from strayflow.operators.detector import Detector
from strayflow.operators.encoders import HashedEncoder, PassthroughEncoder
from strayflow.operators.evaluation import ConfusionMatrix, evaluate, metrics_table
from strayflow.operators.scoring import score, score_distinct, score_with_each
from strayflow.runtime import create_local_dataframe
from tests.support import brute_force
from tests.support.records import (
    make_src_bytes_detector,
    make_connection,
    make_dataframe,
)

# A small set of values produces ties, and a large common offset causes precision loss in the matrix product.
COORDINATES = st.sampled_from(
    [0.0, 1.0, 2.0, 0.1, 4.4e9, 4.4e9 + 1, 4.4e9 + 2]
) | st.floats(-1e6, 1e6)


@settings(max_examples=300, deadline=None)
@given(
    arrays(float, (9, 4), elements=COORDINATES),
    arrays(float, (5, 4), elements=COORDINATES),
)
def test_assign_matches_brute_force_exactly(vectors, centers):
    np.testing.assert_array_equal(
        assign(vectors.T.copy(), centers),
        brute_force.find_nearest_centers(vectors, centers),
    )


def test_scores_are_independent_of_batching():
    rng = np.random.default_rng(0)
    vectors = rng.lognormal(5, 4, (70, 203))
    centers = rng.lognormal(5, 4, (6, 70))
    unbatched_scores = [assign(vectors[:, [i]], centers)[1][0] for i in range(203)]
    assert assign(vectors, centers)[1].tolist() == unbatched_scores


def test_ties_resolve_to_lowest_center_index_and_threshold_is_exclusive(spark):
    df = create_local_dataframe(
        spark,
        enumerate([[3, 4], [5, 0], [9, 0], [5, 1]]),
        "id int, point array<double>",
    )
    detector = Detector([[0, 0], [10, 0], [10, 0]], 25, PassthroughEncoder("point", 2))
    expected = [
        (0, 0, 25, False),
        (1, 0, 25, False),
        (2, 1, 1, False),
        (3, 0, 26, True),
    ]
    assert sorted(score(df, detector, ["id"]).collect()) == expected


def test_extreme_values_are_flagged_and_invalid_values_are_not_scored(spark):
    overrides = [
        {"src_bytes": 2**63 - 1},
        {"serror_rate": 1e308},
        {"serror_rate": math.nan},
        {"flag": None},
    ]
    df = make_dataframe(spark, [make_connection(**override) for override in overrides])
    scores = sorted(
        score(
            df, make_src_bytes_detector(0), ["conn_id"], keep_unscorable=True
        ).collect()
    )
    assert scores == [
        (0, 0, 2.0**126, True),
        (1, 0, math.inf, True),
        (2, None, None, None),
        (3, None, None, None),
    ]


def test_score_distinct_deduplicates_across_partitions(spark):
    df = make_dataframe(
        spark,
        [make_connection(conn_id=i % 3, src_bytes=10 * (i % 3)) for i in range(60)],
    )
    assert sorted(
        row.conn_id for row in score_distinct(df, make_src_bytes_detector(0)).collect()
    ) == [0, 1, 2]
    assert score_distinct(
        df, make_src_bytes_detector(0), anomalies_only=True
    ).collect() == [(2, 0, 400, True)]


def test_score_with_each_rejects_mismatched_encoders(spark):
    legacy_detector = Detector(
        make_src_bytes_detector(0).centers, encoder=HashedEncoder(hash_name="spark1")
    )
    with pytest.raises(ValueError, match="encoder"):
        score_with_each(
            make_dataframe(spark, []),
            {"old": legacy_detector, "new": make_src_bytes_detector(0)},
        )


@pytest.mark.parametrize("centers", [[], [[0.0] * 69], [[math.nan] * 70]])
def test_detector_rejects_invalid_centers(centers):
    with pytest.raises(InvalidModelError):
        Detector(centers)


def test_is_attack_is_false_only_for_exact_benign_label(spark):
    labels_df = create_local_dataframe(
        spark,
        zip(["normal.", "normal", "Normal.", "normal. ", "echo_storm.", None]),
        "label string",
    )
    assert labels_df.filter(~is_attack()).collect() == [("normal.",)]


def test_confusion_matrix_and_derived_metrics(spark):
    samples = (
        [(50, "x.")] * 3
        + [(0, "normal.")] * 4
        + [(50, "normal.")]
        + [(0, None)] * 2
        + [(None, "x.")]
    )
    df = make_dataframe(
        spark,
        [
            make_connection(src_bytes=src_bytes, label=label)
            for src_bytes, label in samples
        ],
    )
    confusion_matrices = [
        evaluate(df, make_src_bytes_detector(0)),
        ConfusionMatrix(tn=5),
        ConfusionMatrix(),
    ]
    assert metrics_table(spark, list(zip(confusion_matrices))).collect() == [
        (3, 4, 1, 2, 4, 0.75, 0.6, 0.7, 2 / 3, 0.2),
        (0, 5, 0, 0, 0, 0, 0, 1, 0, 0),
        (0,) * 10,
    ]
