"""Test statistics on small datasets against hand-calculated expected values."""

import math

import pytest

from strayflow.operators.capture_checks import infer_types
from strayflow.operators.curves import best_f1_threshold, ranking_quality
from strayflow.operators.drift import feature_drift, score_drift
from strayflow.runtime import create_local_dataframe
from tests.support.records import (
    make_src_bytes_detector,
    make_connection,
    to_csv_line,
    make_dataframe,
)

# (score, is_attack) pairs, with byte counts used as scores.
LABELED_SCORES = [(1, False), (2, True), (2, False), (3, False), (4, True)]


def test_feature_drift(spark):
    training_df = make_dataframe(
        spark,
        [
            make_connection(hot=hot, flag=flag)
            for hot, flag in zip([1, 2, 3, 4], "AAAB")
        ],
    )
    live_df = make_dataframe(
        spark,
        [
            make_connection(hot=3, flag="B"),
            make_connection(hot=9, flag="C"),
            make_connection(hot=None),
        ],
    )
    distances = {
        row.feature: row[1:] for row in feature_drift(training_df, live_df).collect()
    }
    assert (distances.pop("hot"), distances.pop("flag")) == (
        ("ks", 0.5),
        ("total_variation", 0.75),
    )
    assert {distance for _, distance in distances.values()} == {0}


def test_score_drift(spark):
    training_df = create_local_dataframe(spark, zip(range(1, 11)), "sq_dist double")
    live_rows = [("same", score, False) for score in range(1, 11)] + [
        ("split", 1, False),
        ("split", 50, True),
    ]
    live_df = create_local_dataframe(
        spark, live_rows, "day string, sq_dist double, is_anomaly boolean"
    )
    same_row, split_row = sorted(score_drift(training_df, live_df, "day").collect())
    assert same_row == ("same", 10, 0, 0) and split_row[:3] == ("split", 2, 0.5)
    assert split_row.psi == pytest.approx(
        2 * 0.4 * math.log(5) + 8 * 0.0999 * math.log(1000)
    )


def test_ranking_quality(spark):
    connections_df = make_dataframe(
        spark,
        [
            make_connection(src_bytes=src_bytes, label="x." if is_attack else "normal.")
            for src_bytes, is_attack in LABELED_SCORES
        ],
    )
    (row,) = ranking_quality(
        connections_df, {"bytes": make_src_bytes_detector(0)}
    ).collect()
    assert row == ("bytes", 2, 3, (1.5 + 3) / 6, (1 + 2 / 4) / 2)


def test_best_f1_threshold_returns_highest_on_tie(spark):
    assert best_f1_threshold(
        create_local_dataframe(
            spark, LABELED_SCORES, "sq_dist double, is_attack boolean"
        )
    ) == (3, 2 / 3)


def test_inferred_types(spark):
    records = [
        make_connection(duration="1.5", hot="?", urgent=""),
        make_connection(urgent="", land=""),
    ]
    lines = [
        {"file_name": "a", "line_no": line_no, "line_text": to_csv_line(record)}
        for line_no, record in enumerate(records, 1)
    ]
    types = {
        row.column_name: row[3:]
        for row in infer_types(make_dataframe(spark, lines, "capture_lines")).collect()
    }
    expected = {"duration": ("double", 0, 0), "hot": ("string", 0, 1)}
    expected |= {"urgent": ("string", 2, 0), "land": ("bigint", 1, 0)}
    assert len(types) == 41 and expected.items() <= types.items()
