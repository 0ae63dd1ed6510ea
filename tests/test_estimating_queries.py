"""Test that sampling and approximate queries stay within their stated error bounds of the exact result."""

import math
from datetime import timedelta

import pytest

from strayflow.queries import calibration, features, live_feed
from strayflow.schema import FEATURES, TEXT_FEATURES
from tests.support.brute_force import (
    assert_sampled_threshold,
    assert_within_rank_error,
    feature_matrix,
    compute_scores,
)


@pytest.fixture
def run(spark, filled_tables):
    return lambda query: sorted(query(spark, filled_tables.folder).collect())


def score_with_primary_model(tables, source):
    encoded_pdf = tables.hashed(source)
    return encoded_pdf.assign(
        score=compute_scores(feature_matrix(encoded_pdf), tables.model("primary")[0])
    )


def assert_within_binomial_tolerance(outcomes, probability):
    assert abs(sum(outcomes) - probability * len(outcomes)) <= 5 * math.sqrt(
        probability * (1 - probability) * len(outcomes)
    )


def test_train_test_split(run, filled_tables):
    rows = run(calibration.train_test_split)
    source_rows = filled_tables.database.sql(
        "SELECT conn_id, label FROM labeled_connections ORDER BY conn_id"
    ).fetchall()
    assert [(row.conn_id, row.label) for row in rows] == source_rows
    assert {row.side for row in rows} == {"train", "test"}
    by_label = [
        [row for row in rows if row.label == label]
        for label in {row.label for row in rows}
    ]
    for group in [rows, rows[: len(rows) // 2], *by_label]:
        assert_within_binomial_tolerance([row.side == "train" for row in group], 0.6)
    assert run(calibration.train_test_split) == rows


def test_calibration_sample(run, filled_tables):
    sampled_scores = dict(run(calibration.calibration_sample))
    pdf = score_with_primary_model(filled_tables, "labeled")
    assert sampled_scores.items() <= dict(zip(pdf.conn_id, pdf.score)).items()
    for group_pdf in (
        pdf,
        pdf[pdf.conn_id < pdf.conn_id.median()],
        pdf[pdf.score < pdf.score.median()],
    ):
        assert_within_binomial_tolerance(group_pdf.conn_id.isin(sampled_scores), 0.1)


def test_calibrate_threshold(run, filled_tables):
    (row,) = run(calibration.calibrate_threshold)
    distances = score_with_primary_model(filled_tables, "live").score.to_numpy()
    assert (row.scored_rows, row.rows_above) == (
        len(distances),
        (distances > row.threshold).sum(),
    )
    assert abs(row.sample_rows - len(distances) / 10) <= 1.5 * math.sqrt(len(distances))
    assert_sampled_threshold(row.threshold, distances, row.sample_rows)


def test_approx_score_quantiles(run, filled_tables):
    rows = run(calibration.approx_score_quantiles)
    distances = score_with_primary_model(filled_tables, "live").score
    assert [row[:2] for row in rows] == [
        (percent, len(distances)) for percent in (50, 90, 95, 99)
    ]
    for row in rows:
        assert_within_rank_error(
            row.threshold, distances, row.percent / 100, error=0.001
        )


def test_approx_weekly_thresholds(run, filled_tables):
    live_pdf = score_with_primary_model(filled_tables, "live")
    by_week = live_pdf.groupby(
        live_pdf.received_date.map(
            lambda day: (day - timedelta(days=day.weekday())).date()
        )
    )
    for row, (week_start, week_pdf) in zip(
        run(calibration.approx_weekly_thresholds), by_week, strict=True
    ):
        assert row[:3] == (week_start, week_pdf.received_date.nunique(), len(week_pdf))
        assert_within_rank_error(row.threshold, week_pdf.score, 0.95, error=0.02)


def test_stream_sensor_thresholds(run, filled_tables):
    by_sensor = score_with_primary_model(filled_tables, "live").groupby("sensor_id")
    for row, (sensor_id, sensor_pdf) in zip(
        run(live_feed.stream_sensor_thresholds), by_sensor, strict=True
    ):
        assert row[:2] == (sensor_id, len(sensor_pdf))
        assert_within_rank_error(row.threshold, sensor_pdf.score, 0.95, error=0.02)


def test_approx_feature_profile(run, filled_tables):
    rows = run(features.approx_feature_profile)
    assert [row.feature for row in rows] == sorted(FEATURES)
    for row in rows:
        predicate = "{} IS NOT NULL" if row.feature in TEXT_FEATURES else "isfinite({})"
        values = filled_tables.query(
            f"SELECT {row.feature} FROM live_connections WHERE {predicate.format(row.feature)}"
        )
        values = values[row.feature]
        assert row.value_count == len(values)
        assert abs(row.distinct_values - values.nunique()) <= max(
            2, 0.05 * values.nunique()
        )
        if row.feature in TEXT_FEATURES:
            assert (row.p50, row.p99) == (None, None)
            continue
        for estimate, probability in ((row.p50, 0.5), (row.p99, 0.99)):
            rank = math.floor(probability * (len(values) - 1))
            tolerance = 0.001 * len(values) + 1
            assert (values == estimate).any()
            assert (
                (values < estimate).sum() - tolerance
                <= rank
                <= (values <= estimate).sum() - 1 + tolerance
            )


@pytest.mark.parametrize(
    "query",
    [
        calibration.train_test_split,
        calibration.calibration_sample,
        calibration.approx_score_quantiles,
        calibration.approx_weekly_thresholds,
        live_feed.stream_sensor_thresholds,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables.folder).collect() == []


def test_profile_includes_every_feature_for_empty_input(spark, empty_tables):
    rows = features.approx_feature_profile(spark, empty_tables.folder).collect()
    assert rows == [(name, 0, 0, None, None) for name in FEATURES]
