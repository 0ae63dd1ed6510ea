import random
from datetime import date, timedelta

import pytest

from strayflow.operators.quantiles import quantile_rank, compute_trailing_quantiles
from strayflow.operators.thresholds import (
    compute_rolling_thresholds,
    compute_thresholds_by_key,
)
from strayflow.runtime import create_local_dataframe

FIRST_DAY = date(2024, 2, 27)


def test_trailing_quantiles_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("strayflow.operators.quantiles.MAX_CELLS", 16)
    rng = random.Random(3)
    days = [FIRST_DAY + timedelta(rng.choice([0, 1, 2, 4, 11])) for _ in range(600)]
    rows = [
        (day, rng.choice([None, 5.0, 5 + rng.random() / 100, rng.expovariate(0.1)]))
        for day in days
    ]
    expected = set()
    for day in (FIRST_DAY + timedelta(offset) for offset in range(16)):
        window_values = sorted(
            value
            for row_day, value in rows
            if value is not None and 1 <= (day - row_day).days <= 3
        )
        for level in (0.6, 0.95) if window_values else ():
            quantile_value = window_values[quantile_rank(level, len(window_values))]
            expected.add(
                (
                    day,
                    level,
                    quantile_value,
                    sum(value > quantile_value for value in window_values),
                    len(window_values),
                )
            )
    actual_df = compute_trailing_quantiles(
        create_local_dataframe(spark, rows, "day date, x double"),
        "day",
        3,
        "x",
        [0.6, 0.95],
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_trailing_quantiles_reject_zero_day_window(spark):
    with pytest.raises(ValueError):
        compute_trailing_quantiles(
            create_local_dataframe(spark, [], "day date, x double"),
            "day",
            0,
            "x",
            [0.5],
        )


@pytest.mark.parametrize(
    "calibrate",
    [
        compute_rolling_thresholds,
        lambda scores_df: compute_thresholds_by_key(scores_df, "received_date"),
    ],
)
def test_calibration_leaves_only_result_in_scratch_directory(
    spark, calibrate, tmp_path, monkeypatch
):
    monkeypatch.setattr("strayflow.runtime._shared_folder", lambda _: str(tmp_path))
    rows = [(FIRST_DAY + timedelta(i % 3), float(i), False) for i in range(30)]
    result_df = calibrate(
        create_local_dataframe(
            spark, rows, "received_date date, sq_dist double, is_anomaly boolean"
        )
    )
    assert len(list(tmp_path.iterdir())) == 1
    assert result_df.count() == 3
