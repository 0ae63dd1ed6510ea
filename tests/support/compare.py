"""Helpers for comparing Spark results with expected rows and inspecting query execution."""

import uuid
from contextlib import contextmanager

import pytest


def _sort_key(row: tuple) -> tuple:
    """Sort by exactly compared columns first, so that floating-point rounding differences cannot reorder rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing doubles with a small tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            if actual_value != expected_value:
                assert isinstance(actual_value, (float, list)), (
                    actual_row,
                    expected_row,
                )
                assert actual_value == pytest.approx(
                    expected_value, rel=1e-9, abs=1e-12
                ), (actual_row, expected_row)


def assert_matches_sql(result_df, tables, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as DuckDB returns for ``sql``."""
    expected = tables.database.sql(sql)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def get_physical_plan(df) -> str:
    """Return the physical plan as text. After ``df.collect()``, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def capture_job_ids(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    group_id, job_ids = uuid.uuid4().hex, []
    spark.sparkContext.setJobGroup(group_id, "counted")
    yield job_ids
    spark.sparkContext._jsc.clearJobGroup()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)


def track_rows_read(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
