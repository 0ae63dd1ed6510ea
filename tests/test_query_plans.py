"""Tests for physical query plans: column pruning, scan counts, and shuffles."""

import re

import pytest

from strayflow.queries import calibration, evaluation, features, intake
from tests.support.compare import get_physical_plan


@pytest.fixture
def plan_of(spark, odd_tables):
    def get_executed_plan(query):
        result_df = query(spark, odd_tables.folder)
        result_df.collect()
        return get_physical_plan(result_df)

    return get_executed_plan


@pytest.mark.parametrize(
    "query",
    [
        features.hashed_features,
        features.onehot_features,
        calibration.calibration_sample,
    ],
)
def test_row_level_queries_use_one_scan_and_one_map_in_arrow(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == plan.count("MapInArrow") == 1
    assert not re.search("Exchange|Join|EvalPython", plan)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (calibration.keyed_split_sample, "conn_id:bigint"),
        (calibration.train_test_split, "conn_id:bigint,label:string"),
        (
            features.tokenize_categories,
            "protocol_type:string,service:string,flag:string",
        ),
    ],
)
def test_unused_columns_are_pruned(plan_of, query, columns):
    assert f"ReadSchema: struct<{columns}>" in plan_of(query)


@pytest.mark.parametrize(
    "query", [intake.check_capture_widths, evaluation.metrics_by_service]
)
def test_reports_scan_source_table_once(plan_of, query):
    assert plan_of(query).count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        evaluation.roc_curve,
        features.category_vocabulary,
        calibration.sensor_thresholds,
        calibration.rolling_recalibration,
    ],
)
def test_rank_and_curve_queries_avoid_single_partition_and_cross_joins(plan_of, query):
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan_of(query))
