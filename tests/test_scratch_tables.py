"""Tests that operators clean up their scratch tables in the shared directory."""

import pytest

from strayflow import files
from strayflow.operators.curves import best_f1_threshold
from strayflow.runtime import new_scratch_path


@pytest.fixture
def new_tables(spark):
    scratch_root = new_scratch_path(spark, "probe").rpartition("/")[0]
    existing_names = set(files.list_names(spark, scratch_root))
    return lambda: [
        files.join_path(scratch_root, name)
        for name in set(files.list_names(spark, scratch_root)) - existing_names
    ]


def test_best_f1_threshold_leaves_no_scratch_tables(spark, new_tables):
    scores_df = spark.range(10).selectExpr(
        "double(id) AS sq_dist", "id > 6 AS is_attack"
    )
    assert best_f1_threshold(scores_df) == (6.0, 1.0)
    assert new_tables() == []
