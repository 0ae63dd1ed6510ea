"""Tests for exact quantiles, running totals and skew-safe joins. Size thresholds are lowered so that small inputs
exercise the large-input code paths.
"""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from strayflow import runtime
from strayflow.operators import joins, quantiles
from strayflow.operators.joins import (
    lookup_join,
    get_uncompressed_size,
    deduplicate_by_key,
)
from strayflow.operators.profiling import sketch_features
from strayflow.operators.quantiles import (
    compute_grouped_quantiles,
    compute_lower_quantiles,
)
from strayflow.operators.running_totals import add_running_totals
from strayflow.operators.sampling import bernoulli_sample, random_split
from strayflow.operators.thresholds import estimate_thresholds
from strayflow.runtime import create_local_dataframe, tree_aggregate
from tests.support.brute_force import (
    assert_within_rank_error,
    find_nearest_centers,
    quantile,
)
from tests.support.compare import get_physical_plan
from tests.support.records import make_connection

QUANTILE_LEVELS = [0.0, 0.3, 0.7, 0.95, 1.0]


def make_edge_case_distributions() -> dict[str, list[float]]:
    rng = np.random.default_rng(3)
    return {
        "one band": (1e9 + rng.random(700)).tolist(),
        "nested clumps": [
            1 + 10.0**-exponent * step
            for exponent in range(2, 15)
            for step in range(20)
        ],
        "flood": [5.0] * 600 + rng.lognormal(1.6, 0.02, 300).tolist(),
        "signs and extremes": [
            -math.inf,
            -1e308,
            -3.0,
            -5e-324,
            -0.0,
            0.0,
            5e-324,
            0.5,
            1.7e308,
            math.inf,
            math.inf,
        ],
        "single": [42.0],
    }


def compute_exact_quantile_stats(values, level):
    quantile_value = quantile(values, level)
    return quantile_value, sum(value > quantile_value for value in values), len(values)


@pytest.mark.parametrize(
    ("count", "share", "value"),
    [(1, 0.95, 1), (2, 0.95, 1), (10, 0.95, 9), (91, 0.7, 63)],
)
def test_quantile_rank_is_floored_in_double_precision(spark, count, share, value):
    df = spark.range(1, count + 1).selectExpr("id", "'all' AS name")
    assert compute_lower_quantiles(df, "id", [share])[0].value == value
    assert compute_grouped_quantiles(df, ["name"], "id", [share]).first().value == value


@pytest.mark.parametrize("name", make_edge_case_distributions())
def test_column_quantiles_match_brute_force(spark, monkeypatch, name):
    monkeypatch.setattr(quantiles, "MAX_CELLS", 30)
    values = make_edge_case_distributions()[name]
    df = create_local_dataframe(spark, zip([*values, None]), "x double")
    assert compute_lower_quantiles(df, "x", QUANTILE_LEVELS) == [
        compute_exact_quantile_stats(values, level) for level in QUANTILE_LEVELS
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_grouped_quantiles_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(quantiles, "MAX_CELLS", 150)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    groups = make_edge_case_distributions()
    df = create_local_dataframe(
        spark,
        [(name, x) for name in groups for x in [*groups[name], None]],
        "name string, x double",
    )
    expected = [
        (name, level, *compute_exact_quantile_stats(values, level))
        for name, values in groups.items()
        for level in QUANTILE_LEVELS
    ]
    assert sorted(
        compute_grouped_quantiles(df, ["name"], "x", QUANTILE_LEVELS).collect()
    ) == sorted(expected)


def test_quantiles_handle_empty_input_and_reject_out_of_range_levels(spark):
    assert compute_lower_quantiles(spark.range(0), "id", [0.5]) == []
    with pytest.raises(ValueError, match="from 0 to 1"):
        compute_lower_quantiles(spark.range(5), "id", [95])


@pytest.fixture
def many_slices(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_totals_accumulate_across_partitions(spark, many_slices):
    df = spark.range(500).selectExpr(
        "IF(id % 10 = 0, 'rare', 'common') AS name", "id", "id % 7 AS amount"
    )
    actual = add_running_totals(df, [F.desc("id")], ["amount"], by=["name"]).collect()
    for name in ("rare", "common"):
        group_rows = sorted((row for row in actual if row.name == name), reverse=True)
        cumulative_sums = list(accumulate(row.amount for row in group_rows))
        assert [(row.amount_so_far, row.amount_total) for row in group_rows] == [
            (total, cumulative_sums[-1]) for total in cumulative_sums
        ]
    assert len(actual) == 500


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limits", [{}, {"broadcast_bytes": 0}, {"broadcast_bytes": 0, "hot_key_rows": 20}]
)
def test_lookup_join_matches_standard_join(spark, how, limits):
    keys = [2] * 100 + [3] * 100 + [None] * 50 + list(range(40))
    df = create_local_dataframe(spark, enumerate(keys), "id int, key bigint")
    lookup_df = spark.range(0, 60, 2).selectExpr("id AS key", "id * 10 AS detail")
    assert Counter(
        lookup_join(df, lookup_df, ["key"], how, **limits).collect()
    ) == Counter(df.join(lookup_df, "key", how).collect())


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(100)
    lookup_df = session.range(10).selectExpr("id", "repeat('x', 1000) AS note")
    assert 10_000 < get_uncompressed_size(lookup_df) < 11_000
    assert "Broadcast" in get_physical_plan(
        lookup_join(df, lookup_df, ["id"], broadcast_bytes=11_000)
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, lookup_df, ["id"], broadcast_bytes=10_000)
    )


@pytest.mark.parametrize(("bound", "broadcasts"), [(500, False), (3_000, True)])
def test_hot_key_broadcast_respects_size_limit(spark, monkeypatch, bound, broadcasts):
    monkeypatch.setattr(joins, "HOT_BROADCAST_BYTES", bound)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(100).selectExpr("id % 10 AS id")
    lookup_df = session.range(10).withColumn("note", F.lit("x" * 1000))
    joined_df = lookup_join(df, lookup_df, ["id"], broadcast_bytes=0, hot_key_rows=5)
    assert (
        "Broadcast" in get_physical_plan(joined_df)
    ) == broadcasts and joined_df.count() == 100


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_deduplicate_by_key_removes_duplicates(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(300).selectExpr(
        "least(id, 200) AS key", "least(id, 200) * 2 AS detail"
    )
    assert sorted(deduplicate_by_key(df, "key").collect()) == [
        (key, 2 * key) for key in range(201)
    ]


def test_tree_aggregate_respects_fan_in_limit(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MERGE_FAN_IN", 3)
    partials_df = spark.range(40, numPartitions=40).selectExpr(
        "id AS total", "0L AS widest"
    )
    merge_exprs = F.expr("sum(total) AS total"), F.expr(
        "greatest(count(*), max(widest)) AS widest"
    )
    assert tree_aggregate(
        partials_df, lambda grouped: grouped.agg(*merge_exprs)
    ).collect() == [(sum(range(40)), 3)]


def test_sketches_stay_within_error_bounds_after_multilevel_merge(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MERGE_FAN_IN", 3)
    values = np.arange(150_000) ** 2 // 10**6
    scores_df = spark.range(len(values), numPartitions=12).selectExpr(
        "double(id * id div 1000000) AS sq_dist"
    )
    for percentile, scored_rows, threshold in estimate_thresholds(
        scores_df, [0, 50, 99, 100]
    ).collect():
        assert scored_rows == len(values)
        assert_within_rank_error(threshold, values, percentile / 100, error=0.001)

    connections_df = scores_df.withColumns(
        {name: F.lit(value) for name, value in make_connection().items()}
        | {"hot": F.col("sq_dist")}
    )
    feature_stats = sketch_features(connections_df).filter("feature = 'hot'").first()
    assert feature_stats.value_count == len(
        values
    ) and feature_stats.distinct_values == pytest.approx(len(set(values)), rel=0.05)
    assert_within_rank_error(feature_stats.p99, values, 0.99, error=0.001)


def test_keyed_split_is_independent_of_partitioning_and_sampling(spark):
    split_assignments = [
        dict(
            random_split(
                spark.range(4000, numPartitions=num_partitions), key="id"
            ).collect()
        )
        for num_partitions in (1, 7)
    ]
    assert split_assignments[0] == split_assignments[1]
    sampled = [
        split_assignments[0][row.id]
        for row in bernoulli_sample(spark.range(4000), key="id").collect()
    ]
    assert len(sampled) == pytest.approx(400, abs=95)
    assert sampled.count("train") / len(sampled) == pytest.approx(0.6, abs=0.12)
