"""Feature profiling and data quality checks on model input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.functions.columns import (
    as_double_array,
    select_fields_where,
    is_scorable,
    nonfinite_features,
    null_features,
)
from strayflow.runtime import create_local_dataframe, tree_aggregate
from strayflow.schema import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES

# 2^14 HyperLogLog registers give a relative error of about 0.8% on distinct counts.
_HLL_LOG_REGISTERS = 14
# A KLL sketch of this size takes about 200 kB and has a rank error below 0.04%.
_KLL_SKETCH_SIZE = 8_192


def _finite_or_null(name: str) -> str:
    return f"IF(abs(double({name})) < double('inf'), double({name}), NULL)"


def unpivot_numeric_features(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per record and numeric feature: the ``keep`` columns, ``feature_no`` and a double ``value``."""
    return df.select(
        *keep,
        F.posexplode(as_double_array(NUMERIC_FEATURES)).alias("feature_no", "value"),
    )


def find_unscorable_connections(
    df: DataFrame, id_columns: Sequence[str] = ("conn_id",)
) -> DataFrame:
    """Return the connections that scoring skips, with their invalid features and row count (``copies``)."""
    error_columns = [
        null_features().alias("null_features"),
        nonfinite_features().alias("nonfinite_features"),
    ]
    invalid_df = df.selectExpr(*id_columns, *FEATURES).select(
        select_fields_where(~is_scorable(), F.struct("*"))
    )
    invalid_df = invalid_df.select(*id_columns, *error_columns)
    return invalid_df.groupBy(*invalid_df.columns).agg(F.expr("count(*) AS copies"))


def profile_numeric_features(df: DataFrame) -> DataFrame:
    """Compute exact counts, range, mean and population variance for each numeric feature independently.

    ``variance_share`` is the feature's fraction of the total variance, and hence of the typical unscaled distance.
    """
    values_df = unpivot_numeric_features(df).selectExpr(
        "*", f"{_finite_or_null('value')} AS finite"
    )
    stats_df = values_df.groupBy("feature_no").agg(
        F.expr("count(*) - count(value)"),
        F.expr("count(value) - count(finite)"),
        F.expr("count(finite)"),
        F.expr("min(finite)"),
        F.expr("max(finite)"),
        F.expr("avg(finite)"),
        F.expr("IF(min(finite) = max(finite), 0D, var_pop(finite))"),
    )
    stats_by_feature = {
        NUMERIC_FEATURES[feature_no]: stats for feature_no, *stats in stats_df.collect()
    }
    profile = [
        (name, *stats_by_feature.get(name, (0, 0, 0, None, None, None, None)))
        for name in NUMERIC_FEATURES
    ]
    total_variance = sum(variance or 0.0 for *_, variance in profile)
    return create_local_dataframe(
        df.sparkSession,
        [
            (*stats, variance, variance / total_variance if variance else 0.0)
            for *stats, variance in profile
        ],
        "feature string, null_count bigint, nonfinite_count bigint, value_count bigint, min_value double, "
        "max_value double, mean_value double, variance double, variance_share double",
    )


def sketch_features(df: DataFrame) -> DataFrame:
    """Compute each feature's exact value count and approximate distinct count, median and 99th percentile.

    Fixed-size sketches are built in a single pass and merged by tree aggregation.
    """
    cleaned_df = df.selectExpr(
        *TEXT_FEATURES,
        *(f"{_finite_or_null(name)} AS {name}" for name in NUMERIC_FEATURES),
    )
    partial_aggs, merge_aggs = zip(
        *(pair for name in FEATURES for pair in _build_sketch_aggregates(name))
    )
    sketches_df = tree_aggregate(
        cleaned_df,
        lambda grouped: grouped.agg(*merge_aggs),
        lambda grouped: grouped.agg(*partial_aggs),
    )
    estimates = sketches_df.selectExpr(
        *map(_build_estimates_sql, FEATURES)
    ).first() or [(0, 0, None)] * len(FEATURES)
    return create_local_dataframe(
        df.sparkSession,
        [
            (name, count, distinct, *(quantiles or (None, None)))
            for name, (count, distinct, quantiles) in zip(FEATURES, estimates)
        ],
        "feature string, value_count bigint, distinct_values bigint, p50 double, p99 double",
    )


def _build_sketch_aggregates(name: str) -> list[tuple[Column, Column]]:
    """Return a (partial, merge) pair of aggregate expressions for a feature's count and each of its sketches."""
    aggregates = {
        "count": (f"count({name})", "sum"),
        "hll": (
            f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {_HLL_LOG_REGISTERS})",
            "hll_union_agg",
        ),
    }
    if name in NUMERIC_FEATURES:
        aggregates["kll"] = (
            f"kll_sketch_agg_double({name}, {_KLL_SKETCH_SIZE})",
            "kll_merge_agg_double",
        )
    return [
        (
            F.expr(f"{partial_sql} AS {name}__{kind}"),
            F.expr(f"{merge_fn}({name}__{kind}) AS {name}__{kind}"),
        )
        for kind, (partial_sql, merge_fn) in aggregates.items()
    ]


def _build_estimates_sql(name: str) -> str:
    """Build the SQL for a struct of a feature's value count, distinct count and p50/p99 estimates."""
    quantiles_sql = f"IF({name}__count > 0, kll_sketch_get_quantile_double({name}__kll, array(0.5D, 0.99D)), NULL)"
    return f"struct({name}__count, hll_sketch_estimate({name}__hll), {quantiles_sql if name in NUMERIC_FEATURES else 'NULL'})"
