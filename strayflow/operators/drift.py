"""Drift metrics that compare live traffic with a detector's training data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.functions.columns import is_scorable, sql_double
from strayflow.functions.metrics import ratio
from strayflow.operators.categories import unpivot_text_features
from strayflow.operators.profiling import unpivot_numeric_features
from strayflow.operators.quantiles import OrderStatistic, compute_order_statistics
from strayflow.operators.running_totals import add_running_totals
from strayflow.runtime import cached, create_local_dataframe
from strayflow.schema import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES

_SCORE_BINS = 10
_MIN_BIN_SHARE = 0.0001


def feature_drift(training_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Compute an exact ``distance`` in [0, 1] per feature between the scorable training and live rows.

    Numeric features use the Kolmogorov-Smirnov statistic and text features use total variation distance. The distance
    is null if either input has no scorable rows. Only the counts per distinct value are shuffled and sorted.
    """
    df = training_df.selectExpr(*FEATURES, "false AS is_live").union(
        live_df.selectExpr(*FEATURES, "true AS is_live")
    )
    df = df.filter(is_scorable())
    count_exprs = [
        F.expr("count_if(NOT is_live) AS trained"),
        F.expr("count_if(is_live) AS live"),
    ]
    # Count numeric features separately and add their names afterwards: fixed-width keys aggregate twice as fast.
    numeric_df = (
        unpivot_numeric_features(df, ["is_live"])
        .groupBy("feature_no", "value")
        .agg(*count_exprs)
    )
    names_sql = f"array({', '.join(map(repr, NUMERIC_FEATURES))})"
    numeric_df = numeric_df.selectExpr(
        f"{names_sql}[feature_no] AS feature", "value AS number", "trained", "live"
    )
    text_df = (
        unpivot_text_features(df, ["is_live"])
        .groupBy("feature", "value")
        .agg(*count_exprs)
    )
    counts_df = numeric_df.unionByName(text_df, allowMissingColumns=True)
    totals_df = add_running_totals(
        counts_df, ["number", "value"], ["trained", "live"], by=["feature"]
    )
    distances_df = totals_df.groupBy("feature").agg(
        F.expr(
            "max(abs(try_divide(trained_so_far, trained_total) - try_divide(live_so_far, live_total))) AS ks"
        ),
        F.expr(
            "sum(abs(try_divide(trained, trained_total) - try_divide(live, live_total))) / 2 AS total_variation"
        ),
    )
    distances_by_feature = {row.feature: row.asDict() for row in distances_df.collect()}
    measures = {
        name: "total_variation" if name in TEXT_FEATURES else "ks" for name in FEATURES
    }
    return create_local_dataframe(
        training_df.sparkSession,
        [
            (name, measure, distances_by_feature.get(name, {}).get(measure))
            for name, measure in measures.items()
        ],
        "feature string, measure string, distance double",
    )


def score_drift(
    training_scores: DataFrame, live_scores: DataFrame, period_col: str
) -> DataFrame:
    """Compute ``scored_rows``, ``anomaly_rate`` and ``psi`` for each value of ``period_col``.

    ``psi`` is the population stability index over the exact deciles of the training scores, or null if there are
    none. A score equal to a decile falls in the lower bin, and each bin's share is floored at 0.0001.
    """
    with cached(training_scores.select("sq_dist")) as distances_df:
        edges = compute_order_statistics(
            distances_df,
            "sq_dist",
            lambda count: [
                i * (count - 1) // _SCORE_BINS for i in range(1, _SCORE_BINS)
            ],
        )
    count_exprs = [
        F.expr(f"count_if(sq_dist > {sql_double(edge.value)}) AS above_{i}")
        for i, edge in enumerate(edges)
    ]
    periods_df = live_scores.groupBy(period_col).agg(
        F.expr("count(*) AS scored_rows"),
        F.expr("count_if(is_anomaly) / count(*) AS anomaly_rate"),
        *count_exprs,
    )
    return periods_df.selectExpr(
        period_col, "scored_rows", "anomaly_rate", f"{_stability_index(edges)} AS psi"
    )


def _stability_index(edges: Sequence[OrderStatistic]) -> str:
    """Build the PSI SQL expression, counting each bin as rows above its lower edge minus rows above its upper edge."""
    if not edges:
        return "double(NULL)"
    total = edges[0].total_rows
    training_above = [total, *(edge.rows_above for edge in edges), 0]
    live_above = ["scored_rows", *(f"above_{i}" for i in range(len(edges))), "0"]
    expected = [
        sql_double(max((left - right) / total, _MIN_BIN_SHARE))
        for left, right in pairwise(training_above)
    ]
    actual = [
        f"greatest(({left} - {right}) / scored_rows, {_MIN_BIN_SHARE}D)"
        for left, right in pairwise(live_above)
    ]
    return " + ".join(
        f"({live} - {baseline}) * ln({live} / {baseline})"
        for live, baseline in zip(actual, expected)
    )


def score_percentiles(
    training_scores: DataFrame, scores: DataFrame, key: str = "conn_id"
) -> DataFrame:
    """Compute the count and share of training scores strictly below each ``sq_dist`` in ``scores``.

    The inputs are unioned and sorted to avoid a range join. The unique ``key`` is part of the sort order, so a large
    number of tied scores is spread across many tasks.
    """
    counts_df = training_scores.groupBy("sq_dist").agg(F.expr("count(*) AS trained"))
    combined_df = scores.selectExpr(key, "sq_dist", "0L AS trained").unionByName(
        counts_df, allowMissingColumns=True
    )
    ranked_df = add_running_totals(
        combined_df, ["sq_dist", "trained", key], ["trained"]
    ).filter("trained = 0")
    share_sql = ratio("trained_so_far", "trained_total")
    return ranked_df.selectExpr(
        key, "sq_dist", "trained_so_far AS rows_below", f"{share_sql} AS share_below"
    )
