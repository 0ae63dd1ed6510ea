"""Exact and approximate anomaly thresholds from scores, computed globally or per sensor, cluster or day."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.functions.columns import sql_double, week_start
from strayflow.operators.joins import lookup_join
from strayflow.operators.quantiles import (
    compute_grouped_quantiles,
    compute_lower_quantiles,
    compute_trailing_quantiles,
)
from strayflow.operators.training import DEFAULT_QUANTILE
from strayflow.runtime import (
    MERGE_GROUP,
    cached,
    create_local_dataframe,
    materialize,
    tree_aggregate,
    scratch_scope,
)

# A quantile summary stores the scores at this many evenly spaced ranks. Building it and each merge level add at most
# one step of rank error, so the total stays within 1/1000 of the row count even with a billion tasks.
_SUMMARY_STEPS = 10_000
# A KLL sketch of this size takes about 25 kB and has a rank error of about 0.3%, regardless of the number of merges.
_SKETCH_SIZE = 1_000


def compute_exact_thresholds(
    scores: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the exact ``sq_dist`` threshold at each percentile and the number of alerts it would raise."""
    with cached(scores.select("sq_dist")) as distances_df:
        order_stats = compute_lower_quantiles(
            distances_df, "sq_dist", [percentile / 100 for percentile in percentiles]
        )
    return create_local_dataframe(
        scores.sparkSession,
        [
            (percentile, stat.total_rows, stat.value, stat.rows_above)
            for percentile, stat in zip(percentiles, order_stats)
        ],
        "percent int, scored_rows bigint, threshold double, rows_above bigint",
    )


def estimate_thresholds(scores: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate the threshold at each percentile in a single pass, with a deterministic bound on the rank error."""
    probabilities = F.from_json(
        F.lit(json.dumps(_quantile_grid().tolist())), "array<double>"
    )
    quantile_values = F.percentile_approx("sq_dist", probabilities, _SUMMARY_STEPS)
    partial_aggs = F.count("sq_dist").alias("scored_rows"), quantile_values.alias(
        "steps"
    )
    schema = f"{MERGE_GROUP} int, scored_rows bigint, steps array<double>"
    merged_df = tree_aggregate(
        scores.select("sq_dist").dropna(),
        lambda grouped: grouped.applyInArrow(_merge_summaries, schema),
        lambda grouped: grouped.agg(*partial_aggs),
    )
    index_sql = f"int(greatest(1, ceil(percent * {_SUMMARY_STEPS} / 100)))"
    exploded_df = merged_df.select(
        F.explode(F.lit(list(percentiles))).alias("percent"), "scored_rows", "steps"
    )
    return exploded_df.selectExpr(
        "percent", "scored_rows", f"element_at(steps, {index_sql}) AS threshold"
    )


def _quantile_grid() -> np.ndarray:
    return np.arange(1, _SUMMARY_STEPS + 1) / _SUMMARY_STEPS


def _merge_summaries(summaries: pa.Table) -> pa.Table:
    """Merge quantile summaries, weighting each score by the row count of its summary."""
    counts = summaries["scored_rows"].to_numpy()
    scores = summaries["steps"].combine_chunks().flatten().to_numpy()
    order = np.argsort(scores)
    cumulative_weights = np.cumsum(np.repeat(counts, _SUMMARY_STEPS)[order])
    quantile_values = scores[order][
        np.searchsorted(cumulative_weights / cumulative_weights[-1], _quantile_grid())
    ]
    return pa.table(
        {
            MERGE_GROUP: summaries[MERGE_GROUP][:1],
            "scored_rows": [counts.sum()],
            "steps": [quantile_values],
        }
    )


def build_daily_sketches(scores: DataFrame) -> DataFrame:
    """Build one mergeable, bounded-size KLL sketch of ``sq_dist`` per ``received_date``."""
    return scores.groupBy("received_date").agg(
        F.expr("count(*) AS scored_rows"),
        F.expr(f"kll_sketch_agg_double(sq_dist, {_SKETCH_SIZE}) AS sketch"),
    )


def estimate_weekly_thresholds(
    sketches_df: DataFrame, quantile: float = DEFAULT_QUANTILE
) -> DataFrame:
    """Estimate one threshold per week by merging :func:`build_daily_sketches` output, without rereading records."""
    return sketches_df.groupBy(week_start("received_date")).agg(
        F.expr("int(count(*)) AS day_count"),
        F.expr("sum(scored_rows) AS scored_rows"),
        F.expr(
            f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch), {sql_double(quantile)}) AS threshold"
        ),
    )


def compute_thresholds_by_key(
    scores: DataFrame, key: str, quantile: float = DEFAULT_QUANTILE
) -> DataFrame:
    """Compute an exact threshold per ``key``, with counts of the rows above it and the rows the detector flagged."""
    with scratch_scope(scores.sparkSession) as retain:
        scores = materialize(scores.select(key, "sq_dist", "is_anomaly"))
        anomaly_counts_df = scores.groupBy(key).agg(
            F.expr("count_if(is_anomaly) AS flagged_rows")
        )
        thresholds_df = compute_grouped_quantiles(
            scores, [key], "sq_dist", [quantile]
        ).join(anomaly_counts_df, key)
        columns = (
            key,
            "total_rows AS scored_rows",
            "value AS threshold",
            "rows_above",
            "flagged_rows",
        )
        return retain(thresholds_df.selectExpr(*columns))


def compute_cluster_thresholds(
    training_scores: DataFrame,
    live_scores: DataFrame,
    k: int,
    quantile: float = DEFAULT_QUANTILE,
) -> DataFrame:
    """Compute a threshold for each of ``k`` clusters from its training rows, and count the live rows above it.

    A cluster without training rows has a null threshold and an anomaly count of zero.
    """
    with cached(training_scores.select("cluster_no", "sq_dist")) as distances_df:
        quantile_rows = compute_grouped_quantiles(
            distances_df, ["cluster_no"], "sq_dist", [quantile]
        ).collect()
    train_stats = dict.fromkeys(range(k), (0, None)) | {
        row.cluster_no: (row.total_rows, row.value) for row in quantile_rows
    }
    thresholds_sql = ", ".join(
        "double(NULL)" if threshold is None else sql_double(threshold)
        for _, threshold in train_stats.values()
    )
    counts_df = live_scores.groupBy("cluster_no").agg(
        F.expr("count(*)"),
        F.expr(f"count_if(sq_dist > array({thresholds_sql})[cluster_no])"),
    )
    live_counts = {cluster: counts for cluster, *counts in counts_df.collect()}
    return create_local_dataframe(
        live_scores.sparkSession,
        [
            (cluster, *train_stats[cluster], *live_counts.get(cluster, (0, 0)))
            for cluster in range(k)
        ],
        "cluster_no int, train_rows bigint, threshold double, live_rows bigint, anomaly_count bigint",
    )


def compute_rolling_thresholds(
    scores: DataFrame, history_days: int = 7, quantile: float = DEFAULT_QUANTILE
) -> DataFrame:
    """Count anomalies per ``received_date`` using the exact threshold of the preceding ``history_days`` calendar days.

    A date without any history has a null threshold and anomaly count.
    """
    with scratch_scope(scores.sparkSession) as retain:
        scores = materialize(scores.select("received_date", "sq_dist"))
        thresholds_df = materialize(
            compute_trailing_quantiles(
                scores, "received_date", history_days, "sq_dist", [quantile]
            )
        )
        grouped_by_date = lookup_join(
            scores, thresholds_df, ["received_date"], "left"
        ).groupBy("received_date")
        return retain(
            grouped_by_date.agg(
                F.expr("count(*) AS scored_rows"),
                F.expr("coalesce(max(total_rows), 0) AS history_rows"),
                F.expr("max(value) AS threshold"),
                F.expr("sum(bigint(sq_dist > value)) AS anomaly_count"),
            )
        )
