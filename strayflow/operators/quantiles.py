"""Exact order statistics without sorting the data.

The ``q`` quantile of ``n`` values is the one at 0-based ascending rank ``floor(q * (n - 1))``, in double arithmetic and
never interpolated: the 0.95 quantile of 1 to 10 is 9. None of Spark's percentile functions uses this rank, and the
exact ones process an entire group in a single task.

Values are first counted in logarithmic buckets, which partial aggregation reduces to a few hundred rows per task. Only
the bucket containing the target rank is refined: it is split into equal-width bins while it has too many rows, then
grouped by value. Duplicate values aggregate to a single row. Each step rescans the input, so cache or materialize it.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from strayflow.functions.columns import sql_double
from strayflow.operators.joins import lookup_join
from strayflow.runtime import materialize

# Maximum number of bins per range. A range with at most this many rows is grouped by value instead.
MAX_CELLS = 20_000

# Sixteen buckets per power of two. The offset stops the bucket numbers of tiny magnitudes from changing sign.
_LOG_BUCKET_SQL = (
    "coalesce(signum(value) * (floor(least(log2(abs(value)), 1025) * 16) + 20000), 0)"
)


class OrderStatistic(NamedTuple):
    """A column value, with the number of rows strictly above it and the total row count."""

    value: float
    rows_above: int
    total_rows: int


class _Range(NamedTuple):
    below: int
    inside: int
    low: float
    high: float


def quantile_rank(quantile: float, count: int) -> int:
    """Return the 0-based ascending rank of a quantile among ``count`` values."""
    return math.floor(quantile * (count - 1))


def _validate_quantiles(quantiles: Sequence[float]) -> None:
    if not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError(f"quantiles must lie from 0 to 1, not {list(quantiles)}")


def compute_lower_quantiles(
    df: DataFrame, column: str, quantiles: Sequence[float]
) -> list[OrderStatistic]:
    """Return the exact quantiles of a column's non-null values, or an empty list if there are none."""
    _validate_quantiles(quantiles)
    return compute_order_statistics(
        df,
        column,
        lambda count: [quantile_rank(quantile, count) for quantile in quantiles],
    )


def compute_order_statistics(
    df: DataFrame, column: str, get_ranks: Callable[[int], Sequence[int]]
) -> list[OrderStatistic]:
    """Return the values at ranks ``get_ranks(n)`` among ``n`` non-null values, or an empty list if ``n`` is 0."""
    values_df = df.selectExpr(f"double({column}) AS value").filter("value IS NOT NULL")
    ranges = _build_sorted_ranges(
        _summarize_bins(values_df, [F.expr(_LOG_BUCKET_SQL)]).collect(), below=0
    )
    if not ranges:
        return []
    total_rows = ranges[-1].below + ranges[-1].inside
    ranks = get_ranks(total_rows)

    while True:
        start_ranks = [span.below for span in ranges]
        target_ranges = [
            ranges[bisect.bisect_right(start_ranks, rank) - 1] for rank in ranks
        ]
        unresolved = sorted({span for span in target_ranges if span.low < span.high})
        if not unresolved:
            return [
                OrderStatistic(
                    span.low, total_rows - span.below - span.inside, total_rows
                )
                for span in target_ranges
            ]
        bin_expr = F.expr(f"CASE {' '.join(map(_bin_case_sql, unresolved))} END").alias(
            "cell"
        )
        bins = _summarize_bins(
            values_df.select("value", bin_expr).filter("cell IS NOT NULL"), ["cell"]
        ).collect()
        refined_ranges = {span for span in target_ranges if span not in unresolved}
        for span in unresolved:
            refined_ranges.update(
                _build_sorted_ranges(
                    (row for row in bins if row.cell.below == span.below), span.below
                )
            )
        ranges = sorted(refined_ranges)


def _build_sorted_ranges(cells: Iterable[Row], below: int) -> list[_Range]:
    ranges = []
    for cell in sorted(cells, key=lambda row: row.low):
        ranges.append(_Range(below, cell.inside, cell.low, cell.high))
        below += cell.inside
    return ranges


def _equal_width_bin_sql(low: str, high: str) -> str:
    return f"double(floor((value - {low}) / ({high} - {low}) * {MAX_CELLS}))"


def _bin_case_sql(span: _Range) -> str:
    low = sql_double(span.low)
    high = sql_double(span.high)
    bin_sql = _equal_width_bin_sql(low, high) if span.inside > MAX_CELLS else "value"
    return f"WHEN value >= {low} AND value <= {high} THEN named_struct('below', {span.below}L, 'cell', {bin_sql})"


def compute_grouped_quantiles(
    df: DataFrame, by: Sequence[str], column: str, quantiles: Sequence[float]
) -> DataFrame:
    """Compute exact quantiles for any number of groups of any size, without collecting to the driver.

    Returns the ``by`` columns, which must not be null, then ``quantile``, ``value``, ``rows_above`` and ``total_rows``.
    """
    values_df = _assign_log_buckets(df, by, column)
    keys = [*by, "band"]
    return _select_quantiles(
        _summarize_bins(values_df, keys),
        lambda ranges_df: lookup_join(values_df, ranges_df, keys),
        by,
        quantiles,
    )


def compute_trailing_quantiles(
    df: DataFrame, date_column: str, days: int, column: str, quantiles: Sequence[float]
) -> DataFrame:
    """Like :func:`compute_grouped_quantiles`, per date over the preceding ``days`` calendar days, if they have rows.

    Each row falls in several windows but is counted once: only the daily counts and target ranges are exploded.
    """
    if days < 1:
        raise ValueError(f"a history needs at least one day, not {days}")
    values_df = _assign_log_buckets(df, [date_column], column).withColumnRenamed(
        date_column, "own_date"
    )
    lag = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("lag")
    daily_buckets_df = _summarize_bins(values_df, ["own_date", "band"]).select("*", lag)
    buckets_df = daily_buckets_df.groupBy(
        F.date_add("own_date", "lag").alias(date_column), "band"
    ).agg(
        F.sum("inside").alias("inside"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )

    def join_values(ranges_df: DataFrame) -> DataFrame:
        daily_ranges_df = ranges_df.select("*", lag).withColumn(
            "own_date", F.date_sub(date_column, "lag")
        )
        return lookup_join(values_df, daily_ranges_df, ["own_date", "band"])

    return _select_quantiles(buckets_df, join_values, [date_column], quantiles)


def _assign_log_buckets(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    values_df = df.selectExpr(*by, f"double({column}) AS value").filter(
        "value IS NOT NULL"
    )
    return values_df.selectExpr("*", f"{_LOG_BUCKET_SQL} AS band")


def _select_quantiles(
    buckets_df: DataFrame,
    join_values: Callable[[DataFrame], DataFrame],
    by: Sequence[str],
    quantiles: Sequence[float],
) -> DataFrame:
    """Refine each group's buckets to its exact quantiles. ``join_values`` joins ranges to their buckets' values."""
    _validate_quantiles(quantiles)
    partition_sql = f"PARTITION BY {', '.join(by)}"
    buckets_df = buckets_df.selectExpr(
        "*",
        f"sum(inside) OVER ({partition_sql}) AS total_rows",
        f"sum(inside) OVER ({partition_sql} ORDER BY low) - inside AS below",
    )
    quantiles_sql = f"explode(array({', '.join(map(sql_double, dict.fromkeys(quantiles)))})) AS quantile"
    ranges_df = materialize(
        _filter_ranges_containing_rank(buckets_df.selectExpr("*", quantiles_sql))
    )
    while not ranges_df.filter(_needs_refinement_sql()).isEmpty():
        ranges_df = materialize(_refine_ranges(join_values(ranges_df), by))
    return _refine_ranges(join_values(ranges_df), by).selectExpr(
        *by,
        "quantile",
        "low AS value",
        "total_rows - below - inside AS rows_above",
        "total_rows",
    )


def _needs_refinement_sql() -> str:
    return f"low < high AND inside > {MAX_CELLS}"


def _summarize_bins(values_df: DataFrame, keys: Sequence) -> DataFrame:
    aggregates = ["count(*) AS inside", "min(value) AS low", "max(value) AS high"]
    return values_df.groupBy(*keys).agg(*map(F.expr, aggregates))


def _filter_ranges_containing_rank(ranges_df: DataFrame) -> DataFrame:
    return ranges_df.filter(
        "floor(quantile * (total_rows - 1)) - below BETWEEN 0 AND inside - 1"
    )


def _refine_ranges(joined_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Narrow each range, already joined to its bucket's values, to the bin containing the target rank."""
    in_range_df = joined_df.filter("value >= low AND value <= high")
    bin_expr = F.expr(
        f"IF({_needs_refinement_sql()}, {_equal_width_bin_sql('low', 'high')}, value) AS cell"
    )
    bins_df = _summarize_bins(
        in_range_df, [*by, "quantile", "band", "total_rows", "below", bin_expr]
    )
    running_count_sql = (
        f"sum(inside) OVER (PARTITION BY {', '.join(by)}, quantile ORDER BY low)"
    )
    return _filter_ranges_containing_rank(
        bins_df.withColumn("below", F.expr(f"below + {running_count_sql} - inside"))
    ).drop("cell")
