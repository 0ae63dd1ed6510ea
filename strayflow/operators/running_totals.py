"""Running totals over a whole table, computed in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from strayflow.runtime import collect_bounded, create_local_dataframe, materialize

_MAX_SLICES = 1_000_000


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    count_columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_so_far`` (current row included) and ``<name>_total`` for each integer column in ``count_columns``.

    A plain window would process an entire group in one task. Instead, rows are range-partitioned into slices, and each
    slice's running sum is offset by the totals of the preceding slices. ``order_by`` must be unique within a group,
    and ``by`` may define a few large groups, such as models or features.
    """
    # Range boundaries are sampled, so materialize the slices to keep them stable across retries.
    sliced_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    keys = [*by, "_slice"]
    sums_df = sliced_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    slice_sums = sorted(
        collect_bounded(sums_df, _MAX_SLICES, "groups and slices"),
        key=lambda row: row["_slice"],
    )

    dtypes = dict(sliced_df.dtypes)
    fields = [f"{name} {dtypes[name]}" for name in keys]
    fields += [
        f"{name}_{suffix} bigint"
        for suffix in ("so_far", "total")
        for name in count_columns
    ]
    offsets_df = create_local_dataframe(
        df.sparkSession, _compute_slice_offsets(slice_sums, len(by)), ", ".join(fields)
    )

    # Hash partitioning by slice ID would cause skew, giving some tasks several slices and others none.
    repartitioned_df = sliced_df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_slice"
    )
    slice_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(slice_window)
        for name in count_columns
    }
    return (
        repartitioned_df.join(F.broadcast(offsets_df), keys)
        .withColumns(running_totals)
        .drop("_slice")
    )


def _compute_slice_offsets(
    slice_sums: Sequence[Row], num_group_columns: int
) -> list[tuple]:
    """For each group and slice, return the sums of the group's preceding slices and the group totals."""
    totals, slice_offsets = {}, []
    for row in slice_sums:
        group, (slice_id, *sums) = row[:num_group_columns], row[num_group_columns:]
        offsets = totals.get(group, [0] * len(sums))
        slice_offsets.append((group, slice_id, offsets))
        totals[group] = [offset + slice_sum for offset, slice_sum in zip(offsets, sums)]
    return [
        (*group, slice_id, *offsets, *totals[group])
        for group, slice_id, offsets in slice_offsets
    ]
