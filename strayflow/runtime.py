"""Utilities for storing intermediate results and transferring data between Spark and Python."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strayflow import files
from strayflow.errors import StrayflowError, TooManyRowsError

# Maximum number of partitions merged per group. Larger inputs use a tree aggregation with multiple shuffles.
MERGE_FAN_IN = 64
MERGE_GROUP = "merge_group"
BATCH_BYTES = 6 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local_mode(spark):
        raise StrayflowError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strayflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path that nothing uses yet, inside the shared folder named by ``spark.checkpoint.dir``."""
    return files.join_path(
        _shared_folder(spark), f"strayflow-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint directory and return a DataFrame that reads it back.

    This truncates the lineage and tolerates executor loss. The files are deleted when the enclosing
    :func:`scratch_scope` exits, or when the application ends if there is no scope.
    """
    folder, materialized_df = _write_scratch(rows)
    scratch_paths = _scoped_tables.get()
    if scratch_paths is None:
        fs, path = files.hadoop_path(rows.sparkSession, folder)
        fs.deleteOnExit(path)
    else:
        scratch_paths.append(folder)
    return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables that :func:`materialize` wrote in the block, so long runs do not accumulate them.

    Yields a function that materializes a DataFrame in the outer scope, for results that must outlive the block.
    """
    outer_context = copy_context()
    scratch_paths: list[str] = []
    token = _scoped_tables.set(scratch_paths)
    try:
        yield lambda df: outer_context.copy().run(materialize, df)
    finally:
        _scoped_tables.reset(token)
        for folder in scratch_paths:
            _remove_scratch(spark, folder)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the block. Unlike :func:`scratch_scope`, only this table is deleted."""
    folder, materialized_df = _write_scratch(rows)
    try:
        yield materialized_df
    finally:
        _remove_scratch(rows.sparkSession, folder)


def _write_scratch(rows: DataFrame) -> tuple[str, DataFrame]:
    folder = new_scratch_path(rows.sparkSession, "scratch")
    rows.write.parquet(folder)
    return folder, rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    """Recursively delete ``folder``, which must have been created by :func:`_write_scratch` in this run."""
    fs, path = files.hadoop_path(spark, folder)
    fs.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory and on disk within the block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    The default limit is 10,000 rows or 64 MB, and the JVM and Python worker each hold several copies per task. The
    setting is read at execution time, so it must remain set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    collected_rows = rows.take(limit + 1)
    if len(collected_rows) > limit:
        raise TooManyRowsError(f"more than {limit} {description}")
    return collected_rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few Python tuples as a local relation, which requires no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def tree_aggregate(
    rows: DataFrame,
    merge: Callable[[GroupedData], DataFrame],
    partial_agg: Callable[[GroupedData], DataFrame] | None = None,
) -> DataFrame:
    """Aggregate a DataFrame to one row (none if empty), merging at most ``MERGE_FAN_IN`` partitions per group.

    A global aggregate would send every partial result to a single task. Instead, ``partial_agg`` aggregates the rows
    in each group of partitions and ``merge`` combines the results. Without ``partial_agg``, the rows must already be
    partial aggregates. Both functions must preserve the ``MERGE_GROUP`` grouping column, as ``agg`` does.
    """
    num_groups = rows.rdd.getNumPartitions()
    agg_fn = partial_agg or merge
    rows = rows.withColumn(MERGE_GROUP, F.spark_partition_id())
    while True:
        num_groups = max(1, math.ceil(num_groups / MERGE_FAN_IN))
        rows = agg_fn(
            rows.withColumn(MERGE_GROUP, F.col(MERGE_GROUP) % num_groups).groupBy(
                MERGE_GROUP
            )
        )
        agg_fn = merge
        if num_groups == 1:
            return rows.drop(MERGE_GROUP)


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(step)) for step in steps
        ]
        return [future.result() for future in futures]
