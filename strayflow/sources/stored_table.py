"""A result table written batch by batch as plain partitioned Parquet, which any reader can open.

Each batch is staged and then committed by renaming it to the partition ``batch=<number>-<digest of its name>``.
Readers therefore never see partial writes, and the partition names serve as the commit log. Nothing is ever deleted:
replaced batches are archived under ``_retired``, which readers skip. Assumes a single writer at a time and a file
system with atomic directory renames.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strayflow import files
from strayflow.errors import StrayflowError
from strayflow.runtime import create_local_dataframe

_PARTITION_PATTERN = re.compile("batch=[0-9]{10}-[0-9a-f]{32}")


class StoredTable:
    """A batch-partitioned table at ``path``. Pass ``schema`` to allow reads before the first batch is committed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path)
        self._schema = schema
        self._format = file_format
        self._retired = files.join_path(path, "_retired")

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._partitions(self.path))

    def has(self, batch_name: str) -> bool:
        """Return whether the named batch has been committed, even if it was later replaced."""
        digest = _hash_batch_name(batch_name)
        return any(
            name.endswith(digest)
            for path in (self.path, self._retired)
            for name in self._partitions(path)
        )

    def add(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Append ``df``, unless the named batch has already been committed."""
        if batch_name is not None and self.has(batch_name):
            return
        write_id = uuid.uuid4().hex
        partitions = self._partitions(self.path)
        batch_no = int(re.search("[0-9]+", partitions[-1])[0]) + 1 if partitions else 0
        staging_path = files.join_path(self.path, "_unfinished", write_id)
        df.write.save(staging_path, self._format)
        partition_name = f"batch={batch_no:010d}-{_hash_batch_name(write_id if batch_name is None else batch_name)}"
        files.move(self.spark, staging_path, files.join_path(self.path, partition_name))
        self._schema = self._schema or df.schema

    def replace(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Overwrite the table with ``df``. If interrupted, a retry completes the overwrite.

        Invalidates DataFrames previously read from the table.
        """
        self.add(df, batch_name)
        for name in self._partitions(self.path)[:-1]:
            files.move(
                self.spark,
                files.join_path(self.path, name),
                files.join_path(self._retired, name),
            )

    def read(self) -> DataFrame:
        """Read the table's current batches."""
        return self.history().drop("batch")

    def history(self) -> DataFrame:
        """Like :meth:`read`, but include the ``batch`` column, which sorts in commit order."""
        if partitions := self._partitions(self.path):
            partition_paths = [files.join_path(self.path, name) for name in partitions]
            return self.spark.read.load(
                partition_paths, self._format, self._schema, basePath=self.path
            )
        if self._schema is None:
            raise StrayflowError(f"there is no stored table at {self.path}")
        return create_local_dataframe(self.spark, [], self._schema).withColumn(
            "batch", F.lit("")
        )

    def _partitions(self, directory: str) -> list[str]:
        return list(
            filter(
                _PARTITION_PATTERN.fullmatch, files.list_names(self.spark, directory)
            )
        )


def get_latest_versions(
    history_df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, breaking ties by the most recent batch."""
    window = Window.partitionBy(*key_cols).orderBy(*map(F.desc, [*order_cols, "batch"]))
    return (
        history_df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("batch", "_age")
    )


def _hash_batch_name(batch_name: str) -> str:
    return hashlib.sha256(batch_name.encode()).hexdigest()[:32]
