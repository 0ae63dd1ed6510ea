"""Base classes for streaming jobs, with checkpoint and output storage and two trigger modes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strayflow import files
from strayflow.runtime import is_local_mode
from strayflow.sources.stored_table import StoredTable, get_latest_versions

# Late rows are never dropped, so there are no watermarks and state grows with the input. RocksDB keeps state on
# disk instead of the heap, changelog checkpointing uploads only each batch's changes, and disabling row count
# tracking saves a lookup per write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query with its checkpoint and output under ``base_dir``. Reusing the directory resumes the query."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = str(base_dir)

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer and configure its sink without starting the query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` (e.g. ``"1 minute"``). If unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._writer()
            .trigger(**trigger)
            .option("checkpointLocation", self._path("checkpoint"))
        )
        settings = dict(_STATE_SETTINGS)
        if is_local_mode(self.spark):
            # AQE cannot coalesce state partitions, and the default 200 state stores would overload a single machine.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with _apply_default_settings(self.spark, settings):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return :meth:`result`."""
        self.start().awaitTermination()
        return self.result()

    def _path(self, name: str) -> str:
        return files.join_path(self.folder, name)


class UpsertJob(StreamJob):
    """Upserts a streaming aggregate by storing each batch's updated rows and reading the latest version per key."""

    def __init__(self, aggregate_df: DataFrame, key: Sequence[str], base_dir: str):
        super().__init__(aggregate_df.sparkSession, base_dir)
        self._aggregate = aggregate_df
        self._key = key
        self._table = StoredTable(self.spark, self._path("table"), aggregate_df.schema)

    def _writer(self) -> DataStreamWriter:
        return self._aggregate.writeStream.outputMode("update").foreachBatch(
            self._store
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.has(batch_name(batch_id)):
            # A replayed batch is not written again, but it still has to run so that its state is committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.add(batch_df, batch_name(batch_id))

    def result(self) -> DataFrame:
        return get_latest_versions(self._table.history(), self._key)


def batch_name(batch_id: int) -> str:
    """Return the name under which a micro-batch is committed to a stored table."""
    return f"micro-batch {batch_id}"


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set on the session. A streaming query copies them at startup."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
