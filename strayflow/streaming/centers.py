"""Incrementally update cluster centers from the live feed, one day at a time."""

from __future__ import annotations

import uuid
from collections import deque
from datetime import date
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from strayflow import files
from strayflow.functions.columns import received_date
from strayflow.functions.distances import assign, update_centers, sum_by_cluster
from strayflow.operators.detector import Detector
from strayflow.operators.training_set import TrainingSet, cached_training_set
from strayflow.operators.vector_blocks import VectorBlock
from strayflow.runtime import create_local_dataframe
from strayflow.sources.model_folder import save_detector
from strayflow.sources.stored_table import StoredTable, get_latest_versions
from strayflow.streaming.job import StreamJob, batch_name

_PROGRESS_SCHEMA = (
    "cluster_no int, center array<double>, absorbed_rows bigint, anomaly_count bigint, "
    "absorbed_sum array<double>, standing_center array<double>, open_date date"
)


class _CenterState(NamedTuple):
    """Per-cluster running inlier count and vector sum, anomaly count, and center as of the start of ``open_date``."""

    absorbed_rows: np.ndarray
    anomaly_count: np.ndarray
    absorbed_sum: np.ndarray
    standing_center: np.ndarray
    open_date: date

    def centers(self) -> np.ndarray:
        return update_centers(
            self.absorbed_sum, self.absorbed_rows, self.standing_center
        )


class CenterUpdates(StreamJob):
    """Updates each center to the running mean of its assigned inliers; the threshold stays fixed.

    All rows for a received date are scored against the centers as of the start of that date, even across batches.
    The feed should arrive in date order: late rows are scored against the centers for the latest date. After each
    date in each batch, the state is persisted and the current detector is saved to ``model_path``.
    """

    def __init__(self, stream_df: DataFrame, detector: Detector, job_dir: str):
        super().__init__(stream_df.sparkSession, job_dir)
        self._feed = stream_df
        self._start = detector
        self._table = StoredTable(self.spark, self._path("progress"), _PROGRESS_SCHEMA)
        self.model_path = self._path("model")

    def _writer(self) -> DataStreamWriter:
        return self._feed.writeStream.foreachBatch(self._process)

    def result(self) -> DataFrame:
        """Return one row per cluster with its current center, inlier count and anomaly count."""
        return self._as_table(self._load()).select(
            "cluster_no", "center", "absorbed_rows", "anomaly_count"
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self._load()
        with cached_training_set(
            batch_df, self._start.encoder, received_date()
        ) as vectors:
            for day in sorted(map(date.fromisoformat, vectors.part_sizes())):
                commit_name = f"{batch_name(batch_id)}, {day}"
                if not self._table.has(commit_name):
                    if day > state.open_date:
                        state = state._replace(
                            standing_center=state.centers(), open_date=day
                        )
                    state = _update_center_state(
                        vectors.only([str(day)]), state, self._start.threshold
                    )
                self._table.replace(self._as_table(state).coalesce(1), commit_name)
                updated_detector = Detector(
                    state.centers(), self._start.threshold, self._start.encoder
                )
                save_detector(self.spark, updated_detector, self.model_path)

    def _load(self) -> _CenterState:
        if not self._table.exists():
            zero_counts = np.zeros(self._start.k, dtype=np.int64)
            return _CenterState(
                zero_counts,
                zero_counts,
                np.zeros_like(self._start.centers),
                self._start.centers,
                date.min,
            )
        rows = sorted(
            get_latest_versions(self._table.history(), ["cluster_no"]).collect()
        )
        return _CenterState(
            *(
                np.array([row[name] for row in rows])
                for name in _CenterState._fields[:-1]
            ),
            rows[0].open_date,
        )

    def _as_table(self, state: _CenterState) -> DataFrame:
        columns = [column.tolist() for column in (state.centers(), *state[:-1])]
        rows = [
            (cluster, *values, state.open_date)
            for cluster, values in enumerate(zip(*columns))
        ]
        return create_local_dataframe(self.spark, rows, _PROGRESS_SCHEMA)


def replay_backlog(
    backlog_df: DataFrame,
    detector: Detector,
    job_dir: str,
    max_batch_bytes: int,
    batch_days: int = 7,
) -> CenterUpdates:
    """Replay an unordered table through :class:`CenterUpdates` in date order and return the job.

    The backlog is partitioned by date once. Partitions are then moved to the job's input directory in order, in groups
    limited by ``batch_days`` and ``max_batch_bytes``; a larger partition spans several batches. Rerunning with the
    same ``job_dir`` resumes where the previous run stopped.
    """
    spark = backlog_df.sparkSession
    pending_dir = files.join_path(job_dir, "waiting")
    input_dir = files.join_path(job_dir, "inbox")
    if not files.exists(spark, pending_dir):
        staging_dir = f"{pending_dir}-{uuid.uuid4().hex}"
        backlog_df.select("*", received_date()).write.partitionBy(
            "received_date"
        ).parquet(staging_dir)
        files.move(spark, staging_dir, pending_dir)

    reader = spark.readStream.schema(backlog_df.schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    job = CenterUpdates(
        reader.parquet(files.join_path(input_dir, "*")), detector, job_dir
    )
    if files.exists(spark, input_dir):
        job.catch_up()
    partition_names = files.list_names(spark, pending_dir)
    pending_partitions = deque(
        (name, files.total_bytes(spark, files.join_path(pending_dir, name)))
        for name in partition_names
    )
    while pending_partitions:
        cumulative_sizes = accumulate(
            size for _, size in islice(pending_partitions, batch_days)
        )
        for _ in range(
            max(1, sum(size <= max_batch_bytes for size in cumulative_sizes))
        ):
            name, _ = pending_partitions.popleft()
            files.move(
                spark,
                files.join_path(pending_dir, name),
                files.join_path(input_dir, name.partition("=")[2]),
            )
        job.start().awaitTermination()
    return job


def _update_center_state(
    vectors: TrainingSet, state: _CenterState, threshold: float
) -> _CenterState:
    centers = state.standing_center
    k = len(centers)

    def compute_cluster_stats(block: VectorBlock):
        clusters, distances = assign(block.vectors, centers)
        is_anomaly = distances > threshold
        sums = sum_by_cluster(block.vectors, np.where(is_anomaly, -1, clusters), k)
        yield 0, np.column_stack(
            [
                np.bincount(clusters, ~is_anomaly, k),
                np.bincount(clusters, is_anomaly, k),
                sums,
            ]
        )

    cluster_stats = vectors.aggregate(compute_cluster_stats)[0]
    return state._replace(
        absorbed_rows=state.absorbed_rows + cluster_stats[:, 0].astype(np.int64),
        anomaly_count=state.anomaly_count + cluster_stats[:, 1].astype(np.int64),
        absorbed_sum=state.absorbed_sum + cluster_stats[:, 2:],
    )
