"""Training data that is encoded once and cached for iterative training."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strayflow.functions.indicators import dense
from strayflow.operators.detector import SCORE_COLUMNS, Detector
from strayflow.operators.encoders import Encoder, StandardizedEncoder
from strayflow.operators.encoding import PassthroughColumns
from strayflow.operators.vector_blocks import (
    BLOCK_COLUMNS,
    UNSCORABLE_PART,
    VectorBlock,
    pack_blocks,
    unpack_blocks,
)
from strayflow.runtime import MERGE_FAN_IN, cached, collect_bounded, temporary_table

# The parts (named subsets of rows) that a model applies to; None selects all parts.
PartFilter = Collection[str] | None
PartialAggregates = Iterable[tuple[int, np.ndarray]]
CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

_PARTIALS_SCHEMA = "task bigint, key bigint, width bigint, cells binary"
_MAX_PARTS = 1_000_000


def includes_part(parts: PartFilter, part: str) -> bool:
    """Return whether ``part`` matches the ``parts`` filter."""
    return parts is None or part in parts


@dataclass(frozen=True)
class TrainingSet:
    """Cached blocks of feature vectors. Create instances with :func:`cached_training_set`."""

    blocks: DataFrame
    partition_count: int
    packed_with: Encoder
    rescaling: StandardizedEncoder | None = None

    @property
    def encoder(self) -> Encoder:
        """The encoder for this set's vectors, including any standardization."""
        return self.rescaling or self.packed_with

    def split_off_unscorable(self, column: str) -> tuple[TrainingSet, DataFrame]:
        """Return a view of the scorable rows without the passthrough ``column``, and its values for unscorable rows."""
        is_unscorable = F.col("part").eqNullSafe(UNSCORABLE_PART)
        unscorable_df = self.blocks.filter(is_unscorable).select(
            F.explode(column).alias(column)
        )
        return (
            replace(self, blocks=self.blocks.filter(~is_unscorable).drop(column)),
            unscorable_df,
        )

    def only(self, parts: PartFilter) -> TrainingSet:
        """Return a view filtered to ``parts`` that shares this set's cache."""
        return (
            self
            if parts is None
            else replace(
                self, blocks=self.blocks.filter(F.col("part").isin(sorted(parts)))
            )
        )

    def part_sizes(self) -> dict[str, int]:
        """Return the number of vectors in each non-empty part."""
        sizes_df = self.blocks.groupBy("part").agg(
            F.sum("row_count").alias("row_count")
        )
        return dict(collect_bounded(sizes_df, _MAX_PARTS, "parts"))

    def aggregate(
        self,
        map_block: Callable[[VectorBlock], PartialAggregates],
        combine: CombineFn = np.add,
    ) -> dict[int, np.ndarray]:
        """Aggregate in one pass: ``map_block`` emits (key, matrix) pairs per block and ``combine`` reduces them by key.

        Each task emits one row per key, regardless of input size. Merging follows task order, so sums are reproducible.
        """
        read_blocks = self._reader()

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_partials(
                _merge_partials(
                    (
                        pair
                        for block in read_blocks(batches)
                        for pair in map_block(block)
                    ),
                    combine,
                )
            )

        def merge_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_partials(
                _merge_partials(_deserialize_partials(batches), combine)
            )

        partials_df = self.blocks.selectExpr(*BLOCK_COLUMNS).mapInArrow(
            aggregate_partition, _PARTIALS_SCHEMA
        )
        partition_count = self.partition_count
        while partition_count > MERGE_FAN_IN:
            partition_count = math.ceil(partition_count / MERGE_FAN_IN)
            partials_df = partials_df.repartition(
                partition_count, "task"
            ).sortWithinPartitions("task")
            partials_df = partials_df.mapInArrow(merge_partition, _PARTIALS_SCHEMA)
        return _merge_partials(
            _deserialize_partials(partials_df.toArrow().to_batches()), combine
        )

    def score(self, detector: Detector) -> DataFrame:
        """Return one row per vector, with its scores and passthrough columns."""
        return self.score_with_each([(detector, None)]).drop("model_no")

    def score_with_each(
        self, models: Sequence[tuple[Detector, PartFilter]]
    ) -> DataFrame:
        """Score each detector's parts in a single pass. ``model_no`` is the detector's index in ``models``."""
        read_blocks = self._reader()
        schema = StructType.fromDDL(f"model_no int, {SCORE_COLUMNS}")
        for field in self.blocks.schema.fields[len(BLOCK_COLUMNS) :]:
            schema.add(field.name, field.dataType.elementType)
        column_names = schema.names

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in read_blocks(batches):
                passthrough = [column.values for column in block.extras]
                for model_no, (detector, parts) in enumerate(models):
                    if includes_part(parts, block.part):
                        model_numbers = np.full(
                            block.vectors.shape[1], model_no, dtype=np.int32
                        )
                        yield pa.record_batch(
                            [
                                model_numbers,
                                *detector.score_vectors(block.vectors),
                                *passthrough,
                            ],
                            column_names,
                        )

        return self.blocks.mapInArrow(score_partition, schema)

    def standardized(self) -> TrainingSet:
        """Return a view with mean 0 and sample standard deviation 1 per dimension. Constant dimensions become 0."""
        empty_moments = np.zeros((5, self.encoder.dims))
        unscaled = replace(self, rescaling=None)
        count, mean, m2, minimum, maximum = unscaled.aggregate(
            _compute_block_moments, _merge_moments
        ).get(0, empty_moments)
        stddev = np.where(
            minimum < maximum, np.sqrt(m2 / np.maximum(count - 1, 1)), 0.0
        )
        return replace(
            self, rescaling=StandardizedEncoder(self.packed_with, mean, stddev)
        )

    def _reader(self) -> Callable[[Iterable[pa.RecordBatch]], Iterator[VectorBlock]]:
        base_encoder = self.packed_with
        scaler = self.rescaling

        def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[VectorBlock]:
            for block in unpack_blocks(batches, base_encoder):
                yield (
                    block._replace(vectors=scaler.standardize(block.vectors))
                    if scaler
                    else block
                )

        return read_blocks


@contextmanager
def cached_training_set(
    rows: DataFrame,
    encoder: Encoder,
    part: Column | None = None,
    keep: PassthroughColumns = (),
    shuffled: bool = False,
    keep_unscorable: bool = False,
) -> Iterator[TrainingSet]:
    """Encode and cache the scorable ``rows`` for the duration of the ``with`` block.

    The cache keeps its lineage, so a lost executor only costs recomputation. This assumes a deterministic row order,
    as in a file scan. If the rows come from a shuffle, set ``shuffled`` to materialize the blocks in a temporary table.
    Set ``keep_unscorable`` to use :meth:`TrainingSet.split_off_unscorable`.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    packed_df = pack_blocks(rows, encoder, part, keep, keep_unscorable)
    shuffled = shuffled or encoder.table is not None
    with ExitStack() as stack:
        stable_df = (
            stack.enter_context(temporary_table(packed_df)) if shuffled else packed_df
        )
        blocks_df = stack.enter_context(cached(stable_df))
        partition_count = blocks_df.rdd.getNumPartitions()
        if 2 * partition_count <= parallelism:
            blocks_df, partition_count = (
                stack.enter_context(cached(blocks_df.repartition(parallelism))),
                parallelism,
            )
        yield TrainingSet(blocks_df, partition_count, encoder)


def _merge_partials(
    partials: PartialAggregates, combine: CombineFn
) -> dict[int, np.ndarray]:
    merged = {}
    for key, matrix in partials:
        merged[key] = combine(merged[key], matrix) if key in merged else matrix
    return merged


def _serialize_partials(merged: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    rows = [
        {
            "task": partition_id,
            "key": key,
            "width": matrix.shape[1],
            "cells": matrix.astype(np.float64).tobytes(),
        }
        for key, matrix in merged.items()
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _deserialize_partials(batches: Iterable[pa.RecordBatch]) -> PartialAggregates:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["key"], np.frombuffer(row["cells"]).reshape(-1, row["width"])


def _compute_block_moments(block: VectorBlock) -> PartialAggregates:
    """Compute the count, mean, sum of squared deviations (M2), minimum and maximum of each dimension."""
    vectors = dense(block.vectors)
    count = np.full(len(vectors), vectors.shape[1])
    m2 = vectors.var(axis=1) * count
    yield 0, np.array(
        [count, vectors.mean(axis=1), m2, vectors.min(axis=1), vectors.max(axis=1)]
    )


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge moments with the Chan-Golub-LeVeque pairwise update, which is numerically stable for large byte counts."""
    count = left[0] + right[0]
    delta = right[1] - left[1]
    mean = left[1] + delta * right[0] / count
    m2 = left[2] + right[2] + delta**2 * left[0] * right[0] / count
    return np.array(
        [count, mean, m2, np.minimum(left[3], right[3]), np.maximum(left[4], right[4])]
    )
