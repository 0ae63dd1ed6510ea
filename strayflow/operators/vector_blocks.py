"""Pack feature vectors into blocks of a few thousand rows for repeated scans during training.

Each block is one DataFrame row, so it is transferred between the JVM and NumPy as a single buffer instead of value by
value. The buffer is a compressed Arrow stream. All rows in a block belong to one *part*, such as a fold, a week or a
service, so parts can be selected with a filter.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from strayflow.functions.indicators import Vectors
from strayflow.operators.encoders import Encoder
from strayflow.operators.encoding import (
    PassthroughColumns,
    encoder_input,
    vector_batches,
)
from strayflow.runtime import limit_batch_bytes

BLOCK_COLUMNS = ("part", "block_id", "row_count", "payload")
BLOCK_ROWS = 2_500
# The only part that retains unscorable rows. Their vector values are not meaningful.
UNSCORABLE_PART = "unscorable"

_BLOCK_SCHEMA = "part string, block_id bigint, row_count bigint, payload binary"
_REBATCH_MAX_BYTES = 64 << 20


class VectorBlock(NamedTuple):
    """A deserialized block. ``extras`` holds the columns that follow :data:`BLOCK_COLUMNS`, as Arrow scalars."""

    part: str
    block_id: int
    vectors: Vectors
    extras: list[pa.Scalar]


def pack_blocks(
    df: DataFrame,
    encoder: Encoder,
    part: Column | None = None,
    keep: PassthroughColumns = (),
    keep_unscorable: bool = False,
) -> DataFrame:
    """Encode the scorable rows into blocks without a shuffle. Each ``keep`` column becomes one array per block.

    If ``keep_unscorable`` is set, unscorable rows are assigned to ``UNSCORABLE_PART``.
    """
    # Blocks are large, so the Arrow batch row limit alone does not bound a task's memory use when reading them.
    limit_batch_bytes(df.sparkSession)
    part = F.lit("") if part is None else part.cast("string")
    pruned_df, passthrough_schema = encoder_input(
        df, encoder, [part.alias("part"), *keep]
    )
    schema = StructType.fromDDL(_BLOCK_SCHEMA)
    for field in passthrough_schema.fields[1:]:
        schema.add(field.name, ArrayType(field.dataType))
    column_names = schema.names
    passthrough_count = len(passthrough_schema)
    batch_rows = int(
        df.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = itertools.count(TaskContext.get().partitionId() << 32)
        batches = _rebatch(batches, batch_rows if batch_rows > 0 else sys.maxsize)
        for (parts, *passthrough), cells, _, scorable in vector_batches(
            batches, encoder, passthrough_count
        ):
            blocks = list(_split_into_blocks(parts, scorable))
            if keep_unscorable and not scorable.all():
                blocks.append((UNSCORABLE_PART, np.flatnonzero(~scorable)))
            if not blocks:
                continue
            part_names, indices_per_block = zip(*blocks)
            block_sizes = [len(row_indices) for row_indices in indices_per_block]
            columns = [
                pa.array(part_names, pa.string()),
                pa.array([next(block_ids) for _ in indices_per_block], pa.int64()),
                pa.array(block_sizes, pa.int64()),
                pa.array(
                    [
                        _serialize_payload(cells.take(row_indices, axis=1))
                        for row_indices in indices_per_block
                    ],
                    pa.binary(),
                ),
            ]
            offsets, row_order = np.cumsum(
                [0, *block_sizes], dtype=np.int32
            ), np.concatenate(indices_per_block)
            columns += [
                pa.ListArray.from_arrays(offsets, column.take(row_order))
                for column in passthrough
            ]
            yield pa.record_batch(columns, column_names)

    return pruned_df.mapInArrow(pack_partition, schema)


def _rebatch(
    batches: Iterable[pa.RecordBatch], batch_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch to ``batch_rows`` rows so the Arrow byte limit does not affect block assignment or seeded sampling."""
    buffer = []
    rows_needed = batch_rows
    buffered_bytes = 0
    for batch in batches:
        while slice_rows := min(rows_needed, len(batch)):
            buffer.append(batch.slice(0, slice_rows))
            batch = batch.slice(slice_rows)
            rows_needed = rows_needed - slice_rows
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
            if not rows_needed or buffered_bytes >= _REBATCH_MAX_BYTES:
                yield pa.concat_batches(buffer) if len(buffer) > 1 else buffer[0]
                buffer = []
                rows_needed = batch_rows
                buffered_bytes = 0
    if buffer:
        yield pa.concat_batches(buffer)


def _split_into_blocks(
    parts: pa.Array, scorable: np.ndarray
) -> Iterator[tuple[str, np.ndarray]]:
    """Split a batch's scorable rows into blocks, yielding each block's part and row indices."""
    encoded_parts = parts.dictionary_encode(null_encoding="encode")
    codes = encoded_parts.indices.to_numpy()
    row_indices = np.flatnonzero(scorable)
    row_indices = row_indices[np.argsort(codes[row_indices], kind="stable")]
    for part_indices in np.split(
        row_indices, np.flatnonzero(np.diff(codes[row_indices])) + 1
    ):
        for start in range(0, len(part_indices), BLOCK_ROWS):
            yield encoded_parts.dictionary[
                codes[part_indices[0]]
            ].as_py(), part_indices[start : start + BLOCK_ROWS]


def _serialize_payload(cells: np.ndarray) -> bytes:
    batch = pa.record_batch({"cells": cells.ravel()})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_blocks(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[VectorBlock]:
    """Lazily deserialize blocks that were packed with ``encoder``. Runs inside a Spark task."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for part, block_id, row_count, payload, *extras in zip(*batch.columns):
            cells = (
                pa.ipc.open_stream(payload.as_buffer(), options=options)
                .read_next_batch()["cells"]
                .to_numpy()
            )
            yield VectorBlock(
                part.as_py(),
                block_id.as_py(),
                encoder.vectors(cells.reshape(-1, row_count.as_py())),
                extras,
            )
