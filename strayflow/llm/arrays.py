"""Executor-side conversions between Arrow columns and flat NumPy arrays.

A ragged array is a pair of flat ``values`` and ``bounds``: row ``i`` holds ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_ROW_BYTES = 64


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about ``chunk_bytes`` of ``text`` to limit task memory usage."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        byte_offsets = lengths_to_bounds(row_sizes)
        num_chunks = max(1, round(byte_offsets[-1] / chunk_bytes))
        for start, end in pairwise(
            run_bounds(byte_offsets[:-1] * num_chunks // byte_offsets[-1])
        ):
            yield batch.slice(start, end - start)
        release_freed_memory()


def release_freed_memory() -> None:
    """Release unused pool memory to the OS. Workers are reused across jobs and would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_bounds(lengths) -> np.ndarray:
    """Convert row lengths to ragged array bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows with equal values in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a list column to a ragged array. Null lists become empty rows."""
    column = _combine_chunks(column)
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(lengths)


def to_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to a list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a ragged array of ``dtype``. The column must not contain nulls."""
    column = _combine_chunks(column).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column, which Spark transfers without per-element processing."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def utf8_list(column: pa.Array) -> list[bytes | None]:
    """Return the strings as UTF-8 ``bytes``, whose ``strip``, ``split`` and ``lower`` methods are ASCII-only."""
    return column.cast(pa.large_binary()).to_pylist()
