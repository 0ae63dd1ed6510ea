"""Count each row's singleton tokens, which appear in no other row of the table.

Most documents in a corpus have no near duplicate, and this count proves it while shuffling only a few bytes per token.
Expensive comparisons then run only on the remaining rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from strayflow.llm.arrays import (
    from_binary,
    bounds_to_row_indices,
    run_bounds,
    to_binary,
)

_BUCKETS_PER_PARTITION = 8
_MESSAGE_SCHEMA = (
    "bucket bigint, chunk bigint, tokens binary, owners binary, roster binary"
)
# Sentinel owner for a token that appears in multiple rows of a chunk.
_MULTIPLE_OWNERS = np.iinfo(np.uint16).max

TokenizedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def with_singleton_counts(
    df: DataFrame,
    tokenize: Callable[[Iterable[pa.RecordBatch]], Iterable[TokenizedBatch]],
    schema: str,
) -> DataFrame:
    """Return the rows produced by ``tokenize``, adding ``lone``: the number of a row's tokens that occur only once.

    For each input chunk, ``tokenize`` yields result rows in ``schema``, 64-bit token hashes, and each token's row index
    (its owner). Hashes are truncated for the shuffle, so ``lone`` may slightly undercount but never overcounts.

    Tokens are deduplicated within each chunk and hash-partitioned into buckets, whose number scales with the input.
    The owners of singleton tokens are then regrouped by chunk with its serialized result rows (``roster``).
    """
    n_buckets = _BUCKETS_PER_PARTITION * max(1, df.rdd.getNumPartitions())

    def emit_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for chunk_index, (results, tokens, owners) in enumerate(tokenize(batches)):
            serialized_rows = _serialize_batch(results)
            # Derive the id from the content so a chunk cannot receive results meant for another task attempt.
            chunk_id = (
                xxhash.xxh3_64_intdigest(
                    serialized_rows, seed=partition_id << 32 | chunk_index
                )
                >> 1
            )
            yield _build_messages([partition_id], [chunk_id], roster=[serialized_rows])
            yield _partition_tokens(chunk_id, tokens, owners, n_buckets)

    singleton_owners = (
        df.mapInArrow(emit_messages, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_find_singleton_owners, _MESSAGE_SCHEMA)
    )
    return singleton_owners.groupBy("chunk").applyInArrow(
        _count_singletons, f"{schema}, lone bigint"
    )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _build_messages(bucket_ids, chunk_ids, **payloads) -> pa.RecordBatch:
    columns = {
        "bucket": pa.array(bucket_ids, pa.int64()),
        "chunk": pa.array(chunk_ids, pa.int64()),
    }
    for name in ("tokens", "owners", "roster"):
        columns[name] = pa.array(
            payloads.get(name, [b""] * len(bucket_ids)), pa.binary()
        )
    return pa.record_batch(columns)


def _partition_tokens(
    chunk_id: int, tokens: np.ndarray, owners: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Bucket a chunk's distinct token hashes by their high 32 bits, and emit only the low 32 bits."""
    order = np.argsort(tokens)
    runs = run_bounds(tokens[order])
    unique_indices = order[runs[:-1]]
    tokens = tokens[unique_indices]
    owners = np.where(
        np.diff(runs) == 1,
        np.minimum(owners[unique_indices], _MULTIPLE_OWNERS),
        _MULTIPLE_OWNERS,
    )
    bucket_ids = (
        (tokens >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    ).astype(np.int64)
    bounds = run_bounds(bucket_ids)
    return _build_messages(
        bucket_ids[bounds[:-1]],
        [chunk_id] * (len(bounds) - 1),
        tokens=to_binary(tokens.astype(np.uint32), bounds),
        owners=to_binary(owners.astype(np.uint16), bounds),
    )


def _find_singleton_owners(parcels: pa.Table) -> pa.Table:
    tokens, bounds = from_binary(parcels["tokens"], np.uint32)
    owners, _ = from_binary(parcels["owners"], np.uint16)
    order = np.argsort(tokens)
    runs = run_bounds(tokens[order])
    is_singleton = np.zeros(len(tokens), bool)
    is_singleton[order] = (np.diff(runs) == 1)[bounds_to_row_indices(runs)]
    singleton_indices = np.flatnonzero(is_singleton & (owners != _MULTIPLE_OWNERS))
    messages = _build_messages(
        parcels["bucket"].to_numpy(),
        parcels["chunk"].to_numpy(),
        owners=to_binary(
            owners[singleton_indices], np.searchsorted(singleton_indices, bounds)
        ),
        roster=parcels["roster"].combine_chunks(),
    )
    return pa.Table.from_batches([messages])


def _count_singletons(parcels: pa.Table) -> pa.Table:
    serialized_rows, _ = from_binary(parcels["roster"])
    if not len(serialized_rows):
        return pa.table({})
    results = pa.ipc.open_stream(serialized_rows.tobytes()).read_all()
    owners, _ = from_binary(parcels["owners"], np.uint16)
    return results.append_column(
        "lone", pa.array(np.bincount(owners, minlength=len(results)))
    )
