"""Pack tokenized documents into as few training sequences as possible, without unnecessary splits.

A single bin-packing plan for the whole corpus is built from the histogram of piece lengths. Pieces are then numbered in
order of length, and each piece's index determines its sequence and offset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strayflow.errors import StrayflowError
from strayflow.llm.arrays import (
    lengths_to_bounds,
    bounds_to_row_indices,
    text_chunks,
    to_binary,
)
from strayflow.llm.bpe import Codec, map_with_codec
from strayflow.llm.corpus import select_texts
from strayflow.llm.packing_plan import plan_sequences
from strayflow.operators.joins import lookup_join
from strayflow.operators.running_totals import add_running_totals
from strayflow.runtime import (
    collect_bounded,
    create_local_dataframe,
    materialize,
    scratch_scope,
)

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_SCHEMA = "length bigint, first_number bigint, end_number bigint, times bigint, first_sequence bigint, first_offset bigint"


def tokenize_and_split(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). Every piece after a text's
    first has exactly ``capacity`` tokens. A null or empty text yields one piece containing ``end_id``. Each row is
    split independently, even if its id is null or duplicated, and extra columns are ignored.
    """

    def split_batches(
        codec: Codec, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            token_ids, bounds = codec.encode(chunk["text"])
            doc_lengths = np.diff(bounds) + 1
            piece_bounds = lengths_to_bounds(-(-doc_lengths // capacity))
            row_indices = bounds_to_row_indices(piece_bounds)
            piece_lengths = np.full(len(row_indices), capacity)
            piece_lengths[piece_bounds[:-1]] = (doc_lengths - 1) % capacity + 1
            token_bounds = lengths_to_bounds(piece_lengths)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "piece": (
                        np.arange(len(row_indices)) - piece_bounds[row_indices]
                    ).astype(np.int32),
                    "start": token_bounds[:-1]
                    - token_bounds[piece_bounds[row_indices]],
                    "length": piece_lengths,
                    "ids": to_binary(
                        np.insert(token_ids, bounds[1:], end_id).astype("<u4"),
                        token_bounds,
                    ),
                }
            )

    return map_with_codec(select_texts(docs), tokenizer, split_batches, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` of 1 to ``capacity``.

    Sequences are numbered from 0, and their pieces are contiguous. Pieces of equal length are assigned in id order,
    nulls first, and each duplicate row gets its own position. Other columns pass through, but existing ``sequence_id``
    and ``offset`` columns are overwritten. Empty input gives an empty result.
    """
    payload = F.struct(
        *(pieces[f"`{name}`"] for name in pieces.drop("sequence_id", "offset").columns)
    )
    sort_keys = F.col("length").cast("bigint"), "doc_id", "piece"
    keyed_pieces = materialize(
        pieces.select(*sort_keys, payload.alias("row"), F.lit(1).alias("pieces"))
    )
    length_counts = dict(
        collect_bounded(
            keyed_pieces.groupBy("length").count(),
            capacity,
            "different lengths of pieces",
        )
    )
    if not all(
        length is not None and 1 <= length <= capacity for length in length_counts
    ):
        raise StrayflowError(f"pieces must hold 1 to {capacity} tokens")

    # The plan is small enough to broadcast: a few slots per distinct length, regardless of the number of pieces.
    slots = F.broadcast(
        create_local_dataframe(
            pieces.sparkSession, _slots(length_counts, capacity), _SLOT_SCHEMA
        )
    )
    numbered = add_running_totals(
        keyed_pieces, ["length", "doc_id", "piece"], ["pieces"]
    )
    assigned = numbered.join(slots, "length").filter(
        "pieces_so_far > first_number AND pieces_so_far <= end_number"
    )
    return assigned.withColumn(
        "turn", F.expr("pieces_so_far - 1 - first_number")
    ).selectExpr(
        "row.*",
        "first_sequence + turn div times AS sequence_id",
        "first_offset + turn % times * length AS offset",
    )


def pack_wide_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Apply :func:`pack_pieces` to rows with token payloads, materializing them once and sorting only their lengths."""
    materialized = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    with scratch_scope(pieces.sparkSession) as persist_result:
        layout = pack_pieces(
            materialized.select("_row", "doc_id", "piece", "length"), capacity
        )
        assignments = persist_result(layout.select("_row", "sequence_id", "offset"))
    return lookup_join(materialized, assignments, ["_row"]).drop("_row")


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per training sequence: ``sequence_id``, token ``ids`` and its pieces' ``lengths`` in order."""
    packed = pack_pieces(
        tokenize_and_split(docs, tokenizer, capacity, end_id), capacity
    )
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "parts"
    )
    concat_expr = "aggregate(parts, X'', (done, part) -> concat(done, part.ids)) AS ids"
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr("sequence_id", concat_expr, "parts.length AS lengths")
    )


def _slots(length_counts: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield a slot for each length in each pattern, with its piece index range and pieces per sequence (``times``)."""
    lengths = sorted(length_counts)
    next_index = dict(
        zip(
            lengths,
            accumulate((length_counts[length] for length in lengths), initial=0),
        )
    )
    first_sequence = 0
    for pattern, n_sequences in plan_sequences(length_counts, capacity):
        offset = 0
        for length, pieces_per_sequence in Counter(pattern).items():
            start_index = next_index[length]
            next_index[length] += pieces_per_sequence * n_sequences
            yield length, start_index, next_index[
                length
            ], pieces_per_sequence, first_sequence, offset
            offset += pieces_per_sequence * length
        first_sequence += n_sequences
