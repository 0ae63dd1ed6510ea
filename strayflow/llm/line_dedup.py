"""Line-level deduplication to remove boilerplate shared by many documents.

Only hashes and line numbers are sorted. The result is one compressed bitmap per affected document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.llm.arrays import from_lists, text_chunks, utf8_list
from strayflow.llm.corpus import (
    IDENTITY_COLUMNS,
    select_keyed_texts,
    replace_text,
    text_or_empty,
    join_findings,
)
from strayflow.llm.occurrences import find_duplicate_occurrences
from strayflow.runtime import materialize, scratch_scope

_OCCURRENCE_SCHEMA = "id bigint, tag bigint, precedence bigint, n_lines int, position int, high bigint, low bigint"
_BITMAP_SCHEMA = "id bigint, tag bigint, n_dropped bigint, keep_bitmap binary"


def keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``id``, ``tag``, ``n_dropped`` and ``keep_bitmap`` for only the documents that have lines to drop.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased.
    If a key has at least ``min_chars`` code points and occurs under at least ``min_documents`` distinct ids, its lines
    are dropped from all but the largest id. Duplicate rows therefore count once, and rows with a null id have the
    lowest precedence. The zlib-compressed bitmap has one bit per line, most significant first, set if the line is kept.
    """
    precedence = F.coalesce(F.bitwise_not("doc_id"), "id").alias("precedence")
    texts = select_keyed_texts(docs).select(*IDENTITY_COLUMNS, precedence, "text")

    def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_line_keys(chunk, min_chars) for chunk in text_chunks(batches))

    with scratch_scope(docs.sparkSession) as persist_result:
        lines = materialize(texts.mapInArrow(hash_lines, _OCCURRENCE_SCHEMA))
        duplicates = find_duplicate_occurrences(lines, "precedence", min_documents)
        by_document = duplicates.groupBy(*IDENTITY_COLUMNS, "n_lines").agg(
            F.collect_set("position").alias("dropped")
        )
        return persist_result(by_document.mapInArrow(_pack_bitmaps, _BITMAP_SCHEMA))


def dedup_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped``, ``keep_bitmap`` and the deduplicated ``text`` for each input row.

    See :func:`keep_bitmaps` for the rule. The bitmap is null if no lines are dropped. A null or empty text is one empty
    line, texts and lines may have any length, extra columns are ignored, and empty input gives an empty result.
    """
    text = text_or_empty("doc.text")
    return join_findings(docs, keep_bitmaps(docs, min_chars, min_documents)).select(
        "doc.doc_id",
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1)
        .cast("bigint")
        .alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        "keep_bitmap",
        F.coalesce(_remaining_text(), text).alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove the duplicate lines found by :func:`keep_bitmaps`, keeping all rows and columns. Null texts stay null."""
    return replace_text(
        join_findings(docs, keep_bitmaps(docs, min_chars, min_documents)),
        _remaining_text(),
    )


def _line_keys(chunk: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    locations, digests = [], []
    for row_index, text in enumerate(utf8_list(chunk["text"])):
        lines = text.lower().split(b"\n")
        for position, key in enumerate(map(bytes.strip, lines)):
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                locations.append((row_index, len(lines), position))
                digests.append(xxhash.xxh3_128_digest(key))
    row_indices, n_lines, positions = np.array(locations, np.int32).reshape(-1, 3).T
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    doc_columns = {
        name: chunk[name].take(row_indices)
        for name in (*IDENTITY_COLUMNS, "precedence")
    }
    return pa.record_batch(
        {
            **doc_columns,
            "n_lines": n_lines,
            "position": positions,
            "high": high,
            "low": low,
        }
    )


def _pack_bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dropped_positions, bounds = from_lists(batch["dropped"])
        bitmaps = []
        for n_lines, (start, end) in zip(
            batch["n_lines"].to_pylist(), pairwise(bounds)
        ):
            keep_mask = np.ones(n_lines, bool)
            keep_mask[dropped_positions[start:end]] = False
            bitmaps.append(zlib.compress(np.packbits(keep_mask)))
        results = {
            "n_dropped": np.diff(bounds),
            "keep_bitmap": pa.array(bitmaps, pa.binary()),
        }
        yield pa.record_batch({"id": batch["id"], "tag": batch["tag"], **results})


def apply_bitmap(text: bytes, bitmap: bytes) -> bytes:
    """Return ``text`` with only the lines whose bit is set in ``bitmap``."""
    keep_mask = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    return b"\n".join(compress(text.split(b"\n"), keep_mask.tolist()))


def _remaining_text() -> Column:
    """Return the deduplicated text of documents that have a bitmap. Only these texts are sent to Python workers."""

    @F.arrow_udf("binary")
    def filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        pairs = zip(utf8_list(texts), bitmaps.to_pylist())
        return pa.array(
            [bitmap and apply_bitmap(text, bitmap) for text, bitmap in pairs],
            pa.binary(),
        )

    return filter_lines(
        F.when(F.col("keep_bitmap").isNotNull(), text_or_empty("doc.text")),
        "keep_bitmap",
    ).cast("string")
