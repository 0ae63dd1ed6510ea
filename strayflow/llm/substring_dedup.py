"""Deduplicate passages across documents using MinHash locality-sensitive hashing (LSH) on paragraphs.

Paragraphs that collide in a band are verified by the exact Jaccard similarity of their shingles. In each connected
component of matches, only the earliest document keeps its paragraphs.

Paragraph similarity misses passages that are embedded in a long paragraph or cross a paragraph boundary, so every
sliding window of the minimum paragraph length that appears verbatim in an earlier document is also removed.
To avoid shuffling individual windows, each selects a minimizer, a shorter n-gram determined only by its content.
Consecutive windows with the same minimizer are compared together as a minimizer run.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.errors import StrayflowError
from strayflow.llm.arrays import (
    lengths_to_bounds,
    from_lists,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
    text_chunks,
    to_lists,
    utf8_list,
)
from strayflow.llm.corpus import (
    IDENTITY_COLUMNS,
    select_keyed_texts,
    replace_text,
    text_or_empty,
    join_findings,
)
from strayflow.llm.jaccard_join import adaptive_prefixes
from strayflow.llm.linking import (
    LONG_POSTING_LIST_SIZE,
    JaccardThreshold,
    cluster_similar_sets,
)
from strayflow.llm.lone_tokens import TokenizedBatch, with_singleton_counts
from strayflow.llm.occurrences import KEY_COLUMNS, find_duplicate_occurrences
from strayflow.llm.words import Words, fingerprints, mix64
from strayflow.operators.joins import lookup_join
from strayflow.runtime import materialize, scratch_scope

_LOCATION_SCHEMA = "id bigint, tag bigint, position bigint, stop bigint"
_PARAGRAPH_SCHEMA = f"{_LOCATION_SCHEMA}, fingerprint binary, shingles array<bigint>"
_KEYED_LOCATION_SCHEMA = f"{_LOCATION_SCHEMA}, high bigint, low bigint"
_SPANS_TYPE = "array<struct<position: bigint, stop: bigint>>"


@dataclass(frozen=True)
class PassageRule:
    """Settings for duplicate passage detection.

    A line with at least ``min_words`` words is a paragraph. Consecutive shorter lines, including blank lines, are merged
    until they reach that length, and any shorter remainder is appended to the last paragraph of the run. A run with
    fewer words in total does not form a paragraph.

    Two paragraphs match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. LSH banding finds a pair exactly at the threshold with a probability of at least ``recall``, using up
    to ``max_hashes`` MinHash values.

    A verbatim passage of at least ``min_words`` words is always detected in full, regardless of its position. Shorter
    passages do not trigger removal.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64

    @property
    def similarity(self) -> JaccardThreshold:
        return JaccardThreshold.of(self.threshold)

    @property
    def stride(self) -> int:
        return max(1, self.min_words // 4)

    @property
    def excerpt_words(self) -> int:
        return self.min_words - self.stride + 1

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows per band)`` for the widest, and thus most selective, bands that meet the target recall."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            miss_probability = 1 - self.threshold**rows_per_band
            for n_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - math.pow(miss_probability, n_bands) >= self.recall:
                    return n_bands, rows_per_band
        raise StrayflowError("max_hashes is too low for this threshold and recall")


def repeated_spans(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Return ``id``, ``tag`` and ``spans`` for each document with passages also found in a document with a smaller id.

    Spans are sorted, non-overlapping UTF-8 byte ranges ``[position, stop)``. ASCII letters are lowercased before words
    are compared. Duplicates under the same id, within a text or across rows, do not trigger removal.
    """
    texts = select_keyed_texts(docs).drop("doc_id")
    with scratch_scope(docs.sparkSession) as persist_result:
        candidates = lookup_join(
            texts,
            materialize(_colliding_documents(texts, rule)),
            IDENTITY_COLUMNS,
            "left_semi",
        )
        duplicates = _find_duplicate_windows(texts, candidates, rule).unionByName(
            _find_duplicate_paragraphs(candidates, rule)
        )
        spans = F.sort_array(F.collect_set(F.struct("position", "stop")))
        return persist_result(
            duplicates.groupBy(*IDENTITY_COLUMNS).agg(
                F.arrow_udf(_merge_overlapping_spans, _SPANS_TYPE)(spans).alias("spans")
            )
        )


def dedup_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Return ``doc_id``, its :func:`repeated_spans`, ``removed_bytes`` and the remaining ``text`` for each input row.

    Null, empty and short texts have no spans, and null texts are returned as empty strings. Texts of any length are
    searched in full. Null ids sort last. Extra columns are ignored; empty input gives empty output.
    """
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    removed_bytes = F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["position"],
    )
    return join_findings(docs, repeated_spans(docs, rule)).select(
        "doc.doc_id",
        spans.alias("spans"),
        removed_bytes.alias("removed_bytes"),
        F.coalesce(_remaining_text(), text_or_empty("doc.text")).alias("text"),
    )


def drop_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove the passages found by :func:`repeated_spans`, preserving all rows and columns. Null texts stay null."""
    return replace_text(
        join_findings(docs, repeated_spans(docs, rule)), _remaining_text()
    )


def band_keys(
    shingles: np.ndarray, bounds: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Compute one row of LSH band hashes for each shingle set in a ragged array. All sets must be non-empty."""
    n_bands, rows_per_band = rule.banding()
    multipliers = mix64(
        np.arange(1, n_bands * rows_per_band + 1, dtype=np.uint64)
    ).astype(np.uint32) | np.uint32(1)
    values = shingles.astype(np.uint32)
    keys = np.tile(
        mix64(np.arange(1, n_bands + 1, dtype=np.uint64)), (len(bounds) - 1, 1)
    )
    for row_multipliers in multipliers.reshape(rows_per_band, n_bands):
        minhashes = [
            np.minimum.reduceat(values * multiplier, bounds[:-1])
            for multiplier in row_multipliers
        ]
        keys = mix64(keys + np.stack(minhashes, axis=1))
    return keys


def _paragraph_bounds(words: Words, rule: PassageRule) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) word indices of each paragraph."""
    line_bounds = np.union1d(
        [0], np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    )
    long_lines = np.flatnonzero(np.diff(line_bounds) >= rule.min_words)
    run_edges = np.unique(
        np.concatenate(
            [words.bounds, line_bounds[long_lines], line_bounds[long_lines + 1]]
        )
    )
    # For each line, find where a paragraph starting at that line would end.
    run_ends = run_edges[np.searchsorted(run_edges, line_bounds[:-1], side="right")]
    min_ends = line_bounds.take(
        np.searchsorted(line_bounds, line_bounds[:-1] + rule.min_words), mode="clip"
    )
    next_starts = np.searchsorted(
        line_bounds, np.where(run_ends - min_ends >= rule.min_words, min_ends, run_ends)
    ).tolist()
    start_lines = [0]
    while start_lines[-1] < len(next_starts):
        start_lines.append(next_starts[start_lines[-1]])
    bounds = line_bounds[start_lines]
    valid_indices = np.flatnonzero(np.diff(bounds) >= rule.min_words)
    return bounds[valid_indices], bounds[valid_indices + 1]


def _minimizer_runs(
    words: Words, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window start indices, the bounds that group them into runs, and each run's minimizer hash.

    A window has ``min_words`` words. Its minimizer is the n-gram of ``excerpt_words`` words with the lowest hash.
    """
    hashes = words.window_hashes(rule.excerpt_words)
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - rule.min_words + 1, 0)
    )
    # Pack the index into the low bits so the sliding minimum also gives the minimizer's position.
    sliding_min = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while width < rule.stride:
        step = min(width, rule.stride - width)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        width += step
    minimizer_indices = sliding_min[window_starts].astype(np.uint32)
    bounds = run_bounds(minimizer_indices)
    return window_starts, bounds, hashes[minimizer_indices[bounds[:-1]]]


def _document_indices(words: Words, word_indices: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, word_indices, side="right") - 1


def _colliding_documents(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Find candidate documents that share an LSH band or a minimizer with another document."""

    def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenizedBatch]:
        for chunk in text_chunks(batches):
            words = Words(chunk["text"], lower=True)
            starts, ends = _paragraph_bounds(words, rule)
            bands = band_keys(*words.shingles(starts, ends, rule.shingle_words), rule)
            window_starts, bounds, minimizers = _minimizer_runs(words, rule)
            doc_indices = _document_indices(
                words,
                np.concatenate(
                    [np.repeat(starts, bands.shape[1]), window_starts[bounds[:-1]]]
                ),
            )
            n_keys = pa.array(np.bincount(doc_indices, minlength=len(chunk)))
            keys = np.concatenate([bands.ravel(), minimizers])
            yield chunk.select(IDENTITY_COLUMNS).append_column(
                "n_keys", n_keys
            ), keys, doc_indices

    key_counts = with_singleton_counts(
        texts, extract_keys, "id bigint, tag bigint, n_keys bigint"
    )
    return key_counts.filter("lone < n_keys").select(IDENTITY_COLUMNS).distinct()


def _map_text_chunks(
    texts: DataFrame, transform: Callable, schema: str, rule: PassageRule
) -> DataFrame:
    return texts.mapInArrow(
        lambda batches: (transform(chunk, rule) for chunk in text_chunks(batches)),
        schema,
    )


def _location_columns(
    chunk: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray
) -> dict:
    doc_indices = _document_indices(words, starts)
    offsets = words.offsets[doc_indices]
    id_columns = {name: chunk[name].take(doc_indices) for name in IDENTITY_COLUMNS}
    return {
        **id_columns,
        "position": words.starts[starts] - offsets,
        "stop": words.ends[ends - 1] - offsets,
    }


def _paragraph_rows(chunk: pa.RecordBatch, rule: PassageRule) -> pa.RecordBatch:
    words = Words(chunk["text"], lower=True)
    starts, ends = _paragraph_bounds(words, rule)
    shingles, bounds = words.shingles(starts, ends, rule.shingle_words)
    shingle_columns = {
        "fingerprint": fingerprints(shingles, bounds),
        "shingles": to_lists(shingles.view(np.int64), bounds),
    }
    return pa.record_batch(
        {**_location_columns(chunk, words, starts, ends), **shingle_columns}
    )


def _minimizer_run_rows(chunk: pa.RecordBatch, rule: PassageRule) -> pa.RecordBatch:
    """Return each run's location, its minimizer hash (``high``) and the combined hash of its windows (``low``)."""
    words = Words(chunk["text"], lower=True)
    window_starts, bounds, minimizers = _minimizer_runs(words, rule)
    run_hashes = np.add.reduceat(
        words.window_hashes(rule.min_words, seed=1)[window_starts], bounds[:-1]
    )
    locations = _location_columns(
        chunk,
        words,
        window_starts[bounds[:-1]],
        window_starts[bounds[1:] - 1] + rule.min_words,
    )
    return pa.record_batch(
        {
            **locations,
            "high": minimizers.view(np.int64),
            "low": run_hashes.view(np.int64),
        }
    )


def _window_rows(chunk: pa.RecordBatch, rule: PassageRule) -> pa.RecordBatch:
    """Return the location and hash key of each window contained in one of a document's ``spans``."""
    words = Words(chunk["text"], lower=True)
    positions, stops, bounds = _unpack_spans(chunk["spans"])
    offsets = words.offsets[bounds_to_row_indices(bounds)]
    starts = np.searchsorted(words.starts, offsets + positions)
    window_starts = concat_ranges(
        starts,
        np.searchsorted(words.starts, offsets + stops) - starts - rule.min_words + 1,
    )
    high, low = (
        words.window_hashes(rule.min_words, seed)[window_starts].view(np.int64)
        for seed in (0, 1)
    )
    return pa.record_batch(
        {
            **_location_columns(
                chunk, words, window_starts, window_starts + rule.min_words
            ),
            "high": high,
            "low": low,
        }
    )


def _find_duplicate_windows(
    texts: DataFrame, candidates: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return spans covering exactly the windows that also appear in a document with a smaller id.

    Inside a duplicated passage, entire minimizer runs match. At its boundaries, runs share a minimizer but differ in
    the surrounding words. Only those runs are expanded into windows, and only in their first document, because later
    duplicates are removed in full.
    """
    with scratch_scope(texts.sparkSession) as persist_result:
        runs = _find_shared_minimizer_runs(candidates, rule)
        first_ids = materialize(
            runs.groupBy(KEY_COLUMNS).agg(F.min("id").alias("first_id"))
        )
        runs_with_first_id = materialize(
            lookup_join(runs, first_ids, KEY_COLUMNS).drop(*KEY_COLUMNS)
        )
        duplicate_runs = runs_with_first_id.filter("id != first_id").drop(
            "first_id", "varies"
        )

        spans = F.collect_set(F.struct("position", "stop")).alias("spans")
        boundary_spans = materialize(
            runs_with_first_id.filter("id = first_id AND varies")
            .groupBy(IDENTITY_COLUMNS)
            .agg(spans)
        )
        windows = materialize(
            _map_text_chunks(
                lookup_join(texts, boundary_spans, IDENTITY_COLUMNS),
                _window_rows,
                _KEYED_LOCATION_SCHEMA,
                rule,
            )
        )
        return persist_result(
            duplicate_runs.unionByName(find_duplicate_occurrences(windows, "id"))
        )


def _find_shared_minimizer_runs(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return runs whose minimizer occurs under multiple ids. ``varies`` is true if its surrounding words differ."""
    with scratch_scope(texts.sparkSession) as persist_result:
        runs = materialize(
            _map_text_chunks(texts, _minimizer_run_rows, _KEYED_LOCATION_SCHEMA, rule)
        )
        minimizers = runs.groupBy("high").agg(
            F.expr("min(id) != max(id) AS is_shared"),
            F.expr("min(low) != max(low) AS varies"),
        )
        return persist_result(
            lookup_join(
                runs,
                materialize(minimizers.filter("is_shared").drop("is_shared")),
                ["high"],
            )
        )


def _find_duplicate_paragraphs(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the locations of paragraphs whose connected component includes a document with a smaller id."""
    paragraphs = _map_text_chunks(texts, _paragraph_rows, _PARAGRAPH_SCHEMA, rule)
    paragraphs = materialize(
        paragraphs.withColumn("node", F.monotonically_increasing_id())
    )
    first_occurrences = paragraphs.groupBy("fingerprint").agg(
        F.min(F.struct("id", "node")).alias("first")
    )
    nodes = materialize(first_occurrences.select("fingerprint", "first.*"))
    shingle_sets = lookup_join(
        paragraphs.select("node", "id", "shingles"),
        nodes.select("node"),
        ["node"],
        "left_semi",
    )
    clustered = nodes.join(
        cluster_similar_sets(
            materialize(_band_postings(shingle_sets, rule)),
            shingle_sets,
            rule.similarity,
        ),
        "node",
        "left",
    )
    first_ids = materialize(
        clustered.selectExpr("fingerprint", "coalesce(first_id, id) AS first_id")
    )
    locations = paragraphs.select(*IDENTITY_COLUMNS, "position", "stop", "fingerprint")
    return (
        lookup_join(locations, first_ids, ["fingerprint"])
        .filter("id != first_id")
        .drop("fingerprint", "first_id")
    )


def _band_postings(shingle_sets: DataFrame, rule: PassageRule) -> DataFrame:
    """Build an inverted index from LSH band hashes to paragraphs.

    Noisy copies of one paragraph create a few oversized buckets in which most pairs are below the similarity threshold.
    Paragraphs in those buckets are indexed by their rarest shingles instead (prefix filtering), which finds every match
    among them.
    """

    def generate_postings(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, bounds = from_lists(batch["shingles"])
            for keys in band_keys(shingles, bounds, rule).view(np.int64).T:
                yield pa.record_batch(
                    {"token": keys, "node": batch["node"], "size": np.diff(bounds)}
                )

    postings = materialize(
        shingle_sets.mapInArrow(
            generate_postings, "token bigint, node bigint, size bigint"
        )
    )
    buckets = materialize(
        postings.groupBy("token")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    collisions = lookup_join(postings, buckets, ["token"])
    is_oversized = F.col("members") > LONG_POSTING_LIST_SIZE
    fallback_sets = lookup_join(
        shingle_sets,
        materialize(collisions.filter(is_oversized).select("node").distinct()),
        ["node"],
        "left_semi",
    )
    lsh_postings = collisions.filter(~is_oversized).selectExpr(
        "token", "node", "size", "size AS reach", "1L AS matches"
    )
    return lsh_postings.unionByName(adaptive_prefixes(fallback_sets, rule.similarity))


def _unpack_spans(span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten span lists into start offsets, stop offsets and per-document bounds."""
    positions, stops = (field.to_numpy() for field in span_lists.flatten().flatten())
    return positions, stops, lengths_to_bounds(span_lists.value_lengths().to_numpy())


def _merge_overlapping_spans(span_lists: pa.Array) -> pa.Array:
    """Merge overlapping spans within each document. The spans must be sorted."""
    positions, stops, bounds = _unpack_spans(span_lists)
    # No text exceeds 2**32 bytes, so these offsets prevent spans from different documents from merging.
    offsets = bounds_to_row_indices(bounds) << 32
    running_max_stop = np.maximum.accumulate(np.concatenate([[-1], offsets + stops]))
    group_bounds = np.flatnonzero(
        np.append(offsets + positions > running_max_stop[:-1], True)
    )
    group_starts = group_bounds[:-1]
    fields = [
        positions[group_starts],
        running_max_stop[group_bounds[1:]] - offsets[group_starts],
    ]
    spans = pa.StructArray.from_arrays(fields, ["position", "stop"])
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(group_starts, bounds), pa.int32()), spans
    )


def remove_spans(text: bytes, spans: list[dict]) -> bytes:
    """Remove each span and one adjacent whitespace character to avoid leaving blank lines or double spaces."""
    output, cursor = bytearray(), 0
    for span in spans:
        output += text[cursor : span["position"]]
        cursor = span["stop"]
        at_line_end = text[cursor : cursor + 1] in (b"", b"\n")
        if at_line_end and output:
            output.pop()
        else:
            cursor += 1
    return bytes(output + text[cursor:])


def _remaining_text() -> Column:
    """Return the text with its spans removed, or null if it has none. Only texts with spans leave the JVM."""

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(utf8_list(texts), span_lists.to_pylist())
        return pa.array(
            [spans and remove_spans(text, spans) for text, spans in pairs], pa.binary()
        )

    return remove_spans_udf(
        F.when(F.col("spans").isNotNull(), text_or_empty("doc.text")), "spans"
    ).cast("string")
