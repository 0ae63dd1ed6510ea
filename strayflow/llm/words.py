"""Whitespace tokenization and 64-bit word n-gram hashing for batches of texts.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from strayflow.llm.arrays import lengths_to_bounds, from_binary, concat_ranges

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words in vectorized eight-byte steps. Long words are rare and are hashed individually."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    seeds = lengths.astype(np.uint64) * np.uint64(_ODD_MULTIPLIER)
    hashes = mix64(
        seeds + (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        blocks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + blocks)
        pending = pending[remaining_bytes > 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]]) for index in pending
    ]
    return hashes


class Words:
    """Tokenized non-null texts, with words indexed across the batch. ``lower`` lowercases ASCII letters only.

    ``data`` holds the bytes of the texts, each followed by a line feed, and ``offsets`` holds each text's start offset.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``j`` spans the word indices ``bounds[j]:bounds[j + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, self.offsets = from_binary(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        )
        if lower:
            data = data + (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
        in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.data = data
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.hashes = _hash_words(data, self.starts, self.ends)

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Hash the ``width``-word window starting at each word. Windows can extend past the end of their text."""
        span_hashes = mix64(self.hashes + np.uint64(seed)) if seed else self.hashes
        span_hashes = np.concatenate([span_hashes, np.zeros(2 * width, np.uint64)])
        n_words, offset = len(self.hashes), 0
        hashes = np.zeros(n_words, np.uint64)
        # Build a polynomial hash by combining the hashes of spans of 1, 2, 4, ... words.
        for span in (1 << bit for bit in range(width.bit_length())):
            multiplier = np.uint64(pow(_ODD_MULTIPLIER, span, 1 << 64))
            if width & span:
                hashes = hashes * multiplier + span_hashes[offset : offset + n_words]
                offset += span
            if offset < width:
                span_hashes = span_hashes[:-span] * multiplier + span_hashes[span:]
        return mix64(hashes)

    def shingles(
        self, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct ``width``-word shingle hashes of each word range as a ragged array.

        A range shorter than ``width`` produces one shingle, and an empty range produces none.
        """
        lengths = ends - starts
        counts = np.maximum(lengths - width + 1, lengths > 0)
        values = self.window_hashes(width)[concat_ranges(starts, counts)]
        bounds = lengths_to_bounds(counts)
        for index in np.flatnonzero((lengths > 0) & (lengths < width)):
            values[bounds[index]] = xxhash.xxh3_64_intdigest(
                self.hashes[starts[index] : ends[index]]
            )
        for start, end in pairwise(bounds.tolist()):
            values[start:end].sort()
        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[bounds] = True
        unique_indices = np.flatnonzero(is_first_occurrence[:-1])
        return values[unique_indices], np.searchsorted(unique_indices, bounds)


def fingerprints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each row of a ragged array."""
    return pa.array(
        [xxhash.xxh3_128_digest(values[a:b]) for a, b in pairwise(bounds.tolist())],
        pa.binary(),
    )
