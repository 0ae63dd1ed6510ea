"""Byte-level BPE encoding and decoding of Arrow batches, using the ``tokenizers`` library.

The library operates on characters, so each input byte is first mapped to a printable character; decoding inverts that
mapping. Tokens never span a word and the whitespace or punctuation that follows it. Each batch is therefore split into
segments at those boundaries, and only segments missing from the task's cache are passed to the tokenizer.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from strayflow.errors import StrayflowError
from strayflow.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    from_lists,
    release_freed_memory,
    bounds_to_row_indices,
    text_chunks,
    to_binary,
    to_lists,
)
from strayflow.llm.corpus import select_texts
from strayflow.runtime import limit_batch_bytes

_REMEMBERED_SEGMENTS = 250_000
_MAX_CACHED_SEGMENT_BYTES = 32
_SEGMENTS_PER_CALL = 128
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_PREFIX_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def byte_characters() -> list[str]:
    """Return the character for each byte. Printable Latin-1 maps to itself, other bytes to U+0100 onwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a ``tokenizers`` JSON file or a ``.tiktoken`` rank file. Special token strings are treated as plain text."""
    if Path(path).suffix == ".tiktoken":
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return tokenizer_from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    splitter = config["pre_tokenizer"] or {}
    is_plain = (
        splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not config["normalizer"]
    )
    if splitter.get("type") != "ByteLevel" or not is_plain:
        raise StrayflowError(f"{path} is not a plain byte-level BPE tokenizer")
    if not all(token["special"] for token in config["added_tokens"]):
        raise StrayflowError(
            f"{path} has added tokens that are not special, and these may span words"
        )
    return Tokenizer.from_str(
        json.dumps({**config, "truncation": None, "padding": None})
    )


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """Build a BPE tokenizer that always merges the adjacent pair whose concatenation has the lowest rank.

    It uses standard byte-level pre-tokenization, which splits text into English contractions, letters, digits, other
    characters and whitespace, and attaches a single leading space to the piece that follows it.
    """
    byte_to_char = byte_characters()
    vocab = {
        "".join(byte_to_char[byte] for byte in token): rank
        for token, rank in ranks.items()
    }
    sorted_tokens = sorted(vocab, key=vocab.get)
    candidate_pairs = (
        (token[:i], token[i:]) for token in sorted_tokens for i in range(1, len(token))
    )
    merges = [
        (left, right)
        for left, right in candidate_pairs
        if left in vocab and right in vocab
    ]
    tokenizer = Tokenizer(models.BPE(vocab, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


class Codec:
    """Encodes and decodes chunks of text within a single task. Token ids are stored as ragged arrays."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._segments = self._segment_ids = pa.array([], pa.binary())
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_characters())}
        vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        tokens = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        special_tokens = self._tokenizer.get_added_tokens_decoder()
        tokens |= {
            token_id: token.content.encode()
            for token_id, token in special_tokens.items()
        }
        # Append one extra entry, the replacement character, for all out-of-vocabulary ids.
        token_bytes = [
            tokens.get(token_id, "\ufffd".encode())
            for token_id in range(max(tokens) + 2)
        ]
        self._token_bytes = pa.array(token_bytes, pa.large_binary())
        self._token_sizes = np.array([len(token) for token in token_bytes])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return their token ids and row bounds."""
        data, offsets = from_binary(texts)
        split_mask = _safe_split_mask(data)
        split_mask[offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        # Dictionary encoding orders values by first appearance, so cached segments keep their indices.
        num_cached = len(self._segments)
        segments = pa.concat_arrays(
            [self._segments, to_binary(data, split_offsets)]
        ).dictionary_encode()
        encoded = pa.concat_arrays(
            [self._segment_ids, self._tokenize(segments.dictionary[num_cached:])]
        )
        self._remember(segments.dictionary, encoded)
        ids, bounds = from_binary(
            encoded.cast(pa.large_binary()).take(segments.indices[num_cached:]),
            np.int32,
        )
        return ids, bounds[np.searchsorted(split_offsets, offsets)]

    def _remember(self, segments: pa.Array, encoded: pa.Array) -> None:
        """Cache the earliest short segments. Frequent segments tend to appear early, so these are likely to recur."""
        idx = np.flatnonzero(
            pc.binary_length(segments).to_numpy() <= _MAX_CACHED_SEGMENT_BYTES
        )[:_REMEMBERED_SEGMENTS]
        self._segments, self._segment_ids = segments.take(idx), encoded.take(idx)

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token ids. Adjacent segments share a tokenizer call if no token can span them."""
        data, offsets = from_binary(_decode_utf8(segments))
        is_call_start = ~_safe_split_mask(data)[offsets]
        is_call_start[::_SEGMENTS_PER_CALL] = True
        texts = to_binary(data, offsets[is_call_start]).cast(pa.string()).to_pylist()
        # Only the batch API can skip offset tracking, and a batch size of one keeps the work on this task's core.
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_binary(
            ids, np.searchsorted(lengths_to_bounds(self._token_sizes[ids]), offsets)
        )

    def decode(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode each row to bytes. Concatenating at the byte level restores characters split across tokens."""
        unknown_id = len(self._token_sizes) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, offsets = from_binary(self._token_bytes.take(ids))
        return data, offsets[bounds]

    def offsets(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end in its text, in code points. Spans include partially covered characters."""
        data, text_offsets = self.decode(ids, bounds)
        char_offsets = lengths_to_bounds(data >> 6 != 0b10)
        token_bounds = lengths_to_bounds(self._token_sizes[ids])
        text_starts = char_offsets[text_offsets][bounds_to_row_indices(bounds)]
        return (
            char_offsets[token_bounds[:-1] + 1] - 1 - text_starts,
            char_offsets[token_bounds[1:]] - text_starts,
        )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where splitting ``data`` is guaranteed not to change its tokenization.

    A split is safe before a space or line feed that follows a non-whitespace character, and between an ASCII letter and
    an ASCII non-letter. The first and last offsets are not marked.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_space_start = ((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) & (
        data[1:-1] > ord(" ")
    )
    space_idx = 2 + np.flatnonzero(is_space_start & ~is_letter[1:-1])
    split_mask[space_idx] = (data[space_idx - 1] < 0x80) | ~np.isin(
        data[space_idx - 2], _UNICODE_SPACE_PREFIX_BYTES
    )
    return split_mask


def _decode_utf8(segments: pa.Array) -> pa.Array:
    """Decode binary values to strings, replacing invalid UTF-8 with U+FFFD."""
    try:
        return segments.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [segment.decode(errors="replace") for segment in segments.to_pylist()],
            pa.string(),
        )


def map_with_codec(
    df: DataFrame,
    tokenizer: Tokenizer,
    func: Callable[[Codec, Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a per-task codec. The vocabulary is broadcast, so executors do not need its file."""
    tokenizer_broadcast = df.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        yield from func(Codec(tokenizer_broadcast.value), batches)
        release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, offsets: bool = False, decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full text without special tokens, returning ``doc_id`` and ``ids`` per input row.

    ``offsets`` adds token ``starts`` and ``ends`` in code points. ``decoded`` adds the round-tripped bytes, so a
    vocabulary can be validated in the same pass. Null or empty text produces no ids, and invalid UTF-8 is read as
    U+FFFD. Null document ids and duplicate rows are preserved, extra columns are ignored, and empty input returns an
    empty result.
    """

    def encode_batches(
        codec: Codec, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            ids, bounds = codec.encode(chunk["text"])
            columns = {"doc_id": chunk["doc_id"], "ids": to_lists(ids, bounds)}
            if offsets:
                token_offsets = zip(("starts", "ends"), codec.offsets(ids, bounds))
                columns |= {
                    name: to_lists(values.astype(np.int32), bounds)
                    for name, values in token_offsets
                }
            if decoded:
                columns["decoded"] = to_binary(*codec.decode(ids, bounds))
            yield pa.record_batch(columns)

    schema_parts = [
        "doc_id bigint, ids array<int>",
        "starts array<int>, ends array<int>",
        "decoded binary",
    ]
    schema = ", ".join(compress(schema_parts, [True, offsets, decoded]))
    return map_with_codec(select_texts(docs), tokenizer, encode_batches, schema)


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids``, returning its ``doc_id``, the exact ``decoded`` bytes and their ``text``.

    Sequences that start or end mid-character, as document slices can, produce U+FFFD in the text. So do null and
    out-of-vocabulary ids. A null array is treated as empty.
    """

    def decode_batches(
        codec: Codec, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = codec.decode(*from_lists(batch["ids"]))
            texts = pa.array(
                [
                    data[a:b].tobytes().decode(errors="replace")
                    for a, b in pairwise(bounds)
                ],
                pa.string(),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": to_binary(data, bounds),
                    "text": texts,
                }
            )

    limit_batch_bytes(encoded_df.sparkSession)
    ids_df = encoded_df.select(F.col("doc_id").cast("bigint"), "ids")
    return map_with_codec(
        ids_df, tokenizer, decode_batches, "doc_id bigint, decoded binary, text string"
    )
