import base64
import hashlib
from collections import Counter
from functools import cache
from itertools import pairwise, product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from strayflow.errors import StrayflowError
from strayflow.llm import queries
from strayflow.llm.bpe import (
    Codec,
    decode_documents,
    encode_documents,
    load_tokenizer,
    tokenizer_file,
)
from tests.llm.support import EDGE_CASE_ROWS, row_multiset, make_corpus, table

# Pre-tokenization regex used with the BPE rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

_SPACES = "  \n\n\t\r\x00\x1c\x85\xa0     　​﻿"
_TEXT_FRAGMENTS = [*"ab'st1.é漢😀", *_SPACES, "aaa", "'ll", "<|endoftext|>"]


@cache
def _load_reference_encoding() -> tiktoken.Encoding:
    lines = map(bytes.split, tokenizer_file(RANKS_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _load_codec() -> Codec:
    return Codec(load_tokenizer(tokenizer_file(RANKS_FILE)).to_str())


def _encode(texts) -> list[list[int]]:
    ids, bounds = _load_codec().encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(bounds)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(_TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
        ).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(texts):
    assert _encode(texts) == list(
        map(_load_reference_encoding().encode_ordinary, texts)
    )
    assert (
        _load_codec().decode(*_load_codec().encode(pa.array(texts)))[0].tobytes()
        == "".join(texts).encode()
    )


def test_handles_segment_cache_eviction_and_invalid_utf8(monkeypatch):
    monkeypatch.setattr("strayflow.llm.bpe._REMEMBERED_SEGMENTS", 2)
    # The second text is deliberately invalid UTF-8.
    for text in (
        b"one two three four two",
        b"two \xff\xe6\xbc three \xc3",
        b"four one",
    ):
        assert _encode([text]) == [
            _load_reference_encoding().encode_ordinary(text.decode(errors="replace"))
        ]


def test_uncached_segments_do_not_merge_across_boundaries():
    texts = list(
        map(
            "".join,
            product(
                ["", "a", "'", "s", "..", "1", " ", "\n", "é", "\xa0", "@["], repeat=4
            ),
        )
    )
    for batch in (texts, texts[::-1], ["", ""]):
        ids, bounds = Codec(load_tokenizer(tokenizer_file(RANKS_FILE)).to_str()).encode(
            pa.array(batch)
        )
        actual = [ids[start:end].tolist() for start, end in pairwise(bounds)]
        assert actual == list(map(_load_reference_encoding().encode_ordinary, batch))


def test_query_digests_match_tiktoken(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = _load_reference_encoding().encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert row_multiset(queries.token_round_trip(spark, sample_dir)) == Counter(
        expected
    )


def test_edge_case_rows_match_reference_ids_and_offsets_and_round_trip(spark):
    tokenizer = load_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    encoded = encode_documents(
        make_corpus(spark, EDGE_CASE_ROWS), tokenizer, offsets=True, decoded=True
    )
    for row in encoded.collect():
        expected = tokenizer.encode(
            bytes(row.decoded).decode(), add_special_tokens=False
        )
        assert (row.ids, list(zip(row.starts, row.ends))) == (
            expected.ids,
            expected.offsets,
        )
    decoded = decode_documents(encoded, tokenizer)
    assert row_multiset(decoded, "doc_id", "text") == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_decodes_split_multibyte_characters_and_unknown_ids(spark):
    tokenizer = load_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    ids = tokenizer.encode("a漢").ids
    rows = [
        (0, ids[:-1]),
        (1, ids[-1:]),
        (2, [ids[0], None, -1, 10**6, 50256]),
        (3, None),
    ]
    actual = sorted(
        decode_documents(
            table(spark, rows, "doc_id bigint, ids array<int>"), tokenizer
        ).collect()
    )
    assert actual[0].decoded + actual[1].decoded == "a漢".encode()
    assert [row.text for row in actual] == [
        "a\ufffd",
        "\ufffd",
        "a\ufffd\ufffd\ufffd<|endoftext|>",
        "",
    ]


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(StrayflowError):
        load_tokenizer(tokenizer_file("word_bpe_49k.json"))


def test_handles_empty_input(spark):
    tokenizer = load_tokenizer(tokenizer_file(RANKS_FILE))
    assert (
        decode_documents(
            encode_documents(make_corpus(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )
