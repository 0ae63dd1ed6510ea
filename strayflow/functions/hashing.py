"""Tokenization and feature hashing for text features.

Bucket indices match Spark ML's ``Tokenizer`` followed by ``HashingTF``, so cluster centers are portable between this
library and an ML pipeline. Spark SQL's ``hash`` is not a substitute, because it mixes a token's trailing bytes
differently. These helpers run once per distinct value in a batch, not once per row.
"""

from __future__ import annotations

import re
import struct

_WHITE_SPACE = re.compile("[ \t\n\v\f\r]")
_UINT32_MASK = 0xFFFFFFFF
_MURMUR_SEED = 42


def tokenize(text: str) -> list[str]:
    """Lowercase ``text`` and split it on every ASCII whitespace character.

    Trailing empty tokens are dropped, except that an empty string yields a single empty token.
    """
    tokens = _WHITE_SPACE.split(text.lower())
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def _to_signed_int32(word: int) -> int:
    return word - (1 << 32) if word >> 31 else word


def _rotate_left(word: int, bits: int) -> int:
    return (word << bits | word >> (32 - bits)) & _UINT32_MASK


def _mix_word(word: int) -> int:
    return (
        _rotate_left(word * 0xCC9E2D51 & _UINT32_MASK, 15) * 0x1B873593 & _UINT32_MASK
    )


def _murmur(words: tuple[int, ...], tail: int, length: int) -> int:
    state = _MURMUR_SEED
    for word in words:
        state = (
            _rotate_left(state ^ _mix_word(word), 13) * 5 + 0xE6546B64
        ) & _UINT32_MASK
    state ^= _mix_word(tail) ^ length
    state = (state ^ state >> 16) * 0x85EBCA6B & _UINT32_MASK
    state = (state ^ state >> 13) * 0xC2B2AE35 & _UINT32_MASK
    return _to_signed_int32(state ^ state >> 16)


def murmur3(token: str) -> int:
    """Compute MurmurHash3 x86-32 of the token's UTF-8 bytes, matching ``HashingTF`` in Spark 3 and later."""
    data = token.encode()
    num_words = len(data) // 4
    return _murmur(
        struct.unpack_from(f"<{num_words}I", data),
        int.from_bytes(data[4 * num_words :], "little"),
        len(data),
    )


def murmur3_bytewise_tail(token: str) -> int:
    """Compute the Spark 2 variant of MurmurHash3, which mixes each trailing byte as a full word."""
    data = token.encode()
    return _murmur(
        struct.unpack(f"<{len(data) // 4}I{len(data) % 4}b", data), 0, len(data)
    )


def java_string_hash(token: str) -> int:
    """Compute Java's ``String.hashCode``, which ``HashingTF`` used in Spark 1."""
    state = 0
    for (code_unit,) in struct.iter_unpack("<H", token.encode("utf-16-le")):
        state = (31 * state + code_unit) & _UINT32_MASK
    return _to_signed_int32(state)


TOKEN_HASHES = {
    "murmur3": murmur3,
    "spark2": murmur3_bytewise_tail,
    "spark1": java_string_hash,
}


def token_buckets(text: str, num_buckets: int, hash_name: str = "murmur3") -> list[int]:
    """Return the hash bucket of each token in ``text``, in token order."""
    hash_fn = TOKEN_HASHES[hash_name]
    return [hash_fn(token) % num_buckets for token in tokenize(text)]
