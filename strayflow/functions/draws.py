"""Reproducible random values for splitting and sampling.

Each function takes a salt, such as ``"split"`` or ``"sample"``, so that draws with the same seed are independent.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_PORTABLE_DRAW_BUCKETS = 10_000


def uniform_draw(
    salt: str, seed: int = DEFAULT_SEED, key_col: str | None = None
) -> Column:
    """Return a uniform random value in [0, 1) for each row.

    With ``key_col``, the value is a hash of the key: it is independent of file layout and row order, and equal keys get
    equal values. Otherwise each row gets its own value, reproducible for the same input and partitioning.
    """
    if key_col is None:
        return F.rand(zlib.crc32(f"{salt}:{seed}".encode()))
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{salt}:{seed}"), key_col), 11
    ) / float(1 << 53)


def portable_draw(salt: str, seed: int, key_col: str) -> Column:
    """Return a hash-based value in [0, 1) that any tool with MD5 can reproduce.

    The value is the first eight hex digits of the MD5 of ``salt:seed:key``, modulo 10000, divided by 10000.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), F.col(key_col).cast("string")))
    return (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
        % _PORTABLE_DRAW_BUCKETS
        / float(_PORTABLE_DRAW_BUCKETS)
    )
