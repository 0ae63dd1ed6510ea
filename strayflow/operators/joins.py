"""Skew-aware joins between a large table and a lookup table with a few rows per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from strayflow.runtime import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_ROWS = 100_000
HOT_BROADCAST_BYTES = 64 * 1024 * 1024

_CELL_BYTES = 16
# Bloom filter sizing for selective_join: keys per 64-bit word, bits set per key, and maximum words to broadcast.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5
_MAX_FILTER_WORDS = 1 << 21
_VARIABLE_SIZE_TYPES = (ArrayType, BinaryType, MapType, StringType, StructType)


def get_uncompressed_size(rows: DataFrame) -> int:
    """Estimate a DataFrame's uncompressed size in bytes by scanning all its rows."""
    size_exprs = [str(_CELL_BYTES * len(rows.columns))]
    for field in rows.schema:
        if isinstance(field.dataType, _VARIABLE_SIZE_TYPES):
            size_exprs.append(f"coalesce(octet_length(string(`{field.name}`)), 0)")
    return rows.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int | None = None,
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that avoids shuffling a hot key of ``rows`` to a single task.

    ``lookup`` is broadcast if its measured size is within ``broadcast_bytes``. Otherwise, the lookup entries for the
    hottest keys are broadcast, up to ``HOT_BROADCAST_BYTES``. Rows with those keys are not shuffled, and the rest use
    a shuffle join. Both inputs are read more than once, so they should be plain scans or materialized.
    """
    on = list(on)
    if get_uncompressed_size(lookup) <= (
        BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    ):
        return rows.join(F.broadcast(lookup), on, how)

    counts_df = rows.groupBy(*on).agg(F.count("*").alias("_rows"))
    skewed_df = materialize(
        counts_df.filter(
            F.col("_rows") > (HOT_KEY_ROWS if hot_key_rows is None else hot_key_rows)
        )
    )
    hot_key_count = min(skewed_df.count(), HOT_BROADCAST_BYTES // _CELL_BYTES)
    while hot_key_count:
        hot_keys = materialize(
            skewed_df.orderBy(F.desc("_rows")).limit(hot_key_count).select(*on)
        )
        if get_uncompressed_size(hot_keys) <= HOT_BROADCAST_BYTES:
            hot_lookup = lookup.join(F.broadcast(hot_keys), on, "left_semi")
            if get_uncompressed_size(hot_lookup) <= HOT_BROADCAST_BYTES:
                hot_joined_df = rows.join(F.broadcast(hot_keys), on, "left_semi").join(
                    F.broadcast(hot_lookup), on, how
                )
                return hot_joined_df.unionByName(
                    rows.join(F.broadcast(hot_keys), on, "left_anti").join(
                        lookup, on, how
                    )
                )
        hot_key_count //= 4
    return rows.join(lookup, on, how)


def selective_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform an inner :func:`lookup_join` optimized for wide ``rows`` with few matches, reading them only once.

    If ``lookup`` is too large to broadcast, a Bloom filter of its keys is broadcast instead, as a table of 64-bit
    words. Only rows that pass the filter reach the exact join, so almost no unmatched rows are shuffled.
    """
    on = list(on)
    if get_uncompressed_size(lookup) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), on)

    # Cast the join keys to a common type, since equal values only hash the same if their types match.
    join_keys = [
        F.col(field.name).cast(field.dataType)
        for field in rows.select(on).union(lookup.select(on)).schema
    ]
    word_index = F.pmod(
        F.xxhash64(*join_keys),
        F.lit(min(_MAX_FILTER_WORDS, lookup.count() // _KEYS_PER_WORD + 1)),
    )
    hash_cols = {"_word": word_index, "_places": F.hash(*join_keys)}
    bitmask = " | ".join(
        f"shiftleft(1L, shiftright(_places, {6 * i}) & 63)"
        for i in range(_BITS_PER_KEY)
    )
    bloom_df = (
        lookup.withColumns(hash_cols)
        .groupBy("_word")
        .agg(F.expr(f"bit_or({bitmask}) AS _bits"))
    )
    candidates_df = (
        rows.withColumns(hash_cols)
        .join(F.broadcast(bloom_df), "_word")
        .filter(f"(({bitmask}) & ~_bits) = 0")
    )
    return lookup_join(materialize(candidates_df.drop(*hash_cols, "_bits")), lookup, on)


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key``, optimized for inputs with few duplicate keys.

    Duplicate keys are found from the key column alone. Only their rows are shuffled, unless the set of duplicate keys
    is too large to broadcast.
    """
    duplicate_keys = materialize(
        rows.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(key)
    )
    if get_uncompressed_size(duplicate_keys) > BROADCAST_BYTES:
        return rows.dropDuplicates([key])
    deduplicated_df = rows.join(
        F.broadcast(duplicate_keys), key, "left_semi"
    ).dropDuplicates([key])
    return rows.join(F.broadcast(duplicate_keys), key, "left_anti").unionByName(
        deduplicated_df
    )
