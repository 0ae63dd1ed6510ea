"""Vocabularies, tokenization, and one-hot and hashed encodings of the categorical text features.

Everything is derived from value counts, which partial aggregation keeps small even when the values are skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.functions.columns import is_scorable, tokenize_column
from strayflow.functions.hashing import murmur3
from strayflow.operators.encoders import JoinedOneHotEncoder, OneHotEncoder, RankEncoder
from strayflow.operators.joins import lookup_join, get_uncompressed_size
from strayflow.operators.running_totals import add_running_totals
from strayflow.runtime import create_local_dataframe, materialize, scratch_scope
from strayflow.schema import HASH_BUCKETS, TEXT_FEATURES

# A vocabulary above this size stays in a DataFrame instead of being collected and sent to every task.
HELD_VOCABULARY_BYTES = 16 * 1024 * 1024


def unpivot_text_features(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per record and non-null text feature, with the ``keep`` columns, ``feature`` and ``value``."""
    return df.unpivot(list(keep), list(TEXT_FEATURES), "feature", "value").filter(
        "value IS NOT NULL"
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each ``feature`` and exact ``value``."""
    return (
        unpivot_text_features(df)
        .groupBy("feature", "value")
        .agg(F.expr("count(*) AS row_count"))
    )


def rank_vocabulary(df: DataFrame) -> DataFrame:
    """Rank the values of the scorable rows by descending frequency, breaking ties in code point order.

    ``value_index`` is zero-based within each feature. ``dropped`` marks the last value, which gets no one-hot slot.
    """
    return _rank_value_counts(value_counts(df.filter(is_scorable())))


def _rank_value_counts(counts: DataFrame) -> DataFrame:
    counts = counts.selectExpr("*", "1 AS values")
    ranked = add_running_totals(
        counts, [F.desc("row_count"), "value"], ["values"], by=["feature"]
    )
    return ranked.selectExpr(
        "feature",
        "value",
        "row_count",
        "int(values_so_far - 1) AS value_index",
        "values_so_far = values_total AS dropped",
    )


def fit_onehot(df: DataFrame) -> RankEncoder:
    """Fit a one-hot encoder on the scorable rows, with slots in :func:`rank_vocabulary` order.

    The strategy depends on the vocabulary's size. A small vocabulary is collected and stored in the encoder to avoid a
    join. A large one is ranked in Spark and joined to the rows. Both produce the same vectors.
    """
    with scratch_scope(df.sparkSession) as retain:
        counts = materialize(value_counts(df.filter(is_scorable())))
        if get_uncompressed_size(counts) > HELD_VOCABULARY_BYTES:
            return _joined_encoder(retain(_rank_value_counts(counts)))
        ranked = counts.toArrow().sort_by(
            [("row_count", "descending"), ("value", "ascending")]
        )
    vocabulary = {
        name: ranked.filter(pc.field("feature") == name)["value"].to_pylist()
        for name in TEXT_FEATURES
    }
    return OneHotEncoder(vocabulary)


def _joined_encoder(vocabulary: DataFrame) -> JoinedOneHotEncoder:
    max_indices = (
        f"max(IF(feature = '{name}', value_index, 0))" for name in TEXT_FEATURES
    )
    digest, *widths = vocabulary.selectExpr(
        "bit_xor(xxhash64(feature, value, value_index))", *max_indices
    ).first()
    return JoinedOneHotEncoder(vocabulary, dict(zip(TEXT_FEATURES, widths)), digest)


def index_values(
    df: DataFrame, vocabulary: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Look up ``<feature>_index`` for each scorable row in a :func:`rank_vocabulary` table. Unseen values get null."""
    vocabulary = materialize(vocabulary)
    indexed = df.filter(is_scorable())
    for name in TEXT_FEATURES:
        ranks = vocabulary.filter(F.col("feature") == name).select(
            "value", "value_index"
        )
        indexed = lookup_join(
            indexed, ranks.toDF(name, f"{name}_index"), [name], "left"
        )
    return indexed.select(*keep, *(f"{name}_index" for name in TEXT_FEATURES))


def unseen_values(training_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Report counts and time ranges for text values found in scorable live rows but in no scorable training row."""
    known_values = materialize(
        unpivot_text_features(training_df.filter(is_scorable())).distinct()
    )
    live_values = unpivot_text_features(
        live_df.filter(is_scorable()), ["conn_id", "sensor_id", "received_at"]
    )
    unseen = lookup_join(
        live_values, known_values, ["feature", "value"], "left_anti"
    ).distinct()
    return unseen.groupBy("feature", "value").agg(
        F.expr("count(*) AS connection_count"),
        F.expr("count(DISTINCT sensor_id) AS sensor_count"),
        F.expr("min(received_at) AS first_received"),
        F.expr("max(received_at) AS last_received"),
    )


def tokenize_values(df: DataFrame) -> DataFrame:
    """Return :func:`value_counts` with each value's ``tokens`` and their hash ``buckets``."""

    @F.arrow_udf("array<int>")
    def hash_tokens(token_lists: pa.Array) -> pa.Array:
        encoded = token_lists.values.dictionary_encode()
        hashes = pa.array(map(murmur3, encoded.dictionary.to_pylist()), pa.int32())
        return pa.ListArray.from_arrays(
            token_lists.offsets, hashes.take(encoded.indices)
        )

    bucket_count = F.create_map(
        *(F.lit(part) for entry in HASH_BUCKETS.items() for part in entry)
    )[F.col("feature")]
    tokenized = value_counts(df).withColumn("tokens", tokenize_column("value"))
    hashed = tokenized.withColumn("buckets", hash_tokens("tokens"))
    return hashed.withColumn(
        "buckets",
        F.transform("buckets", lambda token_hash: F.pmod(token_hash, bucket_count)),
    )


def bucket_collisions(df: DataFrame) -> DataFrame:
    """Report token counts, the most frequent token and other tokens' occurrences for every hash bucket, used or not."""
    token_counts = (
        tokenize_values(df)
        .selectExpr(
            "feature",
            "row_count",
            "inline(arrays_zip(buckets, tokens)) AS (bucket_no, token)",
        )
        .groupBy("feature", "bucket_no", "token")
        .agg(F.expr("sum(row_count) AS occurrences"))
    )
    all_buckets = create_local_dataframe(
        df.sparkSession,
        [
            (feature, bucket, None, 0)
            for feature, count in HASH_BUCKETS.items()
            for bucket in range(count)
        ],
        "feature string, bucket_no int, token string, occurrences bigint",
    )
    return (
        token_counts.unionByName(all_buckets)
        .groupBy("feature", "bucket_no")
        .agg(
            F.expr("count(token) AS distinct_tokens"),
            F.expr("sum(occurrences) AS occurrences"),
            F.expr("min(struct(-occurrences, token)).token AS top_token"),
            F.expr("sum(occurrences) - max(occurrences) AS collided"),
        )
    )
