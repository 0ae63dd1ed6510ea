"""Document identity keys, and helpers for joining per-document findings back to the source rows.

A document is keyed by ``id`` and ``tag``: its ``doc_id`` and a hash of its text. Rows that match on both are the same
document and share its findings; rows with the same id but different text are different documents. A null ``doc_id``
is replaced by a surrogate id of at least 2**62, derived only from the text. Null text is treated as empty. Extra
columns are passed through unread inside a struct, so their names cannot collide with an operator's own columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow.operators.joins import lookup_join
from strayflow.runtime import limit_batch_bytes

IDENTITY_COLUMNS = ["id", "tag"]
MIN_SURROGATE_ID = 1 << 62


def id_or_surrogate(id_column: str, content: Column) -> Column:
    """Cast the id to bigint, replacing nulls with a surrogate id hashed from ``content``."""
    surrogate_id = F.shiftrightunsigned(F.xxhash64(content), 2) + MIN_SURROGATE_ID
    return F.coalesce(F.col(id_column).cast("bigint"), surrogate_id)


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, any extra columns and a non-null ``text``, and limit the batch size for Python workers."""
    limit_batch_bytes(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("bigint"), *extra_columns, text_or_empty().alias("text")
    )


def _key_columns(extra_keys: dict[str, Column]) -> list[Column]:
    keys = {
        "id": id_or_surrogate("doc_id", text_or_empty()),
        "tag": F.xxhash64(text_or_empty()),
        **extra_keys,
    }
    return [column.alias(name) for name, column in keys.items()]


def select_keyed_texts(docs: DataFrame, **extra_keys: Column) -> DataFrame:
    """Select ``doc_id``, ``id``, ``tag``, any extra keys and a non-null ``text`` for every row."""
    return select_texts(docs, *_key_columns(extra_keys))


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str = "left", **extra_keys: Column
) -> DataFrame:
    """Wrap each row in a ``doc`` struct and join it to ``findings`` on ``id``, ``tag`` and any extra keys.

    ``findings`` should be materialized. Texts are shuffled only if its measured size is too large to broadcast.
    """
    keyed_docs = docs.select(F.struct("*").alias("doc"), *_key_columns(extra_keys))
    return lookup_join(keyed_docs, findings, [*IDENTITY_COLUMNS, *extra_keys], how)


def replace_text(joined_df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack the original columns from :func:`join_findings` output, replacing ``text`` with any non-null ``new_text``.

    If an ``n_chars`` column exists, it is updated to the new text's length.
    """
    doc_schema = joined_df.schema["doc"].dataType
    doc = F.col("doc").withField("text", F.coalesce("new_text", "doc.text"))
    if "n_chars" in doc_schema.names:
        new_length = F.length("new_text").cast(doc_schema["n_chars"].dataType)
        doc = doc.withField("n_chars", F.coalesce(new_length, "doc.n_chars"))
    return (
        joined_df.withColumn("new_text", new_text)
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def is_held_out(num_folds: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id`` is divisible by ``num_folds``. Null ids are also held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )
