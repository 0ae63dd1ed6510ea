"""Find duplicate occurrences of a key outside the first document that contains it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.llm.arrays import bounds_to_row_indices, run_bounds
from strayflow.operators.joins import lookup_join
from strayflow.runtime import materialize

KEY_COLUMNS = ["high", "low"]


def find_duplicate_occurrences(
    occurrences: DataFrame, order_col: str, min_documents: int = 2
) -> DataFrame:
    """For each key found in at least ``min_documents`` documents, return its occurrences outside the first document.

    ``occurrences`` is a materialized table with a 128-bit key in ``high`` and ``low``, a ``position``, and the bigint
    column named by ``order_col``, which identifies and orders documents. The result has all columns except the key.

    Rows are range-partitioned by key and document, so a hot key is spread over many tasks, and are streamed in that
    order. Only a batch's first and last keys can span other batches. Their unresolved rows, which come from at most a
    few documents per batch, are resolved by a separate aggregation.
    """
    output_columns = [name for name in occurrences.columns if name not in KEY_COLUMNS]

    def flag_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low, doc_order = (
                batch[name].to_numpy() for name in (*KEY_COLUMNS, order_col)
            )
            runs = run_bounds(high, low)
            run_ids = bounds_to_row_indices(runs)
            doc_counts = np.diff(np.searchsorted(run_bounds(run_ids, doc_order), runs))
            is_frequent = doc_counts[run_ids] >= min_documents
            is_duplicate = is_frequent & (doc_order != doc_order[runs[run_ids]])
            is_unresolved = (
                (run_ids == 0) | (run_ids == len(doc_counts) - 1)
            ) & ~is_duplicate
            flagged_batch = batch.append_column("is_frequent", pa.array(is_frequent))
            yield flagged_batch.append_column(
                "is_open", pa.array(is_unresolved)
            ).filter(is_duplicate | is_unresolved)

    ordered = occurrences.repartitionByRange(
        *KEY_COLUMNS, order_col, "position"
    ).sortWithinPartitions(*KEY_COLUMNS, order_col, "position")
    schema = f"{occurrences.schema.toDDL()}, is_frequent boolean, is_open boolean"
    flagged = materialize(ordered.mapInArrow(flag_duplicates, schema))

    unresolved = flagged.filter("is_open")
    key_documents = unresolved.groupBy(*KEY_COLUMNS, order_col).agg(
        F.max("is_frequent").alias("is_frequent")
    )
    is_frequent = F.max("is_frequent") | (F.count("*") >= min_documents)
    key_stats = key_documents.groupBy(*KEY_COLUMNS).agg(
        F.min(order_col).alias("first"), is_frequent.alias("is_frequent")
    )
    frequent_keys = materialize(key_stats.filter("is_frequent").drop("is_frequent"))
    boundary_duplicates = lookup_join(unresolved, frequent_keys, KEY_COLUMNS).filter(
        F.col(order_col) != F.col("first")
    )
    return (
        flagged.filter("NOT is_open")
        .select(output_columns)
        .unionByName(boundary_duplicates.select(output_columns))
    )
