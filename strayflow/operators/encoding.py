"""Apply an encoder to a batch or streaming DataFrame in a single narrow transformation.

Spark has no built-in vector distance function, and expanding hundreds of terms in SQL generates code that is too
large for the JVM to compile. Vectors are therefore built and consumed per Arrow batch within the scan task, and only
compact results are returned to the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strayflow.functions.indicators import Vectors, dense
from strayflow.operators.encoders import Encoder
from strayflow.operators.joins import lookup_join

PassthroughColumns = Sequence[str | Column]

# Maximum size (slots x rows) of one matrix, which bounds task memory regardless of the encoding width.
_MAX_CELLS = 2_000_000


class VectorBatch(NamedTuple):
    """An encoded batch: passthrough columns, cells, vectors and a mask of scorable rows."""

    kept: list[pa.Array]
    cells: np.ndarray
    vectors: Vectors
    scorable: np.ndarray

    def spelled_out(
        self, indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of row ``indices`` with their vectors as dense matrices of bounded size."""
        chunk_size = max(1, _MAX_CELLS // max(1, self.vectors.shape[0]))
        for start in range(0, len(indices), chunk_size):
            yield indices[start : start + chunk_size], dense(
                self.vectors, indices[start : start + chunk_size]
            )


def as_lists(vectors: np.ndarray) -> pa.ListArray:
    """Convert a matrix of shape (slots, rows) to an Arrow list array."""
    return pa.ListArray.from_arrays(
        np.arange(vectors.shape[1] + 1, dtype=np.int32) * len(vectors),
        vectors.T.ravel(),
    )


def with_ranks(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Add the encoder's ``rank_columns`` by joining to its vocabulary table. This is a no-op if it has no table."""
    for name, rank_col in encoder.rank_columns:
        ranks_df = encoder.table.where(F.col("feature") == name).select(
            "value", "value_index"
        )
        df = lookup_join(df, ranks_df.toDF(name, rank_col), [name], "left")
    return df


def encoder_input(
    df: DataFrame, encoder: Encoder, keep_cols: PassthroughColumns
) -> tuple[DataFrame, StructType]:
    """Return ``df`` pruned to ``keep_cols`` followed by the encoder's inputs, and the schema of ``keep_cols``."""
    input_cols = [
        column.alias(f"_input_{i}") for i, column in enumerate(encoder.inputs())
    ]
    pruned_df = with_ranks(df, encoder).select(*keep_cols, *input_cols)
    return pruned_df, StructType(pruned_df.schema.fields[: len(keep_cols)]).toNullable()


def vector_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, keep_count: int
) -> Iterator[VectorBatch]:
    """Encode the batches of an :func:`encoder_input` DataFrame. Unscorable rows are zeroed and flagged."""
    chunk_size = max(1, _MAX_CELLS // encoder.width)
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            columns = batch.slice(start, chunk_size).columns
            cells = encoder.encode(columns[keep_count:])
            scorable = np.isfinite(cells).all(axis=0)
            cells[:, np.flatnonzero(~scorable)] = 0
            yield VectorBatch(
                columns[:keep_count], cells, encoder.vectors(cells), scorable
            )


def map_vectors(
    df: DataFrame,
    encoder: Encoder,
    keep_cols: PassthroughColumns,
    added_ddl: str,
    compute_fn: Callable[[VectorBatch], Iterable[tuple[np.ndarray, Sequence]]],
    keep_unscorable: bool = False,
    thin_copies: bool = False,
) -> DataFrame:
    """Compute new columns from each row's vector.

    ``compute_fn`` yields pairs of row indices and their values for the columns declared in ``added_ddl``. The result
    starts with ``keep_cols``. With ``keep_unscorable``, rows that cannot be encoded get nulls instead of being
    dropped. With ``thin_copies``, each batch is deduplicated on the first column in ``keep_cols``.
    """
    pruned_df, passthrough_schema = encoder_input(df, encoder, keep_cols)
    added_schema = StructType.fromDDL(added_ddl)
    added_types = to_arrow_schema(added_schema).types
    output_names = passthrough_schema.names + added_schema.names
    keep_count = len(keep_cols)

    def build_output_batch(
        batch: VectorBatch, indices: np.ndarray, columns: Sequence
    ) -> pa.RecordBatch:
        arrays = [
            pa.array(column, dtype)
            for column, dtype in zip(columns, added_types, strict=True)
        ]
        return pa.record_batch(
            [column.take(indices) for column in batch.kept] + arrays, output_names
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in vector_batches(
            map(_deduplicate_batch, batches) if thin_copies else batches,
            encoder,
            keep_count,
        ):
            for indices, columns in compute_fn(batch):
                yield build_output_batch(batch, indices, columns)
            if keep_unscorable:
                indices = np.flatnonzero(~batch.scorable)
                yield build_output_batch(
                    batch,
                    indices,
                    [pa.nulls(len(indices), dtype) for dtype in added_types],
                )

    return pruned_df.mapInArrow(
        process_partition, StructType(passthrough_schema.fields + added_schema.fields)
    )


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    _, indices = np.unique(
        batch.column(0).to_numpy(zero_copy_only=False), return_index=True
    )
    return batch.take(indices)


def encode(
    df: DataFrame,
    encoder: Encoder,
    keep_cols: PassthroughColumns = (),
    keep_unscorable: bool = False,
) -> DataFrame:
    """The ``keep`` columns and ``features``, each row's vector as an ``array<double>``."""

    def compute_features(batch: VectorBatch):
        for indices, vectors in batch.spelled_out(np.flatnonzero(batch.scorable)):
            yield indices, [as_lists(vectors)]

    return map_vectors(
        df,
        encoder,
        keep_cols,
        "features array<double>",
        compute_features,
        keep_unscorable,
    )
