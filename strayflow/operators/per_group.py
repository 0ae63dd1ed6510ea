"""Train and apply a separate detector for each value of a text column, regardless of cardinality or skew.

Every group, whatever its size, uses the same distributed fit as a single detector. Groups are fitted in batches of up
to ``FITS_PER_PASS`` that share passes over the data, and the trained detectors are returned as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.functions.distances import assign
from strayflow.operators.encoders import Encoder, HashedEncoder
from strayflow.operators.joins import lookup_join
from strayflow.operators.kmeans import FITS_PER_PASS, FitSpec, KMeansSettings, fit_many
from strayflow.operators.quantiles import compute_grouped_quantiles
from strayflow.operators.training import DEFAULT_QUANTILE
from strayflow.operators.training_set import TrainingSet, cached_training_set
from strayflow.operators.vector_blocks import BLOCK_COLUMNS, pack_blocks, unpack_blocks
from strayflow.runtime import (
    BATCH_BYTES,
    create_local_dataframe,
    materialize,
    scratch_scope,
)

_HOT_GROUP_BLOCKS = 200
_CENTERS_SCHEMA = "part string, centers array<array<double>>"


def train_per_group(
    df: DataFrame,
    by: str,
    encoder: Encoder | None = None,
    kmeans: KMeansSettings = KMeansSettings(),
    quantile: float = DEFAULT_QUANTILE,
) -> DataFrame:
    """Train a detector per non-null ``by`` value, returning its ``train_rows``, ``centers`` and exact ``threshold``."""
    encoder = encoder or HashedEncoder()
    with scratch_scope(df.sparkSession) as retain:
        with cached_training_set(
            df.filter(F.col(by).isNotNull()), encoder, F.col(by)
        ) as vectors:
            centers_df = create_local_dataframe(df.sparkSession, [], _CENTERS_SCHEMA)
            for batch_df in _fit_in_batches(vectors, kmeans):
                centers_df = centers_df.unionByName(batch_df)
            uncalibrated_df = centers_df.selectExpr("*", "double('inf') AS threshold")
            scores = materialize(
                _score_blocks(vectors.blocks, uncalibrated_df, encoder).drop(
                    "is_anomaly"
                )
            )
        detectors = centers_df.join(
            compute_grouped_quantiles(scores, ["part"], "sq_dist", [quantile]), "part"
        )
        return retain(
            detectors.selectExpr(
                f"part AS {by}",
                "total_rows AS train_rows",
                "centers",
                "value AS threshold",
            )
        )


def score_per_group(
    df: DataFrame, by: str, detectors: DataFrame, encoder: Encoder | None = None
) -> DataFrame:
    """Score each row with its group's detector, returning ``by``, ``sq_dist`` and ``is_anomaly``.

    Unscorable rows and rows whose group has no detector are dropped.
    """
    encoder = encoder or HashedEncoder()
    models_df = detectors.selectExpr(f"{by} AS part", "centers", "threshold")
    return _score_blocks(
        pack_blocks(df, encoder, F.col(by)), models_df, encoder
    ).withColumnRenamed("part", by)


def _fit_in_batches(
    vectors: TrainingSet, kmeans: KMeansSettings
) -> Iterator[DataFrame]:
    """Fit groups in bounded batches, materializing each batch's centres before starting the next."""
    remaining_df = groups_df = materialize(vectors.blocks.select("part").distinct())
    while batch_keys := [
        row.part for row in remaining_df.orderBy("part").take(FITS_PER_PASS)
    ]:
        center_sets = fit_many(vectors, [FitSpec(kmeans, {key}) for key in batch_keys])
        center_rows = [
            (key, centers.tolist()) for key, centers in zip(batch_keys, center_sets)
        ]
        yield materialize(
            create_local_dataframe(groups_df.sparkSession, center_rows, _CENTERS_SCHEMA)
        )
        remaining_df = groups_df.filter(F.col("part") > batch_keys[-1])


def _score_blocks(
    blocks_df: DataFrame, models_df: DataFrame, encoder: Encoder
) -> DataFrame:
    """Score vectors against their group's centres, joining once per block rather than once per row."""

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for part, _, vectors, (centers, threshold) in unpack_blocks(batches, encoder):
            _, distances = assign(
                vectors, centers.values.flatten().to_numpy().reshape(-1, encoder.dims)
            )
            columns = [
                pa.repeat(part, len(distances)),
                distances,
                distances > threshold.as_py(),
            ]
            buffer.append(pa.record_batch(columns, ["part", "sq_dist", "is_anomaly"]))
            # Flush based on output size: scores for heavily duplicated rows far exceed their compressed input blocks.
            buffered_bytes += buffer[-1].get_total_buffer_size()
            if buffered_bytes >= BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    joined_df = lookup_join(
        blocks_df, models_df, ["part"], hot_key_rows=_HOT_GROUP_BLOCKS
    )
    schema = "part string, sq_dist double, is_anomaly boolean"
    return joined_df.select(*BLOCK_COLUMNS, "centers", "threshold").mapInArrow(
        score_partition, schema
    )
