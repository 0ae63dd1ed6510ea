"""Tests that Python worker memory usage stays bounded regardless of partition size."""

import pyarrow as pa
from pyspark.sql import functions as F

from strayflow.operators.encoders import PassthroughEncoder
from strayflow.operators.vector_blocks import pack_blocks


def test_arrow_batches_of_blocks_have_bounded_size(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    features_col = F.array(*map(F.rand, range(20))).alias("features")
    df = spark.newSession().range(150_000, numPartitions=1).select("id", features_col)
    blocks_df = pack_blocks(df, PassthroughEncoder("features", 20), F.col("id") % 7)
    batch_sizes = [
        row.size
        for row in blocks_df.mapInArrow(measure_batch_sizes, "size bigint").collect()
    ]
    assert sum(batch_sizes) > 20 << 20 and max(batch_sizes) < 8 << 20


def test_wide_rows_are_packed_into_full_blocks(spark):
    df = spark.range(12_000, numPartitions=1).selectExpr(
        "array(double(id)) AS features", "repeat('x', 900) AS note"
    )
    blocks_df = pack_blocks(df, PassthroughEncoder("features", 1), keep=["note"])
    assert [row.row_count for row in blocks_df.select("row_count").collect()] == [
        2500
    ] * 4 + [2000]
