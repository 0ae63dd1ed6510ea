"""Tests for joining wide rows to a lookup table too large to broadcast, without shuffling unmatched rows."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from strayflow.operators import joins
from strayflow.plans import upkeep
from strayflow.runtime import create_local_dataframe
from strayflow.sources.tables import TABLE_SCHEMAS
from tests.support.compare import track_rows_read
from tests.support.records import make_connection


def test_selective_join_matches_standard_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = create_local_dataframe(
        spark,
        enumerate([3] * 20 + [None] * 5 + list(range(-300, 300))),
        "id int, key int",
    )
    lookup_df = create_local_dataframe(
        spark, enumerate([None, 3, *range(-900, 900, 3)]), "detail int, key bigint"
    )
    actual_df = joins.selective_join(df, lookup_df, ["key"])
    expected_df = df.join(lookup_df, "key")
    assert actual_df.dtypes == expected_df.dtypes and Counter(
        actual_df.collect()
    ) == Counter(expected_df.collect())


def test_connections_without_verdict_are_filtered_before_shuffle(
    spark, monkeypatch, tmp_path
):
    join_input_counts = []
    original_lookup_join = joins.lookup_join

    def lookup_join_spy(df, *args):
        if "src_bytes" in df.columns:
            join_input_counts.append(df.count())
        return original_lookup_join(df, *args)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    for module in (joins, upkeep):
        monkeypatch.setattr(module, "lookup_join", lookup_join_spy)
    literal_columns = {
        name: F.lit(value) for name, value in make_connection(sensor_id=1).items()
    }
    wide_df = spark.range(5000).toDF("conn_id").withColumns(literal_columns)
    wide_df = wide_df.withColumns(
        {
            name: wide_df[name].cast("bigint")
            for name, dtype in wide_df.dtypes
            if dtype == "int"
        }
    )
    connections_df, rows_read = track_rows_read(wide_df)
    verdicts = [
        (conn_id, conn_id, datetime(2026, 6, 2), "normal.")
        for conn_id in range(0, 5001, 25)
    ]
    labeled_traffic = upkeep.LabeledTraffic(
        spark, tmp_path / "labeled", tmp_path / "unmatched"
    )
    labeled_traffic.add_verdicts(
        "a",
        create_local_dataframe(spark, verdicts, TABLE_SCHEMAS["verdicts"]),
        connections_df,
    )
    assert 200 <= sum(join_input_counts) < 300 and rows_read.value == 5000
    assert sorted(row.conn_id for row in labeled_traffic.read().collect()) == list(
        range(0, 5000, 25)
    )
    assert labeled_traffic.unmatched().collect() == verdicts[-1:]
