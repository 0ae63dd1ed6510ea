"""Test reading and validating captures and connection tables. The malformed lines are synthetic test data."""

import gzip
import json
import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from strayflow.errors import InputShapeError, UnscorableRowsError
from strayflow.functions.columns import is_scorable
from strayflow.operators.categories import fit_onehot
from strayflow.operators.encoders import HashedEncoder
from strayflow.operators.profiling import find_unscorable_connections
from strayflow.operators.scoring import score
from strayflow.schema import FEATURE_TYPES, FEATURES
from strayflow.sources.captures import read_captures
from strayflow.sources.connections import load_connections
from strayflow.sources.screening import Screening
from strayflow.sources.stored_table import StoredTable
from tests.support.compare import get_physical_plan
from tests.support.records import (
    make_src_bytes_detector,
    make_connection,
    to_csv_line,
    make_dataframe,
    traffic,
)


def test_lines_are_numbered_across_splits_parts_and_line_endings(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    captures = {
        "long one+100%.csv": [""] * 900
        + [f"{number},x" for number in range(400)]
        + ["a,b,c"],
        "sub/windows.csv": ["a", "", "b,c"],
        "packed.csv.gz": ["a,b,c", "d"],
        "in parts": ["", "a,b", "c"],
    }
    (tmp_path / "sub").mkdir()
    (tmp_path / "file_name=in parts").mkdir()
    (tmp_path / "long one+100%.csv").write_text(
        "\n".join(captures["long one+100%.csv"])
    )
    (tmp_path / "sub/windows.csv").write_bytes(b"a\r\n\r\nb,c\r\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a,b,c\nd\n"))
    for number, line in zip([8, 9, 10], captures["in parts"]):
        (tmp_path / "file_name=in parts" / f"part-{number}").write_text(line + "\n")

    assert sorted(read_captures(session, tmp_path).collect()) == sorted(
        (name, line_no, line, next(filter(None, lines)).count(",") + 1)
        for name, lines in captures.items()
        for line_no, line in enumerate(lines, 1)
    )
    assert {
        row.file_name
        for row in read_captures(spark, tmp_path / "sub/windows.csv").collect()
    } == {"windows.csv"}


def test_csv_round_trip_preserves_records(spark, tmp_path):
    records = traffic(30) + [make_connection(service=' "Ünquoted" ', label="normal. ")]
    (tmp_path / "a.csv").write_text("\n".join(map(to_csv_line, records[:12])))
    (tmp_path / "b.csv").write_text(
        "\n".join(map(to_csv_line, records[12:])), encoding="utf-8"
    )
    df = load_connections(spark, str(tmp_path), labeled=True)
    assert dict(df.dtypes).items() >= FEATURE_TYPES.items()
    loaded = [
        row.asDict()
        for row in sorted(df.select("conn_id", *FEATURES, "label").collect())
    ]
    assert loaded == [
        {"conn_id": conn_id, **record} for conn_id, record in enumerate(records, 1)
    ]


def test_scoring_tolerates_invalid_utf8(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes(
        to_csv_line(make_connection(service="privé")).encode("latin-1")
    )
    scores_df = score(
        load_connections(spark, str(tmp_path)), make_src_bytes_detector(0), ["service"]
    )
    assert [row.service for row in scores_df.collect()] == ["priv\ufffd"]


@pytest.mark.parametrize(("width", "labeled"), [(40, False), (43, False), (41, True)])
def test_rejects_unexpected_column_count(spark, tmp_path, width, labeled):
    (tmp_path / "good.csv").write_text(to_csv_line(make_connection(label="normal.")))
    (tmp_path / "wrong.csv").write_text(",".join(["0"] * width))
    for source in (str(tmp_path), spark.read.csv(str(tmp_path / "wrong.csv"))):
        with pytest.raises(InputShapeError, match=f"has {width} columns"):
            load_connections(spark, source, labeled)


@pytest.mark.parametrize(
    "record",
    [make_connection(duration=7), make_connection(duration=7, label="normal.")],
)
def test_schema_is_applied_by_position_to_headerless_input(spark, tmp_path, record):
    (tmp_path / "one.csv").write_text(to_csv_line(record))
    assert (
        load_connections(spark, spark.read.csv(str(tmp_path)))
        .drop("conn_id")
        .first()
        .asDict()
        == record
    )


def test_renamed_features_do_not_overwhelm_the_optimizer(spark, tmp_path):
    (tmp_path / "two.csv").write_text(
        f"{to_csv_line(make_connection())}\n{to_csv_line(make_connection(hot='x'))}"
    )
    df = load_connections(spark, spark.read.csv(str(tmp_path)))
    unscorable_df = find_unscorable_connections(df).join(
        df.select("conn_id", "service"), "conn_id"
    )
    assert [row.null_features for row in unscorable_df.collect()] == [["hot"]]
    assert fit_onehot(df).vocabulary["service"] == ["http"]


def test_input_with_named_columns_requires_all_features_and_allows_extras(
    spark, odd_tables
):
    live_df = load_connections(spark, f"{odd_tables.folder}/live_connections.parquet")
    assert "sensor_id" in live_df.columns
    with pytest.raises(InputShapeError, match="no label"):
        load_connections(spark, live_df, labeled=True)
    with pytest.raises(InputShapeError, match="urgent"):
        load_connections(spark, make_dataframe(spark, []).drop("urgent"))


def test_unscorable_rows_are_quarantined_with_all_columns(spark, tmp_path):
    df = make_dataframe(
        spark,
        [
            make_connection(),
            make_connection(flag=None, serror_rate=math.inf, label="x."),
        ],
    )
    for _ in range(2):
        with Screening(tmp_path).encoded(df, "training", HashedEncoder()) as (
            vectors,
            skipped_rows,
        ):
            assert (vectors.part_sizes(), skipped_rows) == ({"": 1}, 1)
    (quarantined_row,) = StoredTable(spark, tmp_path / "training").read().collect()
    assert quarantined_row.reason == "faulty_feature"
    assert json.loads(quarantined_row.record) == make_connection(
        conn_id=1, flag=None, serror_rate="Infinity", label="x."
    )


def test_strict_mode_fails_fast_and_reports_malformed_line(spark, tmp_path):
    (tmp_path / "torn.csv").write_text(
        f"{to_csv_line(make_connection())}\n\n0,tcp,ht\n"
    )
    df = load_connections(spark, str(tmp_path))
    strict_screening = Screening(strict=True)
    with pytest.raises(UnscorableRowsError, match="0,tcp,ht"), strict_screening.encoded(
        df, "training", HashedEncoder()
    ):
        pytest.fail("the block must not start")
    with strict_screening.encoded(
        df.filter(is_scorable()), "training", HashedEncoder()
    ):
        pass


def test_fractional_value_in_integer_feature_is_not_truncated(spark):
    df = make_dataframe(spark, [make_connection()] * 2).withColumn(
        "duration", F.expr("IF(conn_id = 0, 0.5D, double('nan'))")
    )
    loaded_df = load_connections(spark, df)
    assert (
        score(loaded_df, make_src_bytes_detector(0)).collect() == [(0, 0.25, False)]
        and loaded_df.filter(is_scorable()).count() == 1
    )


def test_read_captures_scans_files_directly_and_fails_if_splits_change(spark, tmp_path):
    session = spark.newSession()
    (tmp_path / "a.csv").write_text("x,y\n" * 500)
    lines_df = read_captures(session, tmp_path)
    assert "FileScan text" in get_physical_plan(lines_df)
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    with pytest.raises(SparkRuntimeException, match="changed while in use"):
        lines_df.select("line_no").collect()
