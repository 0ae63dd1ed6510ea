"""Read a directory of headerless CSV captures as numbered lines.

A capture is one file, identified by its relative path. A capture too large for a single writer may instead be a
``file_name=<name>`` directory of part files, which are read in file name order.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from strayflow import files
from strayflow.operators.capture_checks import FIELD_COUNT
from strayflow.operators.joins import lookup_join
from strayflow.runtime import materialize

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


class Captures(NamedTuple):
    """``lines`` as returned by :func:`read_captures`, and ``files``: ``width`` and ``lines`` per ``file_name``."""

    lines: DataFrame
    files: DataFrame


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name``, ``line_no``, ``line_text`` and the file's ``width`` for every line under ``path``."""
    return number_lines(scan_text(spark.read, path), path).lines


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read raw lines with their file split metadata, in batch or streaming mode."""
    split_cols = (
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "_metadata.file_block_length AS bytes",
    )
    return (
        reader.option("recursiveFileLookup", True)
        .text(str(path))
        .selectExpr(*split_cols, "value AS line_text")
    )


def number_lines(raw_df: DataFrame, path: str) -> Captures:
    """Add per-capture line numbers to the output of :func:`scan_text`.

    A large file is read by many tasks, none of which knows how many lines precede its split. Lines are therefore
    numbered within each task, and an initial scan produces one summary row per split with its offset and the file's
    width. This avoids copying, shuffling or sorting the lines. Later scans assert that the splits are unchanged.
    """
    spark = raw_df.sparkSession
    # Pin this setting: it defaults to the number of live cores, so losing an executor would change the splits.
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)

    lines_df = raw_df.selectExpr("*", "monotonically_increasing_id() AS position")
    splits_df = lines_df.groupBy("path", "split", "bytes").agg(
        F.expr("count(*) AS lines"),
        F.expr("min(position) AS first_position"),
        F.expr(
            f"min_by({FIELD_COUNT}, IF(line_text = '', NULL, position)) AS first_width"
        ),
    )
    window_prefix = "PARTITION BY file_name ORDER BY length(path), path, split ROWS BETWEEN UNBOUNDED PRECEDING AND"
    offsets_df = splits_df.withColumn(
        "file_name", _capture_name(spark, path)
    ).selectExpr(
        "* EXCEPT (first_width)",
        f"sum(lines) OVER ({window_prefix} CURRENT ROW) - lines - first_position + 1 AS shift",
        f"coalesce(first(first_width, true) OVER ({window_prefix} UNBOUNDED FOLLOWING), 0) AS width",
    )
    offsets_df = materialize(offsets_df)
    is_split_unchanged = F.expr("position - first_position BETWEEN 0 AND lines - 1")
    numbered_df = lookup_join(
        lines_df, offsets_df, ["path", "split", "bytes"], "left"
    ).filter(
        F.assert_true(
            is_split_unchanged,
            f"the files under {path}, or how they are split, changed while in use",
        ).isNull()
    )
    return Captures(
        numbered_df.selectExpr(
            "file_name", "position + shift AS line_no", "line_text", "width"
        ),
        offsets_df.groupBy("file_name", "width").agg(F.expr("sum(lines) AS lines")),
    )


def _url_decode_sql(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"


def _capture_name(spark: SparkSession, path: str) -> Column:
    fs, input_path = files.hadoop_path(spark, path)
    input_path = fs.makeQualified(input_path)
    base_dir = input_path if fs.isDirectory(input_path) else input_path.getParent()
    prefix = base_dir.toUri().getPath().rstrip("/") + "/"
    relative_path = F.regexp_replace(
        F.expr(_url_decode_sql("path")), f"^.*?\\Q{prefix}\\E", ""
    )
    partition_value_sql = (
        f"regexp_extract({_url_decode_sql('path')}, '/file_name=([^/]+)/[^/]+$')"
    )
    return F.coalesce(
        F.expr(_url_decode_sql(f"nullif({partition_value_sql}, '')")), relative_path
    )
