"""Load connection records from a table or from headerless CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

from strayflow.errors import InputShapeError
from strayflow.operators.capture_checks import parse_lines
from strayflow.operators.joins import lookup_join
from strayflow.operators.running_totals import add_running_totals
from strayflow.runtime import materialize
from strayflow.schema import FEATURE_TYPES, FEATURES, LABELED_WIDTH, UNLABELED_WIDTH
from strayflow.sources.captures import number_lines, scan_text

# A DataFrame, the path of a Parquet table (ending in ``.parquet``), or the path of headerless CSV files.
Source = DataFrame | str


def load_connections(
    spark: SparkSession, source: Source, labeled: bool = False
) -> DataFrame:
    """Load the records in ``source`` with named, typed features and a ``conn_id``.

    Raises ``InputShapeError`` if the columns do not match, or if ``labeled`` is set and the input has no labels.
    A malformed CSV line becomes a row with null features and its ``line_text``, so that screening can detect it.
    """
    if isinstance(source, DataFrame):
        return bind_columns(source, labeled)
    if str(source).rstrip("/").endswith(".parquet"):
        return bind_columns(spark.read.parquet(str(source)), labeled)
    return _read_csv(spark, source, labeled)


def _accepted_widths(labeled: bool) -> list[int]:
    return [LABELED_WIDTH] if labeled else [UNLABELED_WIDTH, LABELED_WIDTH]


def _make_width_error(source_name: str, width: int, labeled: bool) -> InputShapeError:
    expected = " or ".join(map(str, _accepted_widths(labeled)))
    return InputShapeError(
        f"{source_name} has {width} columns; expected {expected} (the 41 features, then the label)"
    )


def bind_columns(df: DataFrame, labeled: bool = False) -> DataFrame:
    """Validate the schema, cast the features and add ``conn_id`` if it is missing.

    If no feature names are present, columns are named by position. Otherwise extra columns pass through.
    """
    if missing := [name for name in FEATURES if name not in df.columns]:
        if len(missing) < len(FEATURES):
            raise InputShapeError(f"the input lacks the features {missing}")
        if len(df.columns) not in _accepted_widths(labeled):
            raise _make_width_error("the input", len(df.columns), labeled)
        df = df.toDF(*[*FEATURES, "label"][: len(df.columns)])
    if labeled and "label" not in df.columns:
        raise InputShapeError("the input has no label column")

    dtypes = dict(df.dtypes)
    updates = {
        name: _cast_feature(df.schema[name], dtype)
        for name, dtype in FEATURE_TYPES.items()
        if dtypes[name] != dtype
    }
    if "conn_id" not in dtypes:
        updates["conn_id"] = F.monotonically_increasing_id()
    return df.withColumns(updates) if updates else df


def _cast_feature(field: StructField, dtype: str) -> Column:
    """Cast a feature to ``dtype``. Counts with a fractional type are cast to double to avoid truncation."""
    value = F.col(field.name)
    if dtype == "bigint" and isinstance(field.dataType, FractionalType):
        return F.when(F.abs(value) < float("inf"), value.cast("double"))
    return value.try_cast(dtype)


def _read_csv(spark: SparkSession, path: str, labeled: bool) -> DataFrame:
    """Parse every non-empty line. ``conn_id`` is the line number across all files, ordered by file name."""
    lines_df, files_df = number_lines(scan_text(spark.read, path), path)
    lines_df = lines_df.filter("line_text != ''")
    files_df = materialize(
        add_running_totals(files_df.filter("width > 0"), ["file_name"], ["lines"])
    )
    invalid_file = files_df.filter(
        ~F.col("width").isin(_accepted_widths(labeled))
    ).first()
    if invalid_file:
        raise _make_width_error(invalid_file.file_name, invalid_file.width, labeled)
    numbered_df = lookup_join(
        lines_df,
        files_df.selectExpr("file_name", "lines_so_far - lines AS before"),
        ["file_name"],
    )
    return parse_lines(
        numbered_df.selectExpr("before + line_no AS conn_id", *lines_df.columns)
    ).drop("width")
