"""Column expressions over connection records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from strayflow.schema import BENIGN_LABEL, FEATURE_TYPES, FEATURES

_DOUBLE_FEATURES = tuple(
    name for name, data_type in FEATURE_TYPES.items() if data_type == "double"
)


def sql_double(value: float) -> str:
    """Format ``value`` as an exact SQL double literal; a bare ``0.95`` would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


def _is_finite(col_name: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs({col_name}) < double('inf')"


def is_scorable() -> Column:
    """Return a predicate that is true if no feature is null, NaN or infinite. It never evaluates to null."""
    checks = [f"{name} IS NOT NULL" for name in FEATURES] + [
        _is_finite(name) for name in _DOUBLE_FEATURES
    ]
    return F.expr(" AND ".join(checks))


def select_fields_where(condition: Column, struct_col: Column) -> Column:
    """Expand a struct into columns in a ``select``, emitting only the rows that satisfy ``condition``.

    Use this instead of filtering on ``~is_scorable()``. Catalyst would push that filter below any projection that
    aliases the features, and then infer a constraint for every combination of original and aliased names.
    """
    return F.inline(F.when(condition, F.array(struct_col)))


def null_features() -> Column:
    """Return the names of the row's null features, in feature order."""
    return _names_where((name, f"{name} IS NULL") for name in FEATURES)


def nonfinite_features() -> Column:
    """Return the names of the row's NaN and infinite features, in feature order."""
    return _names_where((name, f"NOT {_is_finite(name)}") for name in _DOUBLE_FEATURES)


def _names_where(conditions: Iterable[tuple[str, str]]) -> Column:
    name_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions
    )
    return F.expr(f"array_compact(array({name_exprs}))")


def as_double_array(col_names: Iterable[str]) -> Column:
    """The named numeric columns as one ``array<double>``."""
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in col_names)})")


def tokenize_column(col_name: str) -> Column:
    """Tokenize a string column using the same rules as :func:`strayflow.functions.hashing.tokenize`."""
    trimmed = F.regexp_replace(F.lower(col_name), r"\s++\z", "")
    is_blank = (trimmed == "") & (F.col(col_name) != "")
    return F.when(is_blank, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"\s")
    )


def is_attack() -> Column:
    """Return the ``is_attack`` column. Only the exact benign label is false, so a null label counts as an attack."""
    return F.expr(f"NOT label <=> '{BENIGN_LABEL}'").alias("is_attack")


def received_date() -> Column:
    """Return the ``received_date`` column: the calendar date on which the record first arrived."""
    return F.expr("CAST(received_at AS date)").alias("received_date")


def week_start(date_col: str) -> Column:
    """Return the ``week_start`` column: a date or timestamp truncated to the Monday of its week."""
    return F.expr(f"trunc(CAST({date_col} AS date), 'week')").alias("week_start")


def as_json_record(col_names: Iterable[str]) -> Column:
    """Serialize the given columns as one JSON object, preserving nulls and microsecond precision."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return F.to_json(
        F.expr(f"struct({', '.join(f'`{name}`' for name in col_names)})"), options
    )
