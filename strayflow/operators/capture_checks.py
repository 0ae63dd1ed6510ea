"""Validate and parse the lines of headerless CSV captures.

The input has the columns ``file_name``, ``line_no`` and ``line_text``. Every comma is a delimiter, with no quoting
or trimming. A file's *width* is the field count of its first non-empty line: 41 means features only, 42 means features
and a label, and files of any other width are rejected. A *valid* line matches its file's width and has no empty
features or malformed numbers. Spark's CSV reader is not used because it pads or truncates ragged lines and does not
support a per-file width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.operators.joins import lookup_join
from strayflow.runtime import materialize
from strayflow.schema import FEATURE_TYPES, FEATURES, LABELED_WIDTH, UNLABELED_WIDTH

FIELD_COUNT = "octet_length(line_text) - octet_length(replace(line_text, ',', '')) + 1"
WIDTH_IS_ACCEPTED = f"width IN ({UNLABELED_WIDTH}, {LABELED_WIDTH})"

# Validation regexes for each field type.
_INTEGER_PATTERN = "-?[0-9]{1,18}+"
_FRACTION_PATTERN = "[.][0-9]++"
_FIELD_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "double": f"{_INTEGER_PATTERN}(?:{_FRACTION_PATTERN})?+",
    "string": "[^,]++",
}


def _matches(column: str, pattern: str) -> str:
    return f"{column} RLIKE r'\\A{pattern}\\z'"


def _line_pattern(field_patterns: dict[str, str], label_pattern: str) -> str:
    return (
        ",".join(field_patterns[dtype] for dtype in FEATURE_TYPES.values())
        + f"(?:,{label_pattern})?+"
    )


def is_valid_line() -> Column:
    """Return a predicate that matches valid lines in the output of :func:`with_width`."""
    well_formed = _matches("line_text", _line_pattern(_FIELD_PATTERNS, "[^,]*+"))
    return F.expr(f"{WIDTH_IS_ACCEPTED} AND {FIELD_COUNT} = width AND {well_formed}")


def check_widths(lines: DataFrame) -> DataFrame:
    """Report each file's width, kind, and empty and ragged line counts, in one pass with no join."""
    histogram = lines.groupBy(
        "file_name", F.expr(f"IF(line_text = '', NULL, {FIELD_COUNT}) AS fields")
    ).agg(
        F.expr("count(*) AS lines"),
        F.expr("min(IF(line_text = '', NULL, line_no)) AS first_line"),
    )
    file_stats = histogram.groupBy("file_name").agg(
        F.expr("coalesce(min_by(fields, first_line), 0) AS width"),
        F.expr("coalesce(min_by(lines, first_line), 0) AS regular_lines"),
        F.expr("sum(lines) AS line_count"),
        F.expr("sum(IF(fields IS NULL, lines, 0)) AS empty_lines"),
        F.expr("min(fields) AS min_fields"),
        F.expr("max(fields) AS max_fields"),
    )
    return file_stats.selectExpr(
        "file_name",
        "width",
        f"CASE width WHEN {LABELED_WIDTH} THEN 'labeled' WHEN {UNLABELED_WIDTH} THEN 'unlabeled' "
        "ELSE 'refused' END AS kind",
        "line_count",
        "empty_lines",
        "line_count - empty_lines - regular_lines AS ragged_lines",
        "min_fields",
        "max_fields",
    )


def with_width(lines: DataFrame) -> DataFrame:
    """Add the file's ``width`` to each line, unless the reader has already added it."""
    if "width" in lines.columns:
        return lines
    width = F.expr(
        f"coalesce(min_by({FIELD_COUNT}, IF(line_text = '', NULL, line_no)), 0) AS width"
    )
    return lookup_join(
        lines, materialize(lines.groupBy("file_name").agg(width)), ["file_name"]
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into named, typed columns by position. Invalid lines get null features."""
    lines = with_width(lines)
    casts = [
        f"{dtype}(fields[{index}]) AS {name}"
        for index, (name, dtype) in enumerate(FEATURE_TYPES.items())
    ]
    # A generator is evaluated once per line, whereas a plain column would be inlined into every filter on a feature.
    fields = F.explode(
        F.array(F.when(is_valid_line(), F.expr("split(line_text, ',')")))
    ).alias("fields")
    label = f"nullif(get(fields, {UNLABELED_WIDTH}), '') AS label"
    return lines.select("*", fields).selectExpr(*lines.columns, *casts, label)


def valid_records(lines: DataFrame) -> DataFrame:
    """Return one typed connection record per valid line, with its source and whether its file is ``labeled``."""
    records = parse_lines(lines).filter(f"{FEATURES[0]} IS NOT NULL")
    return records.selectExpr(
        "file_name",
        "line_no",
        *FEATURES,
        f"width = {LABELED_WIDTH} AS labeled",
        "label",
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return each non-empty invalid line with the first applicable ``reason`` and the offending ``feature``."""
    rejected = with_width(lines).filter("line_text != ''").filter(~is_valid_line())
    checks = " ".join(
        f"WHEN '{dtype}' THEN {_matches('field', pattern)}"
        for dtype, pattern in _FIELD_PATTERNS.items()
    )
    dtypes = ", ".join(map(repr, FEATURE_TYPES.values()))
    first_error = f"array_position(zip_with(fields, array({dtypes}), (field, kind) -> CASE kind {checks} END), false)"
    annotated = rejected.selectExpr("*", "split(line_text, ',') AS fields").selectExpr(
        "*",
        f"IF({WIDTH_IS_ACCEPTED} AND size(fields) = width, int({first_error}) - 1, NULL) AS fault",
    )
    return annotated.selectExpr(
        "file_name",
        "line_no",
        "line_text",
        "size(fields) AS field_count",
        f"CASE WHEN NOT {WIDTH_IS_ACCEPTED} THEN 'file_width' WHEN fault IS NULL THEN 'line_width' "
        "WHEN get(fields, fault) = '' THEN 'empty_field' ELSE 'bad_number' END AS reason",
        f"get(array({', '.join(map(repr, FEATURES))}), fault) AS feature",
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the column types of each accepted file from its values, and count empty and text fields.

    Most lines match the expected field types. These are aggregated under one placeholder line per file, so only
    atypical lines need to be split and inspected field by field.
    """
    patterns = {
        "bigint": _INTEGER_PATTERN,
        "double": _INTEGER_PATTERN + _FRACTION_PATTERN,
        "string": "[^-0-9,][^,]*+",
    }
    placeholder = ",".join(
        {"bigint": "0", "double": "0.0", "string": "x"}[dtype]
        for dtype in FEATURE_TYPES.values()
    )
    example = (
        f"IF({_matches('line_text', _line_pattern(patterns, patterns['string']))}, "
        f"IF(width = {LABELED_WIDTH}, '{placeholder},x', '{placeholder}'), line_text) AS example"
    )
    column_stats = (
        with_width(lines)
        .filter(f"{WIDTH_IS_ACCEPTED} AND {FIELD_COUNT} = width")
        .groupBy("file_name", F.expr(example))
        .agg(F.expr("count(*) AS lines"))
        .selectExpr(
            "file_name", "lines", "posexplode(split(example, ',')) AS (place, field)"
        )
        .groupBy("file_name", "place")
        .agg(
            F.expr("sum(IF(field = '', lines, 0)) AS empty_fields"),
            F.expr(
                f"sum(IF(field = '' OR {_matches('field', _FIELD_PATTERNS['double'])}, 0, lines)) AS text_fields"
            ),
            F.expr("bool_and(field = '') AS all_empty"),
            F.expr("bool_or(contains(field, '.')) AS has_point"),
        )
    )
    return column_stats.selectExpr(
        "file_name",
        "place + 1 AS field_no",
        f"array({', '.join(map(repr, [*FEATURES, 'label']))})[place] AS column_name",
        "CASE WHEN text_fields > 0 OR all_empty THEN 'string' WHEN has_point THEN 'double' "
        "ELSE 'bigint' END AS inferred_type",
        "empty_fields",
        "text_fields",
    )
