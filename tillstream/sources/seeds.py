"""Parse CSV seed files and validate them against declared column types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from tillstream.functions import parsing
from tillstream.functions.conditions import all_of, null_as_false

_PATTERNS_BY_TYPE = {
    "bigint": parsing.INTEGER_PATTERN,
    "int": parsing.INTEGER_PATTERN,
    "decimal": parsing.NUMBER_PATTERN,
    "double": parsing.NUMBER_PATTERN,
    "boolean": "(?i:true|false)",
    "date": parsing.DATE_PATTERN,
    "timestamp": parsing.TIMESTAMP_PATTERN,
}
_TEXT_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as raw lines. `line_no` is unique, but isn't consecutive across file splits."""
    lines = spark.read.text(path)
    return lines.select(
        monotonically_increasing_id().alias("line_no"), col("value").alias("line")
    )


def parse_lines(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Add the typed columns of `schema` (name to SQL type) and an `is_good` flag to every data line.

    Empty lines and header lines are skipped wherever they appear. A line is valid if it has one field per column,
    unquoted or double-quoted, and each is empty or parseable; all parsed columns of an invalid line are null.
    Spark's CSV reader is more permissive, accepting values such as padded numbers and dates without a day.
    """
    line_pattern = ",".join(map(_build_field_pattern, schema.values()))
    fields = when(
        col("line").rlike(rf"^{line_pattern}\z"),
        _fields(has_text="string" in schema.values()),
    )
    # The generator blocks predicate pushdown, so each line is matched once regardless of downstream filters.
    tokenized = lines.where(~col("line").isin("", ",".join(schema))).withColumn(
        "_fields", explode(array(fields))
    )

    # A field that matches its pattern can still be out of range or an invalid date.
    raw_values = {name: get("_fields", index) for index, name in enumerate(schema)}
    values = {
        name: _parse_value(raw_values[name], kind) for name, kind in schema.items()
    }
    is_valid = null_as_false(
        all_of((raw_values[name] == "") | values[name].isNotNull() for name in schema)
    )
    parsed_columns = (
        when(col("is_good"), value).alias(name) for name, value in values.items()
    )
    return tokenized.withColumn("is_good", is_valid).select(
        *lines.columns, *parsed_columns, "is_good"
    )


def _build_field_pattern(kind: str) -> str:
    if kind == "string":
        return f"(?:{_TEXT_PATTERN})"
    if (pattern := _PATTERNS_BY_TYPE.get(kind.partition("(")[0])) is None:
        raise ValueError(
            f"A seed's column must be one of string, {', '.join(_PATTERNS_BY_TYPE)}, unlike {kind!r}"
        )
    return f'(?:{pattern}|"(?:{pattern})?")?'


def _fields(has_text: bool) -> Column:
    """Split a well-formed line into unquoted fields. Only string columns can contain commas or quotes."""
    if not has_text:
        return split(replace("line", lit('"')), ",")
    raw_fields = regexp_extract_all(
        concat("line", lit(",")), lit(f"({_TEXT_PATTERN}),")
    )
    return transform(
        raw_fields, lambda field: regexp_replace(field, r'^"|"\z|"(")', "$1")
    )


def _parse_value(text: Column, kind: str) -> Column:
    return (
        parsing.parse_timestamp(text)
        if kind == "timestamp"
        else nullif(text, lit("")).try_cast(kind)
    )
