"""Strict text parsers that return null for malformed input instead of failing the job.

Spark's built-in casts are too lenient for untrusted input: they trim whitespace, drop thousands separators and
accept a bare year as a timestamp. These parsers validate the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    overlay,
    substr,
    try_parse_json,
    try_validate_utf8,
    when,
)

from tillstream.functions import money

INTEGER_PATTERN = r"[+-]?\d+"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d{1,3})?"
TIMESTAMP_PATTERN = (
    rf"{DATE_PATTERN}[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?"
)
_AFTER_MINUTES = len("2000-01-01T00:00") + 1


def parse_amount(text: Column) -> Column:
    """Parse a decimal amount, rounding half up to cents. Return null if the result overflows `AMOUNT_TYPE`."""
    return when(text.rlike(rf"^{NUMBER_PATTERN}\z"), text.try_cast(money.AMOUNT_TYPE))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with optional seconds, fraction and offset. The offset defaults to UTC."""
    suffix = substr(text, lit(_AFTER_MINUTES))
    with_seconds = when(suffix.startswith(":"), text).otherwise(
        overlay(text, lit(":00"), _AFTER_MINUTES, 0)
    )
    has_offset = suffix.contains("+") | suffix.contains("-") | suffix.endswith("Z")
    normalized = when(has_offset, with_seconds).otherwise(
        concat(with_seconds, lit("Z"))
    )
    return when(
        text.rlike(rf"^{TIMESTAMP_PATTERN}\z"), normalized.try_cast("timestamp")
    )


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a variant, returning null for malformed or non-object JSON."""
    return when(text.rlike(r"^\s*\{"), try_parse_json(text))
