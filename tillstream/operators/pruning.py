"""Data-skipping filters that prune stored rows a batch can't affect.

A single min/max range prunes poorly, since one late message can widen it to the whole table. Instead, the batch's
values are covered by a bounded number of narrow ranges. The filters allow false positives but no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, left, lit, mode, shiftright, unix_micros

from tillstream.functions import utc
from tillstream.functions.conditions import any_of

MAX_RANGES = 100

_MAX_PREFIX_LENGTH = 32


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate matching every non-null value of the integer or string column `key` in `batch`."""
    values = batch.select(col(key).alias("value"))
    value = col("value")
    if dict(batch.dtypes)[key] == "string":
        modal_length = values.agg(mode(F.length(value))).first()[0] or 0
        bucket_exprs = (
            left(value, lit(length))
            for length in range(min(modal_length, _MAX_PREFIX_LENGTH), 0, -1)
        )
    else:
        bucket_exprs = (shiftright(value, bits) for bits in range(0, 64, 8))
    return any_of(
        col(key).between(low, high)
        for low, high in _collect_ranges(values, bucket_exprs)
    )


def build_time_range_filter(
    batch: DataFrame, time: str, tolerance: timedelta, start: str, end: str
) -> Column:
    """Build a predicate matching every interval [`start`, `end`] within `tolerance` of a `time` in `batch`."""
    margin = utc.to_micros(tolerance)
    values = batch.select(unix_micros(time).alias("value"))
    bucket_exprs = (
        shiftright("value", bits) for bits in range(margin.bit_length(), 64, 4)
    )
    return any_of(
        expr(
            f"{end} >= timestamp_micros({low - margin}L) AND {start} <= timestamp_micros({high + margin}L)"
        )
        for low, high in _collect_ranges(values, bucket_exprs)
    )


def _collect_ranges(values: DataFrame, bucket_exprs: Iterable[Column]) -> list[Row]:
    """Collect per-bucket min/max values for the first expression that yields at most `MAX_RANGES` buckets.

    `bucket_exprs` must be ordered from finest to coarsest. Falls back to the global min/max if none qualifies.
    """
    bounds = F.min("value").alias("low"), F.max("value").alias("high")
    for bucket_expr in bucket_exprs:
        ranges = (
            values.groupBy(bucket_expr)
            .agg(*bounds)
            .select("low", "high")
            .dropna()
            .take(MAX_RANGES + 1)
        )
        if len(ranges) <= MAX_RANGES:
            return ranges
    return values.agg(*bounds).dropna().collect()
