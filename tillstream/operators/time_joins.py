"""As-of and time-range joins. Both sides are unioned and sorted, which avoids join explosion on hot keys."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

from tillstream.functions import utc
from tillstream.functions.conditions import all_not_null
from tillstream.operators.joins import lookup_join
from tillstream.operators.sequences import SkewAwareWindow, last_non_null
from tillstream.operators.unions import union_all


def join_as_of(
    left: DataFrame, right: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Add `latest` to each `left` row: the `time` and `value` of its key's last `right` row at or before it.

    Ties on `time` resolve to the smallest `value`. `latest` is null if there is no match, or if the row's key
    or time is null. Both DataFrames are read more than once.
    """
    left_rows = left.select(key, time, struct(*left.columns).alias("_row"))
    right_rows = right.where(all_not_null(key, time)).select(key, time, value)
    is_left = col("_row").isNotNull()
    window = SkewAwareWindow.of(
        union_all(left_rows, right_rows), [key], [time, is_left, desc(value)]
    )
    matched = window.with_columns(
        latest=last_non_null(when(~is_left, struct(time, value)))
    )
    return matched.rows.where(is_left).select("_row.*", "latest")


def join_forward_sums(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    lookahead: timedelta,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add to each `left` row the `sums` over its key's `right` rows from `time` to `time + lookahead`, inclusive.

    Keys and times must not be null. Both sides are pre-aggregated to one row per key and timestamp. Time is
    bucketed by `lookahead`, so a row's matches fall in its own bucket or the next, and each sum is the difference
    of two running sums over those buckets. A hot key is spread across as many tasks as it has buckets.
    """
    left_rows = left.select(key, time, lit(True).alias("_asked"))
    right_rows = right.select(
        key, time, *(value.alias(name) for name, value in sums.items())
    )
    totals = (
        union_all(left_rows, right_rows)
        .groupBy(key, time)
        .agg(
            bool_or("_asked").alias("_asked"),
            *(F.sum(name).alias(name) for name in sums),
        )
    )
    bucket = utc.time_bucket_index(time, lookahead)
    window = Window.partitionBy(key, "_slot").orderBy("_micros")

    def running_sum_at(name: str, offset_micros: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset_micros)
        return coalesce(F.sum(name).over(frame), lit(0))

    forward_sums = (
        totals.select(
            "*",
            unix_micros(time).alias("_micros"),
            explode(array(bucket, bucket - 1)).alias("_slot"),
        )
        .withColumns(
            {
                name: running_sum_at(name, utc.to_micros(lookahead))
                - running_sum_at(name, -1)
                for name in sums
            }
        )
        .where(col("_asked") & (col("_slot") == bucket))
        .select(key, time, *sums)
    )
    return lookup_join(left, forward_sums, [key, time])
