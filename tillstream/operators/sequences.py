"""Skew-aware window functions that distribute hot keys across tasks.

A standard window sorts all rows of a key in one task. `SkewAwareWindow` does the same for regular keys, but
range-partitions the rows of hot keys. Each partition is processed independently, and one summary row per key
and partition carries state across partition boundaries. The results match those of a standard window:

    SkewAwareWindow.of(events, ["user_id"], ["event_ts"]).with_columns(previous_page=lag("page")).rows
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tillstream.operators.joins import join_null_safe
from tillstream.operators.skew import HotKeys
from tillstream.operators.unions import union_all
from tillstream.session import materialize, get_shuffle_partitions

SortOrder = Sequence[Column | str]

_PART, _PLACE = "_part", "_place"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated per range partition.

    `within` applies the function over an ordered window. `summary` aggregates a key's rows in one partition.
    `carry` computes the contribution of the key's other partitions from a window over those summaries.
    `combine` merges a row's partition-local result with the carried value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def lag(value: Column | str) -> WindowFunction:
    """Return the previous row's `value`, or null for a key's first row. `value` must not be null."""
    return WindowFunction(
        F.lag(value).over,
        max_by(value, _PLACE),
        lambda last, window: F.lag(last).over(window),
    )


def lead(value: Column | str) -> WindowFunction:
    """Return the next row's `value`, or null for a key's last row. `value` must not be null."""
    return WindowFunction(
        F.lead(value).over,
        min_by(value, _PLACE),
        lambda first, window: F.lead(first).over(window),
    )


def last_non_null(value: Column) -> WindowFunction:
    """Return the last non-null `value` up to and including the current row."""
    return WindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            window.rowsBetween(*_RUNNING_FRAME)
        ),
        summary=max_by(value, when(value.isNotNull(), col(_PLACE))),
        carry=lambda last, window: F.last(last, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
    )


def running_sum(value: Column | str) -> WindowFunction:
    """Sum the non-null values up to and including the current row."""
    return WindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_RUNNING_FRAME)),
        summary=F.sum(value),
        carry=lambda subtotal, window: F.sum(subtotal).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda local, carried: coalesce(local + carried, local, carried),
    )


def row_number() -> WindowFunction:
    """Number the rows within each key, starting at 1."""
    return running_sum(lit(1))


def sum_over_key(value: Column | str) -> WindowFunction:
    """Sum the non-null values over all rows of the key."""
    return WindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=F.sum(value),
        carry=lambda subtotal, window: F.sum(subtotal).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda local, carried: coalesce(carried, local),
    )


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by `key` and sorted by `order`.

    `whole` holds the rows of keys sorted in a single task; `split` holds those of range-partitioned keys.
    """

    key: Sequence[str]
    order: SortOrder
    whole: DataFrame | None
    split: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order: SortOrder, distinct: bool = False
    ) -> SkewAwareWindow:
        """Create a window over many keys, a few of which may be hot.

        `df` is read more than once, so it should be cheap to recompute. With `distinct`, identical rows are
        deduplicated, which needs no extra shuffle for regular keys.
        """
        hot_keys = HotKeys.of(df, key)
        regular_df = df.where(~hot_keys.is_hot)
        hot_df = df.where(hot_keys.is_hot)
        if distinct:
            regular_df = regular_df.repartition(*key).distinct()
            hot_df = hot_df.distinct()
        return cls(
            key,
            order,
            regular_df,
            _range_partition(hot_df, key, order) if hot_keys else None,
        )

    @classmethod
    def long(
        cls, df: DataFrame, key: Sequence[str], order: SortOrder
    ) -> SkewAwareWindow:
        """Create a window over a few keys that are all large, or a global window if `key` is empty."""
        return cls(key, order, None, _range_partition(df, key, order))

    def with_columns(self, **funcs: WindowFunction) -> SkewAwareWindow:
        """Add a column for each window function in `funcs`."""
        window = Window.partitionBy(*self.key).orderBy(*self.order)
        return self._each(
            lambda df: df.withColumns(
                {name: func.within(window) for name, func in funcs.items()}
            ),
            lambda df: _apply_split_windows(df, self.key, funcs),
        )

    def where(self, condition: Column) -> SkewAwareWindow:
        """Filter rows by `condition`. Window functions added later see only the remaining rows."""
        return self._each(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )

    @property
    def rows(self) -> DataFrame:
        """All rows with the added columns, in no particular order."""
        return union_all(
            *(
                df.drop(_PART, _PLACE)
                for df in (self.whole, self.split)
                if df is not None
            )
        )

    def _each(
        self,
        whole_func: Callable[[DataFrame], DataFrame],
        split_func: Callable[[DataFrame], DataFrame],
    ) -> SkewAwareWindow:
        return replace(
            self,
            whole=None if self.whole is None else whole_func(self.whole),
            split=None if self.split is None else split_func(self.split),
        )


def exact_quantiles(
    df: DataFrame, key: Sequence[str], value: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute `row_count` and exact quantiles of `value` per key, with one column per entry in `quantiles`.

    Uses the nearest-rank method: quantile q of n rows is the value at 1-based rank ceil(q * n). Rows are
    aggregated into value counts before sorting, and no task holds a key's entire distribution.
    """

    def value_at_quantile(quantile: Fraction) -> Column:
        reaches_rank = (
            col("_reached") * quantile.denominator
            >= col("row_count") * quantile.numerator
        )
        return F.min(when(reaches_rank, col(value)))

    value_counts = df.groupBy(*key, value).agg(count("*").alias("_rows"))
    window = SkewAwareWindow.long(value_counts, key, [value])
    return (
        window.with_columns(
            _reached=running_sum("_rows"), row_count=sum_over_key("_rows")
        )
        .rows.groupBy(*key, "row_count")
        .agg(
            *(
                value_at_quantile(quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
    )


def _range_partition(df: DataFrame, key: Sequence[str], order: SortOrder) -> DataFrame:
    """Split `df` into balanced, sorted range partitions, tagging each row with its partition ID and position.

    Range bounds are sampled, so the result is materialized before anything depends on them. The input
    partition ID breaks ties, so even a large run of identical rows can be split.
    """
    partitioned = df.withColumn(_PART, spark_partition_id()).repartitionByRange(
        *key, *order, _PART
    )
    position_columns = {
        _PART: spark_partition_id(),
        _PLACE: monotonically_increasing_id(),
    }
    return materialize(
        partitioned.sortWithinPartitions(*key, *order).withColumns(position_columns)
    )


def _apply_split_windows(
    df: DataFrame, key: Sequence[str], funcs: Mapping[str, WindowFunction]
) -> DataFrame:
    # The summary window sees one row per range partition, so at most one per shuffle partition for each key.
    summary_window = Window.partitionBy(*key).orderBy(_PART)
    local_window = Window.partitionBy(*key, _PART).orderBy(_PLACE)
    carry_names = {name: f"_carried_{name}" for name in funcs}
    carry_df = (
        df.groupBy(*key, _PART)
        .agg(*(func.summary.alias(carry_names[name]) for name, func in funcs.items()))
        .withColumns(
            {
                carry_names[name]: func.carry(col(carry_names[name]), summary_window)
                for name, func in funcs.items()
            }
        )
        # Only a partition's first and last keys can span partitions, so at most two rows per partition are broadcast.
        .withColumn(
            "_parts", count("*").over(summary_window.rowsBetween(*_UNBOUNDED_FRAME))
        )
        .where(col("_parts") > 1)
        .drop("_parts")
    )
    # Use one task per range partition: hashing would cause collisions, and AQE would coalesce those that compress well.
    repartitioned = df.repartitionById(get_shuffle_partitions(df.sparkSession), _PART)
    local_df = repartitioned.withColumns(
        {name: func.within(local_window) for name, func in funcs.items()}
    )
    combined = {
        name: func.combine(col(name), col(carry_names[name]))
        for name, func in funcs.items()
    }
    joined = join_null_safe(local_df, broadcast(carry_df), [*key, _PART], "left")
    return joined.withColumns(combined).drop(*carry_names.values())
