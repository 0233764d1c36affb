"""Deduplicate to one row per key.

These operators use aggregations instead of window functions: each task reduces its rows to one per key before
the shuffle, so a key with a billion duplicates costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillstream.functions.conditions import any_of


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by `order_by` (nulls sort first), plus `extra_aggs` over all of the key's rows."""
    return _deduplicate_by_key(F.min, df, key, order_by, extra_aggs)


def get_last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by `order_by` (nulls sort first), plus `extra_aggs` over all of the key's rows."""
    return _deduplicate_by_key(F.max, df, key, order_by, extra_aggs)


def exclude_stored_offsets(
    df: DataFrame, stored: DataFrame, partition_col: str, offset_col: str
) -> DataFrame:
    """Return the rows whose topic partition and offset aren't in `stored`, including gaps below its highest offset.

    Only the offset range that `df` covers in each topic partition is read from `stored`.
    """
    # This collects only one row per topic partition.
    offset_ranges = (
        df.groupBy(partition_col).agg(F.min(offset_col), F.max(offset_col)).collect()
    )
    range_filters = (
        (col(partition_col) == partition_id) & col(offset_col).between(low, high)
        for partition_id, low, high in offset_ranges
    )
    stored_offsets = (
        stored.where(any_of(range_filters)).select(partition_col, offset_col).distinct()
    )
    return df.join(stored_offsets, [partition_col, offset_col], "left_anti").select(
        *df.columns
    )


def _deduplicate_by_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*key, *order_by)]
    deduplicated = df.groupBy(*key).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_winner"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return deduplicated.select(*key, "_winner.*", *extra_aggs).select(
        *df.columns, *extra_aggs
    )
