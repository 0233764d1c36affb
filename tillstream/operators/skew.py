"""Skew detection: find hot keys that have too many rows for a single task.

A guest account or a reused order number can make up a third of a table. Splitting a key across tasks costs
extra shuffles, so operators first detect the few keys that need it and process the rest normally. Classifying
a key as hot only affects the query plan, never the result.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, when, xxhash64

# Keys with at most this many rows are never split.
HOT_KEY_ROWS_SETTING = "spark.tillstream.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 25_000

_NUM_BUCKETS = 1 << 16
# In a large table, a key is hot if it exceeds either this fraction of the rows or the per-task row limit.
_HOT_BUCKET_FRACTION = 8 / _NUM_BUCKETS
_MAX_ROWS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class HotKeys:
    """The skewed hash buckets of a key and the number of tasks each one needs."""

    bucket: Column
    tasks_by_bucket: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> HotKeys:
        """Detect hot keys by counting rows per hash bucket, in one pass over the key columns.

        Counting buckets instead of keys bounds each task's shuffle output, and the collected result, by the
        number of buckets. A regular key that shares a bucket with a hot key is also treated as hot.
        """
        floor = int(
            df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        # Hashes depend on the data type, so cast in case the other side of a join uses a different key type.
        typed_key = (
            col(name).try_cast(df.schema[name].dataType.simpleString()) for name in key
        )
        bucket = xxhash64(*typed_key).bitwiseAND(_NUM_BUCKETS - 1).cast("int")
        large_bucket_sizes = dict(
            df.groupBy(bucket).count().where(col("count") > floor).collect()
        )
        return cls(bucket, compute_tasks_per_bucket(large_bucket_sizes, floor))

    def __bool__(self) -> bool:
        return bool(self.tasks_by_bucket)

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is hot; never null."""
        return self.bucket.isin(list(self.tasks_by_bucket)) if self else lit(False)

    @property
    def tasks(self) -> Column:
        """The number of tasks to distribute a row's key across; 1 unless the key is hot."""
        task_counts = create_map(
            *(lit(number) for entry in self.tasks_by_bucket.items() for number in entry)
        )
        return (
            when(self.is_hot, task_counts[self.bucket]).otherwise(1) if self else lit(1)
        )


def compute_tasks_per_bucket(sizes: Mapping[int, int], floor: int) -> dict[int, int]:
    """Return the task count for each hot bucket, given the `sizes` of all buckets with more than `floor` rows."""
    rows_per_task = max(
        floor, min(_HOT_BUCKET_FRACTION * sum(sizes.values()), _MAX_ROWS_PER_TASK), 1
    )
    # In a very large table every bucket is large, so only the excess over the median is attributed to a hot key.
    baseline = (
        statistics.median_low(sizes.values()) if 2 * len(sizes) > _NUM_BUCKETS else 0
    )
    return {
        bucket: math.ceil((size - baseline) / rows_per_task)
        for bucket, size in sizes.items()
        if size - baseline > rows_per_task
    }


def apply_per_key(
    df: DataFrame, key: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` with as few shuffles as skew allows. Each step must group by `key` or a finer grain.

    Regular keys are repartitioned by `key` up front, so no step needs another shuffle. Hot keys skip that
    repartition, so they are partially aggregated across many tasks.
    """
    hot_keys = HotKeys.of(df, key)
    regular_result = transform(df.where(~hot_keys.is_hot).repartition(*key))
    return (
        regular_result.unionByName(transform(df.where(hot_keys.is_hot)))
        if hot_keys
        else regular_result
    )
