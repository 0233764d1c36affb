"""Tests that skew-aware operators match their standard equivalents and spread hot keys across partitions."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    when,
)

from tests.rows import at, frame, sort_rows, values
from tillstream.operators import sequences
from tillstream.operators.joins import can_broadcast, join_null_safe, lookup_join
from tillstream.operators.sequences import SkewAwareWindow, exact_quantiles
from tillstream.operators.skew import HotKeys, apply_per_key, compute_tasks_per_bucket
from tillstream.operators.time_joins import join_as_of, join_forward_sums
from tillstream.session import temporary_settings

pytestmark = pytest.mark.usefixtures("as_if_huge")


def skewed_rows(count=600):
    """Generate (id, key, value) rows where 7 and null are hot keys and most values are null."""
    rng = random.Random(5)
    keys = [7] * 60 + [None] * 30 + list(range(100, 190))
    amounts = [None] * 12 + [-3, 0, 4, 9]
    return [(row_id, rng.choice(keys), rng.choice(amounts)) for row_id in range(count)]


@pytest.fixture
def rows(spark):
    return frame(spark, "id int, key int, value int", skewed_rows())


def max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_only_frequent_keys_are_hot(rows):
    hot_keys = HotKeys.of(rows, ["key"])
    assert values(rows.where(hot_keys.is_hot).select("key").distinct()) == [
        (None,),
        (7,),
    ]
    assert values(rows.where(~hot_keys.is_hot).select(hot_keys.tasks).distinct()) == [
        (1,)
    ]
    assert not HotKeys.of(rows, ["id"])


def test_hot_key_rows_per_task_stay_bounded_in_large_tables():
    bucket_sizes = {bucket: 15_000_000 + bucket for bucket in range(1 << 16)}
    bucket_sizes[7] += 120_000_000
    assert compute_tasks_per_bucket(bucket_sizes, floor=25_000) == {7: 30}


@pytest.mark.parametrize(
    ("build", "key"),
    [
        (SkewAwareWindow.of, ["key"]),
        (SkewAwareWindow.long, ["key"]),
        (SkewAwareWindow.long, []),
    ],
)
def test_skew_aware_window_matches_native_window(rows, build, key):
    window = Window.partitionBy(*key).orderBy(desc("id"))
    sparse_id = when(col("id") % 200 == 0, col("id"))
    window_exprs = {
        "before": (sequences.lag("id"), lag("id").over(window)),
        "after": (sequences.lead("id"), lead("id").over(window)),
        "known": (
            sequences.last_non_null(col("value")),
            last("value", ignorenulls=True).over(window),
        ),
        "known_long_ago": (
            sequences.last_non_null(sparse_id),
            last(sparse_id, ignorenulls=True).over(window),
        ),
        "so_far": (sequences.running_sum("value"), F.sum("value").over(window)),
        "place": (sequences.row_number(), F.row_number().over(window)),
        "in_all": (
            sequences.sum_over_key("value"),
            F.sum("value").over(Window.partitionBy(*key)),
        ),
    }
    actual = build(rows, key, [desc("id")]).with_columns(
        **{name: pair[0] for name, pair in window_exprs.items()}
    )
    assert values(actual.rows) == values(
        rows.withColumns({name: pair[1] for name, pair in window_exprs.items()})
    )


def test_window_functions_skip_partitions_emptied_by_filter(rows):
    predicate = (col("id") < 30) | (col("id") > 570)
    actual = (
        SkewAwareWindow.of(rows, ["key"], ["id"])
        .where(predicate)
        .with_columns(before=sequences.lag("id"))
    )
    expected_df = rows.where(predicate).withColumn(
        "before", lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert values(actual.rows) == values(expected_df)


def test_identical_rows_of_hot_key_are_spread_across_partitions(spark):
    duplicates_df = spark.range(20_000, numPartitions=16).select(
        (col("id") * 0 + 7).alias("key"), lit(1).alias("time")
    )
    numbered_df = (
        SkewAwareWindow.of(duplicates_df, ["key"], ["time"])
        .with_columns(place=sequences.row_number())
        .rows
    )
    assert values(numbered_df, "place") == [
        (row_number,) for row_number in range(1, 20_001)
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        assert max_partition_share(numbered_df.where("place > 0")) < 0.3
    assert (
        max_partition_share(
            lookup_join(
                duplicates_df, frame(spark, "key bigint, fact int", [(7, 1)]), ["key"]
            )
        )
        < 0.6
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, rows, how):
    lookup_df = frame(
        spark,
        "key bigint, fact string",
        [(7, "a"), (7, "b"), (None, "c"), (101, "d"), (2**40, "e")],
    )
    assert not can_broadcast(lookup_df)
    assert values(lookup_join(rows, lookup_df, ["key"], how)) == values(
        join_null_safe(rows, lookup_df, ["key"], how)
    )


def test_apply_per_key_matches_direct_computation(rows):
    def count_distinct_values(df):
        return df.select("key", "value").distinct().groupBy("key").count()

    assert values(apply_per_key(rows, ["key"], count_distinct_values)) == values(
        count_distinct_values(rows)
    )


def test_exact_quantiles(spark):
    data = [(i % 3, i * i % 101) for i in range(500)] + [(9, 5)]
    quantiles = {"low": Fraction(1, 5), "high": Fraction(95, 100), "top": Fraction(1)}
    expected = []
    for key in (0, 1, 2, 9):
        ranked = sorted(value for row_key, value in data if row_key == key)
        expected.append(
            (
                key,
                len(ranked),
                *(ranked[math.ceil(q * len(ranked)) - 1] for q in quantiles.values()),
            )
        )
    assert (
        values(
            exact_quantiles(
                frame(spark, "key int, value int", data), ["key"], "value", quantiles
            )
        )
        == expected
    )


def random_timestamped_rows(seed, nulls):
    rng = random.Random(seed)
    keys = [7, 7, 7, 1, *range(10, 14)] + [None] * nulls
    times = [at("10:00") + timedelta(minutes=minute) for minute in range(25)] + [
        None
    ] * nulls
    return [(row_id, rng.choice(keys), rng.choice(times)) for row_id in range(60)]


def test_join_as_of(spark):
    left_rows = random_timestamped_rows(1, nulls=1)
    right_rows = random_timestamped_rows(2, nulls=1)

    def find_match(key, time):
        candidates = [
            (t, -value)
            for value, k, t in right_rows
            if None not in (k, t, time) and k == key and t <= time
        ]
        return -max(candidates)[1] if candidates else None

    left_df, right_df = (
        frame(spark, "id int, key int, time timestamp", data)
        for data in (left_rows, right_rows)
    )
    joined_df = join_as_of(left_df, right_df, "key", "time", "id")
    assert values(joined_df, "id", "latest.id") == [
        (row_id, find_match(key, time)) for row_id, key, time in left_rows
    ]


def test_join_forward_sums_uses_inclusive_bounds(spark):
    left_rows = random_timestamped_rows(1, nulls=0) * 2
    right_rows = random_timestamped_rows(2, nulls=0)
    span = timedelta(minutes=5)
    expected = [
        (
            row_id,
            sum(
                value
                for value, k, t in right_rows
                if k == key and time <= t <= time + span
            ),
        )
        for row_id, key, time in left_rows
    ]
    left_df, right_df = (
        frame(spark, "id int, key int, time timestamp", data)
        for data in (left_rows, right_rows)
    )
    joined_df = join_forward_sums(
        left_df, right_df, "key", "time", span, {"total": col("id")}
    )
    assert values(joined_df, "id", "total") == sort_rows(expected)
