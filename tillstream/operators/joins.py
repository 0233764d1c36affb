"""Null-safe equi-joins, with salting for hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillstream.functions.conditions import all_of
from tillstream.operators.skew import HotKeys


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on `key` using null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in key}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `df`, which may have hot keys, to `lookup_df`, which has few rows per key. The join is null-safe.

    `lookup_df` is broadcast if it fits the threshold. Otherwise hot keys are salted and only their lookup rows are
    replicated, once per salt. Detecting hot keys costs an extra scan of `df`, unless they are passed as `hot`.
    """
    if can_broadcast(lookup_df):
        return join_null_safe(df, broadcast(lookup_df), key, how)
    return salted_join(
        df, lookup_df, key, how, HotKeys.of(df, key) if hot is None else hot
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str, hot: HotKeys
) -> DataFrame:
    """Perform the shuffle join for `lookup_join`, salting `hot` keys to spread their rows across tasks."""
    if not hot:
        return join_null_safe(df, lookup_df, key, how)
    # Derive the salt from the row and its input partition so that it is deterministic across task retries.
    salt = pmod(xxhash64(*df.columns, spark_partition_id()), hot.tasks)
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), hot.tasks - 1)))
    return join_null_safe(
        df.withColumn("_salt", salt), replicated, [*key, "_salt"], how
    ).drop("_salt")
