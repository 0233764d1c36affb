"""Column profiling. Each profile is computed in a single table scan."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampType


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count and maximum string length."""
    fields = df.schema.fields
    unpivoted = df.select(
        inline(
            array(*(_encode_value(index, field) for index, field in enumerate(fields)))
        )
    )
    value_counts = unpivoted.groupBy("place", "number", "text").agg(
        count("*").alias("copies")
    )
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    placeholders = df.sparkSession.range(len(fields), numPartitions=1).selectExpr(
        "int(id) AS place", "0L AS copies"
    )

    is_null = col("number").isNull() & col("text").isNull()
    is_string = get(
        lit([isinstance(field.dataType, StringType) for field in fields]), "place"
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(get(lit(df.columns), "place").alias("column_name"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(when(is_null, col("copies")).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(is_string, length("text"))).alias("max_length"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find values in at least a `support` fraction of a column's non-null rows, using a fixed-size sketch.

    The error in `approx_rows` is below `0.1 * support` of those rows. There are no false negatives, and no
    value with a frequency below `0.8 * support` is reported. All `columns` must have the same type.
    """
    # The frequent-items sketch has an error bound of 3.5 * row count / map size, and a load factor of 0.75.
    max_tracked = math.ceil(0.75 * 3.5 / (support / 10))
    top_k = call_function(
        "approx_top_k", col("value"), lit(math.ceil(1.25 / support)), lit(max_tracked)
    )
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .where(col("value").isNotNull())
        .groupBy("column_name")
        .agg(top_k.alias("frequent"), count("*").alias("total_rows"))
        .select(
            "column_name",
            inline("frequent").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .where(col("approx_rows") >= 0.9 * support * col("total_rows"))
    )


def _encode_value(index: int, field: StructField) -> Column:
    """Encode a value as a bigint if its type allows, as that is cheaper to group by, or else as a string."""
    value = col(field.name)
    number = lit(None)
    text = lit(None)
    if isinstance(field.dataType, IntegralType):
        number = value
    elif isinstance(field.dataType, TimestampType):
        number = unix_micros(value)
    else:
        text = value
    return struct(
        lit(index).alias("place"),
        number.cast("bigint").alias("number"),
        text.cast("string").alias("text"),
    )
