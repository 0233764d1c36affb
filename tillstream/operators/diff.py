"""Compare the production and development versions of a table using null-safe equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillstream.operators.unions import union_with_label

_SIDES = ("prod", "dev")


def row_diff(prod: DataFrame, dev: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return one row per `grain` key that differs, with `change` set to `added`, `removed` or `changed`.

    The grain need not be unique: a key's rows are compared as multisets over the columns common to both sides.
    `prod_rows` and `dev_rows` are row counts; `prod_<column>` and `dev_<column>` show each side's minimum value.
    """
    common_cols = [
        name for name in prod.columns if name in dev.columns and name not in grain
    ]
    row_counts = (
        _union_sides(prod, dev, [*grain, *common_cols])
        .groupBy(*grain, *common_cols)
        .agg(*_count_rows_per_side())
    )
    min_values = {
        f"{side}_{name}": F.min(when(col(f"{side}_rows") > 0, col(name)))
        for name in common_cols
        for side in _SIDES
    }
    key_summary = row_counts.groupBy(*grain).agg(
        bool_or(col("prod_rows") != col("dev_rows")).alias("_differs"),
        F.sum("prod_rows").alias("prod_rows"),
        F.sum("dev_rows").alias("dev_rows"),
        *(value.alias(name) for name, value in min_values.items()),
    )
    change = when(col("prod_rows") == 0, "added").when(col("dev_rows") == 0, "removed")
    return key_summary.where("_differs").select(
        *grain,
        change.otherwise("changed").alias("change"),
        "prod_rows",
        "dev_rows",
        *min_values,
    )


def column_diff(prod: DataFrame, dev: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return one summary row per column outside `grain`. The grain must be unique on each side.

    `presence` indicates which sides have the column. For a common column, `equal_rows` and `different_rows` count
    the matched rows; `prod_only_rows` and `dev_only_rows` count the unmatched rows of the whole table.
    """
    value_cols = [
        name
        for name in dict.fromkeys([*prod.columns, *dev.columns])
        if name not in grain
    ]
    common_cols = [
        name for name in value_cols if name in prod.columns and name in dev.columns
    ]
    side_structs = (
        F.max(when(col("_side") == side, struct(*common_cols))).alias(side)
        for side in _SIDES
    )
    paired = (
        _union_sides(prod, dev, [*grain, *common_cols])
        .groupBy(*grain)
        .agg(*side_structs)
    )

    in_prod = col("prod").isNotNull()
    in_dev = col("dev").isNotNull()
    equality_checks = (
        in_prod & in_dev & col("prod")[name].eqNullSafe(col("dev")[name])
        for name in common_cols
    )
    totals = paired.agg(
        count_if(in_prod & in_dev).alias("matched"),
        array(*map(count_if, equality_checks)).alias("equal"),
        count_if(~in_dev).alias("prod_only_rows"),
        count_if(~in_prod).alias("dev_only_rows"),
    )

    def summarize_column(name: str) -> Column:
        presence = (
            "both"
            if name in common_cols
            else "prod_only" if name in prod.columns else "dev_only"
        )
        equal_count = (
            col("equal")[common_cols.index(name)]
            if name in common_cols
            else lit(None).cast("bigint")
        )
        return struct(
            lit(name).alias("column_name"),
            lit(presence).alias("presence"),
            equal_count.alias("equal_rows"),
            (col("matched") - equal_count).alias("different_rows"),
        )

    return totals.select(
        inline(array(*map(summarize_column, value_cols))),
        "prod_only_rows",
        "dev_only_rows",
    )


def _union_sides(prod: DataFrame, dev: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Union both sides so they can be compared by grouping, which avoids join fan-out on duplicate keys."""
    return union_with_label(
        "_side", {"prod": prod.select(*columns), "dev": dev.select(*columns)}
    )


def _count_rows_per_side() -> list[Column]:
    return [count_if(col("_side") == side).alias(f"{side}_rows") for side in _SIDES]
