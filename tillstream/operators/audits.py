"""Data quality audits: named checks that find invalid rows in a model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillstream.functions.conditions import any_of
from tillstream.operators.joins import lookup_join
from tillstream.operators.unions import union_all


@dataclass(frozen=True)
class Audit:
    """A named check. `find` returns a model's violating rows; the audit passes if there are none."""

    name: str
    find: Callable[[DataFrame], DataFrame]


def forbid(name: str, condition: str) -> Audit:
    """Check that no row matches a SQL condition. Rows where it evaluates to null pass."""
    return Audit(name, lambda model: model.where(condition))


def non_negative(column: str) -> Audit:
    """Check that the column has no negative values. Zero and null pass."""
    return forbid(f"{column}_non_negative", f"{column} < 0")


def not_null(*columns: str) -> Audit:
    """Check that none of the columns contain nulls."""
    return Audit(
        "not_null",
        lambda model: model.where(any_of(col(name).isNull() for name in columns)),
    )


def unique_values(*columns: str) -> Audit:
    """Check that each column is individually unique. Null counts as a value."""

    def find_violations(model: DataFrame) -> DataFrame:
        flagged = model
        for name in columns:
            duplicates = _find_non_unique_keys(model, [name]).withColumn(
                f"_repeats_{name}", lit(True)
            )
            flagged = lookup_join(flagged, duplicates, [name], "left")
        return flagged.where(
            any_of(col(f"_repeats_{name}") for name in columns)
        ).select(*model.columns)

    return Audit("unique_values", find_violations)


def unique_grain(*columns: str) -> Audit:
    """Check that the columns form a unique composite key. Null counts as a value."""
    return Audit(
        "unique_grain",
        lambda model: lookup_join(
            model, _find_non_unique_keys(model, columns), columns, "left_semi"
        ),
    )


def find_duplicate_keys(model: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return the duplicate `grain` keys with their row count (`copies`) and distinct row count (`variants`).

    One variant means exact duplicates; more than one means the rows conflict.
    """
    return (
        count_row_occurrences(model)
        .groupBy(*grain)
        .agg(F.sum("copies").alias("copies"), count("*").alias("variants"))
        .where(col("copies") > 1)
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def run_audits(model: DataFrame, audits: Sequence[Audit]) -> DataFrame:
    """Run all `audits` and return the distinct violating rows with the `audit` name and a `copies` count."""
    violations = (
        audit.find(model).select(lit(audit.name).alias("audit"), *model.columns)
        for audit in audits
    )
    return count_row_occurrences(union_all(*violations))


def get_failed_audits(violations: DataFrame) -> tuple[str, ...]:
    """Return the sorted names of the audits that have violations in a `run_audits` result."""
    return tuple(
        sorted(row.audit for row in violations.select("audit").distinct().collect())
    )


def _find_non_unique_keys(model: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        count_row_occurrences(model.select(*key)).where(col("copies") > 1).select(*key)
    )
