"""Exact monetary arithmetic. Amounts are parsed as decimals at ingestion and never converted to floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(38,2)"


def null_as_zero(amount: Column) -> Column:
    """Cast `amount` to `TOTAL_TYPE`, replacing null with zero."""
    return coalesce(amount.cast(TOTAL_TYPE), lit(0).cast(TOTAL_TYPE))


def total(amount: Column | str) -> Column:
    """Sum a group's non-null amounts, returning zero if there are none."""
    return null_as_zero(F.sum(amount))


def line_value() -> Column:
    """Return an order event's unit price times quantity, or null if either is null."""
    return col("price") * col("quantity")
