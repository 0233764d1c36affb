"""Combinators for boolean columns."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR; false if empty."""
    return _combine_balanced(list(conditions) or [lit(False)], operator.or_)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND; true if empty."""
    return _combine_balanced(list(conditions) or [lit(True)], operator.and_)


def all_not_null(*columns: str) -> Column:
    """Check that all `columns` are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet scan."""
    return all_of(col(name).isNotNull() for name in columns)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null `condition` to false."""
    return coalesce(condition, lit(False))


def _combine_balanced(
    conditions: list[Column], op: Callable[[Column, Column], Column]
) -> Column:
    """Combine `conditions` as a balanced tree; a chain of a thousand would be too deep for the query planner."""
    if len(conditions) == 1:
        return conditions[0]
    mid = len(conditions) // 2
    return op(
        _combine_balanced(conditions[:mid], op), _combine_balanced(conditions[mid:], op)
    )
