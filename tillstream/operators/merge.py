"""Keyed upserts as plain DataFrame transformations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct, unix_micros

from tillstream.operators.joins import join_null_safe

DELETED_COLUMN = "_deleted"


@dataclass(frozen=True)
class MergeRule:
    """Upsert behavior for an incoming row that matches an existing key. Key matching is null-safe.

    `updates` lists the columns to overwrite, even with nulls; the others keep their initial values.
    If omitted, all columns are updated. Deletes are only allowed in that case.
    `only_if_later` names a timestamp column that must be strictly later than the stored value for the update
    to apply; null is earlier than any timestamp.
    `arrivals` names two ordering columns to use instead of write order: the arrival of the key's first row,
    and the arrival of the row that supplied its current `updates` values. Nulls sort first.
    """

    key: tuple[str, ...]
    updates: tuple[str, ...] | None = None
    only_if_later: str | None = None
    arrivals: tuple[str, str] | None = None

    @property
    def replaces_rows(self) -> bool:
        """Whether the last write for a key unconditionally replaces the entire row."""
        return (
            self.updates is None
            and self.only_if_later is None
            and self.arrivals is None
        )

    def updated(self, columns: Sequence[str]) -> list[str]:
        """Return the subset of `columns` that an update overwrites."""
        value_columns = [name for name in columns if name not in self.key]
        return (
            value_columns
            if self.updates is None
            else [name for name in value_columns if name in self.updates]
        )


def collapse_changes(
    changes: DataFrame, rule: MergeRule, order: Sequence[str]
) -> DataFrame:
    """Reduce `changes` to one row per key, equivalent to applying them sequentially in `order`.

    The reduction is associative, so the result doesn't depend on batch boundaries.
    """
    update_columns = rule.updated(changes.columns)
    insert_only_columns = [
        name for name in changes.columns if name not in (*rule.key, *update_columns)
    ]
    insert_order, update_order = (
        (struct(name, *order) for name in rule.arrivals)
        if rule.arrivals
        else [struct(*order)] * 2
    )
    if rule.only_if_later:
        micros = unix_micros(rule.only_if_later)
        last_update = min_by(
            struct(*update_columns), struct(micros.isNull(), -micros, update_order)
        )
    else:
        last_update = max_by(struct(*update_columns), update_order)
    collapsed = changes.groupBy(*rule.key).agg(
        last_update.alias("_updated"),
        min_by(struct(*insert_only_columns), insert_order).alias("_kept"),
    )
    return collapsed.select(*rule.key, "_updated.*", "_kept.*").select(*changes.columns)


def apply_changes(
    target: DataFrame, changes: DataFrame, rule: MergeRule, order: str
) -> DataFrame:
    """Merge `changes`, ordered by the column `order`, into `target`, which must have one row per key.

    A change with `DELETED_COLUMN` set to true deletes its key. Unmatched target rows only pass through an
    anti join, so they aren't shuffled as long as the set of changed keys is small enough to broadcast.
    """
    changed_keys = changes.select(*rule.key)
    history = changes
    if not rule.replaces_rows:
        # Target rows have a null `order`, so they sort before every change.
        matched = join_null_safe(
            target, changed_keys, rule.key, "left_semi"
        ).withColumn(DELETED_COLUMN, lit(False))
        history = changes.unionByName(matched, allowMissingColumns=True)
    merged = (
        collapse_changes(history, rule, [order])
        .where(~col(DELETED_COLUMN))
        .select(*target.columns)
    )
    return join_null_safe(target, changed_keys, rule.key, "left_anti").unionByName(
        merged
    )
