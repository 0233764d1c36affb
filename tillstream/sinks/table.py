"""Parquet table sinks supporting append, upsert, full overwrite and overwrite by day partition.

Each write is a regular Spark job that writes to a new directory, which is then committed atomically through the
manifest. A failed write leaves the table unchanged, and replayed batches are skipped. A batch writes only its own
rows; `compact` merges them later in a separate job. Files are never deleted, so concurrent readers are safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tillstream import files
from tillstream.operators.merge import DELETED_COLUMN, MergeRule, apply_changes
from tillstream.session import NO_SUCCESS_MARKER, create_empty_df
from tillstream.sinks.manifest import MANIFESTS_FOLDER, Batch, Manifest, WriteEntry

_WRITE = "write"
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Parquet skips pages using min/max statistics, so small pages make lookups on sorted data cheap.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "200"}

# Day partition values as dates or ISO strings; None is the null partition.
Days = Iterable[date | str | None]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, partitioning, merge rule and sort order.

    `day_column` is the date partition column. If `day_from` is set, that column isn't part of the schema but is
    derived from each row (from the key alone, if there is a `merge` rule). `sorted_by` lists the SQL expressions
    to sort files by, for tables that serve lookups.
    """

    name: str
    schema: str
    day_column: str | None = None
    day_from: Callable[[], Column] | None = None
    merge: MergeRule | None = None
    sorted_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write, invisible to other readers until `publish` is called."""

    read: Callable[[], DataFrame]
    publish: Callable[[], None]


@dataclass(frozen=True)
class Table:
    """A Parquet table stored at `path`. A write with an already committed `batch` is a no-op.

    Appends, upserts and `compact` can run concurrently. An overwrite raises `FileExistsError` if the table was
    modified concurrently. Columns missing from a write are read as null.
    """

    spark: SparkSession
    path: str
    spec: TableSpec

    @property
    def columns(self) -> list[str]:
        return list(self._types)

    def manifest(self) -> Manifest:
        """Load the current manifest."""
        return Manifest.current(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self.manifest().number > 0

    def read(self, days: Days | None = None, where: Column | None = None) -> DataFrame:
        """Read a snapshot of the table. Partitions outside `days` are pruned before file listing.

        `where` is pushed down to every scan, before changes are merged. A predicate on non-key columns can
        therefore return a stale row by filtering out a later change to it.
        """
        manifest = self.manifest()
        partitions = None if days is None else _to_partition_values(days)
        writes = (
            manifest.writes
            if partitions is None
            else _prune_writes(manifest.writes, lambda day: day in partitions)
        )
        return self._widened(manifest)._rows_of(writes, where)

    def read_since(self, version: int) -> tuple[DataFrame, int]:
        """Return the rows appended after manifest `version` (possibly with older ones) and the current version."""
        manifest = self.manifest()
        new_writes = [write for write in manifest.writes if write.version > version]
        return self._widened(manifest)._rows_of(new_writes), manifest.number

    def draft(self, df: DataFrame, batch: Batch | None = None) -> StagedWrite:
        """Stage a full overwrite of the table with `df`, without committing it."""
        manifest = self.manifest()
        write = self._write(self._by_day(df), manifest)
        return StagedWrite(
            lambda: self._rows_of([write]),
            lambda: self._commit(manifest, [write], batch),
        )

    def draft_days(self, df: DataFrame, days: Days) -> StagedWrite:
        """Stage an overwrite of the `days` partitions only. Those with no rows in `df` are cleared."""
        manifest = self.manifest()
        target_days = _to_partition_values(days)
        table = self._widened(manifest)
        write = self._write(self._by_day(df), manifest)
        if unexpected_days := sorted(set(write.days) - target_days):
            raise ValueError(
                f"Rows for {self.spec.name} lie outside the days being replaced: {unexpected_days}"
            )
        writes = [
            *_prune_writes(manifest.writes, lambda day: day not in target_days),
            write,
        ]
        return StagedWrite(
            lambda: table._rows_of(writes), lambda: table._commit(manifest, writes)
        )

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        manifest = self.manifest()
        if not manifest.has(batch):
            self._commit(manifest, [self._write(self._by_day(df), manifest)], batch)

    def replace_days(self, df: DataFrame, days: Days) -> None:
        """Overwrite the `days` partitions with `df`, clearing those with no rows. Other partitions are unchanged."""
        self.draft_days(df, days).publish()

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append `df` to a table without a merge key. New rows span few partitions, so they aren't shuffled."""
        if self.spec.merge:
            raise ValueError(f"{self.spec.name} has a key; use upsert")
        self._add(self._as_stored(df), batch)

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, delete: DataFrame | None = None
    ) -> None:
        """Upsert `df` by the merge rule and delete the keys in `delete`. Keys must be unique across both inputs.

        Only the changes are written (merge-on-read), so the cost of a batch doesn't grow with the table.
        """
        rule = self.spec.merge
        if rule is None or (delete is not None and not rule.replaces_rows):
            raise ValueError(f"The merge rule of {self.spec.name} doesn't allow this")
        changes = df.withColumn(DELETED_COLUMN, lit(False))
        if delete is not None:
            tombstones = delete.select(*rule.key, lit(True).alias(DELETED_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add(self._by_day(changes), batch)

    def compact(self) -> None:
        """Compact appended batches into one write, or merge upserted batches into the affected partitions."""
        manifest = self.manifest()
        if not (delta_writes := [write for write in manifest.writes if write.added]):
            return
        source_writes = manifest.writes if self.spec.merge else delta_writes
        table, to_rewrite, unchanged = self._widened(manifest), source_writes, []
        if self.spec.day_column:
            changed_days = {day for write in delta_writes for day in write.days}
            to_rewrite = _prune_writes(source_writes, lambda day: day in changed_days)
            unchanged = _prune_writes(
                source_writes, lambda day: day not in changed_days
            )
        compacted = table._write(
            table._in_full_files(table._rows_of(to_rewrite)), manifest
        )
        compacted = replace(
            compacted, version=max(write.version for write in source_writes)
        )

        def rebase_writes(latest: Manifest) -> list[WriteEntry]:
            remaining_writes = {write.folder: write for write in latest.writes}
            if any(
                remaining_writes.pop(write.folder, None) != write
                for write in source_writes
            ):
                raise RuntimeError(
                    f"Rows of {self.spec.name} were replaced while they were being compacted"
                )
            return [*unchanged, compacted, *remaining_writes.values()]

        self._commit_beside_others(rebase_writes)

    def unused_paths(self, min_age: timedelta = timedelta(days=1)) -> list[str]:
        """List the paths of overwritten data, failed writes and old manifests that a retention job can delete.

        `min_age` must exceed the longest write duration, because an in-progress write looks like a failed one.
        """
        manifest = self.manifest()
        manifests_dir = f"{self.path}/{MANIFESTS_FOLDER}"
        if not manifest.number:
            return []
        referenced = {write.folder for write in manifest.writes}
        current_version = files.version_name(manifest.number)
        names, versions = (
            files.list_names(self.spark, folder, min_age)
            for folder in (self.path, manifests_dir)
        )
        orphan_dirs = [
            f"{self.path}/{name}"
            for name in names
            if name.startswith(f"{_WRITE}=") and name not in referenced
        ]
        return orphan_dirs + [
            f"{manifests_dir}/{name}" for name in versions if name < current_version
        ]

    @cached_property
    def _types(self) -> dict[str, str]:
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.spec.schema)
        }

    def _widened(self, manifest: Manifest) -> Table:
        """Validate the spec against `manifest` and return the table with both schemas merged."""
        if manifest.number and manifest.day_column != self.spec.day_column:
            raise ValueError(
                f"{self.spec.name} is stored with the day column {manifest.day_column}"
            )
        if type_conflicts := [
            name
            for name, dtype in manifest.columns.items()
            if self._types.get(name, dtype) != dtype
        ]:
            raise ValueError(
                f"The stored rows of {self.spec.name} have other types in {type_conflicts}"
            )
        if manifest.columns.keys() <= self._types.keys():
            return self
        return replace(
            self,
            spec=replace(
                self.spec, schema=build_schema({**self._types, **manifest.columns})
            ),
        )

    def _add(self, df: DataFrame, batch: Batch | None) -> None:
        manifest = self.manifest()
        if not manifest.has(batch):
            write = replace(self._write(df, manifest), added=True)
            self._commit_beside_others(
                lambda latest: [
                    *latest.writes,
                    replace(write, version=latest.number + 1),
                ],
                batch,
            )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Project `df` to the table's data and partition columns, cast to their declared types."""
        cast_exprs = [
            f"CAST(`{name}` AS {dtype})" for name, dtype in self._types.items()
        ]
        df = df.selectExpr(
            *cast_exprs, *([DELETED_COLUMN] if DELETED_COLUMN in df.columns else [])
        )
        return (
            df.withColumn(self.spec.day_column, self.spec.day_from())
            if self.spec.day_from
            else df
        )

    def _in_full_files(self, df: DataFrame) -> DataFrame:
        """Cast `df` for storage and rebalance it so a small partition gets one file and a large one many tasks."""
        partition_columns = [self.spec.day_column] if self.spec.day_column else []
        projected = self._as_stored(df)
        if self.spec.sorted_by and not partition_columns:
            return projected.repartitionByRange(*map(expr, self.spec.sorted_by))
        return projected.hint("rebalance", *partition_columns)

    def _by_day(self, df: DataFrame) -> DataFrame:
        """Cast `df` for storage. If partitioned, shuffle by day so tasks don't each write to every partition."""
        return self._in_full_files(df) if self.spec.day_column else self._as_stored(df)

    def _write(self, df: DataFrame, manifest: Manifest) -> WriteEntry:
        version = manifest.number + 1
        folder = f"{_WRITE}={version:010d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.path}/{folder}"
        day_column = self.spec.day_column
        sort_exprs = self.spec.sorted_by
        if sort_exprs:
            df = df.sortWithinPartitions(
                *([day_column] if day_column else []), *map(expr, sort_exprs)
            )
        df.write.options(
            **NO_SUCCESS_MARKER, **(_SMALL_PAGE_OPTIONS if sort_exprs else {})
        ).parquet(path, partitionBy=day_column)
        if day_column is None:
            return WriteEntry(folder, None, version)
        names = files.list_names(self.spark, path)
        return WriteEntry(
            folder,
            [name.split("=")[1] for name in names if name.startswith(f"{day_column}=")],
            version,
        )

    def _commit(
        self, manifest: Manifest, writes: list[WriteEntry], batch: Batch | None = None
    ) -> None:
        updated_manifest = replace(
            manifest, columns=self._types, day_column=self.spec.day_column
        )
        updated_manifest.commit(self.spark, self.path, writes, batch)

    def _commit_beside_others(
        self,
        build_writes: Callable[[Manifest], list[WriteEntry]],
        batch: Batch | None = None,
    ) -> None:
        """Commit optimistically, retrying on conflict. A conflict always means another writer has committed."""
        while not (latest := self.manifest()).has(batch):
            with suppress(FileExistsError):
                self._widened(latest)._commit(latest, build_writes(latest), batch)
                return

    def _rows_of(
        self, writes: Sequence[WriteEntry], where: Column | None = None
    ) -> DataFrame:
        has_key = self.spec.merge is not None
        base_df = self._scan(
            [write for write in writes if not (has_key and write.added)], where
        ).select(*self.columns)
        if upserts := [write for write in writes if has_key and write.added]:
            changes = self._scan(upserts, where).select(
                *self.columns, DELETED_COLUMN, _WRITE
            )
            return apply_changes(base_df, changes, self.spec.merge, _WRITE)
        return base_df

    def _scan(self, writes: Sequence[WriteEntry], where: Column | None) -> DataFrame:
        day_column = self.spec.day_column
        column_defs = [
            self.spec.schema,
            f"{DELETED_COLUMN} boolean",
            f"{_WRITE} string",
        ]
        if self.spec.day_from:
            column_defs.append(f"{day_column} date")
        if day_column is None:
            paths = [f"{self.path}/{write.folder}" for write in writes]
        else:
            paths = [
                f"{self.path}/{write.folder}/{day_column}={day}"
                for write in writes
                for day in write.days
            ]
        if not paths:
            return create_empty_df(self.spark, ", ".join(column_defs))
        df = (
            self.spark.read.schema(", ".join(column_defs))
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df if where is None else df.where(where)


def build_schema(column_types: dict[str, str]) -> str:
    """Build a DDL schema string for a `TableSpec` from column names and types."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


def collect_distinct_days(df: DataFrame, day_column: Column | str) -> list[str]:
    """Collect the sorted, distinct non-null values of a date column. The date range bounds the result size.

    Values are ISO strings, because a producer's clock can report a year outside Python's date range.
    """
    days = df.select(day_column).toDF("day").dropna().distinct()
    return sorted(
        iso_date for (iso_date,) in days.select(col("day").cast("string")).collect()
    )


def _to_partition_values(days: Days) -> set[str]:
    return {_NULL_DAY_PARTITION if day is None else str(day) for day in days}


def _prune_writes(
    writes: Sequence[WriteEntry], partition_filter: Callable[[str], bool]
) -> list[WriteEntry]:
    pruned = (
        replace(write, days=[day for day in write.days if partition_filter(day)])
        for write in writes
    )
    return [write for write in pruned if write.days]
