"""A warehouse: a root directory containing tables and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import files, tables
from tillstream.functions import utc
from tillstream.session import new_work_folder
from tillstream.sinks.manifest import MANIFESTS_FOLDER, Manifest
from tillstream.sinks.table import Table, TableSpec, build_schema
from tillstream.sources.exports import TableReaders, read_export

_TAKEN_OVER = "_taken_over"
# A version written by a rollback also records, under this key, the version that introduced its table mapping.
_RESTORES_KEY = "_restores"


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under `root`. Production and development differ only in their root path."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared directory."""
        return cls(spark, new_work_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of `name` under the warehouse root."""
        return f"{self.root}/{name}"

    def table(self, spec: TableSpec) -> Table:
        """Return a handle for reading and writing a table. A table that was never written reads as empty."""
        return Table(
            self.spark, self._taken_over().get(spec.name, self.path(spec.name)), spec
        )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of `name`, either a built-in table or a user-defined model."""
        return self._read(name, self._taken_over().get(name, self.path(name)))

    def readers(self) -> TableReaders:
        """Return readers for all existing tables, keyed by both table name and export name.

        Table locations are resolved together, so the readers never reflect a partial `take_over`.
        """
        entries = (
            files.list_names(self.spark, self.root)
            if files.exists(self.spark, self.root)
            else []
        )
        table_names = (
            name
            for name in entries
            if files.exists(self.spark, self.path(f"{name}/{MANIFESTS_FOLDER}"))
        )
        folders = {name: self.path(name) for name in table_names} | self._taken_over()
        readers = {
            name: partial(self._read, name, folder) for name, folder in folders.items()
        }
        exports = {
            name: spec
            for name, spec in tables.EXPORTED_TABLES.items()
            if spec.name in readers
        }
        return readers | {
            name: partial(_read_for_export, readers[spec.name], spec)
            for name, spec in exports.items()
        }

    def take_over(self, source: Warehouse, names: Sequence[str]) -> None:
        """Atomically promote the named tables from `source` to this warehouse without moving their files."""
        version, current = files.latest_version(self.spark, self.path(_TAKEN_OVER))
        folders = _get_version_folders(current) | {
            name: files.qualify_path(self.spark, source.path(name)) for name in names
        }
        files.create_version(self.spark, self.path(_TAKEN_OVER), version + 1, folders)

    def roll_back(self) -> list[str]:
        """Atomically revert the latest active `take_over` and return its table names, or `[]` if there is none.

        The tables return to their pre-promotion state. Data written since then stays in the source warehouse.
        """
        versions_path = self.path(_TAKEN_OVER)
        version, current = files.latest_version(self.spark, versions_path)
        target_version = current.get(_RESTORES_KEY, version) - 1
        if target_version < 0:
            return []
        target = (
            files.read_version(self.spark, versions_path, target_version)
            if target_version
            else {}
        )
        files.create_version(
            self.spark,
            versions_path,
            version + 1,
            {_RESTORES_KEY: target_version} | target,
        )
        return sorted(
            name
            for name, folder in _get_version_folders(current).items()
            if target.get(name) != folder
        )

    def home(self, name: str) -> Warehouse:
        """Return the warehouse that stores the files of table `name`: its source if promoted, otherwise this one."""
        folder = self._taken_over().get(name)
        return (
            Warehouse(self.spark, folder.removesuffix(f"/{name}")) if folder else self
        )

    def adopt(self, exports_path: str, name: str) -> Table:
        """Overwrite the corresponding table with the export `name` and return that table."""
        table = self.table(tables.EXPORTED_TABLES[name])
        df = read_export(self.spark, exports_path, name)
        if table.spec is tables.LOG_ARCHIVE:
            df = df.withColumn("event_date", utc.to_utc_date("event_ts"))
        elif table.spec is tables.LOG_METRICS:
            # Database upserts duplicate keys that contain a null. Counts only increase, so the maximum is the latest.
            df = df.groupBy(*table.spec.merge.key).agg(F.max("cnt").alias("cnt"))
        table.replace(df)
        return table

    def _taken_over(self) -> dict[str, str]:
        return _get_version_folders(
            files.latest_version(self.spark, self.path(_TAKEN_OVER))[1]
        )

    def _read(self, name: str, folder: str) -> DataFrame:
        spec = tables.TABLES_BY_NAME.get(name)
        if (manifest := Manifest.current(self.spark, folder)).number and not (
            spec and (spec.merge or spec.day_from)
        ):
            spec = TableSpec(name, build_schema(manifest.columns), manifest.day_column)
        if spec is None:
            raise ValueError(
                f"Unknown table {name!r}; choose from {sorted({*tables.TABLES_BY_NAME, *self.readers()})}"
            )
        return Table(self.spark, folder, spec).read()


def _get_version_folders(version_metadata: dict[str, Any]) -> dict[str, str]:
    return {
        name: folder
        for name, folder in version_metadata.items()
        if name != _RESTORES_KEY
    }


def _read_for_export(read: Callable[[], DataFrame], spec: TableSpec) -> DataFrame:
    return read().drop("event_date") if spec is tables.LOG_ARCHIVE else read()
