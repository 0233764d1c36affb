"""Manifest files that list the folders in a table's current snapshot.

Overwriting Parquet in place exposes partial results to readers and loses data if the job fails midway. Instead,
Spark writes each result to a new folder and then commits it by creating a versioned manifest:

    <table>/write=0000000007-3fa2c1d0/event_date=2020-01-05/part-....parquet
    <table>/_manifests/0000000007.json

Only the latest manifest is ever read, so older ones can be expired.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from tillstream import files

MANIFESTS_FOLDER = "_manifests"


@dataclass(frozen=True)
class Batch:
    """A numbered batch from a `source`, such as a streaming micro-batch. A table commits each batch only once."""

    source: str
    number: int


@dataclass(frozen=True)
class WriteEntry:
    """One data folder of a table and its active date partitions (`days`).

    `version` is the number of the manifest that committed its newest rows. `added` marks a write from an append or
    an upsert that hasn't been compacted yet.
    """

    folder: str
    days: list[str] | None
    version: int
    added: bool = False


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: its active writes, column names and types, and the last committed batch per source.

    Manifest number 0 represents a table that has never been written.
    """

    number: int = 0
    writes: list[WriteEntry] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    columns: dict[str, str] = field(default_factory=dict)
    day_column: str | None = None

    @classmethod
    def current(cls, spark: SparkSession, table_path: str) -> Manifest:
        """Load the table's latest manifest."""
        _, data = files.latest_version(spark, f"{table_path}/{MANIFESTS_FOLDER}")
        return cls(
            **{
                **data,
                "writes": [WriteEntry(**entry) for entry in data.get("writes", [])],
            }
        )

    def has(self, batch: Batch | None) -> bool:
        """Return whether `batch` has already been committed."""
        return batch is not None and self.batches.get(batch.source, -1) >= batch.number

    def commit(
        self,
        spark: SparkSession,
        table_path: str,
        writes: list[WriteEntry],
        batch: Batch | None,
    ) -> None:
        """Create the next manifest version, with `writes` as the table's contents and `batch` marked as committed.

        Raises `FileExistsError` if a concurrent writer has already committed that version.
        """
        batches = (
            {**self.batches, batch.source: batch.number} if batch else self.batches
        )
        next_manifest = replace(
            self, number=self.number + 1, writes=writes, batches=batches
        )
        files.create_version(
            spark,
            f"{table_path}/{MANIFESTS_FOLDER}",
            next_manifest.number,
            asdict(next_manifest),
        )
