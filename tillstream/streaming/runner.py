"""Shared setup for streaming jobs: source, start position, trigger, checkpointing and micro-batch handling."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.session import cached, short_lived_steps, temporary_settings
from tillstream.sinks.manifest import Batch
from tillstream.sinks.table import Table, TableSpec
from tillstream.sources.brokers import Broker, StartPosition
from tillstream.sources.topics import Topic, decode
from tillstream.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, Batch], None]

DEFAULT_TRIGGER_SECONDS = 10

# For jobs that can never evict a key: keep state on disk in RocksDB and checkpoint only the changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_AQE_SETTING = "spark.sql.adaptive.enabled"
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRunner:
    """Run configuration shared by streaming jobs.

    If `trigger_seconds` is None, a job processes the available messages and stops. `after_batch` is called after a
    batch is written but before its checkpoint commit. `keep_write_log` makes ingestion jobs persist per-batch counts.
    """

    warehouse: Warehouse
    broker: Broker
    start_position: StartPosition = "latest"
    trigger_seconds: int | None = DEFAULT_TRIGGER_SECONDS
    after_batch: Callable[[Batch], None] | None = None
    keep_write_log: bool = False

    def job(self, name: str, settings: Mapping[str, str] | None = None) -> StreamingJob:
        """Return a job that resumes from the checkpoint stored under `name`."""
        return StreamingJob(name, self, settings or {})

    def table(self, spec: TableSpec) -> Table:
        return self.warehouse.table(spec)


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job with its own checkpoint and job-specific Spark `settings`."""

    name: str
    streams: StreamRunner
    settings: Mapping[str, str] = field(default_factory=dict)

    @property
    def progress_folder(self) -> str:
        return self.streams.warehouse.path(f"_progress/{self.name}")

    def events(self, topic: Topic) -> DataFrame:
        """Return a streaming DataFrame of the topic's messages with their decoded columns."""
        streams = self.streams
        spark = streams.warehouse.spark
        messages_df = streams.broker.subscribe(
            spark, topic, streams.start_position, self.progress_folder
        )
        return decode(messages_df, topic)

    def observed(self, batch: Batch) -> dict[str, int | None]:
        """Return the metrics collected by `DataFrame.observe` for the batch being written.

        Spark only reports them after the checkpoint commit, when a crash would lose them permanently.
        """
        query = self.streams.warehouse.spark.streams.get(
            batch.source
        )._jsq.streamingQuery()
        metric_groups = query.lastExecution().observedMetrics().valuesIterator()
        metrics = {}
        while metric_groups.hasNext():
            metrics |= json.loads(metric_groups.next().json())
        return metrics

    def start(
        self, df: DataFrame, write: BatchWriter, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query named `<job>@<warehouse>` that calls `write` on each micro-batch of `df`.

        If `write` raises, the batch fails and is replayed as the same `Batch` on restart.
        """
        trigger_seconds = self.streams.trigger_seconds
        warehouse = self.streams.warehouse
        # Spark disables AQE for stateful streams. The writer runs regular batch queries, so restore the setting for it.
        batch_settings = {_AQE_SETTING: warehouse.spark.conf.get(_AQE_SETTING)}

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so batch IDs reused after a checkpoint loss never collide.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch = Batch(query_id, batch_id)
            with temporary_settings(
                batch_df.sparkSession, batch_settings
            ), short_lived_steps(warehouse.spark):
                write(batch_df, batch)
            if self.streams.after_batch:
                self.streams.after_batch(batch)

        trigger = (
            {"availableNow": True}
            if trigger_seconds is None
            else {"processingTime": f"{trigger_seconds} seconds"}
        )
        writer = (
            df.writeStream.queryName(f"{self.name}@{warehouse.root}")
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        # A query copies the session's settings when it starts.
        with _start_lock, temporary_settings(warehouse.spark, self.settings):
            return writer.foreachBatch(process_batch).start(
                checkpointLocation=self.progress_folder
            )


def make_table_writer(table: Table) -> BatchWriter:
    """Return a single-pass writer that upserts each batch if the table has a merge key and appends it otherwise."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.manifest().has(batch):
            # Streaming state only advances if the batch is computed, even when it has already been written.
            batch_df.write.format("noop").mode("append").save()
        elif table.spec.merge:
            # Rebalance to avoid small files: updated keys are spread across all state partitions.
            table.upsert(batch_df.hint("rebalance"), batch)
        else:
            table.append(batch_df, batch)

    return write_batch


def rereading(write: BatchWriter) -> BatchWriter:
    """Wrap a multi-pass writer to cache each batch, so it is computed only once, and to skip empty batches."""

    def write_cached(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            if batch_df.count():
                write(batch_df, batch)

    return write_cached
