"""Streaming query monitoring: log and optionally store each batch's ID, row count and other metrics."""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from queue import SimpleQueue

import pyarrow as pa
from pyspark.sql.streaming import StreamingQuery, StreamingQueryManager
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

from tillstream.sinks.table import Table
from tillstream.streaming.write_log import late_messages

log = logging.getLogger(__name__)

POLL_SECONDS = 10
_REPORT_SECONDS = 60


@dataclass(frozen=True)
class BatchMetrics:
    """Metrics for one batch, taken from Spark's progress report to avoid recomputing the batch for row counts."""

    job: str
    batch_id: int
    started_at: str
    input_rows: int
    duration_ms: int
    rows_per_second: float
    state_rows: int
    state_bytes: int
    late_messages: int
    watermark: str | None

    @classmethod
    def of(cls, progress: StreamingQueryProgress) -> BatchMetrics:
        state_operators = progress.stateOperators
        observed = {
            name: value
            for row in progress.observedMetrics.values()
            for name, value in row.asDict().items()
        }
        return cls(
            job=progress.name.partition("@")[0],
            batch_id=progress.batchId,
            started_at=progress.timestamp,
            input_rows=progress.numInputRows,
            duration_ms=progress.batchDuration,
            rows_per_second=progress.numInputRows
            * 1000
            / max(progress.batchDuration, 1),
            state_rows=sum(op.numRowsTotal for op in state_operators),
            state_bytes=sum(op.memoryUsedBytes for op in state_operators),
            late_messages=late_messages(observed),
            watermark=progress.eventTime.get("watermark"),
        )

    def __str__(self) -> str:
        return (
            f"{self.job}: batch {self.batch_id} with {self.input_rows} rows took {self.duration_ms} ms; "
            f"{self.state_rows} rows of state, {self.late_messages} late messages dropped"
        )


class _ProgressListener(StreamingQueryListener):
    """Queues each batch's progress report for the given queries, since Spark retains only the most recent ones."""

    def __init__(self, queries: Sequence[StreamingQuery]):
        self.progress: SimpleQueue[StreamingQueryProgress] = SimpleQueue()
        self.ended = {query.runId: threading.Event() for query in queries}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """No-op: the monitored queries have already started."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if str(event.progress.runId) in self.ended:
            self.progress.put(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if terminated := self.ended.get(str(event.runId)):
            terminated.set()


class ProgressMonitor:
    """Logs each completed batch of newly started `queries` and appends its metrics to `table`, if provided."""

    def __init__(self, queries: Sequence[StreamingQuery], table: Table | None = None):
        self._queries = queries
        self._table = table
        self._last_batch = {query.name: -1 for query in queries}
        self._reports = _ProgressListener(queries)
        self._streams = _get_query_manager(queries[0])
        self._streams.addListener(self._reports)
        self._were_active = [query for query in queries if query.isActive]
        self._unrecorded = [
            progress for query in queries for progress in query.recentProgress
        ]

    def record(self) -> None:
        """Record metrics for the batches completed since the last call."""
        reports, self._unrecorded, batch_metrics = self._unrecorded, [], []
        while not self._reports.progress.empty():
            reports.append(self._reports.progress.get())
        for progress in sorted(reports, key=lambda progress: progress.batchId):
            # Idle triggers also report progress but don't run a batch.
            if (
                "addBatch" in progress.durationMs
                and progress.batchId > self._last_batch[progress.name]
            ):
                self._last_batch[progress.name] = progress.batchId
                batch_metrics.append(BatchMetrics.of(progress))
        for metrics in batch_metrics:
            log.log(
                logging.WARNING if metrics.late_messages else logging.INFO,
                "%s",
                metrics,
            )
        if batch_metrics and self._table:
            arrow_table = pa.Table.from_pylist(
                [asdict(metrics) for metrics in batch_metrics]
            )
            self._table.append(
                self._table.spark.createDataFrame(arrow_table).coalesce(1)
            )

    def wait(self) -> None:
        """Record metrics until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while True:
                active_queries = [query for query in self._queries if query.isActive]
                for query in self._queries:
                    if error := query.exception():
                        raise error
                if not active_queries:
                    return
                if not active_queries[0].awaitTermination(POLL_SECONDS):
                    self.record()
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop the queries and record metrics for their final batches."""
        for query in self._queries:
            query.stop()
        for query in self._were_active:
            self._unrecorded += (recent := query.recentProgress)
            # Reports evicted from `recentProgress` may be in flight until the listener gets the termination event.
            if len(recent) + 1 >= _get_progress_retention(
                query
            ) and not self._reports.ended[query.runId].wait(_REPORT_SECONDS):
                log.warning(
                    "Spark hasn't reported the end of %s, so some of its batches may be missing",
                    query.name,
                )
        self._streams.removeListener(self._reports)
        self.record()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate, logging each batch's ID and row count."""
    ProgressMonitor(queries).wait()


def _get_progress_retention(query: StreamingQuery) -> int:
    return int(
        query._jsq.sparkSession()
        .conf()
        .get("spark.sql.streaming.numRecentProgressUpdates")
    )


def _get_query_manager(query: StreamingQuery) -> StreamingQueryManager:
    """Return the query manager for the query's session, which may not be the active session.

    A listener only receives events from the session it is registered with.
    """
    return StreamingQueryManager(query._jsq.sparkSession().streams())
