"""Utilities for incrementally replaying exported messages and injecting failures at critical points.

They use real messages, without a broker, to verify that a job produces the same table across restarts, crashes
and failed writes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions import utc
from tillstream.session import run_concurrently
from tillstream.sinks.database import TransactionalDatabase
from tillstream.sinks.manifest import Batch
from tillstream.sinks.table import collect_distinct_days
from tillstream.sources.brokers import FolderBroker, StartPosition
from tillstream.sources.exports import read_export
from tillstream.sources.topics import Topic, union_topics
from tillstream.streaming.monitor import await_queries
from tillstream.streaming.runner import StreamRunner
from tillstream.warehouse import Warehouse

log = logging.getLogger(__name__)

_INJECTED_FAILURE_MESSAGE = "rehearsed failure"


def backlog(spark: SparkSession, exports: str) -> StreamRunner:
    """Create a runner whose jobs read the exported topics from the beginning into a scratch warehouse, then stop."""
    return StreamRunner(
        Warehouse.scratch(spark),
        FolderBroker(exports),
        "earliest",
        trigger_seconds=None,
    )


@dataclass(frozen=True)
class Replay:
    """Replays the exported messages of `topics` into initially empty topics, by arrival time."""

    exports: str
    topics: tuple[Topic, ...]
    streams: StreamRunner

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        exports: str,
        *topics: Topic,
        start: StartPosition = "earliest",
    ) -> Replay:
        warehouse = Warehouse.scratch(spark)
        broker = FolderBroker(warehouse.path("_topics"))
        return cls(
            exports,
            topics,
            StreamRunner(warehouse, broker, start, trigger_seconds=None),
        )

    def arrival_days(self) -> list[date]:
        """Return the distinct message arrival dates in ascending order."""
        days = collect_distinct_days(
            union_topics(self._exported, self.topics), utc.to_utc_date("broker_ts")
        )
        return [date.fromisoformat(day) for day in days]

    def deliver(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> None:
        """Publish messages that arrived in `[since, before)` to their topics; `None` leaves that side unbounded."""

        def publish(topic: Topic) -> None:
            messages = self._exported(topic)
            if since:
                messages = messages.where(col("broker_ts") >= since)
            if before:
                messages = messages.where(col("broker_ts") < before)
            self.streams.broker.publish(topic, messages)

        run_concurrently(
            self.streams.warehouse.spark,
            *(partial(publish, topic) for topic in self.topics),
        )

    def deliver_day(self, day: date) -> None:
        self.deliver(utc.midnight(day), utc.midnight(day + utc.DAY))

    def _exported(self, topic: Topic) -> DataFrame:
        return read_export(self.streams.warehouse.spark, self.exports, topic.export)


def with_injected_crash(streams: StreamRunner) -> StreamRunner:
    """Return a runner whose jobs crash after writing their first batch, before committing the checkpoint."""

    def crash(batch: Batch) -> None:
        raise RuntimeError(f"{_INJECTED_FAILURE_MESSAGE} after batch {batch.number}")

    return replace(streams, after_batch=crash)


def with_failing_writer(database: TransactionalDatabase) -> TransactionalDatabase:
    """Return a copy of `database` where partition 0's first attempt fails after writing rows but before committing."""
    connect = database.connect
    error_message = f"{_INJECTED_FAILURE_MESSAGE} in a transaction"

    class FailingProxy:
        """Connection or cursor proxy that delegates all calls but raises after executing its first statement."""

        def __init__(self, inner: Any):
            self._inner = inner

        def __getattr__(self, name: str) -> Callable:
            return getattr(self._inner, name)

        def cursor(self) -> FailingProxy:
            return FailingProxy(self._inner.cursor())

        def execute(self, statement: str, values: list[Any]) -> None:
            self._inner.execute(statement, values)
            raise ConnectionError(error_message)

    def connect_with_injected_failure() -> Any:
        task_context = TaskContext.get()
        should_fail = task_context is not None and (
            task_context.partitionId(),
            task_context.attemptNumber(),
        ) == (0, 0)
        return FailingProxy(connect()) if should_fail else connect()

    return replace(database, connect=connect_with_injected_failure)


def await_injected_failure(query: StreamingQuery) -> bool:
    """Wait for a job and tell whether a rehearsed failure ended it. Any other failure is raised."""
    try:
        await_queries(query)
    except StreamingQueryException as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
        log.info("%s: stopped by a %s", query.name, _INJECTED_FAILURE_MESSAGE)
        return True
    return False
