"""Per-batch row counts: read, skipped, dropped as late, and written after deduplication or aggregation.

The metrics are observed while the batch runs, so counting needs no second scan. Like Spark's built-in metrics, they
double-count rows that are recomputed after an executor is lost.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from tillstream import tables
from tillstream.sinks.manifest import Batch
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import BatchWriter, StreamingJob

log = logging.getLogger(__name__)


def observe_message_counts(events_df: DataFrame, usable: Column) -> DataFrame:
    """Observe each batch's row count, count of rows failing `usable` and latest arrival time, without filtering."""
    return events_df.observe(
        "messages",
        count("*").alias("rows_read"),
        count_if(~usable).alias("rows_skipped"),
        F.max(unix_micros("broker_ts")).alias("last_arrival"),
    )


def observe_aggregation_counts(
    agg_df: DataFrame, messages_kept: Column, written: Column
) -> DataFrame:
    """Observe kept and written counts for an aggregation that may drop late messages, then filter on `written`."""
    rows_kept = coalesce(F.sum(messages_kept), lit(0)).alias("rows_kept")
    return agg_df.observe(
        "results", rows_kept, count_if(written).alias("rows_written")
    ).where(written)


def late_messages(metrics: Mapping[str, int]) -> int:
    """Return the number of messages a batch dropped as late, based on its observed metrics."""
    return (
        metrics["rows_read"] - metrics["rows_skipped"] - metrics["rows_kept"]
        if "rows_kept" in metrics
        else 0
    )


def with_write_logging(
    job: StreamingJob, topic: Topic, write: Callable[[DataFrame, Batch], int | None]
) -> BatchWriter:
    """Wrap the writer of a job that uses `observe_message_counts` to log each batch before its checkpoint commit.

    `write` must compute its batch exactly once. If it merges rows itself, it must return the number of rows written.
    """

    def write_and_log(batch_df: DataFrame, batch: Batch) -> None:
        rows_written = write(batch_df, batch)
        metrics = job.observed(batch)
        counts = {
            "rows_read": metrics["rows_read"],
            "rows_skipped": metrics["rows_skipped"],
            "rows_late": late_messages(metrics),
            "rows_written": (
                metrics.get("rows_written", metrics["rows_read"])
                if rows_written is None
                else rows_written
            ),
        }
        log.info(
            "%s: batch %d read %d, skipped %d, dropped %d, wrote %d",
            job.name,
            batch.number,
            *counts.values(),
        )
        if job.streams.keep_write_log:
            entry = {
                "job": job.name,
                "topic": topic.name,
                "batch_id": batch.number,
                **counts,
            }
            columns = {name: lit(value) for name, value in entry.items()}
            columns["last_arrival"] = timestamp_micros(
                lit(metrics["last_arrival"]).cast("bigint")
            )
            table = job.streams.table(tables.WRITE_LOG)
            table.append(table.spark.range(0, 1, 1, 1).withColumns(columns), batch)

    return write_and_log
