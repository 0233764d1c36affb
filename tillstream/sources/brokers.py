"""Streaming sources of raw messages. Every broker returns a DataFrame with `MESSAGE_SCHEMA`."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tillstream import files
from tillstream.functions.conditions import any_of
from tillstream.sources.topics import MESSAGE_SCHEMA, Topic

StartPosition = Literal["earliest", "latest"]


class Broker(Protocol):
    def subscribe(
        self,
        spark: SparkSession,
        topic: Topic,
        start: StartPosition,
        checkpoint_dir: str,
    ) -> DataFrame:
        """Stream a topic for the job that checkpoints to `checkpoint_dir`.

        `start` applies to the job's first run only; later runs resume from the checkpoint.
        """


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster. `options` are passed to Spark's Kafka source, e.g. security or `maxOffsetsPerTrigger`."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(
        self,
        spark: SparkSession,
        topic: Topic,
        start: StartPosition,
        checkpoint_dir: str,
    ) -> DataFrame:
        records = (
            spark.readStream.format("kafka")
            .options(**self.source_options(topic, start))
            .load()
        )
        return from_kafka_records(records)

    def source_options(self, topic: Topic, start: StartPosition) -> dict[str, str]:
        """Return the Kafka source options for a topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic.name,
            "startingOffsets": start,
            # Topic partitions are skewed, so split large ones across several tasks.
            "maxRecordsPerPartition": "500000",
            **self.options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to `MESSAGE_SCHEMA`."""
    return records.selectExpr(
        "offset AS kafka_offset",
        "partition AS kafka_partition",
        "topic AS kafka_topic",
        "timestamp AS broker_ts",
        "value AS payload",
    )


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by Parquet exports. Files added to a topic's directory are read as new messages.

    `options` are passed to Spark's file source, e.g. `maxFilesPerTrigger`.
    """

    folder: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, topic: Topic, messages: DataFrame) -> None:
        """Append messages to a topic."""
        messages.write.mode("append").parquet(self._path(topic))

    def subscribe(
        self,
        spark: SparkSession,
        topic: Topic,
        start: StartPosition,
        checkpoint_dir: str,
    ) -> DataFrame:
        # A glob can match a single file, whereas a plain path would have to be a directory.
        path_glob = f"{self.folder}/{{{topic.export}.parquet}}"
        messages = (
            spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**self.options)
            .parquet(path_glob)
        )
        end_offsets = self._ends_at_start(spark, topic, start, checkpoint_dir)
        is_backlog = any_of(
            (col("kafka_partition") == partition)
            & (col("kafka_offset") <= offset)
            & (col("broker_ts") <= timestamp_micros(lit(broker_micros)))
            for partition, offset, broker_micros in end_offsets
        )
        return messages.where(~is_backlog) if end_offsets else messages

    def _ends_at_start(
        self,
        spark: SparkSession,
        topic: Topic,
        start: StartPosition,
        checkpoint_dir: str,
    ) -> list[list[int]]:
        """Return each partition's max offset and broker timestamp, checkpointed on a first run from `latest`."""
        offsets_path = f"{checkpoint_dir}/start-of-{topic.name}.json"
        if not files.exists(spark, offsets_path):
            end_offsets = []
            if start == "latest" and files.exists(spark, self._path(topic)):
                by_partition = (
                    spark.read.schema(MESSAGE_SCHEMA)
                    .parquet(self._path(topic))
                    .groupBy("kafka_partition")
                )
                end_offsets = by_partition.agg(
                    F.max("kafka_offset"), unix_micros(F.max("broker_ts"))
                ).collect()
            files.create_text(spark, offsets_path, json.dumps(end_offsets))
        return json.loads(files.read_text(spark, offsets_path))

    def _path(self, topic: Topic) -> str:
        return f"{self.folder}/{topic.export}.parquet"
