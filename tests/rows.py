"""Test helpers for building small DataFrames and topics and collecting results as Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.exports import EXPORT_SCHEMAS, TableReaders
from tillstream.sources.topics import MESSAGE_SCHEMA, TOPICS, Topic

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """Parse a UTC timestamp, defaulting the date to 2026-04-13 if only a time is given."""
    return datetime.fromisoformat(
        text if "-" in text else f"2026-04-13 {text}"
    ).replace(tzinfo=timezone.utc)


def arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(", "))
        ]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def make_exports(
    spark: SparkSession, **rows: Iterable[Sequence | dict]
) -> TableReaders:
    """Create stub readers for the exported tables from `rows`, keyed by table name. Omitted tables are empty."""
    return {
        name: partial(frame, spark, schema, list(rows.get(name, ())))
        for name, schema in EXPORT_SCHEMAS.items()
    }


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as sorted tuples. Timestamps are in UTC."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


class FakeProducer:
    """Test producer for file-backed topics. Each send writes one Parquet file."""

    def __init__(self, folder: Path):
        self.folder = folder
        self._sent = dict.fromkeys(TOPICS, 0)
        for topic in TOPICS:
            (folder / f"{topic.export}.parquet").mkdir(parents=True)

    def send(self, topic: Topic, *payloads: dict | bytes | None) -> None:
        """Append messages to partition 0, serializing dict payloads as JSON."""
        encoded = (
            (
                json.dumps(p, default=datetime.isoformat).encode()
                if isinstance(p, dict)
                else p
            )
            for p in payloads
        )
        rows = [
            (offset, 0, topic.name, at("12:00"), data)
            for offset, data in enumerate(encoded, self._sent[topic])
        ]
        self.send_table(topic, arrow_table(MESSAGE_SCHEMA, rows))

    def send_table(self, topic: Topic, messages: pa.Table) -> None:
        """Append full message records atomically, so a running job never reads a partially written file."""
        temp_path = self.folder / "draft.parquet"
        pq.write_table(messages, temp_path)
        temp_path.rename(
            self.folder
            / f"{topic.export}.parquet"
            / f"from {self._sent[topic]}.parquet"
        )
        self._sent[topic] += len(messages)
