"""Relational database sinks, configured by the session setting `spark.tillstream.database.url`.

    postgresql://host:5432/shop    append and upsert; requires psycopg2, plus the JDBC jar for reads
    sqlite:///shared/shop.db       append and upsert; embedded, so every executor needs access to the file
    jdbc:...                       append only, to any database whose JDBC jar is on the classpath

Executors exchange rows directly with the database, using a fixed number of parallel writers.
"""

from __future__ import annotations

import sqlite3
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillstream import files
from tillstream.operators.dedup import exclude_stored_offsets
from tillstream.session import create_empty_df

SETTINGS_PREFIX = "spark.tillstream.database"
DEFAULT_WRITERS = 4
_ROWS_PER_STATEMENT = 500
_ROWS_PER_FETCH = 10_000


@dataclass(frozen=True)
class DatabaseTable:
    """Definition of a database table with a unique `key`.

    On a key conflict, only the columns in `updates` are overwritten. `nullable_key` lists the text key columns
    that use null-safe equality. Parallel reads are range-partitioned on `read_by`, an integer
    or timestamp column that is never updated.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    read_by: str
    updates: tuple[str, ...] = ()
    nullable_key: tuple[str, ...] = ()

    @property
    def fields(self) -> list[StructField]:
        return StructType.fromDDL(self.schema).fields

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    def renamed(self, name_mapping: Mapping[str, str]) -> DatabaseTable:
        """Return a copy with the table and its columns renamed according to `name_mapping`."""

        def rename(name: str) -> str:
            return name_mapping.get(name, name)

        return DatabaseTable(
            name=rename(self.name),
            schema=", ".join(
                f"`{rename(column.name)}` {column.dataType.simpleString()}"
                for column in self.fields
            ),
            key=tuple(map(rename, self.key)),
            read_by=rename(self.read_by),
            updates=tuple(map(rename, self.updates)),
            nullable_key=tuple(map(rename, self.nullable_key)),
        )


class Database(ABC):
    """Base class for database sinks with idempotent writes."""

    @abstractmethod
    def create(self, spark: SparkSession, table: DatabaseTable) -> None:
        """Create the table if it does not exist."""

    @abstractmethod
    def write(self, df: DataFrame, table: DatabaseTable) -> None:
        """Upsert `df` into the table. Its keys must be unique, and its columns are matched by position."""

    @abstractmethod
    def read(self, spark: SparkSession, table: DatabaseTable) -> DataFrame:
        """Read the table in parallel."""


@dataclass(frozen=True)
class JdbcDatabase(Database):
    """Append-only sink that uses Spark's JDBC source, for tables keyed by topic partition and offset.

    Offsets that are already stored are filtered out once per batch. If a task is lost just after committing, its
    retry violates the table's unique index and fails the batch; on restart, only the missing rows are appended.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    writers: int = DEFAULT_WRITERS

    def create(self, spark: SparkSession, table: DatabaseTable) -> None:
        try:
            create_empty_df(spark, table.schema).write.jdbc(
                self.url, table.name, "error", dict(self.properties)
            )
        except AnalysisException as error:
            if "already exists" not in str(error):
                raise
        else:
            self._execute(
                spark,
                f"CREATE UNIQUE INDEX {table.name}_key ON {table.name} {_build_index_terms(table)}",
            )

    def write(self, df: DataFrame, table: DatabaseTable) -> None:
        if table.updates:
            raise ValueError("Upserts need a postgresql: or sqlite: database")
        new_df = exclude_stored_offsets(
            df.toDF(*table.columns), self.read(df.sparkSession, table), *table.key
        )
        new_df.repartition(self.writers, *table.key).write.jdbc(
            self.url, table.name, "append", dict(self.properties)
        )

    def read(self, spark: SparkSession, table: DatabaseTable) -> DataFrame:
        column = f'"{table.read_by}"'
        options = dict(self.properties)
        bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table.name}) extremes"
        # Read timestamp bounds as NTZ so the partition predicates reuse them verbatim in any session time zone.
        bounds = spark.read.jdbc(
            self.url, bounds_query, properties={**options, "preferTimestampNTZ": "true"}
        )
        lower_bound, upper_bound = bounds.select(
            *(col(name).cast("string") for name in bounds.columns)
        ).first()
        if lower_bound is not None:
            # The first and last partitions are open-ended, and the first also includes nulls.
            options |= {
                "partitionColumn": column,
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
            }
            options["numPartitions"] = str(self.writers)
        return spark.read.jdbc(self.url, table.name, properties=options)

    def _execute(self, spark: SparkSession, statement: str) -> None:
        java_properties = getattr(spark._jvm, "java.util.Properties")()
        java_properties.update(self.properties)
        with closing(
            getattr(spark._jvm, "java.sql.DriverManager").getConnection(
                self.url, java_properties
            )
        ) as connection:
            connection.createStatement().execute(statement)


@dataclass(frozen=True)
class TransactionalDatabase(Database):
    """Upserts through DB-API connections: each writer commits all its rows, or rolls back and raises.

    Writers handle disjoint keys, so they never contend for row locks. If one fails, the others' commits
    are harmless, because the retry is idempotent.
    """

    connect: Callable[[], Any] = field(repr=False)
    writers: int = DEFAULT_WRITERS

    placeholder = "?"

    def create(self, spark: SparkSession, table: DatabaseTable) -> None:
        column_defs = ", ".join(
            f'"{column.name}" {self._column_type(column)}' for column in table.fields
        )
        with closing(self.connect()) as connection, closing(
            connection.cursor()
        ) as cursor:
            cursor.execute(f"CREATE TABLE IF NOT EXISTS {table.name} ({column_defs})")
            cursor.execute(
                f"CREATE UNIQUE INDEX IF NOT EXISTS {table.name}_key ON {table.name} {_build_index_terms(table)}"
            )
            connection.commit()

    def write(self, df: DataFrame, table: DatabaseTable) -> None:
        connect, (insert, row_placeholders, on_conflict) = (
            self.connect,
            self.upsert_clauses(table),
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection, closing(
                connection.cursor()
            ) as cursor:
                try:
                    for batch in batches:
                        pandas_df = batch.to_pandas(
                            integer_object_nulls=True, timestamp_as_object=True
                        )
                        rows = pandas_df.to_numpy(dtype=object, na_value=None)
                        for start in range(0, len(rows), _ROWS_PER_STATEMENT):
                            chunk = rows[start : start + _ROWS_PER_STATEMENT]
                            statement = f"{insert} {', '.join([row_placeholders] * len(chunk))} {on_conflict}"
                            cursor.execute(statement, chunk.ravel().tolist())
                    connection.commit()
                except BaseException:
                    connection.rollback()
                    raise
            return iter(())

        # Sort by key so that a writer visits each index page only once.
        partitioned_df = (
            df.toDF(*table.columns)
            .repartition(self.writers, *table.key)
            .sortWithinPartitions(*table.key)
        )
        converted_df = partitioned_df.select(*map(self._stored_form, table.fields))
        converted_df.mapInArrow(write_partition, converted_df.schema).write.format(
            "noop"
        ).mode("append").save()

    def upsert_clauses(self, table: DatabaseTable) -> tuple[str, str, str]:
        """Return the upsert statement's INSERT prefix, single-row placeholders and ON CONFLICT clause."""
        quoted_columns = [f'"{column.name}"' for column in table.fields]
        assignments = ", ".join(
            f'"{name}" = excluded."{name}"' for name in table.updates
        )
        return (
            f"INSERT INTO {table.name} ({', '.join(quoted_columns)}) VALUES",
            f"({', '.join([self.placeholder] * len(quoted_columns))})",
            f"ON CONFLICT {_build_index_terms(table)} DO {f'UPDATE SET {assignments}' if assignments else 'NOTHING'}",
        )

    @abstractmethod
    def _column_type(self, column: StructField) -> str:
        """Return the database type for a column."""

    def _stored_form(self, column: StructField) -> Column:
        """Convert a column to its database representation."""
        return col(column.name)


@dataclass(frozen=True)
class PostgresDatabase(TransactionalDatabase):
    """PostgreSQL sink that writes through psycopg2 and reads through JDBC."""

    reader: JdbcDatabase = field(kw_only=True)

    placeholder = "%s"

    @classmethod
    def at(
        cls, url: str, credentials: Mapping[str, str], writers: int = DEFAULT_WRITERS
    ) -> PostgresDatabase:
        import psycopg2

        reader = JdbcDatabase(f"jdbc:{url}", credentials, writers)
        return cls(
            partial(psycopg2.connect, url, **credentials), writers, reader=reader
        )

    def read(self, spark: SparkSession, table: DatabaseTable) -> DataFrame:
        return self.reader.read(spark, table)

    def _column_type(self, column: StructField) -> str:
        type_overrides = {StringType(): "text", TimestampType(): "timestamptz"}
        return type_overrides.get(column.dataType, column.dataType.simpleString())


class SqliteDatabase(TransactionalDatabase):
    """SQLite sink. Stores decimals as text and timestamps as epoch microseconds, as SQLite lacks exact equivalents."""

    @classmethod
    def at(cls, url: str, writers: int = DEFAULT_WRITERS) -> SqliteDatabase:
        parsed_url = urlparse(url)
        if parsed_url.scheme not in ("", "file", "sqlite"):
            raise ValueError(
                f"SQLite can't open {url}; name a database in {SETTINGS_PREFIX}.url"
            )
        Path(parsed_url.path).parent.mkdir(parents=True, exist_ok=True)
        return cls(
            partial(
                sqlite3.connect,
                parsed_url.path,
                timeout=3600,
                isolation_level="IMMEDIATE",
            ),
            writers,
        )

    def read(self, spark: SparkSession, table: DatabaseTable) -> DataFrame:
        connect, columns = self.connect, table.fields
        sql_types = {column.name: self._column_type(column) for column in columns}
        arrow_types = [
            pa.int64() if sql_type == "bigint" else pa.string()
            for sql_type in sql_types.values()
        ]
        select_list = ", ".join(f'"{name}"' for name in sql_types)
        statement = f"SELECT {select_list} FROM {table.name} WHERE rowid >= ?1 AND rowid < ?1 + {_ROWS_PER_FETCH}"

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection:
                for start_rowid in (
                    rowid for batch in batches for rowid in batch["id"].to_pylist()
                ):
                    if rows := connection.execute(statement, [start_rowid]).fetchall():
                        yield pa.record_batch(
                            list(map(pa.array, zip(*rows), arrow_types)),
                            list(sql_types),
                        )

        with closing(connect()) as connection:
            (max_rowid,) = connection.execute(
                f"SELECT coalesce(max(rowid), 0) FROM {table.name}"
            ).fetchone()
        schema = ", ".join(
            f"`{name}` {sql_type.replace('text', 'string')}"
            for name, sql_type in sql_types.items()
        )
        raw_df = spark.range(
            1, max_rowid + 1, _ROWS_PER_FETCH, self.writers
        ).mapInArrow(read_partition, schema)
        return raw_df.select(
            *(self._spark_form(column).alias(column.name) for column in columns)
        )

    def _column_type(self, column: StructField) -> str:
        return (
            "bigint"
            if isinstance(column.dataType, (IntegralType, TimestampType))
            else "text"
        )

    def _stored_form(self, column: StructField) -> Column:
        if isinstance(column.dataType, TimestampType):
            return unix_micros(column.name).alias(column.name)
        return col(column.name).cast(
            "bigint" if isinstance(column.dataType, IntegralType) else "string"
        )

    def _spark_form(self, column: StructField) -> Column:
        if isinstance(column.dataType, TimestampType):
            return timestamp_micros(column.name)
        return col(column.name).cast(column.dataType)


def get_configured_database(spark: SparkSession, fallback_folder: str) -> Database:
    """Return the database configured for the session, defaulting to a SQLite database in `fallback_folder`."""
    settings = {
        name: spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None)
        for name in ("url", "user", "password")
    }
    credentials = {
        name: settings[name] for name in ("user", "password") if settings[name]
    }
    writers = int(spark.conf.get(f"{SETTINGS_PREFIX}.writers", str(DEFAULT_WRITERS)))
    url = settings["url"] or files.qualify_path(
        spark, f"{fallback_folder}/database.sqlite"
    )
    if url.startswith("jdbc:"):
        return JdbcDatabase(url, credentials, writers)
    if url.startswith("postgresql:"):
        return PostgresDatabase.at(url, credentials, writers)
    return SqliteDatabase.at(url, writers)


def _build_index_terms(table: DatabaseTable) -> str:
    """Build the key's index terms. Unique indexes allow duplicate nulls, so nullable columns get null-safe terms."""
    terms = (
        (
            f"""(coalesce("{name}", '')), ("{name}" IS NULL)"""
            if name in table.nullable_key
            else f'"{name}"'
        )
        for name in table.key
    )
    return f"({', '.join(terms)})"
