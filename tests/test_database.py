"""Tests for the database sinks, using embedded in-process databases."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from tests.rows import at, frame, sort_rows, values
from tillstream.session import temporary_settings
from tillstream.sinks.database import (
    SETTINGS_PREFIX,
    DatabaseTable,
    JdbcDatabase,
    SqliteDatabase,
    get_configured_database,
)
from tillstream.streaming.replay import with_failing_writer
from tillstream.streaming.to_database import SALES_DB_TABLE

PRICES = DatabaseTable(
    "prices",
    "name string, number bigint, price decimal(10,2), time timestamp",
    key=("name",),
    read_by="number",
    updates=("price", "time"),
    nullable_key=("name",),
)


@pytest.fixture
def sqlite(spark, tmp_path):
    database = SqliteDatabase.at(f"sqlite://{tmp_path}/shop.db", writers=2)
    database.create(spark, PRICES)
    return database


def test_round_trip_preserves_values(spark, sqlite):
    # Synthetic edge cases for quoting, padding and case sensitivity.
    names = [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "007",
        "7",
        "it's; -- ?",
        "\U0001f6d2\x00",
        "x" * 50_000,
    ]
    rows = [
        (name, 2**63 - 1, Decimal("-99999999.99"), at("1969-12-31 23:59:59.999999"))
        for name in names
    ]
    rows += [(f"row {number}", None, None, None) for number in range(1500)]
    sqlite.write(frame(spark, PRICES.schema, rows), PRICES)
    assert values(sqlite.read(spark, PRICES)) == sort_rows(rows)


def test_upsert_updates_only_listed_columns_and_matches_null_keys(spark, sqlite):
    for number, price in ((1, Decimal("1.00")), (2, None), (2, None)):
        sqlite.write(
            frame(
                spark,
                PRICES.schema,
                [(name, number, price, None) for name in (None, "a")],
            ),
            PRICES,
        )
    assert values(sqlite.read(spark, PRICES)) == [
        (None, 1, None, None),
        ("a", 1, None, None),
    ]


def test_failed_write_rolls_back_and_releases_lock(spark, sqlite):
    df = frame(spark, PRICES.schema, [{"name": str(number)} for number in range(600)])
    with pytest.raises(PythonException, match="rehearsed failure"):
        with_failing_writer(replace(sqlite, writers=1)).write(df, PRICES)
    assert sqlite.read(spark, PRICES).count() == 0
    sqlite.write(df, PRICES)
    assert sqlite.read(spark, PRICES).count() == 600


def test_jdbc_append_skips_existing_offsets(spark):
    with temporary_settings(
        spark, {f"{SETTINGS_PREFIX}.url": "jdbc:derby:memory:shop;create=true"}
    ):
        database = get_configured_database(spark, "unused")
    assert isinstance(database, JdbcDatabase)
    database.create(spark, SALES_DB_TABLE)
    rows = [
        ("a", 7, None, Decimal("0.10"), at("10:00:00.000001"), offset, 0, "sales")
        for offset in range(6)
    ]
    for batch in (rows[::2], rows, rows):
        database.write(frame(spark, SALES_DB_TABLE.schema, batch), SALES_DB_TABLE)
    assert values(database.read(spark, SALES_DB_TABLE)) == rows
    database.create(spark, SALES_DB_TABLE)
    with pytest.raises(Exception, match="duplicate key"):
        frame(spark, SALES_DB_TABLE.schema, rows[:1]).write.jdbc(
            database.url, SALES_DB_TABLE.name, "append"
        )


@pytest.mark.parametrize("read_by", ["number", "time"])
def test_jdbc_read_partitions_evenly_and_includes_nulls(spark, read_by):
    database = JdbcDatabase(f"jdbc:derby:memory:by_{read_by};create=true")
    rows = [(None, minute, None, at(f"10:{minute:02}")) for minute in range(41)] + [
        (None, None, None, None)
    ]
    frame(spark, PRICES.schema, rows).write.jdbc(database.url, PRICES.name)
    result_df = database.read(spark, replace(PRICES, read_by=read_by))
    assert values(result_df) == sort_rows(rows)
    assert values(result_df.groupBy(spark_partition_id()).count(), "count") == [
        (10,),
        (10,),
        (11,),
        (11,),
    ]


def test_sqlite_rejects_remote_file_system():
    with pytest.raises(ValueError, match=f"{SETTINGS_PREFIX}.url"):
        SqliteDatabase.at("hdfs://cluster.example/shop.db")
