"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.rows import sort_rows
from tillstream import crosscheck
from tillstream.sources.exports import EXPORT_SCHEMAS


def connect_duckdb(exports_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection in UTC with the exported tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in EXPORT_SCHEMAS:
        path = Path(exports_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def assert_matches_sql(result_df: DataFrame, query_name: str, exports_dir: str) -> None:
    """Assert that `result_df` matches the reference SQL for `query_name`, run on the tables in `exports_dir`."""
    expected = (
        connect_duckdb(exports_dir)
        .sql(crosscheck.load_statements()[query_name])
        .to_arrow_table()
    )
    assert_tables_equal(result_df.toArrow(), expected)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and order match, and that the rows are equal ignoring row order."""
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not all(map(_values_equal, a, b))
    ]
    assert not mismatches[:3], mismatches[:3]
    assert len(actual_rows) == len(expected_rows)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return sort_rows(zip(*(column.to_pylist() for column in columns)))


def _values_equal(a: object, b: object) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-9) if both_floats else a == b
