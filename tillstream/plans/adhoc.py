"""Ad-hoc SQL over stored tables, referenced by name."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.exports import TableReaders


def run_sql(
    spark: SparkSession,
    tables: TableReaders,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a parameterized query, binding `:name` markers to `parameters` without string interpolation.

    Only tables referenced in the query are opened. They are prepended as CTEs, so the session's views are
    unaffected and any statement that would modify state is a syntax error.
    """
    referenced_tables = sorted(set(re.findall(r"\w+", statement.lower())) & set(tables))
    query = f"(\n{statement.strip().removesuffix(';')}\n)"
    if referenced_tables:
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
        )
        query = f"WITH {ctes} {query.replace('{', '{{').replace('}', '}}')}"
    return spark.sql(
        query,
        dict(parameters or {}),
        **{name: tables[name]() for name in referenced_tables},
    )
