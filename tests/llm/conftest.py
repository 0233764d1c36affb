"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.llm.texts import EDGE_CASE_ROWS, SCHEMA

# Names that collide with the operators' internal columns.
_CONFLICTING_COLUMNS = (
    "row rows kept count copies content_hash document size rank order fingerprint measures item training "
    "label score dense twin winner _salt"
)


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with labels and a multi-file documents table of `EDGE_CASE_ROWS` plus extra columns."""
    tables_dir = tmp_path_factory.mktemp("odd-corpus")
    extra_columns = {name: lit("extra") for name in _CONFLICTING_COLUMNS.split()} | {
        "tags": create_map(lit("a"), lit(1))
    }
    spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA).withColumns(extra_columns).coalesce(
        3
    ).write.parquet(f"{tables_dir}/documents.parquet")
    labels = [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (4, 1),
        (4, 0),
        (5, 1),
        (5, 1),
        (999, 0),
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1).write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    return str(tables_dir)


@pytest.fixture
def odd_docs(spark: SparkSession, odd_tables: str) -> DataFrame:
    return spark.read.parquet(f"{odd_tables}/documents.parquet")


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
