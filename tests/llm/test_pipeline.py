"""Test each pipeline stage and the invariants shared by all corpus queries."""

from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_tables_equal
from tests.llm.texts import EDGE_CASE_ROWS
from tillstream.llm import queries, statements
from tillstream.llm.__main__ import main
from tillstream.session import materialize


def test_each_stage_processes_previous_stage_output(spark, odd_docs, odd_tables):
    docs, id_counts = odd_docs, [Counter(row[0] for row in EDGE_CASE_ROWS)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == odd_docs.dtypes
        docs = materialize(stage(spark, docs, odd_tables))
        id_counts.append(
            Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())
        )
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = id_counts
    assert raw - filtered == Counter([20, 21, 22, 23, 24, 25, 61, 62])
    assert filtered - exact_deduped == Counter([30, 2, 50, None, 2**62])
    assert exact_deduped - near_deduped == Counter([33])
    assert mixed != near_deduped and all(
        count <= 3 * near_deduped[doc_id] for doc_id, count in mixed.items()
    )
    assert encoded == mixed and docs.where("NOT round_trip").isEmpty()


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_input_produces_empty_output(spark, example_tables, tmp_path, query):
    for name in ("documents.parquet", "pages.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(example_tables / "sf0.001" / name)[:0], tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_groups, statements.EXACT_DUPLICATE_GROUPS),
        (queries.repeated_passages, statements.REPEATED_PASSAGES),
    ],
    ids=["exact_duplicate_groups", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, example_tables, query, statement):
    sf_dir = example_tables / "sf0.001"
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(sf_dir / "documents.parquet"))
    assert_tables_equal(
        query(spark, str(sf_dir)).toArrow(), connection.sql(statement).to_arrow_table()
    )


def test_cli_writes_all_result_rows(spark, odd_tables, tmp_path):
    main(["exact_duplicate_groups", odd_tables, str(tmp_path / "groups")])
    assert spark.read.parquet(str(tmp_path / "groups")).count() == len(EDGE_CASE_ROWS)
