"""Test exact deduplication against a brute-force reference that groups by text."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents,
    nulls_last,
    prose,
    split_words,
)
from tillstream.llm.chunk_dedup import ChunkingConfig, find_exact_duplicates
from tillstream.llm.corpus import filter_kept_documents

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_duplicates(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), nulls_last(doc_id), doc_id)
        )
    return Counter(
        (
            member[2],
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, group in groups.items()
        for rank, member in enumerate(sorted(group))
    )


def test_edge_case_rows_match_brute_force(odd_docs):
    assert row_multiset(
        find_exact_duplicates(odd_docs), *COLUMNS
    ) == brute_force_duplicates(EDGE_CASE_ROWS)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = [prose(i % 25, 4) for i in range(60)] + [
        "abcdefgh",
        "efghabcd",
        "abcd efgh",
    ]
    collision_config = ChunkingConfig(
        min_chars=3, max_chars=4, anchor_chars=1, digest_bits=1
    )
    assert row_multiset(
        find_exact_duplicates(make_documents(spark, texts), collision_config), *COLUMNS
    ) == brute_force_duplicates(enumerate(texts))


def test_handles_skewed_duplicate_group(spark, as_if_huge):
    texts = [prose(i if i % 2 else 0, 20) + " " * (i % 7) for i in range(90)]
    assert row_multiset(
        find_exact_duplicates(make_documents(spark, texts)), *COLUMNS
    ) == brute_force_duplicates(enumerate(texts))


@pytest.mark.parametrize("alphabet", ["abdefghiklmnoprstuvzé", "абвгдежзиклмнопрстуфх"])
def test_chunks_cover_text_and_are_stable_under_insertion(spark, alphabet):
    text = (
        prose(1, 8000)
        .lower()
        .translate(str.maketrans("abdefghiklmnoprstuvzé", alphabet))
    )
    chunks_df = make_documents(spark, [text, "inserted" + text]).select(
        ChunkingConfig().chunks(col("text"))
    )
    before, after = (chunks for (chunks,) in chunks_df.collect())
    assert "".join(before) == text
    assert len(set(before) & set(after)) > 0.8 * len(before) > 10


def test_keeps_one_row_per_group_with_all_columns(odd_docs):
    deduplicated_df = filter_kept_documents(odd_docs, find_exact_duplicates(odd_docs))
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected = Counter(
        (doc_id, "extra")
        for doc_id, _, _, is_kept, _ in brute_force_duplicates(EDGE_CASE_ROWS)
        if is_kept
    )
    assert row_multiset(deduplicated_df, "doc_id", "copies") == expected
