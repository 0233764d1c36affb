"""Test substring deduplication against a brute-force reference that keeps every window in memory."""

from __future__ import annotations

import random
from collections import Counter

from tests.llm.texts import EDGE_CASE_ROWS, make_documents, nulls_last, split_words
from tillstream.llm.substring_dedup import deduplicate_substrings


def brute_force_dedup(rows, window: int) -> Counter:
    row_counts = Counter((doc_id, text) for doc_id, text, *_ in rows)
    seen, results = set(), Counter()
    for doc_id, text in sorted(row_counts, key=lambda row: nulls_last(row[0])):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[
            doc_id, len(words), len(removed_positions), remaining_words
        ] += row_counts[doc_id, text]
    return results


def collect_results(deduped_df) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in deduped_df.collect()
    )


def test_edge_case_rows_match_brute_force(odd_docs):
    assert collect_results(deduplicate_substrings(odd_docs)) == brute_force_dedup(
        EDGE_CASE_ROWS, 20
    )


def test_skewed_windows_with_multi_stage_shuffle(spark, as_if_huge):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("abcdef", k=rng.randint(0, 30))) + " x y z w v" * (n % 3)
        for n in range(120)
    ]
    deduped_df = deduplicate_substrings(
        make_documents(spark, texts).repartition(5),
        window=4,
        bucket_bytes=200,
        fan_out=3,
    )
    assert collect_results(deduped_df) == brute_force_dedup(enumerate(texts), 4)


def test_merges_adjacent_windows_and_preserves_remaining_whitespace(spark):
    texts = ["a b c . d e f", "Title\n\na b c d e f\tstays\nd e f end"]
    second_doc = (
        deduplicate_substrings(make_documents(spark, texts), window=3)
        .where("doc_id = 1")
        .first()
    )
    assert [(interval.start, interval.end) for interval in second_doc.removed] == [
        (1, 7),
        (8, 11),
    ]
    assert second_doc.text == "Title\n\nstays\nend"
