"""Test context tree weighting against its recursive definition and the unigram baseline against direct counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from tests.llm.texts import EDGE_CASE_ROWS, make_documents, prose, split_words
from tillstream.llm.context_tree import context_tree_scores, log_probabilities
from tillstream.llm.queries import language_model_scores
from tillstream.llm.unigrams import compute_unigram_scores


def iter_bit_contexts(text: str | None, depth: int):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit of the normalized text."""
    data = ("\n" * depth + " ".join(split_words(text, lower=True)) + "\n").encode()
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:i], data[offset - depth : offset][::-1], bits[i]) for i in range(8)
        )


def log_weighted(events: list[tuple[bytes, str]]) -> float:
    """Return the context-tree weighted log probability of a list of (remaining context, bit) events."""
    log_estimate = 0.0
    bit_counts = Counter()
    children = defaultdict(list)
    for i, (context, bit) in enumerate(events):
        log_estimate += math.log((bit_counts[bit] + 0.5) / (i + 1))
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return log_estimate
    return log_estimate + math.log(
        (1 + math.exp(sum(map(log_weighted, children.values())) - log_estimate)) / 2
    )


def reference_baseline_scores(rows, is_training) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*split_words(text, lower=True), None]) for doc_id, text, *_ in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(score, rel=1e-11),
        )
        for doc_id, tokens in tokenized_docs
        for score in [
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        ]
    ]


def assert_baseline_scores(scores, expected) -> None:
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in scores
    ]
    assert len(actual) == len(expected) and all(row in actual for row in expected)


@pytest.mark.parametrize(("depth", "head_bytes"), [(0, 0), (2, 400)])
def test_scores_are_ratios_of_weighted_probabilities(spark, depth, head_bytes):
    texts = [
        "The cat sat on the mat",
        "the  hat\tsat",
        "a cat, a rat",
        None,
        "that cat é",
        "zzz",
        "",
    ]
    train_events = defaultdict(list)
    for prefix, context, bit in (
        event for text in texts[:4] for event in iter_bit_contexts(text, depth)
    ):
        train_events[prefix].append((context, bit))
    expected = [
        sum(
            log_weighted([*train_events[p], (c, bit)]) - log_weighted(train_events[p])
            for p, c, bit in iter_bit_contexts(text, depth)
        )
        for text in texts
    ]
    scores = context_tree_scores(
        make_documents(spark, texts), col("doc_id") < 4, depth, head_bytes
    ).orderBy("doc_id")
    assert [row.score * math.log(10) for row in scores.collect()] == pytest.approx(
        expected, rel=1e-7
    )


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    counts = {(1, 65): 10**13, (1, 66): 3, (2, 66): 40}
    ngrams = [
        (context << 8 | byte, 1, counts.get((context, byte), 0))
        for context in (1, 2, 3)
        for byte in range(256)
    ]
    log_probs_df = log_probabilities(
        spark.createDataFrame(ngrams, "item long, frequency long, count long").coalesce(
            1
        ),
        1,
    )
    sums = (
        log_probs_df.groupBy(shiftright("item", 8))
        .agg(F.sum(F.pow(10, "value")))
        .collect()
    )
    assert [total for _, total in sums] == pytest.approx([1, 1, 1])


def test_join_handles_rare_words_and_skewed_out_of_vocabulary_words(spark, as_if_huge):
    texts = [prose(i, 40) + " unlearnt" * 20 * (i >= 8) for i in range(12)]
    scores = compute_unigram_scores(
        make_documents(spark, texts), col("doc_id") < 8, head_bytes=100
    )
    assert_baseline_scores(
        scores.collect(),
        reference_baseline_scores(enumerate(texts), lambda doc_id: doc_id < 8),
    )


def test_handles_edge_case_rows(spark, odd_tables):
    def is_training(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 != 0

    rows = language_model_scores(spark, odd_tables).collect()
    assert_baseline_scores(rows, reference_baseline_scores(EDGE_CASE_ROWS, is_training))
    assert all(
        row.held_out != is_training(row.doc_id) and -math.inf < row.score < 0
        for row in rows
    )
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in rows}
    assert bits_per_byte[None] < 2.5 < bits_per_byte[25]
