"""Test budget fitting against brute-force subset sums and source targets against iterative redistribution."""

from __future__ import annotations

from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_ROWS, SCHEMA, row_multiset, split_words
from tillstream.llm.mixing import cycled_weights, fit_budget, apply_mix_plan, plan_mix


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 3 * size
            for s, size in sizes.items()
            if s not in capped and scale * weights[s] > 3 * size
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped |= newly_capped


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), max_size=5), st.floats(0, 1)
)
def test_fit_budget_finds_nearest_subset_sum(histogram, fraction):
    lengths = sorted(histogram)
    counts = [histogram[length] for length in lengths]
    budget = int(fraction * np.dot(lengths, counts))
    selected_counts = fit_budget(lengths, counts, budget)
    min_error = min(
        abs(np.dot(lengths, candidate) - budget)
        for candidate in product(*(range(n + 1) for n in counts))
    )
    assert all(
        0 <= selected <= count for selected, count in zip(selected_counts, counts)
    )
    assert abs(np.dot(lengths, selected_counts) - budget) == min_error


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = list(range(3, 3000, 7))
    counts = [10**11 // length for length in lengths]
    budget = int(np.dot(lengths, counts)) // 3
    selected_counts = fit_budget(lengths, counts, budget)
    assert np.dot(lengths, selected_counts) == budget
    assert np.divide(selected_counts, counts) == pytest.approx(1 / 3, rel=1e-3)


def test_handles_edge_case_rows(odd_docs):
    plan = plan_mix(odd_docs, cycled_weights(odd_docs, (5, 2, 1)))
    rows, sizes = plan.collect(), Counter()
    for _, text, source in EDGE_CASE_ROWS:
        sizes[source] += len(split_words(text))
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (r[0], len(split_words(r[1]))) for r in EDGE_CASE_ROWS
    )
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in rows
    )
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )

    mixed_df = apply_mix_plan(odd_docs, plan)
    assert mixed_df.dtypes == odd_docs.dtypes
    assert row_multiset(mixed_df, "doc_id", "source") == Counter(
        (r.doc_id, r.source) for r in rows for _ in range(r.copies)
    )


def test_mix_plan_for_skewed_source_is_independent_of_partitioning(spark, as_if_huge):
    rows = [
        (n, "w " * (10 if n < 200 else 1 + n % 17), "hot" if n < 230 else "rare")
        for n in range(330)
    ]
    docs = spark.createDataFrame([*rows, (999, "left out", "unweighted")], SCHEMA)
    weights = spark.createDataFrame(
        [("hot", 1.0), ("rare", 1.0)], "source string, weight double"
    ).coalesce(1)
    first_plan, second_plan = (
        plan_mix(docs.repartition(n), weights, share=0.9) for n in (1, 3)
    )
    assert row_multiset(first_plan, "doc_id", "taken") == row_multiset(
        second_plan, "doc_id", "taken"
    )
    target_per_source = round(
        0.45 * (sum(len(text.split()) for _, text, _ in rows) + 2)
    )
    assert dict(first_plan.groupBy("source").sum("taken").collect()) == {
        "hot": target_per_source,
        "rare": target_per_source,
        "unweighted": 0,
    }
