"""Source mixing by target weight, sampling whole documents to fill each source's word budget.

Each source first contributes as many full epochs as fit its target. Filling the remaining budget is a subset-sum
problem. It is solved on the source's histogram of exact document lengths, which has at most sqrt(2 * words) rows
regardless of the document count. A seeded ordering then determines which documents of each length are selected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillstream.llm.batches import row_wise_udf
from tillstream.llm.corpus import (
    DOCUMENT_KEY,
    WORD,
    key_columns,
    replicate_documents,
    text_or_empty,
)
from tillstream.operators.joins import lookup_join
from tillstream.operators.sequences import SkewAwareWindow, row_number
from tillstream.session import materialize

# Words of each budget reserved for the knapsack solver; the rest are allocated proportionally across lengths.
KNAPSACK_WORDS = 1 << 16


def cycled_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, ordering sources by code point, nulls last."""
    sources = docs.select("source").distinct()
    ranked = (
        SkewAwareWindow.long(sources, [], [asc_nulls_last("source")])
        .with_columns(rank=row_number())
        .rows
    )
    weights = lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source", weights[(col("rank") - 1) % len(weight_cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each document's key, `source`, `size`, `source_size`, `target`, `copies` and `taken`. Sizes are in words.

    A `share` of the total word count is allocated to sources by `weights`. Each target is capped at `max_copies`
    times the source size, and the excess is redistributed. A source's `taken` words sum to its rounded target if the
    documents available to the knapsack solver allow it, or else to the nearest reachable sum. The plan is
    deterministic.

    A null source is treated like any other, and sources without a weight get no budget. Null and blank texts have
    size 0 and are never selected. Duplicate rows and rows with a null id count as separate documents. Other columns
    are ignored, and empty input gives empty output.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size")
    doc_sizes = materialize(docs.select(*key_columns("source"), "source", word_count))
    lengths = materialize(doc_sizes.groupBy("source", "size").count())
    quotas = _compute_quotas(
        lengths, _compute_targets(lengths, weights, share, max_copies), seed
    )

    seeded_order = [xxhash64(*DOCUMENT_KEY, lit(seed)), *DOCUMENT_KEY]
    ranked = (
        SkewAwareWindow.of(doc_sizes, ["source", "size"], seeded_order)
        .with_columns(rank=row_number())
        .rows
    )
    extra_copy = (col("rank") <= col("picks")).cast("long")
    copies = when(col("size") > 0, col("epochs") + extra_copy).otherwise(0)
    return lookup_join(ranked, quotas, ["source", "size"]).select(
        *DOCUMENT_KEY,
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs` according to its `copies` in `plan`, preserving all columns."""
    return replicate_documents(docs, plan, also=["source"])


def fit_budget(
    lengths: Sequence[int], counts: Sequence[int], budget: int, seed: int = 0
) -> list[int]:
    """Return how many documents to select per length to fill `budget`, given ascending `lengths` and their `counts`."""
    total_words = sum(length * count for length, count in zip(lengths, counts))
    sample_fraction = max(budget - KNAPSACK_WORDS, 0) / max(total_words, 1)
    selected_counts = [0] * len(lengths)
    unallocated_words = 0.0
    for index in reversed(range(len(lengths))):
        if lengths[index]:
            # Carry the rounding remainder over to shorter documents.
            unallocated_words += sample_fraction * lengths[index] * counts[index]
            selected_counts[index] = min(
                counts[index], int(unallocated_words // lengths[index])
            )
            unallocated_words -= selected_counts[index] * lengths[index]
            budget -= selected_counts[index] * lengths[index]
    remaining_counts = [
        count - selected for count, selected in zip(counts, selected_counts)
    ]
    for index, n_docs in _bounded_knapsack(lengths, remaining_counts, budget, seed):
        selected_counts[index] += n_docs
    return selected_counts


def _bounded_knapsack(
    lengths: Sequence[int], counts: Sequence[int], budget: int, seed: int
) -> list[tuple[int, int]]:
    """Return (length index, document count) pairs whose total word count is as close as possible to `budget`."""
    # Binary splitting reduces this to 0/1 knapsack: bundles of 1, 2, 4, ... documents can represent any count.
    bundles = []
    for index, (length, count) in enumerate(zip(lengths, counts)):
        remaining = min(count, 2 * budget // length) if length else 0
        n_docs = 1
        while remaining:
            bundles.append((index, min(n_docs, remaining)))
            remaining = max(remaining - n_docs, 0)
            n_docs = 2 * n_docs

    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    for bundle_index in np.random.default_rng(seed).permutation(len(bundles)):
        if reachable[budget]:
            break
        index, n_docs = bundles[bundle_index]
        bundle_words = lengths[index] * n_docs
        new_sums = bundle_words + np.flatnonzero(
            reachable[:-bundle_words] & ~reachable[bundle_words:]
        )
        reachable[new_sums], backpointers[new_sums] = True, bundle_index

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = []
    while total:
        index, n_docs = bundles[backpointers[total]]
        selected.append((index, n_docs))
        total -= lengths[index] * n_docs
    return selected


def _compute_targets(
    lengths: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `source_size` and `target` by water-filling.

    The number of words per unit of weight is raised until no further source reaches its cap.
    """
    sizes = lengths.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    sources = materialize(
        lookup_join(
            sizes, materialize(weights.select("source", "weight")), ["source"], "left"
        )
    )
    weight = coalesce("weight", lit(0.0))
    cap = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "source", "source_size", least(weight * level, cap).alias("target")
            )
        level = next_level


def _compute_quotas(lengths: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute, per source and size, the full `epochs` and the number of documents that get an extra copy (`picks`)."""
    histograms = lengths.groupBy("source").agg(
        sort_array(collect_list(struct("size", "count"))).alias("bins")
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    selected_counts = row_wise_udf(partial(fit_budget, seed=seed), "array<long>")(
        "bins.size", "bins.count", budget % epoch_size
    )
    quotas = lookup_join(histograms, targets, ["source"]).withColumns(
        {
            "epochs": call_function("div", budget, epoch_size),
            "size": col("bins.size"),
            "picks": selected_counts,
        }
    )
    counts_by_size = inline(arrays_zip("size", "picks"))
    return materialize(
        quotas.select("source", "source_size", "target", "epochs", counts_by_size)
    )
