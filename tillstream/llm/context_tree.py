"""Text scoring by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is coded as eight binary decisions. A *node* is a context of up to `depth` preceding bytes together with the
`prefix` of the current byte's bits, and counts the zeros and ones that followed it in training. Its weighted
probability is half its own Krichevsky-Trofimov estimate plus half the product of its children's, which mixes all
context trees up to that depth.

The tree is stored as one DataFrame per level, aggregated bottom-up and then joined top-down. No node has more than
256 children, so none of these steps has a hot key.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exp,
    getbit,
    greatest,
    inline,
    lit,
    log,
    log10,
    log1p,
    map_from_entries,
    shiftright,
    struct,
)

from tillstream.llm.batches import lengths_to_offsets
from tillstream.llm.corpus import DOCUMENT_KEY
from tillstream.llm.item_tables import (
    HEAD_BYTES,
    NumericItems,
    count_items,
    sum_over_items,
)
from tillstream.session import materialize

# A context and its next byte must fit in one signed 64-bit integer.
MAX_DEPTH = 6

_END_OF_TEXT = b"\n"
_NODE_KEY = ["context", "prefix"]


def context_tree_scores(
    docs: DataFrame, is_training: Column, depth: int = 4, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Return the document key, `n_bytes`, log10 probability `score` and `bits_per_byte` for each row of `docs`.

    Texts are normalised by lowercasing A to Z, joining words with single spaces and appending a newline.
    The model is trained on all rows where `is_training` is true and is not updated during scoring. With no
    training rows, every byte costs eight bits.

    A null or blank text is just the newline, and texts of any length are read in full. Duplicate rows each count in
    training and are each scored, other columns are ignored, and empty input returns an empty result.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from 0 to {MAX_DEPTH}")
    ngrams = NumericItems(partial(_byte_ngrams, depth=depth))
    log_probs = materialize(
        log_probabilities(count_items(docs, ngrams, is_training), depth)
    )
    bits_per_byte = -col("total") / math.log10(2) / col("n_items")
    return sum_over_items(docs, ngrams, log_probs, head_bytes).select(
        *DOCUMENT_KEY,
        col("n_items").alias("n_bytes"),
        col("total").alias("score"),
        bits_per_byte.alias("bits_per_byte"),
    )


def log_probabilities(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Compute `value`, the log10 probability of the last byte, for each counted `item` of `depth` + 1 bytes."""
    item = col("item")
    count = col("count")
    bit = col("bit")
    # A leading sentinel bit distinguishes prefixes of different lengths.
    marked_byte = item.bitwiseAND(0xFF).bitwiseOR(0x100).cast("int")
    steps = [
        (shiftright(marked_byte, pos + 1), getbit(item, lit(pos))) for pos in range(8)
    ]
    exploded_steps = inline(array(*(struct(*step) for step in steps))).alias(
        "prefix", "bit"
    )
    # Partition by context so that the leaf aggregation and the final sums need no additional shuffle.
    by_context = ngram_counts.withColumn("context", shiftright(item, 8)).repartition(
        "context"
    )
    decisions = by_context.select("context", item, "frequency", count, exploded_steps)
    leaves = decisions.groupBy(*_NODE_KEY).agg(
        F.sum(count * (1 - bit)).alias("zeros"), F.sum(count * bit).alias("ones")
    )

    leaf_probs = _mix_leaf_probabilities(_aggregate_levels(leaves, depth))
    probs_by_prefix = map_from_entries(
        collect_list(struct("prefix", array("of_zero", "of_one")))
    ).alias("odds")
    log_prob = sum(
        log10(col("odds")[prefix][next_bit]) for prefix, next_bit in steps
    ).alias("value")
    return by_context.join(
        leaf_probs.groupBy("context").agg(probs_by_prefix), "context"
    ).select(item, "frequency", log_prob)


def _aggregate_levels(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """Return the tree levels, root first. Each node has its counts and `own`, the mixture weight of its estimate."""
    estimate = col("estimate")
    split = col("split")
    levels = [
        materialize(
            leaves.withColumns({"weighted": _log_kt_estimate(), "own": lit(1.0)})
        )
    ]
    for length in reversed(range(depth)):
        parents = levels[0].groupBy(_context_suffix(length).alias("context"), "prefix")
        sums = parents.agg(
            F.sum("zeros").alias("zeros"),
            F.sum("ones").alias("ones"),
            F.sum("weighted").alias("split"),
        )
        weighted = (
            greatest(estimate, split)
            + log1p(exp(-F.abs(estimate - split)))
            - math.log(2)
        )
        level = sums.withColumn("estimate", _log_kt_estimate())
        level = level.withColumns(
            {"weighted": weighted, "own": 1 / (1 + exp(split - estimate))}
        )
        levels.insert(0, materialize(level.drop("estimate", "split")))
    return levels


def _mix_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's `of_zero` and `of_one`, weighting each ancestor by `own` times the remaining mass `left`."""
    mixture = None
    for length, level in enumerate(levels):
        if mixture is None:
            nodes = level.withColumns(
                {"of_zero": lit(0.0), "of_one": lit(0.0), "left": lit(1.0)}
            )
        else:
            parents = mixture.withColumnRenamed("context", "parent")
            nodes = level.withColumn("parent", _context_suffix(length - 1)).join(
                parents, ["parent", "prefix"]
            )
        scale = col("left") * col("own") / (col("zeros") + col("ones") + 1)
        mixture = nodes.select(
            *_NODE_KEY,
            (col("of_zero") + scale * (col("zeros") + 0.5)).alias("of_zero"),
            (col("of_one") + scale * (col("ones") + 0.5)).alias("of_one"),
            (col("left") * (1 - col("own"))).alias("left"),
        )
    return mixture


def _context_suffix(length: int) -> Column:
    return col("context").bitwiseAND((1 << 8 * length) - 1)


def _log_kt_estimate() -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability of a node's `zeros` and `ones`."""
    zeros, ones = col("zeros"), col("ones")
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at x + 8, where it is accurate to about ten decimal places."""
    shifted = x + 8
    series = (
        1 / 12 - (1 / 360 - 1 / 1260 / (shifted * shifted)) / (shifted * shifted)
    ) / shifted
    rising_factorial = math.prod((x + i for i in range(1, 8)), start=x)
    return (
        (shifted - 0.5) * log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )


def _byte_ngrams(texts: list[bytes], depth: int) -> pa.ListArray:
    """Pack each byte of each normalised text, together with its `depth` preceding bytes, into an integer."""
    padded = (
        _END_OF_TEXT * 7 + b" ".join(text.lower().split()) + _END_OF_TEXT
        for text in texts
    )
    windows_by_text = [
        np.ndarray(len(text) - 7, ">i8", text, strides=1) for text in padded
    ]
    ngrams = (
        np.concatenate(windows_by_text, dtype=np.int64) & (1 << 8 * (depth + 1)) - 1
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(windows) for windows in windows_by_text]), ngrams
    )
