"""A smoothed word-level unigram model, used as the baseline for language model scores."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from tillstream.llm.corpus import DOCUMENT_KEY
from tillstream.llm.item_tables import (
    HEAD_BYTES,
    ByteItems,
    count_items,
    sum_over_items,
)


def compute_unigram_scores(
    docs: DataFrame,
    is_training: Column,
    smoothing: float = 0.1,
    head_bytes: int = HEAD_BYTES,
) -> DataFrame:
    """Return the document key, `n_tokens`, `n_known`, `train_tokens` and `base_score` for each row of `docs`.

    Tokens are the ASCII-lowercased words followed by one end token. If the `is_training` rows have N tokens and a
    vocabulary of size V, a token seen c times in them has probability (c + s) / (N + s * (V + 1)), where s is `smoothing`.
    `base_score` is the log10 of the product of these probabilities, and `n_known` counts the tokens with c > 0.

    A null or blank text produces only the end token. Duplicate rows each count in training and are each scored,
    other columns are ignored, and empty input produces empty output.
    """
    tokens = ByteItems(_tokenize)
    vocab = count_items(docs, tokens, is_training).where(col("count") > 0)
    total_tokens, vocab_size = vocab.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    unknown_log_prob = math.log10(
        smoothing / (total_tokens + smoothing * (vocab_size + 1))
    )
    log_prob_gains = vocab.withColumn("value", log10(col("count") / smoothing + 1))
    return sum_over_items(docs, tokens, log_prob_gains, head_bytes).select(
        *DOCUMENT_KEY,
        col("n_items").alias("n_tokens"),
        col("n_found").alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (col("total") + col("n_items") * unknown_log_prob).alias("base_score"),
    )


def _tokenize(texts: list[bytes]) -> pa.ListArray:
    """Split each text into lowercase words plus an empty-string end token, which cannot collide with a word."""
    padded = pa.array([(text.lower() + b" ").lstrip() for text in texts], pa.binary())
    return pc.ascii_split_whitespace(padded.view(pa.string())).cast(
        pa.list_(pa.binary())
    )
