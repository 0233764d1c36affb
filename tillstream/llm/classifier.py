"""A text classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

The updates follow McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). In each epoch, one task
per shard trains a copy of the shared state on its own examples, and the resulting states are averaged.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, avg, broadcast, col, inline, lit, xxhash64
from xxhash import xxh3_64_intdigest

from tillstream.llm.batches import row_wise_udf, run_starts
from tillstream.llm.corpus import text_bytes
from tillstream.session import cached, materialize

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Sentinel for a word that repeats the previous one, so that repetition gives the same feature for any word.
_DITTO = xxh3_64_intdigest(b" ")
# A word's shape drops lowercase letters and non-ASCII bytes, and maps uppercase letters to "A" and digits to "0".
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits).encode(), b"A" * 26 + b"0" * 10
)
_SHAPE_IGNORED_BYTES = string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
# Adjacent features share a shuffle row, since the overhead of a row per feature would exceed its two values.
_FEATURES_PER_BLOCK = 256
# Each averaging task receives about a quarter of one shard's state, regardless of the number of shards.
_AVERAGING_TASKS_PER_SHARD = 4


@dataclass(frozen=True)
class HashedFeatures:
    """N-grams of up to `longest` words, hashed into 2 ** `bits` buckets.

    Each n-gram is counted once by its text and once by its word shape, which generalises to unseen words.
    """

    longest: int = 2
    bits: int = 19

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return `text` as a sparse vector: L2-normalised square-root counts, with a bias term at the last index."""
        words = text.split()
        shapes = (
            b" ".join(words)
            .translate(_WORD_SHAPE_TABLE, _SHAPE_IGNORED_BYTES)
            .split(b" ")
        )
        tokens = np.stack(
            [
                np.fromiter(map(xxh3_64_intdigest, row), np.uint64, len(words))
                for row in (words, shapes)
            ]
        )
        tokens[1] *= _HASH_MULTIPLIER
        tokens[:, 1 + np.flatnonzero(tokens[0, 1:] == tokens[0, :-1])] = _DITTO
        ngrams = [tokens]
        for length in range(1, self.longest):
            ngrams.append(ngrams[-1][:, :-1] * _HASH_MULTIPLIER + tokens[:, length:])
        hashed = (np.concatenate(ngrams, axis=None) >> 64 - self.bits).astype(np.int32)
        indices, counts = np.unique(hashed, return_counts=True)
        values = np.sqrt(counts / max(counts.sum(), 1))
        return np.append(indices, 1 << self.bits), np.append(values, 1.0)


@dataclass(frozen=True)
class FtrlConfig:
    """L1 and L2 penalties and the per-feature learning rate, `alpha` / (`beta` + sqrt(sum of squared gradients))."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 1e-4
    l2: float = 1e-3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from summed adjusted gradients `z` and summed squared gradients `n`."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update `state`, which has one (z, n) row per feature, in place from a single example."""
        z, n = state[indices].T
        weights = self.weights(z, n)
        gradients = (_logistic(weights @ values) - label) * values
        new_n = n + gradients**2
        state[indices, 0] = (
            z + gradients - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[indices, 1] = new_n


@dataclass(frozen=True)
class Classifier:
    """A trained model. Its size depends only on `features`."""

    features: HashedFeatures
    weights: np.ndarray

    def probability(self, text: bytes) -> float:
        """Return the predicted probability that `text` has label 1."""
        indices, values = self.features.of(text)
        return _logistic(self.weights[indices] @ values)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    shard_examples: int = 4_000,
    epochs: int = 3,
    features: HashedFeatures = HashedFeatures(),
    ftrl: FtrlConfig = FtrlConfig(),
    seed: int = 0,
) -> Classifier:
    """Train a classifier deterministically on text alone. `labels` maps each `doc_id` to a `label` of 0 or 1.

    Samples at most `max_examples` labelled documents using `seed`. Null, conflicting and unmatched labels are
    ignored, and an id with several rows contributes one example. With no training examples, every text
    scores 0.5.
    """
    valid_labels = (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    valid_labels = valid_labels.where(col("label").isin(0, 1)).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_key = xxhash64("doc_id", lit(seed))
    sampled_labels = materialize(
        valid_labels.orderBy(sample_key, "doc_id").limit(max_examples)
    )
    num_shards = math.ceil(sampled_labels.count() / shard_examples)
    state = np.zeros(((1 << features.bits) + 1, 2))
    if num_shards:
        examples = docs.select("doc_id", text_bytes().alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        sharded = examples.repartition(num_shards, "doc_id").sortWithinPartitions(
            sample_key, "doc_id", "text"
        )
        with cached(sharded) as sharded:
            for _ in range(epochs):
                state = _run_epoch(sharded, num_shards, state, features, ftrl)
    return Classifier(features, ftrl.weights(*state.T))


def classify(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for the full text of each row of `docs`, without a shuffle.

    Null and blank texts are scored on the bias alone. Null ids and duplicate rows pass through, other columns
    are ignored, and empty input returns an empty result.
    """
    return docs.select(
        "doc_id",
        row_wise_udf(classifier.probability, "double")(text_bytes()).alias("score"),
    )


def _run_epoch(
    examples: DataFrame,
    num_shards: int,
    state: np.ndarray,
    features: HashedFeatures,
    ftrl: FtrlConfig,
) -> np.ndarray:
    """Return the state after one epoch, averaging each feature over the shards that updated it."""
    train_fn = partial(_train_shard, state=state, features=features, ftrl=ftrl)
    blocks = examples.mapInArrow(
        train_fn, "block long, offset array<short>, z array<double>, n array<double>"
    )
    averaged = _average_by_feature(blocks, num_shards).toArrow()
    state = state.copy()
    state[averaged["place"].to_numpy()] = np.stack(
        [averaged["z"].to_numpy(), averaged["n"].to_numpy()], axis=1
    )
    return state


def _average_by_feature(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Average `z` and `n` by feature index (`place`). Indices are unique per shard, so nothing combines map-side."""
    # Decimal sums are order-independent, and decimals compress better than doubles.
    rounded = blocks.withColumns(
        {name: col(name).cast("array<decimal(18, 9)>") for name in ("z", "n")}
    )
    partitioned = (
        rounded.repartition(num_shards * _AVERAGING_TASKS_PER_SHARD, "block")
        if num_shards > 1
        else rounded
    )
    exploded = partitioned.select("block", inline(arrays_zip("offset", "z", "n")))
    means = exploded.groupBy("block", "offset").agg(
        *(avg(name).cast("double").alias(name) for name in ("z", "n"))
    )
    return means.select(
        (col("block") * _FEATURES_PER_BLOCK + col("offset")).alias("place"), "z", "n"
    )


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    state: np.ndarray,
    features: HashedFeatures,
    ftrl: FtrlConfig,
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield the updated features' state, one row per `block` with each feature's `offset`."""
    local_state, prev_id = state.copy(), None
    for batch in batches:
        for doc_id, label, text in zip(
            batch["doc_id"].to_pylist(), batch["label"].to_pylist(), batch["text"]
        ):
            if doc_id != prev_id:
                ftrl.learn(local_state, *features.of(text.as_py()), label)
            prev_id = doc_id
    updated_indices = np.flatnonzero(local_state[:, 1] != state[:, 1])
    block = updated_indices // _FEATURES_PER_BLOCK
    starts = np.flatnonzero(run_starts(block))
    columns = {
        "offset": (updated_indices % _FEATURES_PER_BLOCK).astype(np.int16),
        "z": local_state[updated_indices, 0],
        "n": local_state[updated_indices, 1],
    }
    list_columns = {
        name: pa.ListArray.from_arrays(np.append(starts, len(updated_indices)), values)
        for name, values in columns.items()
    }
    yield pa.record_batch({"block": block[starts], **list_columns})


def _logistic(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
