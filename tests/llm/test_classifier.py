"""Test the classifier's FTRL updates against AdaGrad and its scores against held-out labels."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, xxhash64

from tests.llm.texts import EDGE_CASE_ROWS, row_multiset, make_documents, prose
from tillstream.llm.classifier import (
    HashedFeatures,
    FtrlConfig,
    classify,
    train_classifier,
)
from tillstream.llm.queries import quality_scores, read_table


def test_unregularized_ftrl_matches_adagrad():
    rng = np.random.default_rng(0)
    ftrl = FtrlConfig(alpha=0.5, beta=1.0, l1=0.0, l2=0.0)
    state = np.zeros((6, 2))
    weights = np.zeros(6)
    squared_grad_sums = np.zeros(6)
    for _ in range(200):
        indices = rng.choice(6, 3, replace=False)
        values = rng.normal(size=3)
        label = rng.integers(2)
        ftrl.learn(state, indices, values, label)
        gradients = (1 / (1 + np.exp(-weights[indices] @ values)) - label) * values
        squared_grad_sums[indices] += gradients**2
        weights[indices] -= 0.5 / (1 + np.sqrt(squared_grad_sums[indices])) * gradients
    assert ftrl.weights(*state.T) == pytest.approx(weights)


def test_l1_penalty_zeroes_weak_features():
    assert list(FtrlConfig(l1=1.0).weights(np.array([0.9, -3.0]), np.ones(2)) > 0) == [
        False,
        True,
    ]
    assert FtrlConfig(l1=1.0).weights(np.array([0.9]), np.ones(1)) == 0


def test_features_capture_word_order_and_do_not_truncate_long_text():
    def get_feature_indices(text: bytes) -> set[int]:
        return set(HashedFeatures().of(text)[0])

    assert get_feature_indices(b"dog bites man") != get_feature_indices(
        b"man bites dog"
    )
    assert get_feature_indices(b"a b " * 100_000) < get_feature_indices(
        b"a b " * 100_000 + b"last"
    )


def test_held_out_accuracy(spark, example_tables):
    sf_dir = str(example_tables / "sf0.01")
    scored_df = (
        quality_scores(spark, sf_dir)
        .where("held_out")
        .join(read_table(spark, sf_dir, "labels"), "doc_id")
    )
    confusion_matrix = row_multiset(scored_df, "quality", "predicted")
    assert confusion_matrix[1, 0] <= 0.03 * confusion_matrix[1, 1]
    assert confusion_matrix[0, 1] <= 0.1 * confusion_matrix[0, 0]


def test_sharded_training_is_accurate_and_independent_of_partitioning(
    spark, example_tables
):
    docs, labels = (
        read_table(spark, str(example_tables / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    train_labels = labels.where("doc_id % 3 > 0").select(
        "doc_id", col("quality").alias("label")
    )
    train_params = {"shard_examples": 70, "features": HashedFeatures(bits=14)}
    first_model, second_model = (
        train_classifier(docs.repartition(n), train_labels, **train_params)
        for n in (1, 3)
    )
    assert np.array_equal(first_model.weights, second_model.weights)
    held_out_df = classify(docs, first_model).join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    assert (
        held_out_df.agg(avg((F.round("score") == col("quality")).cast("int"))).first()[
            0
        ]
        > 0.97
    )


def test_epoch_shuffles_far_fewer_rows_than_features(spark, monkeypatch, capsys):
    docs = make_documents(spark, [prose(seed, 2000) for seed in range(12)])
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS label")

    def collect_and_explain(df, to_arrow=type(docs).toArrow):
        table = to_arrow(df)
        df.explain("formatted")
        return table

    def parse_last_shuffle_row_count() -> float:
        return float(
            re.search(
                r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
            )[1]
        )

    monkeypatch.setattr(type(docs), "toArrow", collect_and_explain)
    model = train_classifier(
        docs, labels, shard_examples=4, epochs=1, features=HashedFeatures(bits=14)
    )
    assert 12 < parse_last_shuffle_row_count() < np.count_nonzero(model.weights) / 10
    # With a single shard, only the training examples are shuffled, not the optimizer state.
    train_classifier(docs, labels, epochs=1)
    assert parse_last_shuffle_row_count() == 12


def decimal_mean(values: tuple[float, ...]) -> float:
    total = sum(
        Decimal(str(value)).quantize(Decimal("1e-9"), ROUND_HALF_UP) for value in values
    )
    return float((total / len(values)).quantize(Decimal("1e-13"), ROUND_HALF_UP))


@pytest.mark.parametrize(("shard_examples", "bits"), [(1, 12), (7, 4), (100, 16)])
def test_feature_state_is_exact_mean_over_shards_that_updated_it(
    odd_docs, shard_examples, bits
):
    """Cover null, blank and very long texts, and null or duplicate ids. `shard_examples=1` leaves some shards empty."""
    features = HashedFeatures(bits=bits)
    ftrl = FtrlConfig()
    examples = (
        odd_docs.dropna(subset="doc_id")
        .fillna("", "text")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    num_shards = math.ceil(examples.count() / shard_examples)
    shards = defaultdict(list)
    for row in (
        examples.withColumn("hash", F.hash("doc_id"))
        .orderBy(xxhash64("doc_id", lit(0)))
        .collect()
    ):
        shards[row.hash % num_shards].append(
            (*features.of(row.text.encode()), row.doc_id % 2)
        )
    assert shard_examples > 1 or len(shards) < num_shards

    state = np.zeros((2**bits + 1, 2))
    for _ in range(2):
        states_by_feature = defaultdict(list)
        for shard in shards.values():
            shard_state = state.copy()
            for example in shard:
                ftrl.learn(shard_state, *example)
            for index in np.flatnonzero(shard_state[:, 1] != state[:, 1]):
                states_by_feature[index].append(shard_state[index])
        for index, states in states_by_feature.items():
            state[index] = [decimal_mean(values) for values in zip(*states)]

    labels = odd_docs.selectExpr("doc_id", "pmod(doc_id, 2) AS label")
    model = train_classifier(
        odd_docs, labels, shard_examples=shard_examples, epochs=2, features=features
    )
    assert np.array_equal(model.weights, ftrl.weights(*state.T))


def test_handles_edge_case_rows_and_labels(spark, odd_tables):
    rows = quality_scores(spark, odd_tables).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (20, 21, 22)}) == 1


def test_scores_are_one_half_without_valid_labels(spark):
    docs = make_documents(spark, ["some text", None])
    labels = spark.createDataFrame(
        [(0, 1), (0, 0), (1, None), (7, 1)], "doc_id long, label int"
    )
    assert row_multiset(classify(docs, train_classifier(docs, labels)), "score") == {
        (0.5,): 2
    }
