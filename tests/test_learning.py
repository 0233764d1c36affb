"""Tests that the predictive models beat simple baselines on held-out data and do not leak future data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.rows import at, make_exports, frame, sort_rows, values
from tillstream.events import deduplicate_sales
from tillstream.learning import queries, recommendations
from tillstream.learning.queries import TRAINING_CUTOFF
from tillstream.learning.segments import COUNT_COLUMNS
from tillstream.reports.traffic import hourly_counts
from tillstream.sources.exports import get_table_readers, read_export


@pytest.fixture
def exports(example_tables):
    return str(example_tables / "sf0.1")


def area_under_curve(scored, label):
    """Return the ROC AUC: the probability that a positive row scores higher than a negative one."""
    positives = scored[label].sum()
    negatives = (~scored[label]).sum()
    return (
        scored.probability.rank()[scored[label]].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def split_purchases(spark, exports):
    """Split each user's purchased products into train (before the cutoff) and holdout (at or after it) sets."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    sales = deduplicate_sales(
        read_export(spark, exports, "sale_history"), "user_id", "product_id", "event_ts"
    )
    for user, product, event_ts in values(
        sales.dropna(), "user_id", "product_id", "event_ts"
    ):
        (train if event_ts < TRAINING_CUTOFF else holdout)[user].add(product)
    return train, holdout


def get_validated_recommendations(spark, exports, train):
    """Check that the recommendation lists are well-formed and return each user's recommended products."""
    user_recs = defaultdict(list)
    known_products = set().union(*train.values())
    for user, *entry in values(queries.product_recommendations(spark, exports)):
        user_recs[user].append(entry)
    for user, purchased in train.items():
        eligible = known_products - purchased
        scores = [score for _, _, score in user_recs[user]]
        assert [rank for rank, _, _ in user_recs[user]] == list(
            range(1, min(10, len(eligible)) + 1)
        )
        assert len({product for _, product, _ in user_recs[user]} & eligible) == len(
            scores
        )
        assert scores == sorted(scores, reverse=True)
    assert set(user_recs) == set(train)
    return {
        user: {product for _, product, _ in entries}
        for user, entries in user_recs.items()
    }


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, exports):
    scored = queries.item_cancellation_model(spark, exports).toPandas()
    assert area_under_curve(scored, "cancelled") >= 0.6
    assert scored.probability.mean() == pytest.approx(scored.cancelled.mean(), abs=0.08)


def test_repeat_purchase_model_meets_auc_threshold(spark, exports):
    assert (
        area_under_curve(
            queries.repeat_purchase_model(spark, exports).toPandas(), "bought_again"
        )
        >= 0.75
    )


def test_recommendations_beat_popularity_baseline(spark, exports):
    train, holdout = split_purchases(spark, exports)
    recommended = get_validated_recommendations(spark, exports, train)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def recommend_popular(purchased):
        return set(
            [
                product
                for product in popular[: len(purchased) + 10]
                if product not in purchased
            ][:10]
        )

    hits = sum(bool(recommended[user] & holdout[user]) for user in train)
    assert hits >= 1.2 * sum(
        bool(recommend_popular(purchased) & holdout[user])
        for user, purchased in train.items()
    )


def test_recommendations_include_all_unpurchased_products_in_small_catalog(
    spark, awkward_exports
):
    train, _ = split_purchases(spark, awkward_exports)
    assert (
        max(
            map(
                len,
                get_validated_recommendations(spark, awkward_exports, train).values(),
            )
        )
        < 10
    )


def test_tiered_link_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "TIER_GROWTH", 3)
    rng = random.Random(5)
    purchases = [
        [int(rng.paretovariate(0.6)) % 40 for _ in range(rng.randint(1, 12))]
        for _ in range(60)
    ]
    buyer_counts = Counter(
        product for products in purchases for product in set(products)
    )
    ranked_products = enumerate(
        sorted(buyer_counts, key=lambda product: (-buyer_counts[product], product)), 1
    )
    popularity = {
        product: recommendations.POPULARITY_WEIGHT / rank
        for rank, product in ranked_products
    }
    links = defaultdict(Counter)
    for a, b in (
        pair
        for products in purchases
        for pair in pairwise(products)
        if pair[0] != pair[1]
    ):
        links[a][b] += 1
        links[b][a] += 1

    expected = []
    for user, purchased in enumerate(purchases):
        scores = {
            b: max(
                links[a][b] / (links[a].total() + recommendations.DAMPING_SALES)
                for a in purchased
            )
            + popularity[b]
            for b in sorted(buyer_counts.keys() - purchased)
        }
        top_products = sorted(scores, key=scores.get, reverse=True)[:4]
        expected += [
            (user, rank, product, scores[product])
            for rank, product in enumerate(top_products, 1)
        ]
    rows = [
        (f"{n:02}", user, item, at("10:00"))
        for user, items in enumerate(purchases)
        for n, item in enumerate(items)
    ]
    sales = frame(
        spark,
        "sale_id string, user_id bigint, product_id bigint, event_ts timestamp",
        rows,
    )
    assert values(recommendations.recommend(sales, count=4)) == sort_rows(expected)


def test_forecast_uses_all_weeks_since_history_start(spark):
    # Eight weeks with a daily page view at noon, followed by five weeks with no events.
    view_times = [at("2026-01-05 12:00") + timedelta(days=day) for day in range(8 * 7)]
    tables = make_exports(
        spark,
        log_history=({"action": "page_view", "event_ts": ts} for ts in view_times),
    )
    forecast = queries.hourly_traffic_forecast(
        spark, tables, history_start=date(2026, 1, 5)
    )
    assert (
        values(forecast.where("forecast > 0"), "action", "forecast")
        == [("page_view", 1.0)] * 7
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, exports):
    users = queries.user_segments(spark, exports).toPandas()
    assert set(users.segment) == set(range(5))
    points = np.log1p(users[list(COUNT_COLUMNS)].to_numpy())
    centroids = np.array(
        [points[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert ((points - centroids[users.segment]) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_segments_count_duplicate_rows_once(spark, awkward_exports):
    logs = set(values(read_export(spark, awkward_exports, "log_history")))
    payments = Counter(user for _, user, action, _, _ in logs if action == "payment")
    expected = sorted(
        {(user, payments[user]) for _, user, *_ in logs if user is not None}
    )
    assert (
        values(queries.user_segments(spark, awkward_exports), "user_id", "payments")
        == expected
    )


def test_forecast_beats_per_action_mean_baseline(spark, exports):
    week = queries.hourly_traffic_forecast(spark, exports).toArrow().to_pandas()
    history = hourly_counts(
        read_export(spark, exports, "log_history"), date(2026, 3, 2), date(2026, 4, 5)
    )
    means = dict(values(history.groupBy("action").agg(F.sum("cnt") / (35 * 24))))
    assert len(week) == 4 * 7 * 24 and (week.forecast >= 0).all()
    assert (week.forecast - week.actual).abs().sum() <= 0.75 * (
        week.action.map(means) - week.actual
    ).abs().sum()


@pytest.mark.parametrize(
    ("query", "cut", "columns"),
    [
        (
            queries.item_cancellation_model,
            TRAINING_CUTOFF,
            ["order_number", "product_id", "probability"],
        ),
        (queries.repeat_purchase_model, TRAINING_CUTOFF, ["user_id", "probability"]),
        (
            queries.product_recommendations,
            TRAINING_CUTOFF,
            ["user_id", "product_id", "score"],
        ),
        (
            queries.hourly_traffic_forecast,
            at("2026-04-06"),
            ["action", "hour_start", "forecast"],
        ),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, awkward_exports, query, cut, columns
):
    tables = get_table_readers(spark, awkward_exports)
    pre_cutoff = col("event_ts") < cut
    status = col("status")
    reversed_outcome = when(~pre_cutoff & (status == "paid"), "cancelled").when(
        ~pre_cutoff & (status == "cancelled"), "paid"
    )
    modified_user_id = when(pre_cutoff, col("user_id")).otherwise(1)
    modified_tables = {
        "log_history": lambda: tables["log_history"]().where(pre_cutoff),
        "sale_history": lambda: tables["sale_history"]().withColumn(
            "user_id", modified_user_id
        ),
        "order_history": lambda: tables["order_history"]().withColumn(
            "status", reversed_outcome.otherwise(status)
        ),
    }
    predictions = values(query(spark, tables), *columns)
    assert predictions
    assert values(query(spark, modified_tables), *columns) == [
        (*key, pytest.approx(value)) for *key, value in predictions
    ]
