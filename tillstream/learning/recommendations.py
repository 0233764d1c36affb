"""Top-k product recommendations for each buyer.

The model learns association rules from consecutive purchases, so it scales linearly rather than quadratically with
the number of sales, and no rules are pruned. A product's score for a buyer is the highest confidence of any rule
from one of their purchases to that product, plus a small popularity bonus.

The top k are computed exactly, without joining every buyer of a bestseller to all of its rules. Each product's rules
are read in *tiers* of descending score, and a buyer is only joined to a tier that could still change their top k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, floor, lit, log, sequence, when

from tillstream.operators.graphs import symmetrize_edges
from tillstream.operators.joins import lookup_join
from tillstream.operators.sequences import SkewAwareWindow, row_number, lag
from tillstream.operators.unions import union_all
from tillstream.session import materialize, run_concurrently

# Pseudo-count that smooths confidences, so that a rule seen only once or twice gets little weight.
DAMPING_SALES = 40
# Popularity bonus of the top-ranked product; the product at rank n gets 1/n of it.
POPULARITY_WEIGHT = 0.02
# Tier t of a product's rules ends at rank TIER_GROWTH ** (t + 1).
TIER_GROWTH = 24


def recommend(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return each buyer's top `count` unpurchased products. `sales` must be deduplicated and have no nulls."""
    sales = materialize(sales.select("sale_id", "user_id", "product_id", "event_ts"))
    purchases = materialize(sales.select("user_id", "product_id").distinct())
    ranking, confidences = run_concurrently(
        sales.sparkSession,
        lambda: _rank_by_popularity(purchases),
        lambda: _confidences(sales),
    )
    rules = _assign_tiers(confidences, ranking)
    tier_max_scores = materialize(
        rules.groupBy("product_id", "tier").agg(F.max("score").alias("best"))
    )

    # Seed with popular products, since a product with no matching rule can only qualify on popularity.
    top_k = lookup_join(
        _candidate_ranks(purchases, count), ranking, ["rank"]
    ).withColumnRenamed("popularity", "score")
    frontier = purchases.withColumn("tier", lit(0).cast("bigint"))
    while True:
        candidates = lookup_join(frontier, rules, ["product_id", "tier"]).withColumn(
            "product_id", col("suggested")
        )
        top_k = materialize(
            _top_unpurchased_products(union_all(top_k, candidates), purchases, count)
        )
        thresholds = top_k.where(col("place") == count).select("user_id", "score")
        next_tiers = lookup_join(
            frontier.withColumn("tier", col("tier") + 1),
            tier_max_scores,
            ["product_id", "tier"],
        )
        eligible_tiers = lookup_join(next_tiers, thresholds, ["user_id"], "left").where(
            "score IS NULL OR best >= score"
        )
        frontier = materialize(eligible_tiers.select(*frontier.columns))
        if frontier.isEmpty():
            return top_k


def _top_unpurchased_products(
    candidates: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    # Filtering on `place` lets each task keep only its local top k per buyer before the shuffle.
    score_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    return (
        union_all(candidates, purchases.withColumn("bought", lit(True)))
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), F.count("bought").alias("bought"))
        .where(col("bought") == 0)
        .select(
            "user_id",
            F.row_number().over(score_window).alias("place"),
            "product_id",
            "score",
        )
        .where(col("place") <= count)
    )


def _candidate_ranks(purchases: DataFrame, count: int) -> DataFrame:
    """Generate ranks 1 to n + `count` for each buyer of n products, enough to cover `count` unpurchased products.

    The buyer's first product emits the initial ranks and each later product emits one, so no row holds them all.
    """
    numbered = (
        SkewAwareWindow.of(purchases, ["user_id"], ["product_id"])
        .with_columns(nth=row_number())
        .rows
    )
    last_rank = col("nth") + count
    first_rank = when(col("nth") == 1, 1).otherwise(last_rank)
    return numbered.select(
        "user_id", explode(sequence(first_rank, last_rank)).alias("rank")
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's `rank` by number of buyers and the resulting `popularity` bonus."""
    popularity_window = SkewAwareWindow.long(
        purchases.groupBy("product_id").count(), [], [desc("count"), "product_id"]
    )
    ranked = popularity_window.with_columns(rank=row_number()).rows
    return materialize(
        ranked.select(
            "product_id", "rank", (POPULARITY_WEIGHT / col("rank")).alias("popularity")
        )
    )


def _confidences(sales: DataFrame) -> DataFrame:
    """Compute rule confidence: the smoothed share of `suggested` among sales just before or after `product_id`."""
    lagged = SkewAwareWindow.of(
        sales, ["user_id"], ["event_ts", "sale_id"]
    ).with_columns(a=lag("product_id"))
    transitions = lagged.rows.select("a", col("product_id").alias("b")).where("a != b")
    pair_counts = materialize(symmetrize_edges(transitions).groupBy("a", "b").count())
    totals = pair_counts.groupBy("a").agg(F.sum("count").alias("total"))
    confidence = col("count") / (col("total") + DAMPING_SALES)
    return (
        lookup_join(pair_counts, totals, ["a"])
        .select("a", "b", confidence)
        .toDF("product_id", "suggested", "confidence")
    )


def _assign_tiers(confidences: DataFrame, ranking: DataFrame) -> DataFrame:
    """Compute each rule's `score` and assign its `tier` by rank among the rules of the same product."""
    with_popularity = lookup_join(
        confidences, ranking.withColumnRenamed("product_id", "suggested"), ["suggested"]
    )
    scored = materialize(
        with_popularity.selectExpr(
            "product_id", "suggested", "confidence + popularity AS score"
        )
    )
    ranked = (
        SkewAwareWindow.of(scored, ["product_id"], [desc("score"), "suggested"])
        .with_columns(nth=row_number())
        .rows
    )
    return materialize(
        ranked.withColumn("tier", floor(log(float(TIER_GROWTH), "nth"))).drop("nth")
    )
