"""Sales reports by product and buyer. `raw_sales` are rows of the sales table, which may contain duplicates."""

from __future__ import annotations

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    lit,
    struct,
    when,
)

from tillstream.events import deduplicate_sales
from tillstream.functions import money, utc
from tillstream.functions.conditions import all_not_null
from tillstream.operators.sequences import (
    SkewAwareWindow,
    exact_quantiles,
    row_number,
    running_sum,
)
from tillstream.operators.time_joins import join_as_of
from tillstream.session import materialize

NUM_TOP_PRODUCTS = 10
RFM_GRADES = 5


def summarize_product_sales(raw_sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Summarise sales per product with revenue rank and running total, including unsold and unlisted products."""
    product_sales = (
        deduplicate_sales(raw_sales, "product_id", "user_id", "amount", "event_ts")
        .where(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            count("*").alias("sale_count"),
            count_distinct("user_id").alias("buyers"),
            F.sum("amount").alias("revenue"),
            F.min("event_ts").alias("first_sale"),
        )
    )
    products = product_sales.join(prices, "product_id", "full").select(
        "product_id",
        col("price").alias("list_price"),
        coalesce("sale_count", lit(0)).alias("sale_count"),
        coalesce("buyers", lit(0)).alias("buyers"),
        money.null_as_zero(col("revenue")).alias("revenue"),
        utc.to_utc_date("first_sale").alias("first_sale_date"),
    )
    revenue_window = SkewAwareWindow.long(products, [], [desc("revenue"), "product_id"])
    return revenue_window.with_columns(
        revenue_rank=row_number(), cumulative_revenue=running_sum("revenue")
    ).rows


def daily_top_products(raw_sales: DataFrame) -> DataFrame:
    """Return each day's top products by revenue, with their previous-day rank among all products.

    Avoids a full sort per day: each task keeps only its local top N, and a top product's previous rank is
    computed by counting the products ranked at or above it on the previous day.
    """
    daily_sales = materialize(
        deduplicate_sales(raw_sales, "product_id", "amount", "event_ts")
        .where(all_not_null("product_id", "amount", "event_ts"))
        .groupBy(utc.to_utc_date("event_ts").alias("sale_date"), "product_id")
        .agg(count("*").alias("sale_count"), money.total("amount").alias("revenue"))
    )
    rank = F.row_number().over(
        Window.partitionBy("sale_date").orderBy(desc("revenue"), "product_id")
    )
    top_products = daily_sales.withColumn("place", rank).where(
        col("place") <= NUM_TOP_PRODUCTS
    )

    join_keys = ["sale_date", "product_id"]
    sort_key = struct((-col("revenue")).alias("shortfall"), "product_id")
    prev_day = daily_sales.select(
        date_add("sale_date", 1).alias("sale_date"),
        "product_id",
        sort_key.alias("standing"),
    )
    # Both broadcast DataFrames have at most `NUM_TOP_PRODUCTS` rows per calendar day.
    prev_sort_keys = prev_day.join(broadcast(top_products), join_keys, "left_semi")
    prev_ranks = (
        prev_day.select("sale_date", col("standing").alias("rival"))
        .join(broadcast(prev_sort_keys), "sale_date")
        .where(col("rival") <= col("standing"))
        .groupBy(*join_keys)
        .agg(count("*").cast("int").alias("previous_place"))
    )
    return top_products.join(prev_ranks, join_keys, "left").select(
        "sale_date", "place", "product_id", "sale_count", "revenue", "previous_place"
    )


def rfm_scores(raw_sales: DataFrame, as_of: date) -> DataFrame:
    """Score each buyer from 1 to 5 by quintile of recency, frequency and monetary value (RFM).

    A score depends only on which of four exact quantile thresholds the buyer exceeds, so no ranking is needed.
    """
    buyers = materialize(
        deduplicate_sales(raw_sales, "user_id", "amount", "event_ts")
        .where(all_not_null("user_id") & (col("event_ts") < utc.midnight(as_of)))
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), utc.to_utc_date(F.max("event_ts"))).alias(
                "recency_days"
            ),
            count("*").alias("frequency"),
            money.total("amount").alias("monetary"),
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted = buyers.select(
        *(
            metric.cast(money.TOTAL_TYPE).alias(score)
            for score, metric in metrics.items()
        )
    ).unpivot([], list(metrics), "score", "merit")
    quantile_levels = {
        f"bar_{i}": Fraction(i, RFM_GRADES) for i in range(1, RFM_GRADES)
    }
    quantiles = exact_quantiles(unpivoted, ["score"], "merit", quantile_levels)
    # Only one row per score is collected to the driver.
    thresholds = {
        row.score: [row[name] for name in quantile_levels]
        for row in quantiles.collect()
    }

    def compute_score(score: str) -> Column:
        return sum(
            (
                (metrics[score] > threshold).cast("int")
                for threshold in thresholds.get(score, [])
            ),
            lit(1),
        )

    return buyers.withColumns({score: compute_score(score) for score in metrics})


def last_page_attribution(
    raw_sales: DataFrame, logs: DataFrame, lookback: timedelta = utc.HOUR
) -> DataFrame:
    """Attribute each sale to the last page its buyer viewed within the `lookback` window, if any."""
    sales = materialize(
        deduplicate_sales(raw_sales, "user_id", "amount", "event_ts").drop("copies")
    )
    page_views = logs.where((col("action") == "page_view") & all_not_null("page"))
    within_lookback = utc.micros_between(
        "latest.event_ts", "event_ts"
    ) <= utc.to_micros(lookback)
    return join_as_of(sales, page_views, "user_id", "event_ts", "page").select(
        "sale_id",
        "user_id",
        "amount",
        when(within_lookback, col("latest.page")).alias("page"),
        when(within_lookback, col("latest.event_ts")).alias("viewed_ts"),
    )
