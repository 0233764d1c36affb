"""Queries that train and apply the predictive models on exported or live warehouse tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.events import deduplicate_sales
from tillstream.functions import utc
from tillstream.functions.conditions import all_not_null
from tillstream.learning.cancellations import score_cancellations
from tillstream.learning.forecast import forecast_week
from tillstream.learning.recommendations import recommend
from tillstream.learning.repeat_buyers import score_repeat_buyers
from tillstream.learning.segments import segment_users
from tillstream.sources.exports import Exports, read_export

# By default, models are trained on data from before this timestamp.
TRAINING_CUTOFF = utc.midnight(date(2026, 3, 30))


def item_cancellation_model(
    spark: SparkSession, exports: Exports, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train an item cancellation model on orders before `cut` and score the items of later orders.

    Uses logistic regression on the item's price, quantity, order total and user history. Each predicted
    `probability` is returned with the item's actual outcome.
    """
    return score_cancellations(read_export(spark, exports, "order_history"), cut)


def repeat_purchase_model(
    spark: SparkSession, exports: Exports, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict which buyers will purchase again within two weeks of `cut`, alongside the actual outcome.

    Uses logistic regression on the frequency and recency of purchases and browsing. Training and features use
    only data from before `cut`.
    """
    sales = read_export(spark, exports, "sale_history")
    logs = read_export(spark, exports, "log_history")
    return score_repeat_buyers(sales, logs, cut)


def product_recommendations(
    spark: SparkSession, exports: Exports, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten unpurchased products to each buyer, based on sales before `cut`.

    Products that others bought just before or after the buyer's purchases rank first; popular products fill the rest.
    """
    sales = deduplicate_sales(
        read_export(spark, exports, "sale_history"), "user_id", "product_id", "event_ts"
    )
    return recommend(
        sales.where(all_not_null("user_id", "product_id") & (col("event_ts") < cut))
    )


def user_segments(spark: SparkSession, exports: Exports) -> DataFrame:
    """Cluster all users into five segments by their page view, cart add, checkout and payment counts.

    Runs k-means on the log-scaled counts. Segment 0 is the least active and 4 the most.
    """
    return segment_users(read_export(spark, exports, "log_history"))


def hourly_traffic_forecast(
    spark: SparkSession,
    exports: Exports,
    first: date = date(2026, 4, 6),
    history_start: date = date(2026, 3, 2),
) -> DataFrame:
    """Forecast hourly counts per action for the week starting on `first`, alongside the actual counts.

    Uses the daily and weekly seasonality of all days since `history_start`, excluding outages and spikes.
    """
    return forecast_week(
        read_export(spark, exports, "log_history"), history_start, first
    )
