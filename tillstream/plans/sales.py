"""Models built on the sales table: deduplicated sales and daily aggregates per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from tillstream import tables
from tillstream.events import deduplicate_sales
from tillstream.functions import money, utc
from tillstream.functions.conditions import all_not_null
from tillstream.session import materialize, run_concurrently
from tillstream.sinks.manifest import Batch
from tillstream.sinks.table import collect_distinct_days
from tillstream.sources.topics import BROKER_COLUMNS, SALES
from tillstream.warehouse import Warehouse


def aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate clean sales by date and product, excluding rows with a null date."""
    return (
        sales.where(all_not_null("sale_date"))
        .groupBy("sale_date", "product_id")
        .agg(
            count("*").alias("sale_count"),
            count_distinct("user_id").alias("buyers"),
            money.total("amount").alias("revenue"),
        )
    )


def compact_sales(warehouse: Warehouse, stored_df: DataFrame) -> None:
    """Overwrite the clean table with deduplicated sales; rows with a null id go to a separate table."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(tables.CLEAN_SALES).replace(_clean_sales(stored_df)),
        lambda: warehouse.table(tables.SALES_WITHOUT_ID).replace(
            stored_df.where(col("sale_id").isNull())
        ),
    )


def build_daily_sales(warehouse: Warehouse) -> None:
    """Build the daily sales model from all clean sales."""
    warehouse.table(tables.DAILY_SALES).replace(
        aggregate_daily_sales(warehouse.read("clean_sales"))
    )


def catch_up_daily_sales(warehouse: Warehouse) -> list[str]:
    """Incrementally refresh the models from sales added since the last run, and return the affected days."""
    sales_table = warehouse.table(tables.SALES)
    clean_table = warehouse.table(tables.CLEAN_SALES)
    checkpoint = clean_table.manifest().batches.get(sales_table.spec.name, 0)
    incoming_df, new_checkpoint = sales_table.read_since(checkpoint)
    return (
        refresh_daily_sales(
            warehouse, incoming_df, Batch(sales_table.spec.name, new_checkpoint)
        )
        if new_checkpoint > checkpoint
        else []
    )


def refresh_daily_sales(
    warehouse: Warehouse, arrivals: DataFrame, batch: Batch | None = None
) -> list[str]:
    """Append the new sales in `arrivals`, recompute only the affected days, and return those days."""
    clean_table = warehouse.table(tables.CLEAN_SALES)
    incoming_df = materialize(_clean_sales(arrivals))
    # Semi-join first so Spark can broadcast a small incoming batch instead of shuffling all stored ids.
    existing_ids_df = (
        clean_table.read().select("sale_id").join(incoming_df, "sale_id", "left_semi")
    )
    new_sales_df = materialize(
        incoming_df.join(existing_ids_df, "sale_id", "left_anti")
    )
    affected_days = collect_distinct_days(new_sales_df, "sale_date")
    refreshed_df = aggregate_daily_sales(
        clean_table.read(affected_days).unionByName(new_sales_df)
    )
    # Write the aggregates first: if the job fails between the writes, the next run still treats these sales as new.
    warehouse.table(tables.DAILY_SALES).replace_days(refreshed_df, affected_days)
    clean_table.append(new_sales_df, batch)
    return affected_days


def _clean_sales(df: DataFrame) -> DataFrame:
    deduplicated_df = deduplicate_sales(df, *SALES.columns[1:], *BROKER_COLUMNS)
    return deduplicated_df.withColumn("sale_date", utc.to_utc_date("event_ts"))
