"""Model jobs that run against a directory of exported tables.

Functions that write data use a scratch warehouse and return the result. Use the CLI to run the same jobs
against a persistent warehouse.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial
from importlib.resources import files
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillstream import tables
from tillstream.functions import utc
from tillstream.operators.audits import count_row_occurrences
from tillstream.operators.diff import column_diff, row_diff
from tillstream.operators.joins import join_null_safe
from tillstream.operators.unions import union_all
from tillstream.plans import adhoc, ledger, metrics, models, orders, sales
from tillstream.plans.chain import MODEL_START, ModelChain
from tillstream.plans.daily_report import run_daily_report
from tillstream.plans.promotion import PromotionCandidate
from tillstream.plans.publish import BuildResult, write_audit_publish
from tillstream.plans.redrive import redrive
from tillstream.plans.user_models import (
    UserModel,
    apply_forward_only_change,
    parse_models,
    run_due_days,
    run_models,
)
from tillstream.session import new_work_folder, run_concurrently
from tillstream.sources.exports import get_table_readers, read_decoded, read_export
from tillstream.sources.renames import recover_renamed_fields, list_recovered_fields
from tillstream.sources.topics import (
    POSITION_COLUMNS,
    SALES,
    TOPICS,
    Topic,
    union_topics,
)
from tillstream.streaming.checks import start_quarantine
from tillstream.streaming.monitor import await_queries
from tillstream.streaming.replay import backlog
from tillstream.warehouse import Warehouse

# Default run date for jobs. Only days before it are considered closed.
RUN_DATE = date(2020, 3, 1)

# The unpartitioned window only sees the aggregated report, which has one row per page and action.
PAGE_ACTIVITY_SQL = """
    SELECT page, action, count(*) AS events, count(DISTINCT user_id) AS users,
           row_number() OVER (ORDER BY page, action NULLS LAST) AS sort_position
    FROM log_history
    WHERE page LIKE :pattern
    GROUP BY page, action
    ORDER BY sort_position
"""

# Model changes used by the release scenarios: promotion, rollback and forward-only change.
_ITEM_AUDIT = {"item_id_non_negative": "item_id < 0"}
DISTINCT_ROWS_MODEL = UserModel(
    "incremental_model",
    "by_day",
    "SELECT DISTINCT id, item_id, event_date FROM seed_model WHERE event_date BETWEEN :start_date AND :end_date",
    day_column="event_date",
    forbid=_ITEM_AUDIT,
)
VALID_ITEMS_MODEL = replace(
    DISTINCT_ROWS_MODEL, sql=f"{DISTINCT_ROWS_MODEL.sql} AND item_id > 0"
)
ITEM_DAY_DEDUP_MODEL = replace(
    DISTINCT_ROWS_MODEL,
    sql=f"SELECT min(id) AS id, item_id, event_date FROM ({VALID_ITEMS_MODEL.sql}) GROUP BY ALL",
)
ORDERS_PER_ITEM_MODEL = UserModel(
    "full_model",
    "full",
    """SELECT item_id, count(DISTINCT id) AS num_orders, min(event_date) AS first_event_date
       FROM incremental_model GROUP BY item_id""",
    grain=("item_id",),
    forbid=_ITEM_AUDIT,
)
LIST_PRICE_MODEL = UserModel(
    "incremental_model",
    "by_day",
    """SELECT id, item_id, event_date, price AS list_price
       FROM seed_model LEFT JOIN product_prices ON product_id = item_id
       WHERE event_date BETWEEN :start_date AND :end_date""",
    day_column="event_date",
)


def seed_csv_load(spark: SparkSession, exports: str) -> DataFrame:
    """Load the CSV seed using its declared schema, and return the parse result for each data line.

    Valid rows overwrite the seed table. Malformed lines go to a rejects table with their raw text, and appear in the
    result with null values and `is_good` set to false.
    """
    parsed_df = ModelChain(Warehouse.scratch(spark)).load_seed(
        read_export(spark, exports, "model_csv_lines")
    )
    return parsed_df.drop("line")


def model_chain_build(
    spark: SparkSession, exports: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the whole chain from scratch: the seed, the daily incremental model and the per-item full model.

    The incremental model covers every day from its start date through the day before `run_date`. Returns the full
    model candidate; `published` indicates whether it passed the audit for negative item ids.
    """
    return _with_published_flag(_create_seeded_chain(spark, exports).restate(run_date))


def model_scheduled_run(
    spark: SparkSession, exports: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the scheduled job: process only the closed days missing from the ledger, then rebuild the full model.

    Processed days are not recomputed even if stale, which keeps frequent runs cheap. Returns the full model
    candidate with a `published` flag.
    """
    chain = _create_seeded_chain(spark, exports, "model_rows", "model_intervals")
    return _with_published_flag(chain.run(run_date))


def model_nightly_restate(
    spark: SparkSession, exports: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly restatement: recompute all closed days from the current CSV, then rebuild the full model.

    This picks up corrections that the scheduled run misses, and clears days that no longer have rows. Each item
    includes `num_orders_before`, its order count before the restatement.
    """
    chain = _create_seeded_chain(spark, exports, "model_rows", "model_intervals")
    previous_df = models.count_orders_per_item(
        read_export(spark, exports, "model_rows")
    )
    previous_counts_df = previous_df.select(
        "item_id", col("num_orders").alias("num_orders_before")
    )
    build = chain.restate(run_date)
    comparison_df = join_null_safe(
        build.candidate, previous_counts_df, ["item_id"], "left"
    )
    return comparison_df.withColumn("published", lit(build.published))


def model_range_backfill(
    spark: SparkSession,
    exports: str,
    first: date = date(2019, 12, 30),
    last: date = date(2020, 2, 14),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Backfill an empty incremental model from `first` through `last`, and return it.

    Days before the model's start date and days on or after `run_date` are skipped. The backfill is idempotent, and
    splitting it into smaller ranges produces the same table.
    """
    chain = _create_seeded_chain(spark, exports)
    chain.backfill(run_date, first, last)
    return chain.incremental.read()


def model_range_restate(
    spark: SparkSession,
    exports: str,
    first: date = date(2020, 1, 1),
    last: date = date(2020, 1, 5),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Restate the stored incremental model from `first` through `last`, then rebuild the full model.

    The incremental step does not read or rewrite other partitions. Returns the incremental model's distinct rows,
    with their occurrence count in `copies`.
    """
    chain = _create_seeded_chain(spark, exports, "model_rows")
    chain.restate(run_date, first, last)
    return count_row_occurrences(chain.incremental.read())


def model_missing_intervals(
    spark: SparkSession, exports: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List each model's intervals of closed but unprocessed days, with their pending source row counts.

    The ledger is the source of truth: a day that it covers counts as processed even if it has no rows.
    """
    completed_df = read_export(spark, exports, "model_intervals")
    model_names_df = completed_df.select("model_name").distinct()
    return ledger.build_backlog_report(
        completed_df,
        model_names_df,
        _read_seed(spark, exports),
        MODEL_START,
        run_date - utc.DAY,
    )


def full_model_rebuild(spark: SparkSession, exports: str) -> DataFrame:
    """Rebuild the full model from only the stored incremental model, skipping audits.

    Returns each item's exact distinct order count and first event date. Null item ids form their own group.
    """
    chain = ModelChain(Warehouse.scratch(spark))
    chain.warehouse.adopt(exports, "model_rows")
    chain.rebuild_full_unaudited()
    return chain.full.read()


def model_audit_gate(
    spark: SparkSession, exports: str, run_date: date = date(2020, 3, 6)
) -> DataFrame:
    """Stage and audit a new full model, and return the version visible to readers afterwards.

    Readers see the entire `new` version if no item id is negative, and the entire `old` version otherwise. Violating
    rows are stored for inspection, never silently filtered out.
    """
    warehouse = Warehouse.scratch(spark)
    full_table = warehouse.table(tables.FULL_MODEL)
    full_table.replace(
        models.count_orders_per_item(read_export(spark, exports, "model_rows"))
    )
    candidate_df = models.count_orders_per_item(
        _compute_incremental_rows(spark, exports, run_date)
    )
    build = write_audit_publish(warehouse, models.FULL, candidate_df)
    return full_table.read().withColumn(
        "version", lit("new" if build.published else "old")
    )


def staff_model_audits(spark: SparkSession, exports: str) -> DataFrame:
    """Rebuild the staff model with its blocking audits, and return the violating rows.

    Salaries must be non-negative, ids and names non-null, and ids unique. All three audits always run, so a single
    attempt reports every violation. An empty result means the model was published.
    """
    staff_df = read_export(spark, exports, "staff_salaries")
    return write_audit_publish(
        Warehouse.scratch(spark), models.STAFF, staff_df
    ).offenders


def audit_negative_item_ids(spark: SparkSession, exports: str) -> DataFrame:
    """Run the item audit on demand against each model in the chain, to trace where invalid item ids originate.

    Returns each model's negative item ids with their row count and date range, and logs each audit result.
    """
    incremental_df = read_export(spark, exports, "model_rows")
    full_df = models.count_orders_per_item(incremental_df).withColumnRenamed(
        "first_event_date", "event_date"
    )
    return models.audit_items(
        {
            "seed": _read_seed(spark, exports),
            "incremental": incremental_df,
            "full": full_df,
        }
    )


def audit_model_grain(spark: SparkSession, exports: str) -> DataFrame:
    """Find the (id, date) keys that violate the grain of the seed and incremental models.

    `item_ids` distinguishes exact duplicates, which share one item id, from conflicting records.
    """
    model_dfs = {
        "seed": _read_seed(spark, exports),
        "incremental": read_export(spark, exports, "model_rows"),
    }
    duplicates_df = models.audit_grain(model_dfs, models.INCREMENTAL.grain)
    return duplicates_df.withColumnRenamed("variants", "item_ids")


def model_row_diff(
    spark: SparkSession, exports: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Diff the stored incremental model against a fresh development build by key.

    Each (id, date) key that differs is labelled `added`, `removed` or `changed`. Keys may not be unique, so their
    rows are compared as multisets.
    """
    prod_df = read_export(spark, exports, "model_rows")
    dev_df = _compute_incremental_rows(spark, exports, run_date)
    return row_diff(prod_df, dev_df, models.INCREMENTAL.grain)


def model_version_diff_summary(
    spark: SparkSession, exports: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarise the column-level differences between a changed full model and production before promotion.

    The development version is built from the current CSV and adds `last_event_date`.
    """
    prod_df = models.count_orders_per_item(read_export(spark, exports, "model_rows"))
    dev_df = models.count_orders_per_item(
        _compute_incremental_rows(spark, exports, run_date),
        last_event_date=F.max("event_date"),
    )
    return column_diff(prod_df, dev_df, models.FULL.grain)


def model_environment_promote(
    spark: SparkSession, exports: str, last: date = date(2020, 3, 5)
) -> DataFrame:
    """Build two changes to the incremental model in development, and promote each only if its audits pass.

    The first deduplicates rows, and the second also keeps only positive item ids. For each `attempt`, the result has
    the proposed `change` to every item in the full model, and that item's values in production afterwards.
    """
    production = Warehouse.scratch(spark)
    dev_root = new_work_folder(spark, "development")
    production.adopt(exports, "model_rows")
    ModelChain(production).rebuild_full_unaudited()
    sources = {"seed_model": partial(_read_seed, spark, exports)}
    attempt_dfs = []
    for attempt, changed_model in enumerate(
        [DISTINCT_ROWS_MODEL, VALID_ITEMS_MODEL], 1
    ):
        candidate = PromotionCandidate.build(
            production,
            dev_root,
            [changed_model, ORDERS_PER_ITEM_MODEL],
            MODEL_START,
            last,
            sources,
        )
        previous_items_df = production.read("full_model").select("item_id")
        diff_df = candidate.diff(ORDERS_PER_ITEM_MODEL)
        promoted = not candidate.promote()
        row_counts_df = (
            production.read("incremental_model")
            .groupBy("item_id")
            .agg(count("*").alias("stored_rows"))
        )
        items_df = union_all(
            previous_items_df,
            diff_df.select("item_id", "change"),
            production.read("full_model"),
            row_counts_df,
        )
        summary_df = items_df.groupBy("item_id").agg(
            coalesce(F.max("change"), lit("same")).alias("change"),
            lit(promoted).alias("promoted"),
            *(
                F.max(name).alias(name)
                for name in ("num_orders", "first_event_date", "stored_rows")
            ),
        )
        attempt_dfs.append(summary_df.select(lit(attempt).alias("attempt"), "*"))
    return union_all(*attempt_dfs)


def model_promotion_rollback(
    spark: SparkSession, exports: str, last: date = date(2020, 3, 5)
) -> DataFrame:
    """Promote two changes to the incremental model, then roll them back one at a time without rebuilding.

    The second passes its audits but loses orders because it deduplicates by item and day. Returns production's full
    model after 0, 1 and 2 `rollbacks`, with each item's row count in the incremental model as `stored_rows`.
    """
    production = Warehouse.scratch(spark)
    dev_root = new_work_folder(spark, "development")
    production.adopt(exports, "model_rows")
    ModelChain(production).rebuild_full_unaudited()
    sources = {"seed_model": partial(_read_seed, spark, exports)}
    snapshots = []
    for changed_model in (VALID_ITEMS_MODEL, ITEM_DAY_DEDUP_MODEL):
        PromotionCandidate.build(
            production,
            dev_root,
            [changed_model, ORDERS_PER_ITEM_MODEL],
            MODEL_START,
            last,
            sources,
        ).promote()
    while not snapshots or production.roll_back():
        row_counts_df = (
            production.read("incremental_model")
            .groupBy("item_id")
            .agg(count("*").alias("stored_rows"))
        )
        items_df = join_null_safe(
            production.read("full_model"), row_counts_df, ["item_id"], "left"
        )
        snapshots.append(items_df.select(lit(len(snapshots)).alias("rollbacks"), "*"))
    return union_all(*snapshots)


def model_forward_only_change(
    spark: SparkSession,
    exports: str,
    first: date = date(2020, 2, 21),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Add each item's `list_price` to the stored incremental model from `first` onwards, preserving history.

    Earlier partitions are not rewritten and return null for the new column. Returns the table's distinct rows, with
    their occurrence count in `copies`.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(exports, "model_rows")
    sources = {
        **get_table_readers(spark, exports),
        "seed_model": partial(_read_seed, spark, exports),
    }
    apply_forward_only_change(warehouse, LIST_PRICE_MODEL, first, run_date, sources)
    return count_row_occurrences(warehouse.read(LIST_PRICE_MODEL.name))


def custom_sql_models_run(spark: SparkSession, exports: str) -> DataFrame:
    """Run user-defined seed, by-day and full models three times over overlapping date ranges.

    The models are defined in `status_models.toml`. The third run removes the by-day model's null status filter, so
    its audit blocks the run. Returns the stored full model with the number of `blocked_runs`.
    """
    warehouse = Warehouse.scratch(spark)
    sources = get_table_readers(spark, exports)
    seed_model, daily_model, totals_model = _load_status_models()
    unfiltered_model = replace(
        daily_model, sql=daily_model.sql.replace(" AND status IS NOT NULL", "")
    )
    runs = [
        (daily_model, date(2026, 3, 2), date(2026, 3, 29)),
        (daily_model, date(2026, 3, 23), date(2026, 4, 12)),
        (unfiltered_model, date(2026, 4, 6), date(2026, 4, 13)),
    ]
    blocked_runs = sum(
        bool(run_models(warehouse, [seed_model, model, totals_model], *bounds, sources))
        for model, *bounds in runs
    )
    return warehouse.read(totals_model.name).withColumn(
        "blocked_runs", lit(blocked_runs)
    )


def custom_models_scheduled_run(spark: SparkSession, exports: str) -> DataFrame:
    """Refresh user-defined models incrementally, building only due days plus a two-day lookback for late data.

    The models are defined in `status_models.toml` and start on 2 March 2026. They run on 30 March, again on the same
    day (a no-op), and on 14 April. Returns the stored by-day model.
    """
    warehouse = Warehouse.scratch(spark)
    sources = get_table_readers(spark, exports)
    status_models = _load_status_models()
    for run_date in (date(2026, 3, 30), date(2026, 3, 30), date(2026, 4, 14)):
        run_due_days(
            warehouse,
            status_models,
            date(2026, 3, 2),
            run_date,
            lookback=2,
            sources=sources,
        )
    return warehouse.read("daily_status_events")


def payload_renamed_members(spark: SparkSession, exports: str) -> DataFrame:
    """Store each topic's events with values recovered from renamed JSON fields, and list the recovered values.

    Standard decoding silently yields null for keys such as `userId` or `Amount`. A key counts as renamed if it differs
    from the declared name only in ASCII case or underscores. Non-null decoded values are never overwritten.
    """
    warehouse = Warehouse.scratch(spark)

    def recover_topic_fields(topic: Topic) -> DataFrame:
        table = warehouse.table(tables.RECOVERED_EVENTS[topic])
        table.replace(
            recover_renamed_fields(read_decoded(spark, exports, topic), topic)
        )
        return list_recovered_fields(table.read(), topic)

    recovered_by_topic = dict(
        zip(
            TOPICS,
            run_concurrently(
                spark, *(partial(recover_topic_fields, topic) for topic in TOPICS)
            ),
        )
    )
    return union_topics(recovered_by_topic.get)


def quarantine_redrive(spark: SparkSession, exports: str) -> DataFrame:
    """Quarantine invalid messages from all topics, then redrive the repairable ones into the valid events tables.

    Renamed fields and quoted integers are repaired; ambiguous messages stay in quarantine. Returns each redriven
    event as stored, with the `reason` it was quarantined.
    """
    streams = backlog(spark, exports)
    await_queries(start_quarantine(streams))
    redrive(streams.warehouse)

    def read_valid_events(topic: Topic) -> DataFrame:
        events_df = streams.table(tables.VALID_EVENTS[topic]).read()
        return events_df.select(
            *POSITION_COLUMNS,
            col(topic.id_column).alias("event_id"),
            "user_id",
            "event_ts",
        )

    return (
        streams.table(tables.REDRIVEN)
        .read()
        .join(union_topics(read_valid_events), ["topic", *POSITION_COLUMNS])
    )


def adhoc_sql_report(
    spark: SparkSession,
    exports: str,
    statement: str = PAGE_ACTIVITY_SQL,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query with bound `parameters` against the exported tables, referenced by name.

    The default query is a sorted report of event and user counts per page and action, for pages starting with "c".
    """
    parameters = {"pattern": "c%"} if parameters is None else parameters
    return adhoc.run_sql(
        spark, get_table_readers(spark, exports), statement, parameters
    )


def sales_table_compaction(spark: SparkSession, exports: str) -> DataFrame:
    """Deduplicate the sales table into a clean table partitioned by day.

    Keeps the row with the lowest broker position for each `sale_id`, with its occurrence count in `copies`. Rows
    with a null id go to a separate table.
    """
    warehouse = Warehouse.scratch(spark)
    sales.compact_sales(warehouse, read_export(spark, exports, "sale_history"))
    return warehouse.table(tables.CLEAN_SALES).read()


def daily_sales_incremental(spark: SparkSession, exports: str) -> DataFrame:
    """Build the daily sales model, ingest the sales topic, and refresh only the affected partitions.

    A late-arriving sale can affect a partition of any age. Returns sales, buyers and revenue per day and product,
    with a `recomputed` flag marking the refreshed days.
    """
    warehouse = Warehouse.scratch(spark)
    sales.compact_sales(warehouse, read_export(spark, exports, "sale_history"))
    sales.build_daily_sales(warehouse)
    affected_days = sales.refresh_daily_sales(
        warehouse, read_decoded(spark, exports, SALES)
    )
    return (
        warehouse.table(tables.DAILY_SALES)
        .read()
        .withColumn("recomputed", col("sale_date").isin(affected_days))
    )


def log_metrics_backfill(
    spark: SparkSession,
    exports: str,
    first: date = date(2026, 3, 2),
    last: date = date(2026, 4, 12),
) -> DataFrame:
    """Backfill the stored per-minute counts for `first` through `last` from the archived logs.

    This recovers events that the stream dropped as late or lost along with its state. Other days are unchanged.
    Returns the whole table.
    """
    warehouse = Warehouse.scratch(spark)
    metrics_table = warehouse.adopt(exports, "metric_history")
    metrics.backfill_metrics(
        warehouse, read_export(spark, exports, "log_history"), first, last
    )
    return metrics_table.read()


def topics_to_daily_report(spark: SparkSession, exports: str) -> DataFrame:
    """Run the end-to-end pipeline: ingest three topics into tables and build an audited daily report from them.

    Events are deduplicated by id, keeping the first message. The report covers log events, sales, revenue, new orders
    and active users, and is published only if it has no duplicate days.
    """
    streams = backlog(spark, exports)
    run_daily_report(streams)
    return streams.table(tables.DAILY_REPORT).read()


def order_status_periods(spark: SparkSession, exports: str) -> DataFrame:
    """Store and return each order item's status history as validity periods (SCD Type 2).

    An item's periods are contiguous and the last is open-ended, so a point-in-time status lookup is a simple
    filter.
    """
    warehouse = Warehouse.scratch(spark)
    orders.build_status_periods(warehouse, read_export(spark, exports, "order_history"))
    return warehouse.table(tables.STATUS_PERIODS).read()


def _create_seeded_chain(spark: SparkSession, exports: str, *stored: str) -> ModelChain:
    """Create a chain in a scratch warehouse, load its CSV seed, and import the exported tables named in `stored`."""
    chain = ModelChain(Warehouse.scratch(spark))
    load_seed = partial(chain.load_seed, read_export(spark, exports, "model_csv_lines"))
    run_concurrently(
        spark,
        load_seed,
        *(partial(chain.warehouse.adopt, exports, name) for name in stored),
    )
    return chain


def _load_status_models() -> list[UserModel]:
    return parse_models(
        files("tillstream.plans").joinpath("status_models.toml").read_text()
    )


def _read_seed(spark: SparkSession, exports: str) -> DataFrame:
    return models.parse_seed_rows(read_export(spark, exports, "model_csv_lines"))


def _compute_incremental_rows(
    spark: SparkSession, exports: str, run_date: date
) -> DataFrame:
    """Return the rows that a fresh build of the incremental model would contain."""
    return _read_seed(spark, exports).where(
        col("event_date").between(MODEL_START, run_date - utc.DAY)
    )


def _with_published_flag(build: BuildResult) -> DataFrame:
    return build.candidate.withColumn("published", lit(build.published))
