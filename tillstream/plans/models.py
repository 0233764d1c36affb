"""Model definitions: transformations, grains and audits."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tillstream import tables
from tillstream.operators import audits
from tillstream.operators.audits import Audit
from tillstream.operators.unions import union_with_label
from tillstream.session import materialize
from tillstream.sinks.table import TableSpec
from tillstream.sources.seeds import parse_lines

log = logging.getLogger(__name__)

SEED_COLUMNS = {"id": "bigint", "item_id": "bigint", "event_date": "date"}


@dataclass(frozen=True)
class Model:
    """A stored model. `grain` should uniquely identify a row, and any failure in `audits` blocks publishing."""

    table: TableSpec
    grain: tuple[str, ...]
    audits: tuple[Audit, ...] = ()

    @property
    def name(self) -> str:
        return self.table.name


ITEM_AUDIT = audits.non_negative("item_id")

SEED = Model(tables.SEED_MODEL, grain=("id", "event_date"))
INCREMENTAL = Model(tables.INCREMENTAL_MODEL, grain=("id", "event_date"))
FULL = Model(tables.FULL_MODEL, grain=("item_id",), audits=(ITEM_AUDIT,))
STAFF = Model(
    tables.STAFF_MODEL,
    grain=("id",),
    audits=(
        audits.non_negative("salary"),
        audits.not_null("id", "name"),
        audits.unique_values("id"),
    ),
)
DAILY_SALES = Model(tables.DAILY_SALES, grain=("sale_date", "product_id"))
DAILY_REPORT = Model(
    tables.DAILY_REPORT,
    grain=("report_date",),
    audits=(audits.not_null("report_date"), audits.unique_values("report_date")),
)
MODELS_BY_NAME = {
    model.name: model
    for model in (SEED, INCREMENTAL, FULL, STAFF, DAILY_SALES, DAILY_REPORT)
}


def parse_seed_rows(lines: DataFrame) -> DataFrame:
    """Parse the CSV export and return its valid rows, including duplicates."""
    return parse_lines(lines, SEED_COLUMNS).where("is_good").select(*SEED_COLUMNS)


def count_orders_per_item(df: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Compute the full model: distinct order count, first event date and any `extra_aggregates` per item."""
    return df.groupBy("item_id").agg(
        count_distinct("id").alias("num_orders"),
        F.min("event_date").alias("first_event_date"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )


def audit_model(
    model_name: str, df: DataFrame, selected_audits: Sequence[Audit]
) -> DataFrame:
    """Run `selected_audits` on demand against a model's rows, log each result and return the violations."""
    violations = materialize(audits.run_audits(df, selected_audits))
    failed_audits = audits.get_failed_audits(violations)
    for audit in selected_audits:
        _log_verdict(model_name, audit, passed=audit.name not in failed_audits)
    return violations


def audit_items(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run the item audit on `models`, log each result and summarize the violations by model and item.

    Each model must have an `event_date` column.
    """
    violations = union_with_label(
        "model", {name: ITEM_AUDIT.find(df) for name, df in models.items()}
    )
    summary = materialize(
        violations.groupBy("model", "item_id").agg(
            count("*").alias("bad_rows"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )
    failed_models = {row.model for row in summary.select("model").distinct().collect()}
    for name in models:
        _log_verdict(name, ITEM_AUDIT, passed=name not in failed_models)
    return summary


def audit_grain(models: Mapping[str, DataFrame], grain: tuple[str, ...]) -> DataFrame:
    """Find duplicate `grain` values within each model."""
    return audits.find_duplicate_keys(
        union_with_label("model", models), ["model", *grain]
    )


def _log_verdict(model_name: str, audit: Audit, passed: bool) -> None:
    log.info(
        "%s: audit %s %s", model_name, audit.name, "passed" if passed else "failed"
    )
