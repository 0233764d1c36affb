"""The model chain: a CSV seed, a daily incremental model built from it, and an audited per-item full model."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream import tables
from tillstream.functions import utc
from tillstream.operators.unions import union_all
from tillstream.plans.ledger import (
    collapse_days_to_intervals,
    build_backlog_report,
    get_ledger_table,
    find_missing_days,
)
from tillstream.plans.models import FULL, SEED_COLUMNS, count_orders_per_item
from tillstream.plans.publish import BuildResult, write_audit_publish
from tillstream.session import run_concurrently
from tillstream.sinks.manifest import Batch
from tillstream.sinks.table import collect_distinct_days
from tillstream.sources.seeds import parse_lines
from tillstream.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_START = date(2020, 1, 1)


class ModelChain:
    """Builds the model chain in one warehouse, only for days from `start` through the day before the run date.

    Every step is atomic and idempotent, and a day is recorded in the ledger only after its rows are
    committed. A run interrupted at any point is therefore completed by the next one.
    """

    def __init__(self, warehouse: Warehouse, start: date = MODEL_START):
        self.warehouse = warehouse
        self.start = start
        self.seed = warehouse.table(tables.SEED_MODEL)
        self.incremental = warehouse.table(tables.INCREMENTAL_MODEL)
        self.full = warehouse.table(tables.FULL_MODEL)
        self.ledger = get_ledger_table(warehouse, tables.INCREMENTAL_MODEL.name)

    def load_seed(self, lines: DataFrame) -> DataFrame:
        """Overwrite the seed with the valid `lines`, quarantine the invalid ones, and return all parsed rows."""
        parsed = parse_lines(lines, SEED_COLUMNS)
        # Both writes parse the lines, which has proved cheaper than caching the parsed rows.
        run_concurrently(
            self.warehouse.spark,
            lambda: self.seed.replace(parsed.where("is_good")),
            lambda: self.warehouse.table(tables.SEED_BAD_LINES).replace(
                parsed.where("NOT is_good")
            ),
        )
        return parsed

    def run(self, run_date: date) -> BuildResult:
        """Run the scheduled build: process missing days before `run_date`, then refresh the full model."""
        first_day, last_day = self._buildable(run_date)
        self._compute(
            [
                date.fromisoformat(day)
                for day in collect_distinct_days(
                    self._missing(first_day, last_day), "day"
                )
            ]
        )
        return self.publish_full()

    def backfill(
        self,
        run_date: date,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> None:
        """Process `first_day` through `last_day` (all days by default), including days already completed."""
        self._compute(utc.date_range(*self._buildable(run_date, first_day, last_day)))

    def restate(
        self,
        run_date: date,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> BuildResult:
        """Recompute a date range of the incremental model, then refresh the downstream full model."""
        self.backfill(run_date, first_day, last_day)
        return self.publish_full()

    def backlog(self, run_date: date) -> DataFrame:
        """Return the incremental model's missing intervals before `run_date`, with their pending seed row counts."""
        first_day, last_day = self._buildable(run_date)
        return build_backlog_report(
            self.ledger.read(),
            self._incremental_name(),
            self.seed.read(),
            first_day,
            last_day,
        )

    def publish_full(self, force: bool = False) -> BuildResult:
        """Rebuild the full model and publish it if its audit passes. Skip if up to date, unless `force` is set."""
        # A promoted model gets a new directory, where version numbers restart at 1.
        source_batch = Batch(self.incremental.path, self.incremental.manifest().number)
        if self.full.manifest().has(source_batch) and not force:
            return BuildResult(
                self.full.read(),
                self.warehouse.table(tables.AUDIT_VIOLATIONS[self.full.spec]).read(),
                (),
            )
        order_counts = count_orders_per_item(self.incremental.read())
        return write_audit_publish(self.warehouse, FULL, order_counts, source_batch)

    def rebuild_full_unaudited(self) -> None:
        """Rebuild the full model from the stored incremental model without running its audit."""
        self.full.replace(
            count_orders_per_item(self.warehouse.read("incremental_model"))
        )

    def _buildable(
        self,
        run_date: date,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> tuple[date, date]:
        yesterday = run_date - utc.DAY
        return max(first_day or self.start, self.start), min(
            last_day or yesterday, yesterday
        )

    def _incremental_name(self) -> DataFrame:
        return self.warehouse.spark.sql(
            "SELECT :name AS model_name", {"name": self.incremental.spec.name}
        )

    def _missing(self, first_day: date, last_day: date) -> DataFrame:
        return find_missing_days(
            self.ledger.read(), self._incremental_name(), first_day, last_day
        )

    def _compute(self, days: list[date]) -> None:
        """Overwrite all `days` in a single job and mark them completed. `days` must be in ascending order."""
        log.info("%s: %d days to compute", self.incremental.spec.name, len(days))
        if days:
            seed_df = self.seed.read().where(col("event_date").isin(days))
            completed = union_all(
                self.ledger.read(),
                collapse_days_to_intervals(self._missing(days[0], days[-1])),
            ).coalesce(1)
            writes = partial(self.incremental.draft_days, seed_df, days), partial(
                self.ledger.draft, completed
            )
            for draft in run_concurrently(self.warehouse.spark, *writes):
                draft.publish()
