"""Build changed models in a development environment and promote the resulting tables to production."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from tillstream.operators.audits import get_failed_audits
from tillstream.operators.diff import row_diff
from tillstream.plans.ledger import clip_intervals, finished_days, get_ledger_table
from tillstream.plans.models import audit_model
from tillstream.plans.user_models import UserModel, run_models
from tillstream.sources.exports import TableReaders
from tillstream.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PromotionCandidate:
    """A development build of `models`, stored in `built` and not visible in `production` until promoted."""

    production: Warehouse
    built: Warehouse
    models: Sequence[UserModel]

    @classmethod
    def build(
        cls,
        production: Warehouse,
        dev_root: str,
        models: Sequence[UserModel],
        start_date: date,
        end_date: date,
        sources: TableReaders | None = None,
    ) -> PromotionCandidate:
        """Build a changed model and its downstream models from scratch, reading other tables from production.

        Each build gets a new directory under `dev_root`. Production reads from that directory after promotion, so
        `dev_root` must be on durable storage. The build inherits production's completed intervals only between
        `start_date` and `end_date`; a scheduled run backfills the rest.
        """
        dev_warehouse = Warehouse(
            production.spark, f"{dev_root}/build-{uuid.uuid4().hex[:12]}"
        )
        # Disable audits so that a build that would fail them is still written and can be inspected.
        unaudited_models = [
            replace(model, grain=(), not_null=(), forbid={}) for model in models
        ]
        run_models(
            dev_warehouse,
            unaudited_models,
            start_date,
            end_date,
            {**(sources or {}), **production.readers()},
        )
        for name in (model.name for model in models if model.kind == "by_day"):
            get_ledger_table(dev_warehouse, name).append(
                clip_intervals(finished_days(production, name), start_date, end_date)
            )
        return cls(production, dev_warehouse, models)

    def diff(self, model: UserModel) -> DataFrame:
        """Return the grain keys (or whole rows, if there is no grain) that promotion would add, remove or change."""
        dev_df = self.built.read(model.name)
        prod_df = (
            self.production.read(model.name)
            if model.name in self.production.readers()
            else dev_df.limit(0)
        )
        return row_diff(
            prod_df,
            dev_df,
            model.grain or [name for name in dev_df.columns if name in prod_df.columns],
        )

    def promote(self) -> list[str]:
        """Audit the build and, if every audit passes, atomically switch production to its tables.

        No data is copied or rebuilt. Returns the failed audits that block the promotion, as `model.audit`.
        """
        failed_audits = [
            f"{model.name}.{audit}"
            for model in self.models
            if model.audits
            for audit in get_failed_audits(
                audit_model(model.name, self.built.read(model.name), model.audits)
            )
        ]
        if failed_audits:
            log.warning(
                "%s not promoted; blocked by %s",
                self.built.root,
                ", ".join(failed_audits),
            )
        else:
            self.production.take_over(self.built, [model.name for model in self.models])
        return failed_audits
