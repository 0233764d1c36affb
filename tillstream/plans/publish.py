"""Write-audit-publish: a new model version becomes visible to readers only if it passes all its audits."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstream import tables
from tillstream.operators.audits import get_failed_audits, run_audits
from tillstream.plans.models import Model
from tillstream.sinks.manifest import Batch
from tillstream.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildResult:
    """A build's staged rows (`candidate`), audit violations (`offenders`) and failed audit names (`blocked_by`)."""

    candidate: DataFrame
    offenders: DataFrame
    blocked_by: tuple[str, ...]

    @property
    def published(self) -> bool:
        return not self.blocked_by


def write_audit_publish(
    warehouse: Warehouse, model: Model, df: DataFrame, batch: Batch | None = None
) -> BuildResult:
    """Stage `df` as a draft, run every audit on the staged data, and publish it if all pass.

    Violating rows are never filtered out; they are written to the model's audit violations table for inspection.
    """
    draft = warehouse.table(model.table).draft(df, batch)
    candidate_df = draft.read()
    violations_table = warehouse.table(tables.AUDIT_VIOLATIONS[model.table])
    violations_table.replace(run_audits(candidate_df, model.audits))
    violations_df = violations_table.read()
    failed_audits = get_failed_audits(violations_df)
    if failed_audits:
        log.warning(
            "%s not published; blocked by %s", model.name, ", ".join(failed_audits)
        )
    else:
        draft.publish()
        log.info("%s published", model.name)
    return BuildResult(candidate_df, violations_df, failed_audits)
