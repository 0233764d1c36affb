"""User-defined models: CSV seeds and SQL queries, materialized in full or by day with blocking audits.

Models run in the order given, and their SQL is parsed only by Spark. See `status_models.toml` in this package
for a complete example.
"""

from __future__ import annotations

import logging
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, split

from tillstream.functions import utc
from tillstream.operators import audits
from tillstream.operators.unions import union_all
from tillstream.plans.adhoc import run_sql
from tillstream.plans.ledger import (
    collapse_days_to_intervals,
    finished_days,
    get_ledger_table,
    find_missing_days,
)
from tillstream.session import temporary_settings
from tillstream.sinks.table import TableSpec, collect_distinct_days, build_schema
from tillstream.sources.exports import TableReaders
from tillstream.sources.seeds import parse_lines, read_lines
from tillstream.warehouse import Warehouse

log = logging.getLogger(__name__)

_REQUIRED_FIELDS_BY_KIND = {
    "seed": ("columns",),
    "full": ("sql",),
    "by_day": ("sql", "day_column"),
}


@dataclass(frozen=True)
class UserModel:
    """A user-defined model. Its `kind` is one of:

    - `seed`: the CSV file at `path`, or the inline text in `csv`, parsed with the schema in `columns`;
    - `full`: the result of `sql`, rebuilt on every run;
    - `by_day`: the result of `sql` for the run's `:start_date` and `:end_date`, which overwrites the `day_column`
      partitions in that range. Rows outside the range are dropped.

    Audits check that `grain` is unique, `not_null` columns have no nulls, and no row matches a condition in `forbid`.
    """

    name: str
    kind: str
    sql: str = ""
    day_column: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    path: str | None = None
    csv: str = ""
    grain: Sequence[str] = ()
    not_null: Sequence[str] = ()
    forbid: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not (
            self.name.isidentifier() and self.name.islower() and self.name[0].isalpha()
        ):
            raise ValueError(
                f"A model's name must be a lower-case identifier, unlike {self.name!r}"
            )
        if self.kind not in _REQUIRED_FIELDS_BY_KIND:
            raise ValueError(
                f"The kind of {self.name} must be one of {', '.join(_REQUIRED_FIELDS_BY_KIND)}"
            )
        if missing := [
            name
            for name in _REQUIRED_FIELDS_BY_KIND[self.kind]
            if not getattr(self, name)
        ]:
            raise ValueError(
                f"The {self.kind} model {self.name} needs {' and '.join(missing)}"
            )

    @property
    def audits(self) -> list[audits.Audit]:
        return [
            *([audits.unique_grain(*self.grain)] if self.grain else []),
            *([audits.not_null(*self.not_null)] if self.not_null else []),
            *(
                audits.forbid(name, condition)
                for name, condition in self.forbid.items()
            ),
        ]


def parse_models(toml_text: str) -> list[UserModel]:
    """Parse model definitions from a TOML document with one table per model."""
    return [
        UserModel(name, **settings)
        for name, settings in tomllib.loads(toml_text).items()
    ]


def run_models(
    warehouse: Warehouse,
    models: Sequence[UserModel],
    start_date: date,
    end_date: date,
    sources: TableReaders | None = None,
) -> list[str]:
    """Build `models` from `start_date` through `end_date`, and return the failed audits as `model.audit`.

    A model can reference `sources`, warehouse tables and earlier models by name. All models are staged and audited
    before any is published, so a blocked run only changes the `<model>_offenders` tables. If a run fails while
    publishing, rerun it to finish.
    """
    readers = {**(sources or {}), **warehouse.readers()}
    drafts = []
    failed_audits = []
    for model in models:
        model_df = _rows(warehouse.spark, model, readers, start_date, end_date)
        is_incremental = model.kind == "by_day"
        spec = TableSpec(
            model.name,
            build_schema(dict(model_df.dtypes)),
            model.day_column if is_incremental else None,
        )
        table = warehouse.table(spec)
        drafts.append(
            table.draft_days(model_df, utc.date_range(start_date, end_date))
            if is_incremental
            else table.draft(model_df)
        )
        readers[model.name] = drafts[-1].read
        if model.audits:
            staged_df = drafts[-1].read()
            # Other partitions have already passed; re-audit them only if the grain's keys can collide across days.
            if is_incremental and (model.day_column in model.grain or not model.grain):
                staged_df = staged_df.where(
                    col(model.day_column).between(start_date, end_date)
                )
            failed_audits += _run_model_audits(warehouse, model, staged_df)
    if failed_audits:
        log.warning(
            "The run from %s to %s is blocked by %s",
            start_date,
            end_date,
            ", ".join(failed_audits),
        )
    else:
        for draft in drafts:
            draft.publish()
    return failed_audits


def run_due_days(
    warehouse: Warehouse,
    models: Sequence[UserModel],
    start_date: date,
    run_date: date,
    lookback: int = 0,
    sources: TableReaders | None = None,
) -> list[str]:
    """Run a scheduled `run_models` over the range spanning all closed days that any by-day model has not processed.

    The preceding `lookback` days are reprocessed to pick up late data, going no earlier than `start_date`. Days are
    marked as processed only after all models are published, so the next run catches up after a blocked or failed
    one. This is a no-op if no days are due.
    """
    incremental_names = [model.name for model in models if model.kind == "by_day"]
    if not incremental_names or lookback < 0:
        raise ValueError(
            "A recurring run needs a by-day model, and a look-back of no less than 0 days"
        )
    completed_df = union_all(
        *(finished_days(warehouse, name) for name in incremental_names)
    )
    model_names_df = warehouse.spark.range(0, 1, 1, 1).select(
        explode(lit(incremental_names)).alias("model_name")
    )
    missing_df = find_missing_days(
        completed_df, model_names_df, start_date, run_date - utc.DAY
    )
    due_days = [
        date.fromisoformat(day) for day in collect_distinct_days(missing_df, "day")
    ]
    if not due_days:
        return []
    failed_audits = run_models(
        warehouse,
        models,
        max(start_date, due_days[0] - lookback * utc.DAY),
        due_days[-1],
        sources,
    )
    if not failed_audits:
        for name in incremental_names:
            get_ledger_table(warehouse, name).append(
                collapse_days_to_intervals(missing_df.where(col("model_name") == name))
            )
    return failed_audits


def apply_forward_only_change(
    warehouse: Warehouse,
    model: UserModel,
    start_date: date,
    run_date: date,
    sources: TableReaders | None = None,
) -> list[str]:
    """Apply a changed by-day model from `start_date` through the day before `run_date`, without rebuilding history.

    Earlier partitions are not rewritten and return null for any added columns.
    """
    if model.kind != "by_day":
        raise ValueError(f"{model.name} has no days, so a change always rebuilds it")
    return run_models(warehouse, [model], start_date, run_date - utc.DAY, sources)


def _rows(
    spark: SparkSession,
    model: UserModel,
    readers: TableReaders,
    start_date: date,
    end_date: date,
) -> DataFrame:
    if model.kind == "seed":
        return _read_seed_rows(spark, model)
    with temporary_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        df = run_sql(
            spark, readers, model.sql, {"start_date": start_date, "end_date": end_date}
        )
    if model.kind == "full":
        return df
    if dict(df.dtypes).get(model.day_column) != "date":
        raise ValueError(f"{model.name} must return {model.day_column} as a date")
    return df.where(col(model.day_column).between(start_date, end_date))


def _read_seed_rows(spark: SparkSession, model: UserModel) -> DataFrame:
    inline_lines = explode(split(lit(model.csv), r"\r?\n")).alias("line")
    lines_df = (
        read_lines(spark, model.path)
        if model.path
        else spark.range(0, 1, 1, 1).select(inline_lines)
    )
    parsed_df = parse_lines(lines_df.select("line"), model.columns)
    if invalid_row := parsed_df.where("NOT is_good").select("line").first():
        raise ValueError(
            f"The seed {model.name} has a line that doesn't fit its columns: {invalid_row.line!r}"
        )
    return parsed_df.select(*model.columns)


def _run_model_audits(
    warehouse: Warehouse, model: UserModel, df: DataFrame
) -> list[str]:
    violations_df = audits.run_audits(df, model.audits)
    violations_table = warehouse.table(
        TableSpec(f"{model.name}_offenders", build_schema(dict(violations_df.dtypes)))
    )
    violations_table.replace(violations_df)
    return [
        f"{model.name}.{name}"
        for name in audits.get_failed_audits(violations_table.read())
    ]
