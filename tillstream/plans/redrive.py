"""Redrive quarantined messages that can be repaired unambiguously.

Two defects can be repaired losslessly: a renamed JSON field and an integer sent as a string of digits. The
quarantine table itself is never modified; the `redriven` table tracks which messages have been redriven.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    schema_of_variant,
    try_variant_get,
    when,
)

from tillstream import tables
from tillstream.functions import parsing
from tillstream.operators.pruning import build_key_range_filter
from tillstream.operators.unions import union_all
from tillstream.session import materialize, run_concurrently
from tillstream.sources.renames import recover_renamed_fields
from tillstream.sources.topics import (
    POSITION_COLUMNS,
    TOPICS,
    Field,
    Topic,
    decode,
    classify_field_defect,
)
from tillstream.warehouse import Warehouse

_WELL_FORMED_DEFECTS = ("bad_field", "no_id")


def repair_events(messages_df: DataFrame, topic: Topic) -> DataFrame:
    """Repair well-formed messages, and return those that then have an id and no unparseable fields.

    A quoted integer under the declared field name takes precedence over a renamed field.
    """
    integer_fields = (
        field for field in topic.fields if field.type in ("bigint", "int")
    )
    coerced_columns = {
        field.column: coalesce(field.column, _parse_quoted_integer(field))
        for field in integer_fields
    }
    repaired_df = recover_renamed_fields(
        decode(messages_df, topic).withColumns(coerced_columns), topic
    )
    # Materialize before filtering, or predicate pushdown would repeat the repair expressions for every field.
    return materialize(
        repaired_df.withColumn("defect", classify_field_defect(topic))
    ).where(isnull("defect"))


def read_unreleased_messages(warehouse: Warehouse) -> DataFrame:
    """Return the quarantined messages that have not been redriven."""
    quarantine_df, redriven_df = (
        warehouse.table(spec).read() for spec in (tables.QUARANTINE, tables.REDRIVEN)
    )
    return quarantine_df.join(redriven_df, ["topic", *POSITION_COLUMNS], "left_anti")


def redrive(warehouse: Warehouse) -> int:
    """Append every repairable quarantined message to its topic's valid events table, and return the count.

    Safe to run concurrently with the quarantine job, but not with another redrive. Events are written before they
    are marked as redriven, and existing broker positions are skipped, so retrying a failed run creates no duplicates.
    """
    pending_df = read_unreleased_messages(warehouse).where(
        col("reason").isin(*_WELL_FORMED_DEFECTS)
    )

    def redrive_topic(topic: Topic) -> DataFrame:
        valid_table = warehouse.table(tables.VALID_EVENTS[topic])
        messages_df = pending_df.where(col("topic") == topic.name).withColumn(
            "kafka_topic", col("topic")
        )
        events_df = repair_events(messages_df, topic)
        if not events_df.isEmpty():
            # Semi-join first so Spark can broadcast the few repaired events instead of shuffling all stored positions.
            positions_df = valid_table.read(
                where=build_key_range_filter(events_df, "kafka_offset")
            ).select(*POSITION_COLUMNS)
            valid_table.append(
                events_df.join(
                    positions_df.join(events_df, list(POSITION_COLUMNS), "left_semi"),
                    list(POSITION_COLUMNS),
                    "left_anti",
                )
            )
        return events_df.select("topic", *POSITION_COLUMNS, "reason")

    redriven_df = union_all(
        *run_concurrently(
            warehouse.spark, *(partial(redrive_topic, topic) for topic in TOPICS)
        )
    )
    if count := redriven_df.count():
        warehouse.table(tables.REDRIVEN).append(redriven_df)
    return count


def _parse_quoted_integer(field: Field) -> Column:
    parsed_payload = parsing.parse_json_object(parsing.decode_utf8(col("payload")))
    value = try_variant_get(parsed_payload, f"$.{field.member}", "variant")
    string_value = when(schema_of_variant(value) == "STRING", value.try_cast("string"))
    return when(
        string_value.rlike(rf"^{parsing.INTEGER_PATTERN}\z"),
        string_value.try_cast(field.type),
    )
