"""Recover values that a producer sent under a renamed JSON key, such as `userId` or `Amount`."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    from_json,
    inline,
    isnull,
    lit,
    map_keys,
    schema_of_variant,
    struct,
    to_csv,
    transform,
    translate,
    when,
)

from tillstream.functions import money, parsing
from tillstream.functions.conditions import all_not_null
from tillstream.sources.topics import POSITION_COLUMNS, Field, Topic


def recover_renamed_fields(events: DataFrame, topic: Topic) -> DataFrame:
    """Fill null fields in decoded `events` from JSON keys that differ only in ASCII case or underscores.

    The value must parse under the usual decoding rules. If several keys qualify, the first in sort order is used.
    `recovered_from` holds that key for each field, or null. Only messages with a null field are reparsed.
    """
    json_text = when(~all_not_null(*topic.columns), parsing.decode_utf8(col("payload")))
    # A variant preserves each value's type, but only the raw text distinguishes 3 from 3.0.
    json_maps = struct(
        parsing.parse_json_object(json_text)
        .try_cast("map<string, variant>")
        .alias("_values"),
        from_json(json_text, "map<string, string>").alias("_texts"),
    )
    parsed = events.select("*", inline(array(json_maps)))
    best_matches = struct(
        *(_best_renamed_member(field).alias(field.column) for field in topic.fields)
    )
    matches = col("_found")
    updates = {name: coalesce(name, matches[name]["value"]) for name in topic.columns}
    updates["recovered_from"] = struct(
        *(matches[name]["member"].alias(name) for name in topic.columns)
    )
    return (
        parsed.withColumn("_found", best_matches)
        .withColumns(updates)
        .select(*events.columns, "recovered_from")
    )


def list_recovered_fields(recovered: DataFrame, topic: Topic) -> DataFrame:
    """Return one row per message and recovered field, with the original JSON key and the value as a string."""
    field_structs = (
        struct(
            lit(field.member).alias("field_name"),
            col("recovered_from")[field.column].alias("member_name"),
            _format_recovered_value(field).alias("recovered_value"),
        )
        for field in topic.fields
    )
    return recovered.select(*POSITION_COLUMNS, inline(array(*field_structs))).where(
        all_not_null("member_name")
    )


def _best_renamed_member(field: Field) -> Column:
    """Return the best match as a (`member`, `value`) struct, or null if the field is set or nothing matches."""

    def is_renamed_key(key: Column) -> Column:
        normalized = translate(
            key, string.ascii_uppercase + "_", string.ascii_lowercase
        )
        return (key != field.member) & (normalized == field.member.replace("_", ""))

    def parse_entry(key: Column) -> Column:
        value = _read(col("_values")[key], col("_texts")[key], field)
        return when(
            value.isNotNull(), struct(key.alias("member"), value.alias("value"))
        )

    return when(
        isnull(field.column),
        array_min(
            transform(F.filter(map_keys("_values"), is_renamed_key), parse_entry)
        ),
    )


def _read(variant: Column, raw_text: Column, field: Field) -> Column:
    is_string = schema_of_variant(variant) == "STRING"
    text = variant.try_cast("string")
    if field.type == money.AMOUNT_TYPE:
        return parsing.parse_amount(text)
    if field.type in ("string", "timestamp"):
        return when(
            is_string, text if field.type == "string" else parsing.parse_timestamp(text)
        )
    return when(
        ~is_string & raw_text.rlike(rf"^{parsing.INTEGER_PATTERN}\z"),
        raw_text.try_cast(field.type),
    )


def _format_recovered_value(field: Field) -> Column:
    if field.type != "timestamp":
        return col(field.column).cast("string")
    utc_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
        "timeZone": "UTC",
    }
    return when(
        col("recovered_from")[field.column].isNotNull(),
        to_csv(struct(field.column), utc_options),
    )
