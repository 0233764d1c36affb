"""Definitions of the sales, orders and logs topics, and decoding of their JSON payloads into typed columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    octet_length,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from tillstream.functions import money, parsing
from tillstream.functions.conditions import any_of
from tillstream.operators.unions import union_with_label

MESSAGE_SCHEMA = "kafka_offset bigint, kafka_partition int, kafka_topic string, broker_ts timestamp, payload binary"
BROKER_COLUMNS = ("kafka_offset", "kafka_partition", "kafka_topic")
POSITION_COLUMNS = ("kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("broker_ts", *POSITION_COLUMNS)


@dataclass(frozen=True)
class Field:
    """A field in a topic's payload schema: its JSON key (`member`) and SQL type."""

    member: str
    type: str

    @property
    def column(self) -> str:
        """The name of the decoded column."""
        return "event_ts" if self.member == "timestamp" else self.member


@dataclass(frozen=True)
class Topic:
    """A topic and its payload fields. The first field is the event ID.

    `export` is the name of the exported table that holds the topic's raw messages.
    """

    name: str
    export: str
    fields: tuple[Field, ...]

    @property
    def id_column(self) -> str:
        return self.fields[0].column

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def schema(self) -> str:
        """The DDL schema of the decoded columns."""
        return ", ".join(f"{field.column} {field.type}" for field in self.fields)

    @property
    def stored_schema(self) -> str:
        """The DDL schema of the decoded columns, followed by the Kafka offset, partition and topic."""
        return f"{self.schema}, kafka_offset bigint, kafka_partition int, kafka_topic string"


# Payload schemas used by the shop's producers.
SALES = Topic(
    "sales",
    "sale_messages",
    (
        Field("sale_id", "string"),
        Field("user_id", "bigint"),
        Field("product_id", "bigint"),
        Field("amount", money.AMOUNT_TYPE),
        Field("timestamp", "timestamp"),
    ),
)
ORDERS = Topic(
    "orders",
    "order_messages",
    (
        Field("order_id", "string"),
        Field("order_number", "string"),
        Field("user_id", "bigint"),
        Field("product_id", "bigint"),
        Field("quantity", "int"),
        Field("price", money.AMOUNT_TYPE),
        Field("status", "string"),
        Field("total", money.AMOUNT_TYPE),
        Field("timestamp", "timestamp"),
    ),
)
LOGS = Topic(
    "logs",
    "log_messages",
    (
        Field("log_id", "string"),
        Field("user_id", "bigint"),
        Field("action", "string"),
        Field("page", "string"),
        Field("timestamp", "timestamp"),
    ),
)
TOPICS = (SALES, ORDERS, LOGS)

_CORRUPT_RECORD_COLUMN = "_complaint"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# The JSON parser only extracts these types; the strict parsers convert them. A variant preserves full precision.
_INTERMEDIATE_TYPES = {money.AMOUNT_TYPE: "variant", "timestamp": "string"}


def decode(messages: DataFrame, topic: Topic) -> DataFrame:
    """Add the topic's typed columns and a `defect` column to a batch or streaming DataFrame of messages.

    No message is dropped. If the payload isn't a well-formed JSON object, all decoded columns are null; a missing
    or unparseable field is null without affecting the others. `defect` is null for a valid message and otherwise
    the first match among `empty`, `malformed`, `bad_field` and `no_id`.
    """
    for step in _decoding_steps(topic):
        messages = messages.select("*", step)
    return messages.drop("_json", "_well_formed")


def classify_field_defect(topic: Topic) -> Column:
    """Return `bad_field`, `no_id` or null, given a well-formed `payload` and the current decoded column values."""
    json_text = parsing.decode_utf8(col("payload"))
    has_bad_field = any_of(
        _is_present_but_unparseable(json_text, field) for field in topic.fields
    )
    return when(has_bad_field, "bad_field").when(col(topic.id_column).isNull(), "no_id")


def union_topics(
    read_topic: Callable[[Topic], DataFrame], topics: Iterable[Topic] = TOPICS
) -> DataFrame:
    """Union the DataFrames of several topics and add a `topic` column. Missing columns are filled with null."""
    return union_with_label(
        "topic", {topic.name: read_topic(topic) for topic in topics}
    )


@cache
def _decoding_steps(topic: Topic) -> tuple[Column, ...]:
    """Build the column expressions that `decode` adds, in dependency order.

    Expensive steps are wrapped in a generator to block predicate pushdown, so each payload is parsed once
    regardless of downstream operations.
    """
    json_text = parsing.decode_utf8(col("payload"))
    json = col("_json")
    json_schema = ", ".join(
        f"`{field.member}` {_INTERMEDIATE_TYPES.get(field.type, field.type)}"
        for field in topic.fields
    )
    parsed = from_json(
        json_text,
        f"{json_schema}, {_CORRUPT_RECORD_COLUMN} string",
        _STRICT_JSON_OPTIONS,
    )
    # The parser flags both type mismatches and truncated objects as corrupt records, and returns partial results
    # for both. Only those few messages are reparsed to distinguish the two cases.
    is_well_formed = json.isNotNull() & (
        json[_CORRUPT_RECORD_COLUMN].isNull()
        | parsing.parse_json_object(json_text).isNotNull()
    )
    values = struct(
        *(
            _convert_field(json[field.member], field).alias(field.column)
            for field in topic.fields
        )
    )
    defect = (
        when(coalesce(octet_length("payload"), lit(0)) == 0, "empty")
        .when(~col("_well_formed"), "malformed")
        .otherwise(classify_field_defect(topic))
    )
    return (
        explode(array(parsed)).alias("_json"),
        is_well_formed.alias("_well_formed"),
        inline(array(when(col("_well_formed"), values))),
        defect.alias("defect"),
    )


def _convert_field(raw_value: Column, field: Field) -> Column:
    if field.type == money.AMOUNT_TYPE:
        return parsing.parse_amount(raw_value.try_cast("string"))
    if field.type == "timestamp":
        return parsing.parse_timestamp(raw_value)
    return raw_value


def _is_present_but_unparseable(json_text: Column, field: Field) -> Column:
    raw_value = try_variant_get(
        try_parse_json(json_text), f"$.{field.member}", "string"
    )
    return when(col(field.column).isNull(), raw_value.isNotNull()).otherwise(False)
