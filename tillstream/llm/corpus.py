"""Shared document definitions and helpers for applying operator decisions to documents.

Operators make decisions on narrow rows to avoid shuffling the text. Decisions are joined back on `DOCUMENT_KEY`,
which distinguishes rows even when an id is null or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillstream.operators.joins import lookup_join, salted_join
from tillstream.operators.skew import HotKeys
from tillstream.session import materialize

# Matches the whitespace that `bytes.split` uses, so Spark and the Python UDFs tokenize words identically.
WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = ("doc_id", "content_hash")


def text_or_empty() -> Column:
    """Return the document text, treating null as an empty string."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def key_columns(*also: str) -> list[Column]:
    """Return the `DOCUMENT_KEY` columns. The content hash covers the text and any columns named in `also`."""
    return [col("doc_id"), xxhash64(text_or_empty(), *also).alias("content_hash")]


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique `row` id and materialize the result so that ids are stable across task retries."""
    return materialize(df.withColumn("row", monotonically_increasing_id()))


def select_representatives(
    members: DataFrame, group_cols: Sequence[str], *order_by: Column
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to the output of `with_row_ids`, marking one row per group as kept.

    The first row by `order_by` is selected, with ties broken by smallest id, nulls last. Groups are partially
    aggregated before the shuffle and hot keys are salted in the join, so no task holds an entire group.
    """
    sort_key = struct(*order_by, isnull("doc_id"), *DOCUMENT_KEY, "row")
    groups = members.groupBy(*group_cols).agg(
        F.min(sort_key).alias("winner"), count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.where(col("group_size") > 1))
    is_singleton = isnull("winner")
    decision_cols = {
        "keep_id": when(is_singleton, col("doc_id")).otherwise(col("winner.doc_id")),
        "group_size": coalesce("group_size", lit(1)),
        "kept": is_singleton | (col("row") == col("winner.row")),
    }
    return (
        lookup_join(members, duplicate_groups, group_cols, "left")
        .withColumns(decision_cols)
        .drop("winner")
    )


def join_document_attributes(
    docs: DataFrame, attributes: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join `attributes` to `docs` on `join_keys`, the first of which must be the document id.

    The attributes grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the text.
    """
    return salted_join(
        docs,
        attributes.hint("shuffle_hash"),
        join_keys,
        "left",
        HotKeys.of(docs, join_keys[:1]),
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked as `kept` in `decisions`, preserving all columns."""
    return replicate_documents(
        docs, decisions.withColumn("copies", col("kept").cast("int"))
    )


def replicate_documents(
    docs: DataFrame, decisions: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row of `docs` according to its `copies` in `decisions`, preserving all columns.

    `also` must match the `key_columns` arguments used for `decisions`. Rows with the same key are interchangeable.
    """
    row_count, copies = col("rows"), col("copies")
    copy_counts = decisions.groupBy(*DOCUMENT_KEY).agg(
        count("*").alias("rows"), F.sum(copies).alias("copies")
    )
    changes = materialize(copy_counts.where(row_count != copies))
    keyed = docs.select(*key_columns(*also), struct("*").alias("document"))
    joined = (
        join_document_attributes(keyed, changes, DOCUMENT_KEY)
        .fillna(1, ["rows", "copies"])
        .where(copies > 0)
    )
    if not changes.where(row_count > 1).isEmpty():
        joined = joined.where(row_count == 1).unionByName(
            joined.where(row_count > 1).dropDuplicates(list(DOCUMENT_KEY))
        )
    return joined.select("document", explode(sequence(lit(1), copies))).select(
        "document.*"
    )
