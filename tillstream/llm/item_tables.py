"""Corpus-wide counts of items, such as words or byte n-grams, and per-document sums of item values.

An item table grows with the corpus, so it is never broadcast in full. Only its most frequent items are broadcast, up
to a fixed size in bytes. These resolve most lookups map-side, and a join resolves the long tail.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    length,
    lit,
    log2,
    size,
)

from tillstream.llm.batches import SLICE_BYTES, slice_by_bytes
from tillstream.llm.corpus import DOCUMENT_KEY, key_columns, with_row_ids, text_bytes
from tillstream.operators.joins import lookup_join
from tillstream.session import materialize, temporary_settings

HEAD_BYTES = 16 << 20

# These joins and aggregations fill the executor heap, so keep the Arrow batches sent to Python small.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}


@dataclass(frozen=True)
class ByteItems:
    """Byte string items. `of` maps a batch of texts to one non-empty list of items per text."""

    of: Callable[[list[bytes]], pa.ListArray]

    spark_type = "binary"
    slice_bytes = 2 * SLICE_BYTES

    def count(self, items: pa.Array) -> Sequence[pa.Array]:
        """Return the distinct `items` and their counts."""
        return pc.value_counts(items).flatten()

    def finder(self, vocabulary: pa.Array) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that maps each item to its index in `vocabulary`, or -1 if it is missing."""

        def find_indices(items: pa.Array) -> np.ndarray:
            # Arrow rehashes the second argument of `index_in` on every call, so pass the smaller array there.
            encoded = items.dictionary_encode()
            matches = pc.index_in(vocabulary, encoded.dictionary)
            vocab_indices = np.full(len(encoded.dictionary), -1, np.int32)
            vocab_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
                matches.is_valid()
            )
            return vocab_indices[encoded.indices.to_numpy()]

        return find_indices


class NumericItems(ByteItems):
    """Numeric items. A text may produce as many as one item per byte."""

    spark_type = "long"
    slice_bytes = SLICE_BYTES

    def count(self, items: pa.Array) -> Sequence[pa.Array]:
        return [
            pa.array(column)
            for column in np.unique(items.to_numpy(), return_counts=True)
        ]

    def finder(self, vocabulary: pa.Array) -> Callable[[pa.Array], np.ndarray]:
        index = pd.Index(vocabulary.to_numpy())
        return lambda items: index.get_indexer(items.to_numpy())


def count_items(
    docs: DataFrame, extractor: ByteItems, training_filter: Column
) -> DataFrame:
    """Return each `item` in `docs` with its overall `frequency` and its `count` in rows matching `training_filter`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_training in (False, True):
                texts = batch["text"].filter(pc.equal(batch["training"], is_training))
                for row_slice in slice_by_bytes(texts, extractor.slice_bytes):
                    distinct_items, frequency = extractor.count(
                        extractor.of(texts[row_slice].to_pylist()).values
                    )
                    training_count = pc.multiply(frequency, int(is_training))
                    yield pa.record_batch(
                        {
                            "item": distinct_items,
                            "frequency": frequency,
                            "count": training_count,
                        }
                    )

    texts = docs.select(
        text_bytes().alias("text"),
        coalesce(training_filter, lit(False)).alias("training"),
    )
    partial_counts = texts.mapInArrow(
        count_partition, f"item {extractor.spark_type}, frequency long, count long"
    )
    sums = [F.sum(name).alias(name) for name in ("frequency", "count")]
    with temporary_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        return materialize(partial_counts.groupBy("item").agg(*sums))


def sum_over_items(
    docs: DataFrame,
    extractor: ByteItems,
    item_table: DataFrame,
    head_bytes: int = HEAD_BYTES,
) -> DataFrame:
    """Return each document's key, `n_items`, matches in `item_table` (`n_found`) and the `total` of their values.

    `item_table` must be materialized and have `item`, `frequency` and `value` columns. At most `head_bytes` of it are
    broadcast; this limit does not affect the result.
    """
    head = _most_frequent_items(item_table, head_bytes)
    head_items = head["item"].combine_chunks()
    head_values = np.append(head["value"].to_numpy(), 0.0)

    @arrow_udf(f"n_items long, total double, rest array<{extractor.spark_type}>")
    def look_up_head(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find_indices = extractor.finder(head_items)
        for texts in batches:
            for row_slice in slice_by_bytes(texts, extractor.slice_bytes):
                item_lists = extractor.of(texts[row_slice].to_pylist())
                offsets = item_lists.offsets.to_numpy().astype(np.int64)
                head_indices = find_indices(item_lists.values)
                misses = np.flatnonzero(head_indices < 0)
                tail_items = pa.ListArray.from_arrays(
                    np.searchsorted(misses, offsets), item_lists.values.take(misses)
                )
                totals = np.add.reduceat(head_values[head_indices], offsets[:-1])
                yield pa.StructArray.from_arrays(
                    [np.diff(offsets), totals, tail_items], ["n_items", "total", "rest"]
                )

    with temporary_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        head_results = with_row_ids(
            docs.select(
                *key_columns(), look_up_head(text_bytes()).alias("head")
            ).select(*DOCUMENT_KEY, "head.*")
        )
    tail_matches = lookup_join(
        head_results.select("row", explode("rest").alias("item")),
        item_table.select("item", "value"),
        ["item"],
    )
    tail_totals = tail_matches.groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum("value").alias("rare_total")
    )
    head_totals = head_results.select(
        *DOCUMENT_KEY, "row", "n_items", "total", size("rest").alias("n_rest")
    )
    n_found = col("n_items") - col("n_rest") + coalesce("n_rare", lit(0))
    total = col("total") + coalesce("rare_total", lit(0.0))
    return head_totals.join(tail_totals, "row", "left").select(
        *DOCUMENT_KEY, "n_items", n_found.alias("n_found"), total.alias("total")
    )


def _most_frequent_items(item_table: DataFrame, head_bytes: int) -> pa.Table:
    """Collect the items in the highest frequency buckets that fit in `head_bytes`. There are at most 256 buckets."""
    bucket = floor(4 * log2("frequency"))
    item_bytes = (
        length("item") + 4 if dict(item_table.dtypes)["item"] == "binary" else lit(8)
    )
    selected_buckets = []
    for bucket_id, bucket_bytes in sorted(
        item_table.groupBy(bucket).agg(F.sum(item_bytes + 8)).collect(), reverse=True
    ):
        head_bytes -= bucket_bytes
        if head_bytes >= 0:
            selected_buckets.append(bucket_id)
    return (
        item_table.where(bucket.isin(selected_buckets))
        .select("item", "value")
        .toArrow()
    )
