"""Remove passages that occur earlier in the corpus, using Rabin-Karp hashes of sliding word windows.

There are about as many windows as words, so they are shuffled in compressed *packets* (roughly ten bytes per window)
instead of as rows. Each window has two independent hashes: *route* selects a bucket, and within a bucket, windows
with the same 64-bit *hash* are treated as equal. Bucket size stays constant as the corpus grows, which keeps the
false positive probability per window near 1e-13.

Every stage detects duplicates locally first. Any window other than the first local occurrence is marked as a duplicate
and routed by document from then on, so a passage found in a third of all documents doesn't skew a single bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest
from zstandard import ZstdCompressor, ZstdDecompressor

from tillstream.llm.batches import (
    lengths_to_offsets,
    row_wise_udf,
    concat_ranges,
    run_starts,
    slice_by_bytes,
)
from tillstream.llm.corpus import join_document_attributes, text_bytes
from tillstream.operators.joins import lookup_join
from tillstream.session import materialize, get_shuffle_partitions, temporary_settings

_WINDOW_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("order", "<i8"),
        ("twin", "<i8"),
        ("start", "<i4"),
        ("route", "<u4"),
        ("repeat", "?"),
    ]
)
_POSITION_KEY = ["order", "twin"]
_PACKET_SCHEMA = "bucket long, packet binary"
_INTERVAL_SCHEMA = "order long, twin long, removed array<struct<start: int, end: int>>"
# The base is odd, so it is invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_INT64 = 2**63 - 1
# The window shuffle files dominate executor disk usage and are no longer needed once the result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class _Routing(NamedTuple):
    """Multi-hop shuffle routing. A route is a bucket number with `hops` digits in base `fan_out`."""

    fan_out: int
    hops: int

    def by_hash(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) % self.fan_out**self.hops

    def by_document(self, order: np.ndarray, tiebreaker: np.ndarray) -> np.ndarray:
        return self.by_hash((order ^ tiebreaker).view(np.uint64) * _HASH_BASE)


def deduplicate_substrings(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 4 << 20, fan_out: int = 512
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, the `removed` intervals and the deduplicated `text` for each row.

    A word is removed if it is part of `window` consecutive words that also start earlier in the input, either in a
    document with a smaller id or earlier in the same document. `removed` lists the maximal intervals of such words,
    each with a zero-based `start` and an exclusive `end`. Whitespace in the remaining text is preserved.

    Each bucket holds the windows of about `bucket_bytes` of text. With more than `fan_out` buckets, windows are
    shuffled in multiple hops to keep packets large. Neither setting affects the result.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Duplicate rows count as one
    document and get the same result. Different texts with the same id are ordered by hash, and null ids sort last.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    texts = _with_corpus_position(docs)
    with temporary_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        intervals = materialize(
            _removal_intervals(texts, window, bucket_bytes, fan_out)
        )
    with_intervals = join_document_attributes(
        texts, intervals, _POSITION_KEY
    ).withColumn("removed", coalesce("removed", array()))
    removal_result = row_wise_udf(
        _remove_word_spans, "n_words long, n_removed long, text binary"
    )("text", "removed")
    remaining_text = col("cut.text").cast("string").alias("text")
    return with_intervals.withColumn("cut", removal_result).select(
        "doc_id", "cut.n_words", "cut.n_removed", "removed", remaining_text
    )


def _with_corpus_position(docs: DataFrame) -> DataFrame:
    """Return each text with its corpus position: `order`, plus a `twin` tiebreaker that is 0 for unique ids."""
    order = coalesce(col("doc_id").cast("long"), lit(_MAX_INT64)).alias("order")
    texts = docs.select("doc_id", order, text_bytes().alias("text"))
    duplicate_ids = materialize(texts.groupBy("order").count().where(col("count") > 1))
    if duplicate_ids.isEmpty():
        return texts.withColumn("twin", lit(0).cast("long"))
    tiebreaker = when(col("count") > 1, xxhash64("text")).otherwise(0)
    return (
        lookup_join(texts, duplicate_ids, ["order"], "left")
        .withColumn("twin", tiebreaker)
        .drop("count")
    )


def _removal_intervals(
    texts: DataFrame, window: int, bucket_bytes: int, fan_out: int
) -> DataFrame:
    """Compute `removed` intervals for affected documents by shuffling windows by hash, then duplicates by document."""
    corpus_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    num_buckets = max(
        math.ceil(corpus_bytes / bucket_bytes),
        min(get_shuffle_partitions(texts.sparkSession), fan_out),
        2,
    )
    hops = math.ceil(math.log(num_buckets, fan_out))
    routing = _Routing(math.ceil(num_buckets ** (1 / hops)), hops)

    # Sort the input so that a retried task emits identical packets.
    sorted_texts = texts.select(*_POSITION_KEY, "text").sortWithinPartitions(
        *_POSITION_KEY
    )
    windows = sorted_texts.mapInArrow(
        partial(_emit_window_packets, window=window, routing=routing), _PACKET_SCHEMA
    )
    duplicates = _shuffle_to_buckets(windows, routing).applyInArrow(
        lambda group: _route_duplicates(group, routing), _PACKET_SCHEMA
    )
    return _shuffle_to_buckets(duplicates, routing).applyInArrow(
        lambda group: _merge_windows(group, window), _INTERVAL_SCHEMA
    )


def _shuffle_to_buckets(packets: DataFrame, routing: _Routing) -> GroupedData:
    """Group packets by their final bucket. Intermediate buckets cover many final ones, so they are salted."""
    for hop in range(1, routing.hops):
        salt = pmod(xxhash64("packet"), routing.fan_out ** (routing.hops - hop))
        salted_groups = packets.withColumn("lane", salt).groupBy("bucket", "lane")
        packets = salted_groups.applyInArrow(
            lambda group: _forward_packets(group, routing), _PACKET_SCHEMA
        )
    return packets.groupBy("bucket")


def rolling_hashes(tokens: np.ndarray, window: int) -> np.ndarray:
    """Compute the polynomial hash, modulo 2 ** 64, of every `window` consecutive tokens along the last axis."""
    num_tokens = tokens.shape[-1]
    powers = np.full(num_tokens, _HASH_BASE, np.uint64).cumprod()
    inverse_powers = np.full(
        max(num_tokens - window + 1, 0), pow(_HASH_BASE, -1, 2**64), np.uint64
    ).cumprod()
    prefix_sums = np.insert((tokens * powers).cumsum(axis=-1), 0, 0, axis=-1)
    return (prefix_sums[..., window:] - prefix_sums[..., :-window]) * inverse_powers


def _emit_window_packets(
    batches: Iterator[pa.RecordBatch], window: int, routing: _Routing
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            digests = [
                b"".join(map(xxh3_128_digest, text.split()))
                for text in batch["text"][row_slice].to_pylist()
            ]
            word_counts = np.array([len(digest) // 16 for digest in digests])
            window_counts = np.maximum(word_counts - window + 1, 0)
            tokens = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T.copy()
            hashes, route_hashes = rolling_hashes(tokens, window).take(
                concat_ranges(lengths_to_offsets(word_counts)[:-1], window_counts),
                axis=1,
            )

            windows = np.zeros(len(hashes), _WINDOW_DTYPE)
            windows["hash"], windows["route"], windows["start"] = (
                hashes,
                routing.by_hash(route_hashes),
                concat_ranges(0, window_counts),
            )
            for name in _POSITION_KEY:
                windows[name] = np.repeat(
                    batch[name][row_slice].to_numpy(), window_counts
                )
            yield _pack_windows(_mark_duplicates(windows, routing), 0, routing.fan_out)


def _forward_packets(group: pa.Table, routing: _Routing) -> pa.Table:
    return pa.table(
        _pack_windows(
            _mark_duplicates(_unpack_windows(group), routing),
            group["bucket"][0].as_py(),
            routing.fan_out,
        )
    )


def _route_duplicates(group: pa.Table, routing: _Routing) -> pa.Table:
    windows = _mark_duplicates(_unpack_windows(group), routing)
    duplicates = _sort_unique_by_position(windows[windows["repeat"]])
    duplicates["route"] = routing.by_document(duplicates["order"], duplicates["twin"])
    return pa.table(_pack_windows(duplicates, 0, routing.fan_out))


def _merge_windows(group: pa.Table, window: int) -> pa.Table:
    """Merge each document's overlapping or adjacent duplicate windows into maximal intervals."""
    duplicates = _sort_unique_by_position(_unpack_windows(group))
    order, tiebreaker, start = (duplicates[name] for name in (*_POSITION_KEY, "start"))
    is_new_document = run_starts(order, tiebreaker)
    is_new_interval = is_new_document | (np.diff(start, prepend=0) > window)
    intervals = pa.StructArray.from_arrays(
        [start[is_new_interval], start[np.roll(is_new_interval, -1)] + window],
        ["start", "end"],
    )
    removed = pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_new_document[is_new_interval]), len(intervals)),
        intervals,
    )
    return pa.table(
        {
            "order": order[is_new_document],
            "twin": tiebreaker[is_new_document],
            "removed": removed,
        }
    )


def _sort_unique_by_position(windows: np.ndarray) -> np.ndarray:
    """Sort and deduplicate windows by corpus position."""
    windows = windows[
        np.lexsort([windows[name] for name in ("start", *reversed(_POSITION_KEY))])
    ]
    return windows[run_starts(*(windows[name] for name in (*_POSITION_KEY, "start")))]


def _mark_duplicates(windows: np.ndarray, routing: _Routing) -> np.ndarray:
    """Mark windows whose hash occurs at an earlier position, and drop extra copies caused by duplicate rows."""
    unmarked = np.flatnonzero(~windows["repeat"])
    hashes = windows["hash"][unmarked]
    hash_order = np.argsort(hashes)
    is_unique = run_starts(hashes[hash_order])
    is_unique[:-1] &= is_unique[1:]
    candidates = unmarked[hash_order[~is_unique]]

    columns = [windows[name][candidates] for name in ("hash", *_POSITION_KEY, "start")]
    sort_order = np.lexsort(columns[::-1])
    candidates, columns = candidates[sort_order], [
        column[sort_order] for column in columns
    ]
    duplicates = candidates[~run_starts(columns[0])]
    extra_copies = candidates[~run_starts(*columns)]
    windows["repeat"][duplicates], windows["hash"][duplicates] = True, 0
    windows["route"][duplicates] = routing.by_document(
        windows["order"][duplicates], windows["twin"][duplicates]
    )
    return np.delete(windows, extra_copies) if len(extra_copies) else windows


def _pack_windows(windows: np.ndarray, bucket: int, fan_out: int) -> pa.RecordBatch:
    """Build one packet per value of the next route digit. Records are transposed into byte planes to compress better."""
    windows["route"], digits = np.divmod(windows["route"], fan_out)
    digit_order = np.argsort(digits.astype(np.min_scalar_type(fan_out)), kind="stable")
    rows = (
        windows.view(np.uint8)
        .reshape(-1, _WINDOW_DTYPE.itemsize)
        .take(digit_order, axis=0)
    )
    sizes = np.bincount(digits)
    used_digits = np.flatnonzero(sizes)
    offsets = lengths_to_offsets(sizes)
    compress = ZstdCompressor(level=1).compress
    packets = [
        compress(rows[offsets[digit] : offsets[digit + 1]].T.tobytes())
        for digit in used_digits
    ]
    return pa.record_batch(
        {
            "bucket": bucket * fan_out + used_digits,
            "packet": pa.array(packets, pa.binary()),
        }
    )


def _unpack_windows(group: pa.Table) -> np.ndarray:
    """Decompress a group's packets into windows, in a deterministic order regardless of arrival order."""
    packets = map(ZstdDecompressor().decompress, sorted(group["packet"].to_pylist()))
    rows = [
        np.frombuffer(packet, np.uint8).reshape(_WINDOW_DTYPE.itemsize, -1).T.ravel()
        for packet in packets
    ]
    return np.concatenate(rows).view(_WINDOW_DTYPE)


def _remove_word_spans(
    text: bytes, removed: list[dict[str, int]]
) -> tuple[int, int, bytes]:
    """Return the total and removed word counts, and the text without the removed words or their trailing whitespace."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    bounds = [
        0,
        *(
            word_starts[word_index]
            for interval in removed
            for word_index in (interval["start"], interval["end"])
        ),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        len(word_starts) - 1,
        sum(interval["end"] - interval["start"] for interval in removed),
        remaining_text,
    )
