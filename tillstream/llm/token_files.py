"""Tokenize a corpus into binary files of Simple-8b encoded token ids, and read them back.

A folder holds a single stream of ids in document order, split into files at document boundaries. Each file is a
sequence of little-endian 64-bit words: `MAGIC`, the lengths of seven sections, and then the sections themselves:

    the document ids, the indices of null document ids, the offsets that delimit each document's token ids,
    and the four arrays of `simple8b.Packed`.

The `manifest` Parquet table in the folder lists the valid files. Spark commits it, so orphan files left by failed or
retried tasks are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id

from tillstream.files import qualify_path
from tillstream.llm.batches import (
    lengths_to_offsets,
    pack_bytes,
    slice_by_bytes,
    slice_by_offsets,
)
from tillstream.llm.byte_level import build_word_cache
from tillstream.llm.corpus import key_columns, text_bytes
from tillstream.llm.simple8b import Packed, decode, encode
from tillstream.operators.sequences import SkewAwareWindow, row_number, running_sum
from tillstream.session import get_shuffle_partitions

MAGIC = b"S8BIDS01"

_NUM_SECTIONS = 7
_MANIFEST_SCHEMA = "part long, sequence long, file string, n_documents long, n_ids long"
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int = 0,
    ids_per_file: int = 1 << 23,
) -> None:
    """Encode each text with the given tokenizer, append `end_id`, and write the ids in ascending `doc_id` order.

    `folder` must be new and on a file system accessible to both Spark and Arrow. A file is closed once it reaches
    `ids_per_file` ids, which bounds memory usage per task.

    A null or empty text produces only the end id, and texts are never truncated. Duplicate rows are all
    written; rows with the same id are ordered by text hash, and null ids sort last. Other columns are
    ignored, and empty input produces an empty manifest.
    """
    folder = qualify_path(docs.sparkSession, folder)
    sort_keys = [asc_nulls_last("doc_id"), "content_hash"]
    # Include the input partition id so that range partitioning can split large runs of identical rows.
    texts = docs.select(
        *key_columns(), text_bytes().alias("text"), spark_partition_id().alias("origin")
    )
    sorted_texts = (
        texts.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    write_partition = partial(
        _write_part,
        folder=folder,
        definition=tokenizer_json,
        end_id=end_id,
        ids_per_file=ids_per_file,
    )
    sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`, a binary column of
    little-endian unsigned 32-bit integers, which is the format training data loaders expect.
    """
    folder = qualify_path(spark, folder)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    files = SkewAwareWindow.long(manifest, [], ["part", "sequence"]).with_columns(
        end=running_sum("n_ids"), number=row_number()
    )
    partitioned_files = files.rows.repartitionById(
        get_shuffle_partitions(spark), col("number").cast("int")
    )
    return partitioned_files.mapInArrow(
        partial(_read_files, folder=folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_part(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: str,
    end_id: int,
    ids_per_file: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for sequence, (doc_ids, lengths, ids) in enumerate(
        _iter_file_contents(batches, definition, end_id, ids_per_file)
    ):
        file_name = f"ids-{partition_id:06d}-{sequence:04d}-{uuid.uuid4().hex}.s8b"
        null_indices = np.flatnonzero(doc_ids.is_null())
        sections = [
            doc_ids.fill_null(0).to_numpy(),
            null_indices,
            lengths_to_offsets(lengths),
            *encode(ids),
        ]
        fs, path = _resolve_filesystem(folder)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as file:
            file.write(MAGIC)
            for words in (np.array([len(section) for section in sections]), *sections):
                file.write(words.astype("<u8", copy=False).data)
        entry = {
            "part": partition_id,
            "sequence": sequence,
            "file": file_name,
            "n_documents": len(doc_ids),
            "n_ids": len(ids),
        }
        yield pa.RecordBatch.from_pylist([entry])


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, ids_per_file: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, document lengths and token ids for each output file."""
    word_cache, buffer = None, []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, lengths, ids = zip(*buffer)
        buffer.clear()
        return pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)

    for batch in batches:
        word_cache = word_cache or build_word_cache(definition)
        for row_slice in slice_by_bytes(batch["text"]):
            encoded = word_cache.encode(batch["text"][row_slice])
            offsets = encoded.offsets.to_numpy()
            terminated_ids = np.insert(
                encoded.values.to_numpy().view(np.uint32), offsets[1:], end_id
            )
            buffer.append(
                (
                    pa.concat_arrays([batch["doc_id"][row_slice].cast(pa.int64())]),
                    np.diff(offsets) + 1,
                    terminated_ids,
                )
            )
            if sum(len(ids) for _, _, ids in buffer) >= ids_per_file:
                yield flush()
    if buffer:
        yield flush()


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            doc_ids, offsets, packed = _parse_token_file(file.read(), entry["file"])
        for row_slice in slice_by_offsets(offsets, _IDS_PER_BATCH):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            ids = decode(packed, bounds[0], bounds[-1]).astype("<u4")
            ids_by_document = pack_bytes(
                ids.view(np.uint8), 4 * (bounds - bounds[0])
            ).cast(pa.binary())
            starts = entry["end"] - entry["n_ids"] + bounds[:-1]
            columns = {
                "doc_id": doc_ids[row_slice],
                "start": starts,
                "n_tokens": np.diff(bounds),
                "ids": ids_by_document,
            }
            yield pa.record_batch(columns)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))


def _parse_token_file(
    content: bytes, file_name: str
) -> tuple[pa.Array, np.ndarray, Packed]:
    words = np.frombuffer(content, "<u8", len(content) // 8)
    lengths = words[1 : 1 + _NUM_SECTIONS].astype(np.int64)
    body = words[1 + _NUM_SECTIONS :]
    if (
        not content.startswith(MAGIC)
        or len(lengths) < _NUM_SECTIONS
        or lengths.sum() != len(body)
    ):
        raise ValueError(f"{file_name} is not a complete token file")
    doc_ids, null_indices, offsets, *packed = np.split(body, lengths.cumsum()[:-1])
    is_null = np.isin(np.arange(len(doc_ids)), null_indices)
    return (
        pa.array(doc_ids.view("<i8"), mask=is_null),
        offsets.view("<i8"),
        Packed(*packed),
    )
