"""SentencePiece encoding and decoding of whole documents, per partition and without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, size
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tillstream.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    pack_bytes,
    slice_by_bytes,
    slice_by_offsets,
    unpack_bytes,
)
from tillstream.llm.corpus import text_bytes
from tillstream.llm.piece_transducer import PieceTransducer
from tillstream.llm.segments import SegmentCache


@lru_cache(maxsize=2)
def compile_model(serialized: bytes) -> PieceTransducer:
    """Compile the contents of a `.model` file into a transducer, whose size depends only on the vocabulary."""
    return PieceTransducer(ModelProto.FromString(serialized))


def encode_documents(docs: DataFrame, model: PieceTransducer) -> DataFrame:
    """Tokenize `docs`, returning `doc_id`, `ids`, `n_tokens` and `round_trip` (whether the ids decode to the text).

    The ids match the SentencePiece library, without BOS and EOS tokens. A text fails the round trip only if it
    contains the word boundary marker U+2581, which decodes to a space, or characters that the model drops or rewrites.
    Null and empty texts have no ids. Texts are never truncated. Null document ids and duplicate rows pass through,
    other columns are ignored, and empty input gives empty output.
    """

    @arrow_udf("ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = SegmentCache(model.shortest_paths, model.can_cut)
        for batch in batches:
            for rows in slice_by_bytes(batch):
                texts = batch[rows].to_pylist()
                ids = cache.encode(
                    pa.array(map(model.normalise, texts), pa.large_binary())
                )
                round_trip = [
                    text == decoded
                    for text, decoded in zip(texts, _decode_ids(model, ids))
                ]
                yield pa.StructArray.from_arrays(
                    [ids, pa.array(round_trip)], ["ids", "round_trip"]
                )

    encoded = docs.select("doc_id", encode(text_bytes()).alias("pieces")).select(
        "doc_id", "pieces.*"
    )
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def decode_documents(encoded: DataFrame, model: PieceTransducer) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    A null list decodes to an empty string. Control pieces are skipped, null or out-of-range ids decode to the unknown
    piece's surface form, and fallback bytes that aren't valid UTF-8 decode to U+FFFD.
    """

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_offsets(batch.offsets.to_numpy(), SLICE_BYTES):
                yield pa.array(
                    [
                        text.decode(errors="replace")
                        for text in _decode_ids(model, batch[rows])
                    ],
                    pa.string(),
                )

    return encoded.select("doc_id", decode("ids").alias("text"))


def _decode_ids(model: PieceTransducer, ids: pa.ListArray) -> list[bytes]:
    """Decode ids to bytes by direct lookup. The inverse transducer has one arc per id, so no search is needed."""
    pieces = ids.flatten().fill_null(model.unknown_id)
    in_vocab = pc.and_(
        pc.greater_equal(pieces, 0), pc.less(pieces, len(model.spellings))
    )
    data, offsets = unpack_bytes(
        model.spellings.take(pc.if_else(in_vocab, pieces, model.unknown_id))
    )
    texts = pack_bytes(
        data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    )
    return [text.removeprefix(model.prefix) for text in texts.to_pylist()]
