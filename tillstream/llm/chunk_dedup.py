"""Exact deduplication by content-defined chunking, using only DataFrame functions.

Chunk boundaries depend on content, so identical passages produce identical chunks regardless of position. Each task
shuffles each of its distinct chunks once, to verify the chunk's identifier byte by byte. A document is then
represented by its *signature*, the ordered list of those identifiers, at about 1% of its size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillstream.llm.corpus import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    select_representatives,
    key_columns,
    with_row_ids,
    text_or_empty,
)
from tillstream.operators.joins import lookup_join
from tillstream.session import materialize


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters. A chunk ends with the first *anchor* past `min_chars`, or at `max_chars` if there is none.

    An anchor is a sequence of `anchor_chars` characters that repeats after a three-character gap, which occurs in
    every writing system. Fewer `digest_bits` cause more hash collisions, which costs time but never changes a result.
    """

    min_chars: int = 512
    max_chars: int = 8192
    anchor_chars: int = 2
    digest_bits: int = 64

    def chunks(self, text: Column) -> Column:
        """Split `text` into an ordered array of chunks."""
        anchor = rf"({'.' * self.anchor_chars})...\1"
        pattern = f"(?s).{{{self.min_chars},{self.max_chars}}}?{anchor}|.{{1,{self.max_chars}}}"
        return regexp_extract_all(text, lit(pattern), 0)

    def digest(self, chunk: Column) -> Column:
        """Return the hash of `chunk`, truncated to `digest_bits` bits."""
        return shiftrightunsigned(xxhash64(chunk), 64 - self.digest_bits)


def find_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the document key, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `docs`.

    Texts are duplicates if they are identical with all whitespace removed; `text_sha256` hashes that normalised form.
    Each group keeps the text with the most code points, breaking ties by smallest id, nulls last. Null, empty and
    blank texts form one group, and exactly one copy of a duplicated row is kept. Texts of any length are compared
    in full, other columns are ignored, and empty input returns an empty result.
    """
    results = select_representatives(
        compute_chunk_signatures(docs, config), ["digests", "variants"], -col("n_chars")
    )
    return results.select(*DOCUMENT_KEY, "keep_id", "group_size", "kept", "text_sha256")


def compute_chunk_signatures(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Compute each row's signature. Signatures match if and only if the texts are equal, ignoring whitespace.

    A chunk is identified by its digest and its *variant*, its rank among the distinct chunks with that digest.
    `digests` lists the digests of all chunks. `variants` lists the variants of the chunks with a digest collision,
    and is null if the text has none.
    """
    normalised = regexp_replace(text_or_empty(), f"{WHITE_SPACE}+", "")
    texts = docs.select(
        *key_columns(),
        length(text_or_empty()).alias("n_chars"),
        normalised.alias("dense"),
    )
    chunks = config.chunks(col("dense"))
    hash_columns = {
        "text_sha256": sha2("dense", 256),
        "digests": transform(chunks, config.digest),
    }
    signatures = with_row_ids(texts.withColumns(hash_columns).drop("dense"))

    occurrences = texts.select(
        *DOCUMENT_KEY, posexplode(chunks).alias("place", "chunk")
    )
    occurrences = occurrences.withColumn("digest", config.digest(col("chunk")))
    chunks_per_digest = (
        occurrences.select("digest", "chunk").distinct().groupBy("digest").count()
    )
    collisions = materialize(chunks_per_digest.where(col("count") > 1).select("digest"))
    if collisions.isEmpty():
        return signatures.withColumn("variants", lit(None).cast("array<int>"))
    return lookup_join(
        signatures,
        _resolve_digest_collisions(
            lookup_join(occurrences, collisions, ["digest"], "left_semi")
        ),
        DOCUMENT_KEY,
        "left",
    )


def _resolve_digest_collisions(occurrences: DataFrame) -> DataFrame:
    """Return each document's chunk variants in text order, given the `occurrences` of colliding digests."""
    occurrences = materialize(occurrences.distinct())
    rank = row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    variants = materialize(
        occurrences.select("digest", "chunk").distinct().withColumn("variant", rank)
    )
    ordered_variants = sort_array(collect_list(struct("place", "variant")))["variant"]
    return materialize(
        lookup_join(occurrences, variants, ["digest", "chunk"])
        .groupBy(*DOCUMENT_KEY)
        .agg(ordered_variants.alias("variants"))
    )
