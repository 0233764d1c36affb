"""Queries that run each corpus operator with production settings on a full table from a folder of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from tillstream.llm.chunk_dedup import find_exact_duplicates
from tillstream.llm.classifier import classify, train_classifier
from tillstream.llm.context_tree import context_tree_scores
from tillstream.llm.corpus import DOCUMENT_KEY
from tillstream.llm.host_paths import extract_main_text
from tillstream.llm.mixing import cycled_weights, plan_mix
from tillstream.llm.piece_transducer import PieceTransducer
from tillstream.llm.quality_rules import assess_quality, fit_line_model
from tillstream.llm.sentence_pieces import compile_model, encode_documents
from tillstream.llm.simhash import find_near_duplicates
from tillstream.llm.substring_dedup import deduplicate_substrings
from tillstream.llm.token_files import read_token_files, write_token_files
from tillstream.llm.unigrams import compute_unigram_scores
from tillstream.operators.joins import lookup_join
from tillstream.session import materialize, new_work_folder

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.7


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each page's main text using the DOM paths shared by pages from the same host."""
    return extract_main_text(read_table(spark, tables, "pages"))


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the representative of its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, tables, "documents")).drop(
        "content_hash"
    )


def token_file_index(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    folder = new_work_folder(spark, "token-files")
    tokenizer_json = _read_tokenizer_file("byte_bpe_50k.json", tokenizers).decode()
    write_token_files(read_table(spark, tables, "documents"), folder, tokenizer_json)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, content share, and quality filter result."""
    docs = read_table(spark, tables, "documents")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = assess_quality(docs, fit_line_model(docs))
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "content_share",
        "boilerplate_lines",
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, cycling source weights 5, 2, 1."""
    docs = read_table(spark, tables, "documents")
    plan = plan_mix(docs, cycled_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate 20-word windows and return per-document counts and a hash of the space-joined remaining words."""
    deduplicated = deduplicate_substrings(read_table(spark, tables, "documents"))
    remaining_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, linking pairs within Hamming distance 3."""
    groups = find_near_duplicates(read_table(spark, tables, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select(
        "doc_id", fingerprint_hex, "component_id", "group_size", "kept"
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a quarter of the labels from training."""
    docs = read_table(spark, tables, "documents")
    held_out = _assign_fold(4) == 2
    labels = (
        read_table(spark, tables, "labels")
        .where(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scores = classify(docs, train_classifier(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's log10 probability under unigram and context tree models trained on 90% of the corpus."""
    docs = read_table(spark, tables, "documents")
    held_out = _assign_fold(10) == 0
    baseline = materialize(compute_unigram_scores(docs, ~held_out))
    scores = materialize(
        context_tree_scores(docs, ~held_out).dropDuplicates(list(DOCUMENT_KEY))
    )
    metric_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    ]
    return lookup_join(baseline, scores, DOCUMENT_KEY).select(
        "doc_id", held_out.alias("held_out"), *metric_cols
    )


def sentence_piece_ids(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_documents(
        read_table(spark, tables, "documents"), load_sentencepiece_model(tokenizers)
    )


QUERIES = (
    page_main_texts,
    quality_verdicts,
    quality_scores,
    language_model_scores,
    exact_duplicate_groups,
    near_duplicate_groups,
    repeated_passages,
    source_mix,
    sentence_piece_ids,
    token_file_index,
)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the `tables` folder."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def load_sentencepiece_model(tokenizers: str | None = None) -> PieceTransducer:
    """Load the SentencePiece model from the `tokenizers` folder, which defaults to `$TOKENIZER_DIR`."""
    return compile_model(_read_tokenizer_file("piece_bpe_32k.model", tokenizers))


def _read_tokenizer_file(name: str, folder: str | None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its id as a string. Null ids go to fold 0."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % n_folds
