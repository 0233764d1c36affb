"""From raw documents to training tokens: filter, deduplicate twice, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages but the
last preserve the input schema, regardless of column names. The first stage drops null and blank texts, the second
drops duplicate rows, and a null source is mixed like any other source. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.chunk_dedup import find_exact_duplicates
from tillstream.llm.corpus import filter_kept_documents
from tillstream.llm.mixing import cycled_weights, apply_mix_plan, plan_mix
from tillstream.llm.quality_rules import fit_line_model, filter_by_quality
from tillstream.llm.queries import SOURCE_WEIGHTS, load_sentencepiece_model, read_table
from tillstream.llm.sentence_pieces import encode_documents
from tillstream.llm.simhash import find_near_duplicates
from tillstream.session import create_session, materialize


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate."""
    return filter_by_quality(docs, fit_line_model(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest document, breaking ties by smallest id."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents transitively by SimHash Hamming distance <= 3 and keep the smallest id per cluster."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words=3, max_distance=3)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears up to three times, always with its original id."""
    return apply_mix_plan(docs, plan_mix(docs, cycled_weights(docs, SOURCE_WEIGHTS)))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that decoding round-trips."""
    return encode_documents(docs, load_sentencepiece_model())


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder with documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the encoded documents, as Parquet"
    )
    args = parser.parse_args()
    run(create_session("corpus-pipeline"), args.tables).write.parquet(args.output)
