"""Synthetic test documents covering typical inputs and edge cases."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zé".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, words: int = 80) -> str:
    """Generate synthetic text with ten words per sentence and two sentences per line."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(random_words[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 2]) for start in range(0, len(sentences), 2)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a single-source documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)], SCHEMA
    ).coalesce(2)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in `columns`."""
    rows = df.select(*columns).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


_SHARED_TEXT = prose(100, 60)

EDGE_CASE_ROWS = [
    *(
        (doc_id, prose(doc_id, 50 + 7 * doc_id), "abc"[doc_id % 3])
        for doc_id in range(1, 13)
    ),
    (20, None, "a"),
    (21, "", None),
    (22, " \t\n\x0b\x0c\r", "b"),
    (23, "one", "É"),
    (24, "One  two", "B"),
    (
        25,
        "ÉÀ no break space\u0085next\x1cfile\x00null 😀 ꙮ 漢字かな <|endoftext|>",
        "a",
    ),
    # Duplicates: exact, with different whitespace, and with one extra word.
    (30, prose(1, 57), "a"),
    (31, prose(2, 64).replace(" ", "  ") + "\r\n", "c"),
    (32, prose(200, 3000), None),
    (33, prose(200, 3000) + " more", None),
    # A passage shared by two documents and repeated within one of them.
    (40, f"{prose(40)}\n{_SHARED_TEXT}", "b"),
    (41, f"{_SHARED_TEXT}\n{prose(41, 200)}\n{_SHARED_TEXT}", "b"),
    # A duplicate row, one ID with conflicting texts, null IDs and extreme IDs.
    (50, prose(50), "c"),
    (50, prose(50), "c"),
    (51, prose(51), "c"),
    (51, prose(52), "c"),
    (None, prose(53), "a"),
    (None, prose(3, 71), "a"),
    (-(2**63), prose(54), "a"),
    (2**62, prose(54), "a"),
    # Very long texts, with and without spaces.
    (60, prose(60, 40_000), "c"),
    (61, "x" * 5000, "c"),
    (62, "again " * 500, "c"),
]
