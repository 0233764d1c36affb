"""Document quality filtering by count thresholds and by the share of text that a line classifier labels as content.

The classifier is weakly supervised and needs no manual labels. Heuristics label the lines that are clearly prose or
clearly boilerplate, and a conditional random field (CRF) fitted to those labels then classifies every line from its
features and neighbouring lines.
"""

from __future__ import annotations

import math
import re
import string
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, posexplode, xxhash64

from tillstream.llm.batches import row_wise_udf
from tillstream.llm.corpus import text_bytes
from tillstream.llm.line_crf import BOILERPLATE, CONTENT, UNKNOWN, LineModel


class LineFeatures(NamedTuple):
    """The features of a line, each in the range [0, 1]."""

    bias: float
    length: float
    ends_sentence: float
    fragment: float
    symbols_per_word: float
    capitals: float
    repeated_pairs: float
    seen_before: float
    notice: float


class QualityRules(NamedTuple):
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


# Model parameters before fitting: prose is content, and adjacent lines tend to share a label.
PRIOR_MODEL = LineModel(
    weights=np.array(LineFeatures(1.0, 1.0, 1.0, -2.0, -6.0, -4.0, -5.0, -0.5, -5.0)),
    transitions=np.array([[0.5, -0.5], [-0.5, 0.5]]),
)
RUN_LINES = 16

_SYMBOLS = b"#*$%&|<>"
_FRAGMENT_BYTES = 24
_NOTICE_BYTES = 240
_MENU_LINES = 4
_SENTENCE_ENDS = tuple(mark.encode() for mark in ".?!\"')”’»。？！।؟")
# Common phrases in the legal and account notices on web pages.
_BOILERPLATE_PATTERN = re.compile(
    rb"all rights reserved|privacy policy|terms of (?:use|service)|cookie policy|uses? cookies|enable javascript"
    rb"|click here|our newsletter|skip to content|sign in to|log in to"
)
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    "content_share double, boilerplate_lines array<int>"
)


def _bytes_except(excluded: bytes) -> bytes:
    return bytes(range(256)).translate(None, excluded)


_NOT_SYMBOLS = _bytes_except(_SYMBOLS)
_NOT_LETTERS = _bytes_except(string.ascii_letters.encode() + bytes(range(0xC0, 0x100)))
_NOT_CAPITALS = _bytes_except(string.ascii_uppercase.encode())
_SPACES_AND_CONTINUATIONS = string.whitespace.encode() + bytes(range(0x80, 0xC0))


def fit_line_model(
    docs: DataFrame, max_sequences: int = 4000, seed: int = 0
) -> LineModel:
    """Fit the CRF to a seeded sample of at most `max_sequences` sequences of up to `RUN_LINES` rule-labelled lines.

    Texts are deduplicated, and only the sample's features and labels are collected to the driver. Returns
    `PRIOR_MODEL` if the corpus has no words.
    """
    texts = docs.select(text_bytes().alias("text")).withColumn(
        "draw", xxhash64("text", lit(seed))
    )
    sampled_texts = texts.where(
        pmod("draw", max(docs.count(), 1)) < max_sequences
    ).distinct()
    sequences_udf = row_wise_udf(
        _labelled_runs, "array<struct<features: binary, labels: binary>>"
    )
    sequences = sampled_texts.select(
        "draw", posexplode(sequences_udf("text")).alias("place", "run")
    )
    sample = (
        sequences.orderBy(xxhash64("draw", "place"))
        .limit(max_sequences)
        .select("run.*")
        .collect()
    )
    if not sample:
        return PRIOR_MODEL
    features = np.zeros((len(sample), RUN_LINES, len(LineFeatures._fields)))
    labels = np.full(features.shape[:2], UNKNOWN)
    mask = np.zeros(features.shape[:2], bool)
    for i, row in enumerate(sample):
        n_lines = len(row.labels)
        features[i, :n_lines] = np.frombuffer(row.features).reshape(n_lines, -1)
        labels[i, :n_lines], mask[i, :n_lines] = (
            np.frombuffer(row.labels, np.int8),
            True,
        )
    return PRIOR_MODEL.fitted(features, labels, mask)


def assess_quality(
    docs: DataFrame, model: LineModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each row of `docs` independently, without a shuffle. Returns `doc_id` and:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence;
    - `content_share`: bytes in content lines divided by bytes in all non-blank lines;
    - `boilerplate_lines`: zero-based line numbers of the remaining non-blank lines;
    - `base_failed`: whether the text has too few words or too many repeated words;
    - `kept`: whether the text passes those checks and meets the minimum content share.

    Null or blank texts get all-zero metrics and fail. Texts are never truncated. Null ids and duplicate rows pass
    through, other columns are ignored, and empty input gives empty output.
    """
    metrics_df = docs.select("doc_id", _metrics_column(model).alias("measures"))
    base_failed, passed = _evaluate_rules(col("measures"), rules)
    return metrics_df.select(
        "doc_id", "measures.*", base_failed.alias("base_failed"), passed.alias("kept")
    )


def filter_by_quality(
    docs: DataFrame, model: LineModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that `assess_quality` marks as `kept`, preserving all columns."""
    _, passed = _evaluate_rules(_metrics_column(model), rules)
    return docs.where(passed)


def line_features(lines: list[bytes]) -> np.ndarray:
    """Return a matrix with one row of `LineFeatures` per line. All `lines` must be non-blank."""
    rows, seen = [], set()
    for line in lines:
        words = line.split()
        letters = line.translate(None, _NOT_LETTERS)
        ends_sentence = words[-1].endswith(_SENTENCE_ENDS)
        # Smoothing constants in the denominators prevent extreme ratios on very short lines.
        features = LineFeatures(
            bias=1,
            length=min(math.log2(len(line)) / 8, 1),
            ends_sentence=ends_sentence,
            fragment=len(line) <= _FRAGMENT_BYTES and not ends_sentence,
            symbols_per_word=min(
                len(line.translate(None, _NOT_SYMBOLS)) / (len(words) + 1), 1
            ),
            capitals=len(letters.translate(None, _NOT_CAPITALS)) / (len(letters) + 4),
            repeated_pairs=(len(words) - 1 - len(set(zip(words, words[1:]))))
            / (len(words) + 1),
            seen_before=line in seen,
            notice=len(line) <= _NOTICE_BYTES
            and bool(_BOILERPLATE_PATTERN.search(line.lower())),
        )
        rows.append(features)
        seen.add(line)
    return np.array(rows, float).reshape(len(lines), len(LineFeatures._fields))


def rule_labels(features: np.ndarray) -> np.ndarray:
    """Label each line using heuristics, with `UNKNOWN` for ambiguous lines."""
    line = LineFeatures(*features.T)
    noise = np.maximum.reduce(
        [2 * line.symbols_per_word, line.capitals, line.repeated_pairs, line.notice]
    )
    window = np.ones(_MENU_LINES)
    in_menu = (
        np.convolve(np.convolve(line.fragment, window) == _MENU_LINES, window, "valid")
        > 0
    )
    is_prose = (noise < 0.25) & ((line.ends_sentence > 0) | (line.length == 1))
    return np.select(
        [(noise > 0.6) | in_menu, is_prose], [BOILERPLATE, CONTENT], UNKNOWN
    ).astype(np.int8)


def _labelled_runs(text: bytes) -> list[tuple[bytes, bytes]]:
    features = line_features([line for line in text.split(b"\n") if line.strip()])
    if not len(features):
        return []
    labels = rule_labels(features)
    starts = range(0, len(features), RUN_LINES)
    return [
        (features[i : i + RUN_LINES].tobytes(), labels[i : i + RUN_LINES].tobytes())
        for i in starts
    ]


def _metrics_column(model: LineModel) -> Column:
    return row_wise_udf(partial(_compute_metrics, model), _METRICS_SCHEMA)(text_bytes())


def _evaluate_rules(metrics: Column, rules: QualityRules) -> tuple[Column, Column]:
    """Return boolean columns for whether a text fails the count thresholds and whether it passes all rules."""
    n_words = metrics["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    return base_failed, ~base_failed & (
        metrics["content_share"] >= rules.min_content_share
    )


def _compute_metrics(model: LineModel, text: bytes) -> tuple:
    words = text.split()
    lines_by_number = {
        number: line for number, line in enumerate(text.split(b"\n")) if line.strip()
    }
    lines = list(lines_by_number.values())
    content_mask = model.viterbi(line_features(lines))
    content_bytes = sum(
        len(line) for line, is_content in zip(lines, content_mask) if is_content
    )
    return (
        len(words),
        len(text.translate(None, _SPACES_AND_CONTINUATIONS)),
        len(text.translate(None, _NOT_SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        content_bytes / max(sum(map(len, lines)), 1),
        [
            number
            for number, is_content in zip(lines_by_number, content_mask)
            if not is_content
        ],
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigram_ids = np.fromiter(
        map({}.setdefault, zip(words, words[1:], words[2:]), range(len(words))),
        np.int64,
    )
    repeated = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    covered = np.zeros(len(words), bool)
    covered[repeated] = covered[repeated + 1] = covered[repeated + 2] = True
    return int(covered.sum())
