"""Test the line CRF against exhaustive enumeration and the quality rules against reference counts and labels."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents,
    prose,
    split_words,
)
from tillstream.llm.line_crf import BOILERPLATE, CONTENT, UNKNOWN, LineModel
from tillstream.llm.quality_rules import (
    PRIOR_MODEL,
    assess_quality,
    fit_line_model,
    filter_by_quality,
)
from tillstream.llm.queries import quality_verdicts, read_table


def random_crf_inputs(seed: int, num_lines: int) -> tuple[LineModel, np.ndarray]:
    rng = np.random.default_rng(seed)
    return LineModel(rng.normal(size=3), rng.normal(size=(2, 2))), rng.normal(
        size=(num_lines, 3)
    )


def enumerate_labellings(model: LineModel, features: np.ndarray):
    """Yield (score, labels, feature and transition counts) for every possible label sequence."""
    for labels in product([0, 1], repeat=len(features)):
        transitions = Counter(pairwise(labels))
        counts = np.array(
            [
                *np.array(labels) @ features,
                *(transitions[pair] for pair in product([0, 1], repeat=2)),
            ]
        )
        yield counts @ np.concatenate([model.weights, model.transitions.ravel()]), list(
            labels
        ), counts


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_the_best_labelling(seed):
    model, features = random_crf_inputs(seed, 1 + seed % 7)
    assert model.viterbi(features) == max(enumerate_labellings(model, features))[1]


def test_forward_backward_matches_enumeration_on_padded_sequence():
    model, features = random_crf_inputs(1, 7)
    scores, _, counts_per_labelling = zip(*enumerate_labellings(model, features[:5]))
    counts = model.expected_counts(features[None], True, np.arange(7)[None] < 5)
    assert counts == pytest.approx(
        np.average(counts_per_labelling, axis=0, weights=np.exp(scores))
    )


def test_fitted_model_recovers_missing_labels():
    rng = np.random.default_rng(0)
    true_labels = np.repeat(rng.choice([BOILERPLATE, CONTENT], (200, 2)), 6, axis=1)
    features = (2 * true_labels - 1 + rng.normal(size=true_labels.shape))[..., None]
    is_masked = rng.random(true_labels.shape) < 0.5
    initial_model = LineModel(np.zeros(1), np.zeros((2, 2)))
    model = initial_model.fitted(
        features, np.where(is_masked, UNKNOWN, true_labels), np.ones_like(is_masked)
    )
    is_correct = (
        np.array([model.viterbi(sequence) for sequence in features]) == true_labels
    )
    assert (
        is_correct[is_masked].mean()
        > 0.92
        > ((features[..., 0] > 0) == true_labels).mean()
    )


def test_edge_case_rows_match_reference_counts(spark, odd_tables):
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert row_multiset(quality_verdicts(spark, odd_tables), *columns) == Counter(
        (*row, not row[-1]) for row in expected
    )


def test_thresholds_are_inclusive(spark):
    unique_words = [f"word{i}" for i in range(60)]
    texts = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    filtered_df = filter_by_quality(
        make_documents(spark, map(" ".join, texts)), PRIOR_MODEL
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2]


def test_rejects_documents_with_low_content_share(spark):
    # The menus and notices are synthetic test data.
    menu = "Home\nAbout us\nProducts\nContact\nNews | Sport | Weather | Jobs\nAll rights reserved."
    links = "\n".join(f"Topic {i} | Page {i} | More" for i in range(40))
    texts = [
        f"{prose(1)}\nA heading\n{prose(2)}\n\n{menu}",
        f"{links}\n{prose(3, 20)}",
        *map(prose, range(4, 12)),
    ]
    docs = make_documents(spark, texts)
    article, link_page, *others = (
        assess_quality(docs, fit_line_model(docs)).orderBy("doc_id").collect()
    )
    assert article.kept and article.boilerplate_lines == list(range(10, 16))
    assert not link_page.base_failed and not link_page.kept
    assert all(row.kept and row.content_share == 1 for row in others)


def test_quality_verdicts_agree_with_unseen_labels(spark, example_tables):
    sf_dir = str(example_tables / "sf0.1")
    labelled_df = quality_verdicts(spark, sf_dir).join(
        read_table(spark, sf_dir, "labels"), "doc_id"
    )
    confusion_matrix = row_multiset(
        labelled_df.where("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
