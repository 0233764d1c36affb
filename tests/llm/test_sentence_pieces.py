"""Test the transducer-based tokenizer against the SentencePiece library."""

from __future__ import annotations

import random
import sys
import unicodedata
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.texts import EDGE_CASE_ROWS, row_multiset, make_documents
from tillstream.llm import segments
from tillstream.llm.character_map import CharacterMap
from tillstream.llm.queries import load_sentencepiece_model
from tillstream.llm.sentence_pieces import (
    compile_model,
    decode_documents,
    encode_documents,
)


@pytest.fixture(scope="module")
def library(tokenizers) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(tokenizers / "piece_bpe_32k.model"))


def random_texts(library: SentencePieceProcessor) -> list[str]:
    """Generate texts from random vocabulary pieces, edge-case characters and single-character runs."""
    rng = random.Random(3)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", rng.choice("  ▁"))
        for piece_id in range(len(library))
    ]
    pools = [pieces, pieces[259:700], [*" ▁\n\r\x00😀𝔘ꙮa=-", "  "]]
    texts = [
        "".join(rng.choice(rng.choice(pools)) for _ in range(rng.randint(1, 20)))
        for _ in range(6000)
    ]
    return texts + [char * length for char in " ▁a-=.*" for length in range(1, 70)]


def precompiled_charsmap(rule_name: str) -> bytes:
    normaliser = SentencePieceNormalizer(rule_name=rule_name)
    return ModelProto.FromString(
        normaliser.serialized_model_proto()
    ).normalizer_spec.precompiled_charsmap


def test_shortest_path_ids_match_sentencepiece(library, monkeypatch):
    monkeypatch.setattr(segments, "MEMO_BYTES", 2000)
    texts = random_texts(library)
    model = load_sentencepiece_model()
    cache = segments.SegmentCache(model.shortest_paths, model.can_cut)
    for batch in (texts[::2], texts[1::2]):
        assert cache.encode(
            pa.array([b" " + text.encode() for text in batch])
        ).to_pylist() == library.encode(batch)


@pytest.mark.parametrize(
    ("kind", "drops_spaces", "adds_prefix"),
    [("UNIGRAM", False, True), ("UNIGRAM", True, False), ("BPE", True, True)],
)
def test_model_variants_match_sentencepiece(library, kind, drops_spaces, adds_prefix):
    variant = ModelProto.FromString(library.serialized_model_proto())
    variant.trainer_spec.model_type = getattr(variant.trainer_spec, kind)
    variant.normalizer_spec.remove_extra_whitespaces = drops_spaces
    variant.normalizer_spec.add_dummy_prefix = adds_prefix
    if kind == "UNIGRAM":
        # Synthetic scores in multiples of 0.25 tie often and sum without rounding error.
        rng = random.Random(5)
        for piece in variant.pieces:
            piece.score = -rng.randint(8, 60) / 4
    serialized = variant.SerializeToString()
    texts = random_texts(library)
    model = compile_model(serialized)
    normalised = pa.array([model.normalise(text.encode()) for text in texts])
    ids = segments.SegmentCache(model.shortest_paths, model.can_cut).encode(normalised)
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=serialized).encode(
        texts
    )


@pytest.mark.parametrize("rules", ["nfkc", "nmt_nfkc_cf"])
def test_normalisation_matches_sentencepiece_for_all_characters(rules):
    characters = "".join(
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) != "Cs"
    )
    text = characters + unicodedata.normalize("NFD", characters)
    whitespace_options = {
        "add_dummy_prefix": False,
        "escape_whitespaces": False,
        "remove_extra_whitespaces": False,
    }
    expected = SentencePieceNormalizer(rule_name=rules, **whitespace_options).normalize(
        text
    )
    assert (
        CharacterMap(precompiled_charsmap(rules)).rewrite(text.encode())
        == expected.encode()
    )


@pytest.mark.parametrize(
    ("rules", "drops_spaces"), [("nmt_nfkc", True), ("nmt_nfkc_cf", False)]
)
def test_models_with_normalisation_rules_match_sentencepiece(
    spark, library, rules, drops_spaces
):
    variant = ModelProto.FromString(library.serialized_model_proto())
    variant.normalizer_spec.precompiled_charsmap = precompiled_charsmap(rules)
    variant.normalizer_spec.remove_extra_whitespaces = drops_spaces
    # Generate texts from characters that normalisation composes, expands, removes or maps to spaces.
    rng = random.Random(6)
    chars = "Ae ﬁ½㍿Ｚｶﾞ¨▁\u0301\u0323\u1100\u1161\u11a8\xa0\u200b\t\n\x00\x01"
    texts = [
        *chars,
        *("".join(rng.choices(chars, k=rng.randint(0, 12))) for _ in range(3000)),
    ]
    serialized = variant.SerializeToString()
    encoded_df = encode_documents(
        make_documents(spark, texts), compile_model(serialized)
    )
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    assert [row.ids for row in sorted(encoded_df.collect())] == expected


def test_very_long_words(library):
    texts = [
        "a" * 200_000,
        "".join(random.Random(4).choices("ACGT", k=100_000)),
        " " * 5000,
    ]
    model = load_sentencepiece_model()
    assert model.shortest_paths(
        pa.array([b" " + text.encode() for text in texts])
    ).to_pylist() == library.encode(texts)


def test_edge_case_rows_round_trip(odd_docs, library):
    encoded_df = encode_documents(odd_docs, load_sentencepiece_model())
    expected_ids = [
        (doc_id, tuple(library.encode(text or "")))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert row_multiset(
        encoded_df, "doc_id", "ids", "n_tokens", "round_trip"
    ) == Counter((*row, len(row[1]), True) for row in expected_ids)
    decoded_df = decode_documents(encoded_df, load_sentencepiece_model())
    assert row_multiset(decoded_df, "doc_id", "text") == Counter(
        (doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS
    )


def test_literal_word_boundary_marker_fails_round_trip_check(spark):
    assert (
        not encode_documents(make_documents(spark, ["a▁b"]), load_sentencepiece_model())
        .first()
        .round_trip
    )


def test_decodes_special_and_invalid_ids(spark, library):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [1, word_id, 2],
        [word_id, 0],
        [word_id, invalid_byte_id],
        [word_id, None, -1, 32000],
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(enumerate(id_lists), "doc_id long, ids array<int>"),
        load_sentencepiece_model(),
    )
    assert [text for _, text in sorted(decoded_df.collect())] == [
        "",
        *library.decode([*id_lists[1:4], [word_id, 0, 0, 0]]),
    ]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"normalizer_spec": {"precompiled_charsmap": b"rules"}}, "damaged"),
        (
            {"denormalizer_spec": {"precompiled_charsmap": b"rules"}},
            "rewrite decoded text",
        ),
        ({"trainer_spec": {"treat_whitespace_as_suffix": True}}, "starts of words"),
        ({"trainer_spec": {"byte_fallback": False}}, "byte fallback"),
        ({"trainer_spec": {"model_type": "WORD"}}, "BPE and unigram"),
    ],
)
def test_rejects_unsupported_models(library, change, complaint):
    model = ModelProto.FromString(library.serialized_model_proto())
    model.MergeFrom(ModelProto(**change))
    with pytest.raises(ValueError, match=complaint):
        compile_model(model.SerializeToString())
