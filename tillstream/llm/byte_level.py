"""Word-level caching that runs a `tokenizers` tokenizer once per distinct word instead of once per text."""

from __future__ import annotations

import codecs
import json
import re
import string
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillstream.llm.segments import SegmentCache

# Latin or Cyrillic letters after an optional space, which a byte-level pre-tokenizer never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ѿ]+")


def build_word_cache(definition: str) -> SegmentCache:
    """Build a cache of token ids, without special tokens, for the tokenizer with this JSON `definition`.

    Only plain byte-level tokenizers are known to encode words independently. All others encode whole texts.
    """
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    split_words = _is_plain_byte_level(config)
    tokenize = tokenizer.model.tokenize
    alphabet = _byte_alphabet()

    def encode_segment(segment: bytes) -> list[int]:
        text = segment.decode(errors="replace")
        if split_words and _PLAIN_WORD.fullmatch(text):
            # Skip pre-tokenization: it costs as much as all the merges, and here it would only remap the bytes.
            return [
                token.id
                for token in tokenize(
                    codecs.charmap_decode(segment, "strict", alphabet)[0]
                )
            ]
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_batch(segments: pa.Array) -> pa.ListArray:
        return pa.array(
            map(encode_segment, segments.to_numpy(zero_copy_only=False)),
            pa.list_(pa.int32()),
        )

    return SegmentCache(
        encode_batch,
        (
            _word_boundaries(config["added_tokens"])
            if split_words
            else np.zeros((256, 256), bool)
        ),
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_sequence = pre_tokenizer.get("add_prefix_space") or any(
        map(config.get, ["normalizer", "truncation", "padding"])
    )
    return (
        is_byte_level
        and not alters_sequence
        and not any(map(_affects_word_splitting, config["added_tokens"]))
    )


def _affects_word_splitting(token: dict) -> bool:
    return (
        token["rstrip"]
        or token["single_word"]
        or bool(_PLAIN_WORD.fullmatch(token["content"] + "a"))
    )


def _byte_alphabet() -> str:
    """Return the byte-to-character table: visible bytes map to themselves, the rest to code points from U+0100."""
    substitutes = map(chr, count(0x100))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def _word_boundaries(added_tokens: list[dict]) -> np.ndarray:
    """Return a mask of the byte pairs that a byte-level pre-tokenizer splits regardless of context."""
    is_boundary = np.zeros((256, 256), bool)
    whitespace_end_bytes = {
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    }
    non_whitespace = [byte for byte in range(256) if byte not in whitespace_end_bytes]
    is_boundary[np.ix_(non_whitespace, list(string.whitespace.encode()))] = True
    is_boundary[
        np.ix_(
            list((string.ascii_letters + string.digits).encode()),
            list(string.punctuation.encode()),
        )
    ] = True
    for token in added_tokens:
        for pair in pairwise(token["content"].encode()):
            is_boundary[pair] = False
    return is_boundary
