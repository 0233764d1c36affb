"""Simple-8b encoding of unsigned integers (Anh and Moffat, "Index Compression Using 64-Bit Words", 2010).

The top four bits of a word are a *selector*, which specifies how many equal-width values fill the other 60 bits,
least significant first. Words never span *blocks* of `BLOCK` values, and block offsets are stored, so any range can
be decoded without reading the rest. A value too large for a word is an *escape*: its word has all bits set, and the
value is stored in a separate array.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillstream.llm.batches import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK = 1024

_PAYLOAD_BITS = 60
_ESCAPE = (1 << _PAYLOAD_BITS) - 1
_VALUES_PER_BATCH = 1024 * BLOCK


class Packed(NamedTuple):
    """Encoded values. Entries b and b + 1 of the offset arrays delimit the `words` and `escapes` of block b."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(values: np.ndarray) -> Packed:
    """Encode `values`, greedily packing as many as fit into each word."""
    starts = range(0, len(values), _VALUES_PER_BATCH)
    batches = [
        _pack(np.minimum(values[i : i + _VALUES_PER_BATCH].astype(np.uint64), _ESCAPE))
        for i in starts
    ]
    words = np.concatenate([np.empty(0, np.uint64), *(words for words, _ in batches)])
    words_per_block = np.concatenate(
        [np.empty(0, np.int64), *(sizes for _, sizes in batches)]
    )
    escape_indices = np.flatnonzero(values >= _ESCAPE)
    escape_offsets = np.searchsorted(
        escape_indices, np.arange(len(words_per_block) + 1) * BLOCK
    )
    return Packed(
        words,
        values[escape_indices].astype(np.uint64),
        lengths_to_offsets(words_per_block),
        escape_offsets,
    )


def decode(packed: Packed, start: int, stop: int) -> np.ndarray:
    """Decode the values in the index range [`start`, `stop`), reading only the blocks that contain them."""
    start_block = start // BLOCK
    stop_block = -(-stop // BLOCK)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[stop_block]
    ]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(COUNTS[selectors])
    values = np.zeros(offsets[-1], np.uint64)
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS
    ):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        payloads = words[word_indices]
        pos = offsets[word_indices]
        for slot in range(COUNTS[selector]):
            values[slot:][pos] = payloads >> slot * width & (1 << width) - 1
    values[values == _ESCAPE] = packed.escapes[
        packed.escape_offsets[start_block] : packed.escape_offsets[stop_block]
    ]
    return values[start - start_block * BLOCK : stop - start_block * BLOCK]


def _pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack values of at most 60 bits, returning the words and the word count per block."""
    best = _best_selectors(values)
    # Each word's start depends on the previous word, so vectorise across blocks and advance one word at a time.
    is_word_start = np.zeros(len(values), bool)
    pos = np.arange(0, len(values), BLOCK)
    while len(pos):
        is_word_start[pos] = True
        pos = pos + COUNTS[best[pos]]
        pos = pos[(pos % BLOCK != 0) & (pos < len(values))]

    offsets = np.flatnonzero(is_word_start)
    selectors = best[offsets]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS
    ):
        word_indices, width = np.flatnonzero(selectors == selector), int(
            WIDTHS[selector]
        )
        pos = offsets[word_indices]
        words[word_indices] |= sum(
            values[slot:][pos] << slot * width for slot in range(COUNTS[selector])
        )
    return words, np.bincount(offsets // BLOCK)


def _best_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    sentinel = np.iinfo(np.uint8).max
    n_blocks = -(-len(values) // BLOCK)
    narrowest = np.searchsorted(
        np.uint64(1) << WIDTHS.astype(np.uint64), values, "right"
    ).astype(np.uint8)
    narrowest = np.pad(
        narrowest, (0, n_blocks * BLOCK - len(values)), constant_values=sentinel
    ).reshape(n_blocks, BLOCK)
    # `required` is the first selector wide enough for all of the next `span` values.
    required = np.pad(narrowest, ((0, 0), (0, COUNTS[0])), constant_values=sentinel)
    span = 1
    best = np.full(narrowest.shape, len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        shift = COUNTS[selector] - span
        span = COUNTS[selector]
        required = np.maximum(required[:, :-shift], required[:, shift:])
        best -= required[:, :BLOCK] <= selector
    return best.ravel()
