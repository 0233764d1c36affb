"""SentencePiece normalisation rules, such as NFKC or case folding, implemented as a transducer over bytes.

A model stores the trie size, the trie, and the null-terminated replacements. The trie is a double array of 32-bit
units: an input byte transitions to the current state's base XOR that byte, if that unit's label matches the byte.
"""

from __future__ import annotations

import numpy as np

_START_STATE = 0
_NO_OUTPUT = -1
_UNIT_BYTES, _BLOCK_UNITS = 4, 256
# Bit fields of a unit. A value unit holds a replacement's start offset and has no other fields.
_LABEL = 0xFF
_IS_FINAL = 1 << 8
_IS_FAR = 1 << 9
_IS_VALUE = 1 << 31
_OFFSET_SHIFT, _FAR_SHIFT = 10, 8


class CharacterMap:
    """A model's deterministic normalisation rules. Raises `ValueError` if they are truncated or malformed."""

    def __init__(self, blob: bytes) -> None:
        trie_size = int.from_bytes(blob[:_UNIT_BYTES], "little")
        payload = blob[_UNIT_BYTES:]
        if (
            not 0 < trie_size < len(payload)
            or trie_size % (_UNIT_BYTES * _BLOCK_UNITS)
            or payload[-1]
        ):
            raise ValueError("The model's rewriting rules are damaged")
        units = np.frombuffer(payload[:trie_size], "<u4").astype(np.int64)
        self._replacements = payload[trie_size:]
        offsets = units >> _OFFSET_SHIFT << np.where(units & _IS_FAR, _FAR_SHIFT, 0)
        self._labels = units & (_IS_VALUE | _LABEL)
        self._bases = np.arange(len(units)) ^ offsets
        is_final = units & (_IS_VALUE | _IS_FINAL) == _IS_FINAL
        self._outputs = np.full(len(units), _NO_OUTPUT, np.int32)
        self._outputs[is_final] = units[self._bases[is_final]] & ~_IS_VALUE

    def rewrite(self, text: bytes) -> bytes:
        """Apply the longest matching rule at each position, from left to right. Replacements are not rescanned."""
        parts, cursor = [], 0
        for start, end, output in zip(
            *(column.tolist() for column in self._longest_matches(text))
        ):
            if start >= cursor:
                parts += (
                    text[cursor:start],
                    self._replacements[output : self._replacements.index(0, output)],
                )
                cursor = end
        return b"".join([*parts, text[cursor:]])

    def _longest_matches(
        self, text: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and output of each position's longest match, if any. Vectorised across positions."""
        data = np.frombuffer(text, np.uint8)
        ends, outputs = np.zeros((2, len(data)), np.int32)
        start = pos = np.arange(len(data), dtype=np.int32)
        state = np.full(len(data), _START_STATE)
        while len(start):
            byte = data[pos]
            state, pos = self._bases[state] ^ byte, pos + 1
            is_active = self._labels[state] == byte
            is_final = is_active & (self._outputs[state] != _NO_OUTPUT)
            ends[start[is_final]], outputs[start[is_final]] = (
                pos[is_final],
                self._outputs[state[is_final]],
            )
            is_active &= pos < len(data)
            start = start[is_active]
            pos = pos[is_active]
            state = state[is_active]
        starts = np.flatnonzero(ends)
        return starts, ends[starts], outputs[starts]
