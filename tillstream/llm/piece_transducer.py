"""A SentencePiece model as a weighted finite-state transducer from bytes to piece ids.

The transducer is the composition of three stages:

- the *normaliser* maps characters, removes extra spaces and adds a leading space, as configured by the model, and
  treats a space and the word boundary marker U+2581 as equivalent;
- the *lexicon* is a trie that emits pieces, or single bytes weighted so that they are only used as a fallback. A
  piece's weight is 1 in a BPE model, and its negative log probability in a unigram model;
- the *merge filter* of a BPE model tracks the previous piece and only allows adjacent pairs that BPE would produce.
  A sequence is a valid BPE tokenization if and only if every adjacent pair is (Berglund, Martens and van der Merwe,
  "Constructing a BPE Tokenization DFA", 2024).

Composing it with a text gives a lattice, whose shortest path in the tropical semiring matches SentencePiece's output.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tillstream.llm.batches import unpack_bytes
from tillstream.llm.character_map import CharacterMap

WORD_BOUNDARY_MARKER = "▁"

_DEAD, _START = 0, 1
_NO_PIECE = -1
_FALLBACK_WEIGHT = 2.0**32
# Unigram penalty for an out-of-vocabulary character, added to the weight of the rarest piece.
_UNKNOWN_PENALTY = 10.0
_FEW_ARCS = 24


class PieceTransducer:
    """A compiled SentencePiece model. Raises `ValueError` for unsupported models."""

    def __init__(self, model: ModelProto) -> None:
        _check_supported(model)
        self.unknown_id = model.trainer_spec.unk_id
        self.prefix = b" " if model.normalizer_spec.add_dummy_prefix else b""
        self._drops_extra_spaces = model.normalizer_spec.remove_extra_whitespaces
        charsmap = model.normalizer_spec.precompiled_charsmap
        self._characters = CharacterMap(charsmap) if charsmap else None
        piece_bytes = [
            _piece_bytes(piece, model.trainer_spec.unk_surface)
            for piece in model.pieces
        ]
        self.spellings = pa.array(piece_bytes, pa.large_binary())

        normal_ids = [
            i for i, piece in enumerate(model.pieces) if piece.type == piece.NORMAL
        ]
        fallback_ids = [
            i for i, piece in enumerate(model.pieces) if piece.type == piece.BYTE
        ]
        self._moves, self._emits = _compile_lexicon(
            {piece_bytes[i]: i for i in fallback_ids + normal_ids}
        )
        ranks = [-piece.score for piece in model.pieces]
        if model.trainer_spec.model_type == model.trainer_spec.BPE:
            self._weights = np.ones(len(piece_bytes))
            self._weights[fallback_ids] = _FALLBACK_WEIGHT
            self._forbids = _MergeFilter(
                {piece_bytes[i].decode(): i for i in normal_ids}, ranks
            ).forbids
        else:
            self._weights = np.array(ranks)
            is_lead_byte = np.array(
                [piece_bytes[i][0] & 0xC0 != 0x80 for i in fallback_ids]
            )
            self._weights[fallback_ids] = is_lead_byte * (
                self._weights[normal_ids].max() + _UNKNOWN_PENALTY
            )
            self._forbids = _no_op_filter

        # If no arc spans a byte pair, every path passes between the two bytes, so the lattice can be split there.
        self.can_cut = np.ones((256, 256), bool)
        marker = WORD_BOUNDARY_MARKER.encode()
        for token in [marker, *(piece_bytes[i] for i in normal_ids)]:
            for pair in pairwise(token):
                self.can_cut[pair] = False
        self.can_cut[marker[-1]] &= self.can_cut[ord(" ")]
        self.can_cut[:, marker[0]] &= self.can_cut[:, ord(" ")]

    def normalise(self, text: bytes) -> bytes:
        """Normalise `text` for the lexicon. Empty text stays empty."""
        rewritten = self._characters.rewrite(text) if self._characters else text
        if not self._drops_extra_spaces:
            return text and self.prefix + rewritten
        words = filter(None, rewritten.decode(errors="replace").split(" "))
        trimmed = " ".join(words).rstrip(" " + WORD_BOUNDARY_MARKER).encode()
        return trimmed and self.prefix + trimmed

    def shortest_paths(self, segments: pa.Array) -> pa.ListArray:
        """Return the piece ids on each segment's shortest path. The search is vectorised across `segments`."""
        data, offsets = unpack_bytes(segments)
        cost = np.full(len(data) + 1, np.inf)
        last_piece = np.zeros(len(cost), np.int32)
        backptr = np.zeros(len(cost), np.int64)
        arcs, arc_counts = self._lattice(data, offsets)
        # Each prefix has a unique BPE tokenization, so only the best state at each position needs to be tracked.
        for depth, n_arcs in enumerate(arc_counts):
            if depth and n_arcs < _FEW_ARCS:
                self._relax_one_by_one(
                    arcs, *map(memoryview, (cost, last_piece, backptr))
                )
                break
            (source, target, piece), arcs = arcs[:, :n_arcs], arcs[:, n_arcs:]
            total = self._weights[piece]
            if depth:
                total = np.where(
                    self._forbids(last_piece[source], piece),
                    np.inf,
                    total + cost[source],
                )
            improved = total < cost[target]
            target = target[improved]
            cost[target], last_piece[target], backptr[target] = (
                total[improved],
                piece[improved],
                source[improved],
            )

        on_path = np.zeros(len(cost), bool)
        starts, pos = offsets[:-1], offsets[1:]
        while (active := pos > starts).any():
            on_path[pos[active]] = True
            starts, pos = starts[active], backptr[pos[active]]
        return pa.ListArray.from_arrays(
            on_path.cumsum(dtype=np.int32)[offsets], last_piece[on_path]
        )

    def _relax_one_by_one(
        self, arcs: np.ndarray, cost: memoryview, last: memoryview, backptr: memoryview
    ) -> None:
        """Relax the remaining arcs sequentially; vectorising over the few longest segments costs more than it saves."""
        weights = memoryview(self._weights)

        @lru_cache(maxsize=1 << 16)
        def is_forbidden(before: int, piece: int) -> bool:
            return bool(self._forbids(np.array([before]), np.array([piece]))[0])

        for source, target, piece in zip(*map(memoryview, arcs)):
            total = cost[source] + weights[piece]
            if total < cost[target] and not is_forbidden(last[source], piece):
                cost[target], last[target], backptr[target] = total, piece, source

    def _lattice(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (source, target, piece) arcs, sorted by start offset in their segment, and counts per offset."""
        lengths = np.diff(offsets)
        starts = np.repeat(offsets[:-1], lengths)
        ends = np.repeat(offsets[1:], lengths)
        source = pos = np.arange(len(data))
        state = np.full(len(data), _START)
        arc_batches = [np.empty((3, 0), np.int32)]
        while len(source):
            byte = data[pos]
            state = self._moves[self._moves[state, byte >> 4], byte & 15]
            pos = pos + 1
            piece = self._emits[state]
            is_final = piece != _NO_PIECE
            arc_batches.append(
                np.stack(
                    [source[is_final], pos[is_final], piece[is_final]], dtype=np.int32
                )
            )
            active = (state != _DEAD) & (pos < ends[source])
            source = source[active]
            pos = pos[active]
            state = state[active]
        arcs = np.concatenate(arc_batches, axis=1)
        depths = arcs[0] - starts[arcs[0]]
        return arcs.take(np.argsort(depths, kind="stable"), axis=1), np.bincount(depths)


class _MergeFilter:
    """Rejects adjacent piece pairs that BPE can't produce. Each state's bitmask is computed lazily on first use.

    Piece b may not follow a if some merge joins a right edge of a to a left edge of b before either edge has been
    merged into its own piece. Pieces are numbered depth-first along their left halves, latest merge first, so the
    pieces forbidden by any one merge form a contiguous index range.
    """

    def __init__(self, ids: dict[str, int], ranks: list[float]) -> None:
        self._ranks, self._right_half = ranks, {}
        children = defaultdict(list)
        for token in sorted(ids, key=lambda token: -ranks[ids[token]]):
            if merge_pair := _last_merge(token, ids, ranks):
                children[merge_pair[0]].append(ids[token])
                self._right_half[ids[token]] = merge_pair[1]
        self._places = np.zeros(len(ranks), np.int64)
        subtree_end = {}

        def index_subtree(piece: int, index: int) -> int:
            self._places[piece], index = index, index + 1
            for child in children[piece]:
                index = index_subtree(child, index)
            subtree_end[piece] = index
            return index

        next_index = 0
        for piece in range(len(ranks)):
            if piece not in self._right_half:
                next_index = index_subtree(piece, next_index)

        def get_forbidden_range(merged: int) -> tuple[float, int, int]:
            right = self._right_half[merged]
            start = int(self._places[right])
            later_merge_ends = (
                subtree_end[child]
                for child in children[right]
                if ranks[child] >= ranks[merged]
            )
            return ranks[merged], start, max(later_merge_ends, default=start + 1)

        self._merges = [
            [get_forbidden_range(merged) for merged in children[left]]
            for left in range(len(ranks))
        ]
        self._rows = np.full(len(ranks), -1)
        self._masks = None
        self._entered = 0

    def forbids(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        rows = self._rows[before]
        if rows.min() < 0:
            for piece in np.unique(before[rows < 0]).tolist():
                self._enter(piece)
            rows = self._rows[before]
        bit_indices = self._places[pieces]
        return self._masks[rows, bit_indices >> 3] >> (bit_indices & 7) & 1

    def _enter(self, piece: int) -> None:
        vocab_size = len(self._ranks)
        if self._masks is None:
            # Rows only consume memory once they are written.
            self._masks = np.zeros((vocab_size, (vocab_size + 7) // 8), np.uint8)
        forbidden = np.zeros(vocab_size, bool)
        edge = piece
        parent_rank = np.inf
        while edge is not None:
            for rank, start, stop in reversed(self._merges[edge]):
                if rank >= parent_rank:
                    break
                forbidden[start:stop] = True
            edge, parent_rank = self._right_half.get(edge), self._ranks[edge]
        self._masks[self._entered], self._rows[piece] = (
            np.packbits(forbidden, bitorder="little"),
            self._entered,
        )
        self._entered += 1


def _no_op_filter(before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    return np.zeros(len(pieces), bool)


def _check_supported(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    if (
        trainer.model_type not in (trainer.BPE, trainer.UNIGRAM)
        or not trainer.byte_fallback
    ):
        raise ValueError("Only BPE and unigram models with byte fallback are supported")
    if trainer.treat_whitespace_as_suffix or not normaliser.escape_whitespaces:
        raise ValueError("Only models that mark the starts of words are supported")
    if model.denormalizer_spec.precompiled_charsmap:
        raise ValueError("Models that rewrite decoded text are not supported")
    if any(piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces):
        raise ValueError("Models with user-defined or unused pieces are not supported")


def _piece_bytes(piece: ModelProto.SentencePiece, unk_surface: str) -> bytes:
    """Return the bytes that `piece` decodes to."""
    if piece.type == piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    return (
        {
            piece.NORMAL: piece.piece.replace(WORD_BOUNDARY_MARKER, " "),
            piece.UNKNOWN: unk_surface,
        }
        .get(piece.type, "")
        .encode()
    )


def _compile_lexicon(ids: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Build the trie's transition table, indexed by nibble to keep it small, and each state's output piece."""
    transitions, outputs = {}, [_NO_PIECE, _NO_PIECE]

    def get_or_add_state(state: int, nibble: int) -> int:
        if (state, nibble) not in transitions:
            transitions[state, nibble] = len(outputs)
            outputs.append(_NO_PIECE)
        return transitions[state, nibble]

    *marker_prefix, marker_end = (
        nibble for byte in WORD_BOUNDARY_MARKER.encode() for nibble in divmod(byte, 16)
    )
    for token, piece in ids.items():
        state = _START
        for byte in token:
            prev_state, state = state, get_or_add_state(
                get_or_add_state(state, byte >> 4), byte & 15
            )
            if byte == ord(" "):
                for nibble in marker_prefix:
                    prev_state = get_or_add_state(prev_state, nibble)
                transitions[prev_state, marker_end] = state
        outputs[state] = piece
    table = np.full((len(outputs), 16), _DEAD, np.int32)
    table[tuple(np.array(list(transitions)).T)] = list(transitions.values())
    return table, np.array(outputs, np.int32)


def _last_merge(
    token: str, ids: dict[str, int], ranks: list[float]
) -> tuple[int, int] | None:
    """Return the two piece ids that BPE merges to form `token`, or None for a single character."""
    parts = list(token)
    merge_pair = None
    last_rank = -np.inf
    while len(parts) > 1:
        pairs = enumerate(pairwise(parts))
        candidates = [
            (ranks[ids[a + b]], i)
            for i, (a, b) in pairs
            if a + b in ids and a in ids and b in ids
        ]
        if not candidates or min(candidates)[0] < last_rank:
            raise ValueError(
                f"The piece {token!r} does not come from merges in the order of their scores"
            )
        last_rank, i = min(candidates)
        merge_pair = ids[parts[i]], ids[parts[i + 1]]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return merge_pair
