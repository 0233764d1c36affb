"""A per-task cache that avoids tokenizing the same word repeatedly."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillstream.llm.batches import pack_bytes, unpack_bytes

# Frequent words appear early, so a full cache stops adding entries instead of evicting.
MEMO_BYTES = 4 << 20


class SegmentCache:
    """Splits texts into segments that can be tokenized independently, and caches their token ids.

    `encode` maps an array of segments to their lists of ids. `can_split[a, b]` is true if splitting a text between
    bytes a and b leaves its ids unchanged.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], can_split: np.ndarray
    ) -> None:
        self._encode = encode
        self._can_cut = can_split.ravel()
        self._segments = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        data, offsets = unpack_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)

        # Dictionary encoding assigns indices in order of first appearance, so cached segments keep their indices.
        n_cached = len(self._segments)
        encoded = pa.concat_arrays(
            [self._segments, pack_bytes(data, bounds)]
        ).dictionary_encode()
        ids = self._ids
        if len(encoded.dictionary) > n_cached:
            ids = pa.concat_arrays([ids, self._encode(encoded.dictionary[n_cached:])])
        capacity = (
            np.searchsorted(unpack_bytes(encoded.dictionary)[1], MEMO_BYTES, "right")
            - 1
        )
        self._segments, self._ids = encoded.dictionary[:capacity], ids[:capacity]

        by_segment = ids.take(encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(
            by_segment.offsets.take(np.searchsorted(bounds, offsets)), by_segment.values
        )
