"""Burkhard-Keller trees over 64-bit fingerprints, built and searched one level at a time.

A *forest* is an array of `NODE_DTYPE` with one tree per `cell`. A node has at most one child at each Hamming distance,
so by the triangle inequality a search need only follow edges within the radius of the probe's distance to the node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillstream.llm.batches import concat_ranges, run_starts

NODE_DTYPE = np.dtype([("cell", "<i8"), ("fingerprint", "<i8"), ("parent", "<i4")])

_NO_PARENT = -1
_NUM_DISTANCES = 65
_VISIT_BATCH_SIZE = 1 << 16


def build(cells: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Build a forest from `fingerprints`, sorted by cell. The first node of each cell is its root."""
    order = np.lexsort((fingerprints, cells))
    cells = cells[order]
    fingerprints = fingerprints[order]
    parents = np.full(len(cells), _NO_PARENT)
    pending = np.flatnonzero(~run_starts(cells))
    parents[pending] = np.searchsorted(cells, cells[pending])
    while len(pending):
        # When nodes share an edge key, the first becomes the child and the rest move into its subtree.
        _, first_idx, edge_idx = np.unique(
            _edge_keys(fingerprints, parents, pending),
            return_index=True,
            return_inverse=True,
        )
        new_parents = pending[first_idx][edge_idx]
        pending, new_parents = (
            pending[new_parents != pending],
            new_parents[new_parents != pending],
        )
        parents[pending] = new_parents
    return np.rec.fromarrays([cells, fingerprints, parents], NODE_DTYPE)


def search(
    forest: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all (probe, node) pairs in the same cell and within `radius`, in batches of bounded size."""
    fingerprints = forest["fingerprint"].copy()
    probe_fingerprints = probes["fingerprint"].copy()
    children = np.flatnonzero(forest["parent"] != _NO_PARENT)
    edges = _edge_keys(fingerprints, forest["parent"].astype(np.int64), children)
    children = children[np.argsort(edges)]
    edge_offsets = np.bincount(
        edges + 1, minlength=len(forest) * _NUM_DISTANCES + 1
    ).cumsum()

    active_probes = np.flatnonzero(np.isin(probes["cell"], forest["cell"]))
    stack = [
        (active_probes, np.searchsorted(forest["cell"], probes["cell"][active_probes]))
    ]
    while stack:
        probe, node = stack.pop()
        distance = _hamming_distance(probe_fingerprints[probe], fingerprints[node])
        is_match = distance <= radius
        yield probe[is_match], node[is_match]
        first_edge = edge_offsets[
            node * _NUM_DISTANCES + np.maximum(distance - radius, 0)
        ]
        fan_out = (
            edge_offsets[
                node * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES)
            ]
            - first_edge
        )
        probe = np.repeat(probe, fan_out)
        node = children[concat_ranges(first_edge, fan_out)]
        for start in range(0, len(probe), _VISIT_BATCH_SIZE):
            stack.append(
                (
                    probe[start : start + _VISIT_BATCH_SIZE],
                    node[start : start + _VISIT_BATCH_SIZE],
                )
            )


def spanning_edges(
    forest: np.ndarray, probes: np.ndarray, radius: int
) -> list[tuple[int, int]]:
    """Return edges with the same connected components as the matches from `search`, at most one per fingerprint."""
    fingerprints, inverse = np.unique(
        np.concatenate([probes["fingerprint"], forest["fingerprint"]]),
        return_inverse=True,
    )
    roots = np.arange(len(fingerprints))
    for probe, node in search(forest, probes, radius):
        _union_sets(roots, inverse[probe], inverse[len(probes) + node])
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return list(
        zip(fingerprints[non_roots].tolist(), fingerprints[roots[non_roots]].tolist())
    )


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _edge_keys(
    fingerprints: np.ndarray, parents: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Encode each node's edge to its parent as an integer key that sorts by parent, then by distance."""
    return parents[nodes] * _NUM_DISTANCES + _hamming_distance(
        fingerprints[nodes], fingerprints[parents[nodes]]
    )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each (a, b) pair in place, so that `roots` maps every element to its set's smallest member."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed
