"""Test SimHash fingerprints, BK-trees and connected components against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tests.llm.texts import EDGE_CASE_ROWS, row_multiset, nulls_last, split_words
from tillstream.llm import bk_trees
from tillstream.llm.queries import near_duplicate_groups
from tillstream.llm.simhash import (
    cell_masks,
    find_near_duplicate_edges,
    split_oversized_cells,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_components(nodes, edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def brute_force_edges(nodes, radius: int = 3):
    return [(a, b) for a in nodes for b in nodes if hamming_distance(a, b) <= radius]


def clustered_fingerprints(count: int) -> list[int]:
    """Generate chains of signed fingerprints with up to five bit flips per step, plus a dense cluster near zero."""
    rng = random.Random(1)
    fingerprints = list(range(count // 3))
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            fingerprints[-1] ^ flip_mask if rng.random() < 0.9 else rng.getrandbits(64)
        )
    return sorted(set(np.array(fingerprints, np.uint64).view(np.int64).tolist()))


def skewed_fingerprints(count: int) -> list[int]:
    """Generate signed fingerprints that share their first cell and vary in only 20 bits, including the sign bit."""
    rng = random.Random(2)
    variable_bits = [*rng.sample([bit for bit in range(63) if bit % 4], 19), 63]
    centre = rng.getrandbits(64)
    fingerprints = [
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 10)))
        for _ in range(count)
    ]
    return sorted(set(np.array(fingerprints, np.uint64).view(np.int64).tolist()))


def test_edge_case_rows_match_brute_force(spark, odd_tables):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(
        distinct_fingerprints, brute_force_edges(distinct_fingerprints)
    )
    expected = Counter(
        (
            doc_id,
            f"{fp:016x}",
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp]
                ),
                key=nulls_last,
            ),
        )
        for doc_id, fp in doc_fingerprints
    )
    groups_df = near_duplicate_groups(spark, odd_tables)
    assert row_multiset(groups_df, "doc_id", "fingerprint", "component_id") == expected
    assert groups_df.where("kept").count() == len(set(components.values()))


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bk_tree_search_returns_same_cell_nodes_within_radius(radius):
    fingerprints = np.array(clustered_fingerprints(300))
    forest = bk_trees.build(fingerprints % 2, fingerprints)
    probes = bk_trees.build(fingerprints[::3] % 3, fingerprints[::3])
    actual = [
        pair
        for batch in bk_trees.search(forest, probes, radius)
        for pair in zip(*batch)
    ]
    expected = [
        (a, b)
        for a, (cell, fp, _) in enumerate(probes.tolist())
        for b, (other_cell, other_fp, _) in enumerate(forest.tolist())
        if cell == other_cell and hamming_distance(fp, other_fp) <= radius
    ]
    assert sorted(actual) == expected


def test_oversized_shards_preserve_components(spark, as_if_huge):
    fingerprints = clustered_fingerprints(500)
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long").coalesce(2),
        3,
        forest_nodes=32,
    )
    assert reference_components(
        fingerprints, edges_df.collect()
    ) == reference_components(fingerprints, brute_force_edges(fingerprints))


def test_splitting_caps_cell_size_and_colocates_near_duplicates(spark):
    fingerprints = skewed_fingerprints(700)
    cells_by_fingerprint = defaultdict(set)
    single_cell_df = spark.createDataFrame(
        [(fp, 0) for fp in fingerprints], "fingerprint long, cell long"
    ).coalesce(2)
    nodes = split_oversized_cells(single_cell_df, 3, crowd_size=100).collect()
    for node in nodes:
        cells_by_fingerprint[node.fingerprint].add(node.cell)
    assert max(Counter(node.cell for node in nodes).values()) <= 100
    assert all(
        cells_by_fingerprint[a] & cells_by_fingerprint[b]
        for a, b in brute_force_edges(fingerprints)
    )


def test_cell_is_not_split_when_all_pairs_are_within_radius(spark):
    nodes = [(fp, 0) for fp in range(8)]
    result_df = split_oversized_cells(
        spark.createDataFrame(nodes, "fingerprint long, cell long"), 3, crowd_size=2
    )
    assert sorted(result_df.collect()) == nodes


def test_skewed_fingerprints_preserve_components(spark):
    fingerprints = sorted({*skewed_fingerprints(600), *clustered_fingerprints(150)})
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long").coalesce(2),
        3,
        forest_nodes=16,
    )
    assert reference_components(
        fingerprints, edges_df.collect()
    ) == reference_components(fingerprints, brute_force_edges(fingerprints))


@pytest.mark.parametrize("count", [10, 10**7, 10**11])
def test_near_duplicates_match_under_at_least_one_mask(count):
    masks = cell_masks(count, 3, 64)
    rng = random.Random(count)
    assert count <= 64 << min(hamming_distance(mask, 0) for mask in masks)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not flip_mask & mask for mask in masks)
