"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

When their bits are split into blocks, fingerprints within Hamming distance r differ in at most r blocks. Each choice
of blocks therefore partitions the distinct fingerprints into buckets, called *cells*, and every near-duplicate pair
shares at least one cell. Oversized cells are split recursively on the bits that still vary among their members. Cells
are grouped into shards of bounded size, each with a forest of BK-trees, and a fingerprint only probes the trees of
its own cells. The search is exact.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillstream.llm.batches import row_wise_udf
from tillstream.llm.bk_trees import NODE_DTYPE, build, spanning_edges
from tillstream.llm.corpus import (
    DOCUMENT_KEY,
    select_representatives,
    key_columns,
    with_row_ids,
    text_bytes,
)
from tillstream.operators.graphs import connected_components
from tillstream.operators.joins import lookup_join
from tillstream.operators.unions import union_all
from tillstream.session import materialize, get_shuffle_partitions

_BITS = 64
_SEED = 42
_MAX_MASKS = 64
_ALL_BITS = -1
_SINGLE_BITS = (np.int64(1) << np.arange(_BITS)).tolist()


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    forest_nodes: int = 4096,
) -> DataFrame:
    """Cluster near-duplicates, returning each row's key, `fingerprint`, `component_id`, `group_size` and `kept`.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the smallest document id in
    the connected component, and that document is the one kept. `forest_nodes` bounds per-task memory and does not
    affect the result.

    Null and blank texts have fingerprint 0 and are matched like any other. `component_id` is null only if all ids in
    the component are null, and duplicate rows are kept only once. Texts are never truncated, other columns are
    ignored, and empty input gives empty output.
    """
    fingerprint_udf = row_wise_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    hashed = with_row_ids(
        docs.select(*key_columns(), fingerprint_udf(text_bytes()).alias("fingerprint"))
    )
    edges = find_near_duplicate_edges(
        materialize(hashed.select("fingerprint").distinct()), max_distance, forest_nodes
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    groups = lookup_join(hashed, roots, ["fingerprint"], "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    result = select_representatives(materialize(groups), ["root"])
    return result.select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("keep_id").alias("component_id"),
        "group_size",
        "kept",
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and a text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, forest_nodes: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same components as all pairs of distinct `fingerprints` within `max_distance`.

    Each shard's fingerprints probe that shard's forests. The join broadcasts the forests if their measured size is
    small enough, and falls back to a shuffle otherwise.
    """
    forests = _build_forests(fingerprints, max_distance, forest_nodes)
    target_part = explode(sequence("part", col("parts") - 1)).alias("part")
    probes = forests.select("shard", target_part, col("forest").alias("probes"))
    # Rows are small but expensive to process, so set the partition count explicitly instead of relying on AQE.
    probes = probes.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "shard", "part"
    )

    def find_edges(forest: bytes, probe_nodes: bytes) -> list[tuple[int, int]]:
        return spanning_edges(
            np.frombuffer(forest, NODE_DTYPE),
            np.frombuffer(probe_nodes, NODE_DTYPE),
            max_distance,
        )

    edges = row_wise_udf(find_edges, "array<struct<a: long, b: long>>")(
        "forest", "probes"
    )
    return (
        lookup_join(probes, forests.drop("parts"), ["shard", "part"])
        .select(inline(edges))
        .distinct()
    )


def cell_masks(n_fingerprints: int, max_distance: int, cell_size: int) -> list[int]:
    """Return signed bitmasks sized for cells of about `cell_size`. Near-duplicates match under at least one mask."""
    if max_distance >= _BITS:
        return [0]
    blocks = max_distance + 1
    while blocks < _BITS and math.comb(blocks + 1, max_distance) <= _MAX_MASKS:
        if n_fingerprints <= cell_size << (_BITS // blocks * (blocks - max_distance)):
            break
        blocks += 1
    return [
        sum(subset)
        for subset in combinations(
            _split_bits_round_robin(_ALL_BITS, blocks), blocks - max_distance
        )
    ]


def split_oversized_cells(
    nodes: DataFrame, max_distance: int, crowd_size: int
) -> DataFrame:
    """Split cells larger than `crowd_size` so that every near-duplicate pair still shares a cell.

    `nodes` and the result have columns `fingerprint` and `cell`. Each pass fixes a fraction of a cell's varying bits,
    so few passes are needed regardless of its size. A cell with at most `max_distance` varying bits contains only
    near-duplicates and is not split.
    """
    bits = col("fingerprint")
    varying = col("varying")
    completed = []
    masks = row_wise_udf(
        partial(_split_bits_round_robin, blocks=max_distance + 1), "array<long>"
    )(varying).alias("masks")
    subcells = transform(
        "masks", lambda mask, i: xxhash64("cell", i, bits.bitwiseAND(mask))
    )
    cell_stats = count("*").alias("size"), bit_or(bits).bitwiseXOR(bit_and(bits)).alias(
        "varying"
    )
    needs_split = (col("size") > crowd_size) & (bit_count(varying) > max_distance)
    while True:
        oversized = materialize(
            nodes.groupBy("cell").agg(*cell_stats).where(needs_split)
        )
        if oversized.isEmpty():
            return union_all(*completed, nodes)
        with_masks = materialize(
            lookup_join(
                nodes, materialize(oversized.select("cell", masks)), ["cell"], "left"
            )
        )
        completed.append(with_masks.where(isnull("masks")).select(bits, "cell"))
        nodes = with_masks.select(bits, explode(subcells).alias("cell"))


def _split_bits_round_robin(bits: int, blocks: int) -> list[int]:
    """Distribute the set bits of the signed integer `bits` round-robin across `blocks` signed masks."""
    set_bits = [bit for bit in _SINGLE_BITS if bits & bit]
    return [sum(set_bits[block::blocks]) for block in range(blocks)]


def _build_forests(
    fingerprints: DataFrame, max_distance: int, forest_nodes: int
) -> DataFrame:
    """Build one `forest` per `shard` and `part`. Shards larger than `forest_nodes` are split into several `parts`."""
    n_fingerprints = fingerprints.count()
    bits = col("fingerprint")
    masks = cell_masks(n_fingerprints, max_distance, math.isqrt(forest_nodes))
    cells = array(
        *(xxhash64(lit(i), bits.bitwiseAND(mask)) for i, mask in enumerate(masks))
    )
    # Up to this size, probing half of a cell's parts is cheaper per fingerprint than adding one new cell per block.
    max_cell_size = 2 * (max_distance + 1) * forest_nodes
    nodes = split_oversized_cells(
        fingerprints.select(bits, explode(cells).alias("cell")),
        max_distance,
        max_cell_size,
    )
    n_shards = 2 * nodes.count() // forest_nodes + 1
    nodes = nodes.withColumn("shard", pmod("cell", n_shards))
    part_counts = nodes.groupBy("shard").agg(
        ceil(count("*") / forest_nodes).alias("parts")
    )
    nodes = lookup_join(
        nodes, materialize(part_counts.where(col("parts") > 1)), ["shard"], "left"
    ).fillna(1, ["parts"])

    def build_forest(pairs: list[int]) -> bytes:
        return build(*np.array(pairs, np.int64).reshape(-1, 2).T).tobytes()

    forest = row_wise_udf(build_forest, "binary")(
        flatten(collect_list(array("cell", bits)))
    ).alias("forest")
    return materialize(
        nodes.groupBy(
            "shard", "parts", pmod(xxhash64(bits), "parts").alias("part")
        ).agg(forest)
    )
