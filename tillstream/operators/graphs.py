"""Iterative algorithms on undirected graphs. An `edges` DataFrame has the endpoint columns `a` and `b`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillstream.operators.joins import lookup_join
from tillstream.operators.unions import union_all
from tillstream.session import (
    cached,
    materialize,
    get_shuffle_partitions,
    temporary_settings,
)

# Memberships of a high-degree node or a very large clique are salted into groups of about this size.
MEMBERS_PER_TASK = 100_000
# Data sizes are the same in every iteration, so adaptive query execution has no benefit.
_STATIC_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return edges.select(
        inline(directions), *(name for name in edges.columns if name not in ("a", "b"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and even long chains converge in few iterations.
    """
    a = col("a")
    b = col("b")
    min_node = col("least")
    # From here on, every edge points from its larger endpoint `a` to its smaller endpoint `b`.
    edges = materialize(
        edges.select(greatest(a, b).alias("a"), least(a, b).alias("b")).where(a != b)
    )
    while not _is_star_forest(edges):
        adjacency = symmetrize_edges(edges)
        large_star_min = adjacency.groupBy("a").agg(least(F.min(b), a).alias("least"))
        edges = materialize(
            lookup_join(adjacency.where(b > a), large_star_min, ["a"])
            .select(b, min_node)
            .toDF("a", "b")
        )

        small_star_min = edges.groupBy("a").agg(F.min(b).alias("least"))
        relinked = lookup_join(edges, small_star_min, ["a"]).select(
            when(b == min_node, a).otherwise(b), min_node
        )
        edges = materialize(relinked.toDF("a", "b").distinct())
    return edges.toDF("node", "root")


def pagerank(
    memberships: DataFrame, num_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each `node`'s weighted PageRank `score` after `num_iterations`, starting from uniform scores.

    `memberships` defines the graph with a `node`, a `clique` and that clique's `size`. The edge weight between two
    nodes is the number of cliques they share, and an isolated node distributes its score across all nodes. Edges are
    never materialized: a node receives the total contributions to its cliques, minus its own.
    """
    spark = memberships.sparkSession
    has_edges = col("size") > 1
    degrees = count_if(has_edges).alias("cliques"), F.sum(col("size") - 1).alias(
        "strength"
    )
    nodes = materialize(memberships.groupBy("node").agg(*degrees))
    num_nodes, num_isolated, num_memberships = nodes.agg(
        count("*"), count_if(col("cliques") == 0), F.sum("cliques")
    ).first()
    uniform_score = 1 / max(num_nodes, 1)
    num_partitions = min(
        1 + (num_memberships or 0) // MEMBERS_PER_TASK, get_shuffle_partitions(spark)
    )
    with_counts = lookup_join(
        memberships.where(has_edges), nodes.select("node", "cliques"), ["node"]
    )
    scores = nodes.withColumn("score", lit(uniform_score))
    isolated_score = uniform_score

    # Shuffle and sort the memberships once per join direction, so each iteration shuffles only scores and sums.
    with (
        temporary_settings(
            spark,
            {
                **_STATIC_PLAN_SETTINGS,
                "spark.sql.shuffle.partitions": str(num_partitions),
            },
        ),
        cached(_salt_memberships(with_counts, "node", "cliques", "clique")) as by_node,
        cached(_salt_memberships(with_counts, "clique", "size", "node")) as by_clique,
    ):
        for _ in range(num_iterations):
            contribs = scores.withColumn("offer", try_divide("score", "strength"))
            outgoing = by_node.join(
                contribs.select("node", "offer", _explode_salts("cliques")),
                ["node", "share"],
            )
            clique_totals = outgoing.groupBy("clique", "size").agg(
                F.sum("offer").alias("received")
            )
            incoming = by_clique.join(
                clique_totals.select("clique", "received", _explode_salts("size")),
                ["clique", "share"],
            )
            self_corrections = contribs.withColumn(
                "received", -col("cliques") * coalesce("offer", lit(0.0))
            )
            # Isolated nodes have only the base score that every node receives, so computing it needs no data scan.
            isolated_score = (
                1 - damping + damping * num_isolated * isolated_score
            ) * uniform_score
            score = (isolated_score + damping * F.sum("received")).alias("score")
            static_cols = (F.max(name).alias(name) for name in ("cliques", "strength"))
            scores = materialize(
                union_all(self_corrections, incoming.select("node", "received"))
                .groupBy("node")
                .agg(*static_cols, score)
            )
    return scores.select("node", "score")


def _num_salts(count_col: str) -> Column:
    return greatest(ceil(col(count_col) / MEMBERS_PER_TASK), lit(1))


def _explode_salts(count_col: str) -> Column:
    return explode(sequence(lit(0), _num_salts(count_col) - 1)).alias("share")


def _salt_memberships(
    memberships: DataFrame, key: str, count_col: str, hash_col: str
) -> DataFrame:
    """Partition and sort `memberships` by `key` and a salt (`share`). Keys with a high `count_col` get several salts."""
    salted = memberships.withColumn(
        "share", pmod(xxhash64(hash_col), _num_salts(count_col))
    )
    return salted.repartition(key, "share").sortWithinPartitions(key, "share")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    degrees = (
        symmetrize_edges(edges)
        .groupBy("a")
        .agg(count("*").alias("degree"), F.min("b").alias("least"))
    )
    return degrees.where((col("least") < col("a")) & (col("degree") > 1)).isEmpty()
