"""Market basket analysis. A basket is the set of products created under one order number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, coalesce, col, count, size

from tillstream.operators.baskets import Baskets
from tillstream.operators.graphs import connected_components, pagerank
from tillstream.operators.joins import lookup_join
from tillstream.operators.unions import union_all


def build_order_baskets(events: DataFrame) -> Baskets:
    """Build one basket per order from the stored order `events` with status `created`."""
    return Baskets.of(
        events.where(col("status") == "created"), "order_number", "product_id"
    )


def find_frequent_pairs(baskets: Baskets, support: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least `support` baskets, with their lift."""
    marginal_product = col("baskets_a").cast("double") * col("baskets_b")
    return _count_pairs(baskets, support).withColumn(
        "lift", col("together") * float(baskets.count()) / marginal_product
    )


def find_product_families(
    baskets: Baskets, support: int = 2, one_in: int = 20
) -> DataFrame:
    """Assign each product to a family: its connected component in the co-purchase graph.

    Two products are linked if they share at least `support` baskets and have Jaccard similarity >= `1 / one_in`.
    """
    union_size = col("baskets_a") + col("baskets_b") - col("together")
    edges = _count_pairs(baskets, support).where(col("together") * one_in >= union_size)
    components = connected_components(
        edges.selectExpr("product_a AS a", "product_b AS b")
    )
    item_components = baskets.items.join(components, col("item") == col("node"), "left")
    products = item_components.select(
        col("item").alias("product_id"), coalesce("root", "item").alias("family_id")
    )
    family_sizes = components.groupBy(col("root").alias("family_id")).agg(
        (count("*") + 1).alias("family_size")
    )
    return lookup_join(products, family_sizes, ["family_id"], "left").fillna(
        {"family_size": 1}
    )


def frequent_sets(baskets: Baskets, support: int = 5) -> DataFrame:
    """Return all itemsets of two or more products that occur in at least `support` baskets."""
    return union_all(*baskets.frequent_sets(support)).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
    )


def compute_product_centrality(baskets: Baskets) -> DataFrame:
    """Compute each product's degree (`neighbours`) and PageRank `score`, weighted by shared baskets."""
    scores = pagerank(
        baskets.members.selectExpr("item AS node", "basket AS clique", "size")
    )
    return (
        baskets.neighbours()
        .toDF("node", "neighbours")
        .join(scores, "node")
        .withColumnRenamed("node", "product_id")
    )


def _count_pairs(baskets: Baskets, support: int) -> DataFrame:
    item_counts = baskets.items.select("item", "baskets")
    pairs = baskets.frequent_pairs(support).selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "baskets AS together"
    )
    for suffix in ("a", "b"):
        pairs = lookup_join(
            pairs,
            item_counts.toDF(f"product_{suffix}", f"baskets_{suffix}"),
            [f"product_{suffix}"],
        )
    return pairs
