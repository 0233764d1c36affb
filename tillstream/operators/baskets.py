"""Exact co-occurrence counts over baskets of any size.

Regular baskets contain a few items, and their combinations are enumerated. *Large* baskets, such as an order number
that a faulty producer used for a third of all items, all go through an inverted index, however many there are. Each
item lists the large baskets that contain it, and an itemset's count includes the intersection of its items' lists.
Items in a large basket are only combined if each is in enough other large baskets to form a frequent itemset.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillstream.functions.conditions import all_not_null
from tillstream.operators.joins import lookup_join
from tillstream.operators.sequences import SkewAwareWindow, sum_over_key
from tillstream.operators.unions import union_all
from tillstream.session import materialize

# A basket with more items than this is large, and its candidate generation is split across tasks.
ITEMS_PER_TASK = 256


@dataclass(frozen=True)
class Baskets:
    """Baskets indexed for co-occurrence counting. `any_large` is true if at least one is large.

    `members` has `basket`, `item` and the basket's `size`. `items` has one row per `item` with its basket count
    (`baskets`) and the list of its `large` baskets, largest first.
    """

    members: DataFrame
    items: DataFrame
    any_large: bool

    @classmethod
    def of(cls, df: DataFrame, basket: str, item: str) -> Baskets:
        """Build baskets from the distinct (basket, item) pairs, ignoring rows where either is null."""
        line_items = (
            df.where(all_not_null(basket, item))
            .select(basket, item)
            .toDF("basket", "item")
        )
        basket_window = SkewAwareWindow.of(
            line_items, ["basket"], ["item"], distinct=True
        )
        members = materialize(
            basket_window.with_columns(size=sum_over_key(lit(1))).rows
        )

        counts = members.groupBy("item").agg(F.count("*").alias("baskets"))
        largest_first = sort_array(collect_list(struct("size", "basket")), asc=False)[
            "basket"
        ].alias("large")
        inverted_index = (
            members.where(_is_large_basket()).groupBy("item").agg(largest_first)
        )
        items = counts.join(inverted_index, "item", "left").withColumn(
            "large", coalesce("large", array())
        )
        return cls(
            members, materialize(items), not members.where(_is_large_basket()).isEmpty()
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return self.members.select("basket").distinct().count()

    def neighbours(self) -> DataFrame:
        """Count the other items that share a basket with each `item`, as `neighbours`."""
        pairs = (
            _extend_itemsets(
                _build_singleton_itemsets(self.members.where(~_is_large_basket()))
            )
            .select("items")
            .distinct()
        )
        partial_counts = [self.items.select("item", lit(0).alias("found"))]
        if self.any_large:
            pairs = self._with_shared_large(materialize(pairs), 2).where(
                size("shared") == 0
            )
            partial_counts.append(self._neighbours_in_large())
        partial_counts.append(
            pairs.select(explode("items").alias("item"), lit(1).alias("found"))
        )
        return (
            union_all(*partial_counts)
            .groupBy("item")
            .agg(F.sum("found").alias("neighbours"))
        )

    def candidate_pairs(self, support: int) -> DataFrame:
        """Return the pair occurrences that must be enumerated to find the pairs that meet the minimum `support`."""
        return _extend_itemsets(self._seeds(support))

    def frequent_pairs(self, support: int) -> DataFrame:
        """Return each ascending pair of `items` found in at least `support` baskets, with its `baskets` count."""
        return self._frequent(self.candidate_pairs(support), 2, support)

    def frequent_sets(self, support: int) -> Iterator[DataFrame]:
        """Like `frequent_pairs`, but yield itemsets of size two, three and so on, ending with the first empty result.

        Only frequent itemsets are extended, and only within baskets that contain both of the itemsets being joined.
        """
        occurrences = self._seeds(support)
        for length in count(2):
            candidates = _extend_itemsets(occurrences)
            frequent = self._frequent(candidates, length, support)
            yield frequent
            if frequent.isEmpty():
                return
            occurrences = materialize(
                lookup_join(
                    candidates, frequent.select("items"), ["items"], "left_semi"
                )
            )

    def _seeds(self, support: int) -> DataFrame:
        """Return the memberships needed to generate every itemset that meets the minimum `support`.

        Every item in such an itemset is frequent. The itemset occurs either in a regular basket or in `support` large
        ones, and therefore in the smallest of those. So a large basket only contributes the items that it shares with
        `support` - 1 larger ones.
        """
        frequent = self.items.where(col("baskets") >= support)
        skipped_baskets = frequent.select(
            "item", F.slice("large", 1, support - 1).alias("largest")
        )
        seeds = lookup_join(self.members, skipped_baskets, ["item"]).where(
            ~array_contains("largest", col("basket"))
        )
        return materialize(_build_singleton_itemsets(seeds))

    def _frequent(self, occurrences: DataFrame, length: int, support: int) -> DataFrame:
        """Return the itemsets that meet `support`, counting regular baskets directly and large ones via the index."""
        counts = occurrences.groupBy("items").agg(
            count_if(~_is_large_basket()).alias("baskets")
        )
        if self.any_large:
            counts = self._with_shared_large(materialize(counts), length)
            counts = counts.select(
                "items", (col("baskets") + size("shared")).alias("baskets")
            )
        return materialize(counts.where(col("baskets") >= support))

    def _with_shared_large(self, itemsets: DataFrame, length: int) -> DataFrame:
        """Add a `shared` column listing the large baskets that contain all `length` items of each itemset."""
        inverted_index = self.items.select("item", "large")
        for position in range(length):
            joined = lookup_join(
                itemsets.withColumn("item", col("items")[position]),
                inverted_index,
                ["item"],
            )
            shared = array_intersect("shared", "large") if position else col("large")
            itemsets = joined.withColumn("shared", shared).drop("item", "large")
        return itemsets

    def _neighbours_in_large(self) -> DataFrame:
        """Count the other items in each `item`'s large baskets, as `found`.

        Items with the same basket list form one group (`kind`) and are counted together. A group's neighbours are the
        items in its largest basket, plus the groups in its other baskets that aren't in the largest one.
        """
        indexed_items = self.items.where(size("large") > 0)
        largest_basket = col("large")[0]
        groups = materialize(
            indexed_items.groupBy("large").agg(
                F.min("item").alias("kind"), F.count("*").alias("members")
            )
        )
        basket_groups = groups.select(explode("large").alias("basket"), "*").toDF(
            "basket", "theirs", "other", "members"
        )
        basket_counts = basket_groups.groupBy("basket").agg(
            (F.sum("members") - 1).alias("members")
        )
        in_largest = lookup_join(
            groups.select("kind", largest_basket.alias("basket")),
            basket_counts,
            ["basket"],
        )
        smaller_baskets = groups.select(
            "kind", largest_basket, explode(array_remove("large", largest_basket))
        )
        outside_largest = lookup_join(
            smaller_baskets.toDF("kind", "largest", "basket"), basket_groups, ["basket"]
        )
        outside_largest = outside_largest.where(
            ~array_contains("theirs", col("largest"))
        )
        partial_counts = union_all(
            in_largest, outside_largest.select("kind", "other", "members").distinct()
        )
        group_counts = (
            partial_counts.groupBy("kind")
            .agg(F.sum("members").alias("found"))
            .join(groups, "kind")
        )
        return lookup_join(indexed_items, group_counts, ["large"]).select(
            "item", "found"
        )


def _is_large_basket() -> Column:
    return col("size") > ITEMS_PER_TASK


def _build_singleton_itemsets(members: DataFrame) -> DataFrame:
    return members.select("basket", "size", array("item").alias("items"))


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Within each basket, join k-itemsets that differ only in their last item into (k + 1)-itemsets."""
    num_salts = ceil(col("size") / ITEMS_PER_TASK)
    with_prefix = occurrences.withColumns(
        {
            "stem": F.slice("items", 1, size("items") - 1),
            "last": element_at("items", -1),
        }
    )
    salted = with_prefix.withColumn("task", pmod(xxhash64("last"), num_salts))
    replicated = with_prefix.select(
        "basket",
        "stem",
        explode(sequence(lit(0), num_salts - 1)).alias("task"),
        col("last").alias("ending"),
    )
    return (
        salted.join(replicated, ["basket", "stem", "task"])
        .where(col("last") < col("ending"))
        .select("basket", "size", concat("items", array("ending")).alias("items"))
    )
