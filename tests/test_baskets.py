"""Test market basket and graph analyses against brute force, using a mix of large and typical baskets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from tests.rows import frame, sort_rows, values
from tillstream.operators import baskets as basket_operator
from tillstream.operators import graphs
from tillstream.reports import baskets as reports

_rng = random.Random(3)
BASKETS = [
    *(
        {0, 1, 2, 3, *_rng.sample(range(4, 14), extra_count)}
        for extra_count in (6, 5, 4, 3, 2)
    ),
    *(set(_rng.sample(range(-2, 16), _rng.randint(1, 3))) for _ in range(50)),
    {98},
    {99},
]


@pytest.fixture(params=[2, 4, 100], ids=["many large", "five large", "none large"])
def baskets(spark, monkeypatch, request):
    """Build baskets from duplicated order lines, plus rows that should be filtered out."""
    monkeypatch.setattr(basket_operator, "ITEMS_PER_TASK", request.param)
    monkeypatch.setattr(graphs, "MEMBERS_PER_TASK", 2 * request.param)
    lines = [
        (str(order_number), product, "created")
        for order_number, basket in enumerate(BASKETS)
        for product in basket
    ]
    excluded_lines = [(None, 1, "created"), ("0", None, "created"), ("0", 77, "paid")]
    return reports.build_order_baskets(
        frame(
            spark,
            "order_number string, product_id bigint, status string",
            [*lines, *lines, *excluded_lines],
        )
    )


def count_itemsets(size):
    return Counter(
        itemset for basket in BASKETS for itemset in combinations(sorted(basket), size)
    )


def test_frequent_pairs(baskets):
    expected = [
        (*pair, count) for pair, count in count_itemsets(2).items() if count >= 2
    ]
    assert values(
        reports.find_frequent_pairs(baskets), "product_a", "product_b", "together"
    ) == sort_rows(expected)


def test_frequent_itemsets_of_every_size(baskets):
    expected = [
        (",".join(map(str, itemset)), size, count)
        for size in range(2, 11)
        for itemset, count in count_itemsets(size).items()
        if count >= 3
    ]
    assert max(size for _, size, _ in expected) >= 4
    assert values(reports.frequent_sets(baskets, support=3)) == sort_rows(expected)


def test_product_families_are_components_of_jaccard_similarity_graph(baskets):
    item_counts = count_itemsets(1)
    families = {product: {product} for (product,) in item_counts}
    for (a, b), pair_count in count_itemsets(2).items():
        if (
            pair_count >= 2
            and 4 * pair_count >= item_counts[a,] + item_counts[b,] - pair_count
        ):
            families |= dict.fromkeys(
                families[a] | families[b], families[a] | families[b]
            )
    expected = [
        (product, min(members), len(members)) for product, members in families.items()
    ]
    assert 2 < max(size for *_, size in expected) < 14
    assert values(reports.find_product_families(baskets, one_in=4)) == sort_rows(
        expected
    )


def test_large_disjoint_baskets_produce_no_candidate_pairs(spark):
    lines_df = spark.range(50 * 3000).selectExpr(
        "string(id % 50) AS basket", "id AS item"
    )
    disjoint_baskets = basket_operator.Baskets.of(lines_df, "basket", "item")
    assert disjoint_baskets.candidate_pairs(support=2).isEmpty()
    assert values(disjoint_baskets.neighbours().groupBy("neighbours").count()) == [
        (2999, 50 * 3000)
    ]


def test_centrality_is_weighted_pagerank(baskets):
    products = sorted(set().union(*BASKETS))
    weights = Counter(pair for basket in BASKETS for pair in permutations(basket, 2))
    out_weights = {a: sum(weights[a, b] for b in products) for a in products}
    uniform_prob = 1 / len(products)
    transition_probs = {
        (a, b): weights[a, b] / out_weights[a] if out_weights[a] else uniform_prob
        for a in products
        for b in products
    }
    scores = dict.fromkeys(products, uniform_prob)
    for _ in range(20):
        scores = {
            b: 0.15 * uniform_prob
            + 0.85 * sum(scores[a] * transition_probs[a, b] for a in products)
            for b in products
        }

    expected = [
        (
            a,
            sum(weights[a, b] > 0 for b in products),
            pytest.approx(scores[a], rel=1e-9),
        )
        for a in products
    ]
    assert values(reports.compute_product_centrality(baskets)) == expected


def test_connected_components_of_long_shuffled_chain(spark):
    nodes = random.Random(1).sample(range(100), 100)
    edges = [*zip(nodes, nodes[1:]), (200, 201), (201, 200), (300, 300)]
    roots_df = graphs.connected_components(frame(spark, "a bigint, b bigint", edges))
    assert values(roots_df) == [*((node, 0) for node in range(1, 100)), (201, 200)]
