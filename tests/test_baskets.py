"""Tests that itemset counts are exact for orders of any size, without enumerating all pairs in very large orders."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from smelthouse.baskets import itemsets
from smelthouse.baskets.itemsets import find_frequent_itemsets, find_frequent_pairs
from tests.support import assert_rows_equal


def create_order_lines_df(spark, orders):
    lines = [
        {"order_number": order_number, "product_number": product}
        for order_number, basket in orders.items()
        for product in basket
    ]
    return spark.createDataFrame(pa.Table.from_pylist(lines))


def test_full_catalogue_orders_contribute_to_every_count(spark):
    catalogue = [f"P{i:05d}" for i in range(40_000)]
    pairs = list(zip(catalogue[::2], catalogue[1::2]))
    orders = {"giant": catalogue, "another giant": catalogue} | {
        pair[0]: pair for pair in pairs
    }
    actual_df = find_frequent_pairs(create_order_lines_df(spark, orders))
    assert_rows_equal(actual_df.drop("lift"), [(*pair, 3, 3, 3) for pair in pairs])


def test_finds_pairs_that_occur_only_in_very_large_orders(spark):
    shared_products, orders = ["A", "B", "C"], {}
    for order_index in range(6):
        products = [f"P{order_index}-{i}" for i in range(10_000)]
        orders |= {
            f"giant {order_index}": [
                *products,
                *shared_products[: order_index // 2 + 1],
            ],
            f"repeat of giant {order_index}": products,
        }
        orders |= {product: [product] for product in products}
    assert_rows_equal(
        find_frequent_pairs(create_order_lines_df(spark, orders)).drop("lift"),
        [("A", "B", 4, 6, 4)],
    )


def test_large_orders_match_brute_force_with_few_candidate_pairs(spark, monkeypatch):
    rng, orders = random.Random(5), {}
    for i in range(200):
        products = [f"P{(i * 50 + offset) % 10_000}" for offset in range(100)]
        orders |= {
            f"large {i}": products + rng.sample("abcdefghijkl", 3),
            f"small {i}": [*products[:2], "a"],
        }
    orders |= {f"single {i}": [f"P{i}"] for i in range(10_000)}
    pair_counts = Counter(
        pair for basket in orders.values() for pair in combinations(sorted(basket), 2)
    )

    def spy_tiled_pairs(*args):
        candidate_counts.append((candidates_df := original_tiled_pairs(*args)).count())
        return candidates_df

    original_tiled_pairs = itemsets.tiled_pairs
    candidate_counts = []
    monkeypatch.setattr(itemsets, "tiled_pairs", spy_tiled_pairs)
    actual_df = find_frequent_pairs(create_order_lines_df(spark, orders)).select(
        "product_a", "product_b", "pair_orders"
    )
    assert_rows_equal(
        actual_df, [(*pair, count) for pair, count in pair_counts.items() if count >= 3]
    )
    assert sum(candidate_counts) <= 400 * 3 < pair_counts.total() / 800


@pytest.mark.parametrize("fewest_orders, one_order_in", [(1, 5000), (2, 2)])
def test_itemsets_match_brute_force_at_low_and_high_min_support(
    spark, monkeypatch, fewest_orders, one_order_in
):
    monkeypatch.setattr(itemsets, "LARGEST_ORDINARY", 4)
    rng = random.Random(4)
    orders = {
        f"O{i}": rng.choices("abcdefg", [9, 9, 9, 9, 3, 1, 1], k=9) for i in range(150)
    }
    itemset_counts = Counter(
        itemset
        for basket in orders.values()
        for size in (2, 3, 4)
        for itemset in combinations(sorted(set(basket)), size)
    )
    min_support = max(fewest_orders, len(orders) / one_order_in)
    assert_rows_equal(
        find_frequent_itemsets(
            create_order_lines_df(spark, orders),
            fewest_orders=fewest_orders,
            one_order_in=one_order_in,
        ),
        [
            (*(*itemset, None, None)[:4], len(itemset), count)
            for itemset, count in itemset_counts.items()
            if count >= min_support
        ],
    )
