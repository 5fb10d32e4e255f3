"""Test basket analysis against brute-force itemset enumeration at different large-basket thresholds."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from buyerlens.products import centrality
from buyerlens.products.baskets import co_purchase_pairs, split_off_largest_baskets
from buyerlens.products.bundles import frequent_product_sets, products_bought_together
from buyerlens.products.centrality import page_rank, partner_counts
from tests.support import assert_same_rows, rows, table

_rng = random.Random(4)
BASKETS = [
    sorted(_rng.sample("abcdefghijkl", _rng.choice([1, 1, 2, 3, 4, 9])))
    for _ in range(50)
]
BASKETS += [
    ["lonely"],
    *(sorted("bdfh" + extra) for extra in ("", "a", "ac", "acl", "l", "al", "a")),
]
ITEMSET_COUNTS = Counter(
    subset
    for basket in BASKETS
    for size in range(2, 10)
    for subset in combinations(basket, size)
)
PAIR_COUNTS = {
    subset: count for subset, count in ITEMSET_COUNTS.items() if len(subset) == 2
}


@pytest.fixture
def contents(spark):
    records = [
        (f"o{index}", product)
        for index, basket in enumerate(BASKETS)
        for product in basket
    ]
    return table(spark, "order_id string, product_id string", records)


@pytest.mark.parametrize("size", [2, 4, 64])
def test_pair_and_partner_counts_are_independent_of_large_basket_threshold(
    contents, size
):
    pairs = products_bought_together(contents, 6, size - 1).select(
        "product_a", "product_b", "basket_count"
    )
    assert_same_rows(
        pairs, [(*pair, count) for pair, count in PAIR_COUNTS.items() if count >= 6]
    )
    assert_same_rows(
        partner_counts(contents, size),
        Counter(product for pair in PAIR_COUNTS for product in pair).items(),
    )


def test_blockwise_pairing_emits_each_co_purchase_once(contents):
    pairs = co_purchase_pairs(contents, block_size=2)
    assert_same_rows(
        pairs.groupBy("product_a", "product_b").count(),
        [(*pair, count) for pair, count in PAIR_COUNTS.items()],
    )


@pytest.mark.parametrize("small_basket", [3, 64])
def test_finds_frequent_itemsets_of_every_size(contents, small_basket):
    expected = [
        (list(subset), len(subset), count, count / len(BASKETS))
        for subset, count in ITEMSET_COUNTS.items()
        if count >= 5
    ]
    assert max(size for _, size, *_ in expected) >= 4
    assert_same_rows(
        frequent_product_sets(contents, small_basket=small_basket), expected
    )


def test_full_catalogue_basket_avoids_pair_explosion(spark, contents):
    size = 100_000
    bulk = spark.range(size).select(
        explode(lit(["bulk", "again"])).alias("order_id"), col("id").cast("string")
    )
    contents = contents.union(bulk)
    assert (
        partner_counts(contents).filter(col("partner_count") == size - 1).count()
        == size
    )
    assert rows(page_rank(contents, iterations=2).agg(F.round(F.sum("score"), 9))) == [
        (1.0,)
    ]


def test_many_bulk_orders_avoid_pair_explosion(spark):
    bulk = spark.range(100 * 2000).selectExpr(
        "string(id div 2000) AS order_id", "string(id) AS product_id"
    )
    assert split_off_largest_baskets(bulk, min_baskets=3).members.isEmpty()
    assert (
        products_bought_together(bulk).isEmpty()
        and frequent_product_sets(bulk).isEmpty()
    )
    assert rows(partner_counts(bulk).groupBy("partner_count").count()) == [
        (1999, 200_000)
    ]


def test_salting_hot_products_preserves_page_rank(contents, monkeypatch):
    expected = rows(page_rank(contents, iterations=2))
    monkeypatch.setattr(centrality, "ROWS_PER_COPY", 3)
    assert_same_rows(page_rank(contents, iterations=2), expected)


@pytest.mark.parametrize("listed", [1, 3, 64])
def test_page_rank_is_independent_of_edge_enumeration_threshold(
    contents, monkeypatch, listed
):
    edges = PAIR_COUNTS | {pair[::-1]: weight for pair, weight in PAIR_COUNTS.items()}
    out_weights, contributions = Counter(), Counter()
    for (product, _), weight in edges.items():
        out_weights[product] += weight
    for (product, partner), weight in edges.items():
        contributions[partner] += weight / out_weights[product]
    monkeypatch.setattr(centrality, "LISTED_BASKET", listed)
    expected = [
        (product, (0.15 + 0.85 * total) / len(out_weights))
        for product, total in contributions.items()
    ]
    assert_same_rows(page_rank(contents, iterations=1), expected)
