"""Pairwise association rules and frequent itemset mining for co-purchased products."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, element_at, lit, size

from buyerlens.functions.money import ratio
from buyerlens.operators.joins import global_aggregate, union_all
from buyerlens.products.baskets import (
    SMALL_BASKET,
    Baskets,
    frequent_products,
    co_purchase_pairs,
    split_off_largest_baskets,
)
from buyerlens.sources.scratch import checkpoint, scratch_table


def products_bought_together(
    basket_items: DataFrame, min_baskets: int = 3, small_basket: int = SMALL_BASKET
) -> DataFrame:
    """Return the product pairs that share at least ``min_baskets`` baskets, with lift and confidence in both directions."""
    basket_items = checkpoint(basket_items)
    products = frequent_products(basket_items, min_baskets)
    baskets = split_off_largest_baskets(
        basket_items.join(products, "product_id", "left_semi"),
        min_baskets,
        small_basket,
    )
    pairs = baskets.frequent(_pairs(baskets), min_baskets)
    pairs = pairs.selectExpr(
        "products[0] AS product_a", "products[1] AS product_b", "basket_count"
    )

    counts_a, counts_b = (
        products.toDF(f"product_{suffix}", f"baskets_{suffix}") for suffix in "ab"
    )
    frequent_pairs = pairs.join(counts_a, "product_a").join(counts_b, "product_b")
    confidence = ratio("basket_count", "baskets_a")
    return frequent_pairs.select(
        "product_a",
        "product_b",
        "basket_count",
        confidence.alias("confidence_a_to_b"),
        ratio("basket_count", "baskets_b").alias("confidence_b_to_a"),
        (
            confidence
            * ratio(
                global_aggregate(basket_items, count_distinct("order_id")), "baskets_b"
            )
        ).alias("lift"),
    )


def frequent_product_sets(
    basket_items: DataFrame,
    support_denominator: int = 5000,
    min_baskets: int = 5,
    small_basket: int = SMALL_BASKET,
) -> DataFrame:
    """Return all frequent itemsets of two or more products.

    An itemset must have support of at least ``1 / support_denominator`` and occur in at least ``min_baskets`` baskets.
    Itemsets grow by one product per level. Only occurrences of frequent itemsets are extended, and only
    with frequent pairs from the same basket, so the cost scales with the size of the result.
    """
    basket_items = checkpoint(basket_items)
    total_baskets = basket_items.select("order_id").distinct().count()
    threshold = max(min_baskets, math.ceil(total_baskets / support_denominator))
    products = frequent_products(basket_items, threshold)
    baskets = split_off_largest_baskets(
        basket_items.join(products, "product_id", "left_semi"), threshold, small_basket
    )

    def prune_candidates(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        frequent_itemsets = baskets.frequent(candidates, threshold)
        return frequent_itemsets, scratch_table(
            candidates.join(frequent_itemsets, "products", "left_semi")
        )

    itemsets, occurrences = prune_candidates(_pairs(baskets))
    frequent_pairs = occurrences.selectExpr(
        "order_id", "products[0] AS last", "products[1] AS next"
    )
    levels = [itemsets]
    while not itemsets.isEmpty():
        extended = occurrences.withColumn("last", element_at("products", -1)).join(
            frequent_pairs, ["order_id", "last"]
        )
        itemsets, occurrences = prune_candidates(
            extended.selectExpr("order_id", "array_append(products, next) AS products")
        )
        levels.append(itemsets)

    return union_all(levels).select(
        "products",
        size("products").cast("long").alias("set_size"),
        "basket_count",
        ratio("basket_count", lit(total_baskets)).alias("support"),
    )


def _pairs(baskets: Baskets) -> DataFrame:
    return co_purchase_pairs(baskets.members).selectExpr(
        "order_id", "array(product_a, product_b) AS products"
    )
