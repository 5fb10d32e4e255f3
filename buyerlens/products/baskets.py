"""Build order baskets and co-purchase pairs.

Pair generation is quadratic in basket size, and a bulk order can contain much of the catalogue.
An itemset that occurs in t baskets is still found if each product's t - 1 largest baskets are excluded,
because the smallest of those t is never excluded for any of its products. Large baskets are therefore
deferred during candidate generation and only checked against the candidates afterwards.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from buyerlens.operators.joins import lookup_join
from buyerlens.operators.ranking import top_per_group
from buyerlens.sources.scratch import scratch_table

# Up to this size, enumerating a basket's pairs is cheaper than deferring the basket.
SMALL_BASKET = 64

# Approximate number of products from the same basket that a product is paired with in one task.
BLOCK_SIZE = 256


class Baskets(NamedTuple):
    """Basket contents as (order_id, product_id) rows, split for candidate generation.

    ``members`` holds the rows used to generate pairs, ``aside`` the deferred rows, and ``large`` all rows of large baskets.
    """

    members: DataFrame
    aside: DataFrame
    large: DataFrame

    def frequent(self, occurrences: DataFrame, min_baskets: int) -> DataFrame:
        """Return the itemsets (``products``) with a ``basket_count`` of at least ``min_baskets``.

        ``occurrences`` covers only ``members``. Occurrences involving deferred rows are added here.
        """
        counts = occurrences.groupBy("products").agg(count("*").alias("basket_count"))
        if not self.aside.isEmpty():
            counts = scratch_table(counts)
            product = explode("products").alias("product_id")
            deferred = (
                counts.select("products", product)
                .join(self.aside, "product_id")
                .drop("product_id")
                .distinct()
            )
            matched_items = deferred.select("*", product).join(
                self.large, ["order_id", "product_id"]
            )
            full_matches = (
                matched_items.groupBy("products", "order_id")
                .count()
                .filter(col("count") == size("products"))
            )
            counts = counts.union(full_matches.select("products", lit(1))).groupBy(
                "products"
            )
            counts = counts.agg(F.sum("basket_count").alias("basket_count"))
        return scratch_table(counts.filter(col("basket_count") >= min_baskets))


def basket_contents(valid_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the distinct (order_id, product_id) rows of valid orders."""
    basket_items = (
        items.filter(isnotnull("product_id"))
        .select("order_id", "product_id")
        .distinct()
    )
    return lookup_join(
        basket_items, valid_orders.select("order_id"), "order_id", "left_semi"
    )


def frequent_products(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the products that occur in at least ``min_baskets`` baskets, with the count in ``baskets``."""
    counts = basket_items.groupBy("product_id").agg(count("*").alias("baskets"))
    return scratch_table(counts.filter(col("baskets") >= min_baskets))


def split_off_largest_baskets(
    basket_items: DataFrame, min_baskets: int, small_basket: int = SMALL_BASKET
) -> Baskets:
    """Defer each product's ``min_baskets - 1`` largest baskets among those with more than ``small_basket`` products."""
    item_key = ["order_id", "product_id"]
    sizes = (
        basket_items.groupBy("order_id")
        .agg(count("*").alias("size"))
        .filter(col("size") > small_basket)
    )
    large_baskets = scratch_table(lookup_join(basket_items, sizes, "order_id"))
    largest = top_per_group(
        large_baskets,
        ["product_id"],
        [desc("size"), asc("order_id")],
        min_baskets - 1,
        "rank",
    )
    deferred = scratch_table(largest.select(item_key))
    return Baskets(
        scratch_table(basket_items.join(deferred, item_key, "left_anti")),
        deferred,
        large_baskets.select(item_key),
    )


def co_purchase_pairs(
    basket_items: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return one row per basket and product pair, with ``product_a < product_b``.

    Large baskets are split into blocks to distribute the skewed self-join across tasks.
    """
    block_counts = (
        basket_items.groupBy("order_id")
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    with_block_counts = lookup_join(
        basket_items, block_counts, "order_id", "left"
    ).fillna(1, "blocks")

    def build_join_side(suffix: str, block: Column) -> DataFrame:
        return with_block_counts.select(
            "order_id",
            block.alias("block"),
            col("product_id").alias(f"product_{suffix}"),
        )

    salted = build_join_side("a", pmod(xxhash64("product_id"), "blocks"))
    replicated = build_join_side("b", explode(sequence(lit(0), col("blocks") - 1)))
    pairs = salted.join(replicated.hint("merge"), ["order_id", "block"])
    return pairs.filter(col("product_a") < col("product_b")).drop("block")
