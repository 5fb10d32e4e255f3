"""Market basket analysis queries over a folder of raw exports."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.exports import Exports
from buyerlens.operators.dedup import dedup_in_place
from buyerlens.products import bundles, centrality
from buyerlens.products.baskets import basket_contents
from buyerlens.tables import ITEMS


def _contents(spark: SparkSession, folder: str) -> DataFrame:
    exports = Exports(spark, folder, dedup_in_place)
    return basket_contents(exports.valid_orders(), exports.clean(ITEMS, "product_id"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product pairs that share at least three baskets, with confidence and lift."""
    return bundles.products_bought_together(_contents(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequent itemsets of two or more products bought in the same order."""
    return bundles.frequent_product_sets(_contents(spark, folder))


def product_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's degree and PageRank score in the co-purchase graph."""
    return centrality.product_rank(_contents(spark, folder))
