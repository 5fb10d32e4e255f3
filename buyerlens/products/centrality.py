"""Degree and PageRank centrality of products in the co-purchase graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    concat,
    count,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from buyerlens.operators.joins import lookup_join, union_all
from buyerlens.products.baskets import co_purchase_pairs
from buyerlens.sources.scratch import create_bucketed_table, scratch_table

# Basket sizes within a tier differ by less than this factor.
TIER_RATIO = 64

# Approximate rows per salt value when spreading a hot product key across buckets.
ROWS_PER_COPY = 100_000

# Up to this basket size, explicit edges are cheaper per iteration than aggregating a basket total.
LISTED_BASKET = 8


def partner_counts(basket_items: DataFrame, tier_ratio: int = TIER_RATIO) -> DataFrame:
    """Count the distinct co-purchased products for each product, omitting products that have none.

    Baskets are processed in size tiers, largest first. Products with identical baskets in the tiers processed so far
    form a group, identified by a 128-bit hash of those baskets. Only groups are paired, and a bulk order has few groups
    regardless of its product count. Each tier adds only the edges between groups that no earlier tier connected.
    """
    sizes = basket_items.groupBy("order_id").count().filter("count > 1")
    basket_tiers = sizes.select(
        "order_id", floor(log(float(tier_ratio), "count")).alias("tier")
    )
    tiered_items = scratch_table(lookup_join(basket_items, basket_tiers, "order_id"))
    tiers = sorted(tiered_items.agg(collect_set("tier")).first()[0], reverse=True) or [
        0
    ]
    hashes = [
        bit_xor(when(col("tier") == tier, xxhash64(lit(seed), "order_id")).otherwise(0))
        for tier in tiers
        for seed in (0, 1)
    ]
    products = scratch_table(
        tiered_items.groupBy("product_id").agg(array(*hashes).alias("hashes"))
    )
    products = _with_groups(products, len(tiers))

    tier_edges: list[DataFrame] = []
    tier_degrees = []
    for tier in tiers:
        grouped = products.select(
            "product_id", F.slice("groups", 1, len(tier_edges) + 1).alias("group")
        )
        tier_edges.append(
            scratch_table(
                _new_edges(
                    tiered_items.filter(col("tier") == tier).join(
                        grouped, "product_id"
                    ),
                    tier_edges,
                )
            )
        )
        group_sizes = grouped.groupBy(col("group").alias("other")).count()
        degrees = (
            lookup_join(tier_edges[-1], group_sizes, "other")
            .groupBy("group")
            .agg(F.sum("count").alias("products"))
        )
        tier_degrees.append(
            lookup_join(grouped, degrees, "group").select("product_id", "products")
        )
    # Subtract one because each product is counted once as its own neighbour.
    return (
        union_all(tier_degrees)
        .groupBy("product_id")
        .agg((F.sum("products") - 1).alias("partner_count"))
    )


def _with_groups(products: DataFrame, num_tiers: int) -> DataFrame:
    """Add ``groups``, with one group ID per tier: the group's minimum product ID, which is more compact than its hashes."""
    products = products.withColumn("groups", array())
    for depth in range(1, num_tiers + 1):
        keyed = products.withColumn("so_far", F.slice("hashes", 1, 2 * depth))
        with_group_id = lookup_join(
            keyed,
            keyed.groupBy("so_far").agg(F.min("product_id").alias("leader")),
            "so_far",
        )
        groups = concat("groups", array("leader"))
        products = scratch_table(
            with_group_id.select("product_id", "hashes", groups.alias("groups"))
        )
    return products


def _new_edges(tier_items: DataFrame, earlier: list[DataFrame]) -> DataFrame:
    """Return the (``group``, ``other``) edges, including self-loops, that occur in this tier but in no earlier one."""
    groups = scratch_table(
        tier_items.select("order_id", col("group").alias("product_id")).distinct()
    )
    bidirectional_expr = (
        "stack(2, product_a, product_b, product_b, product_a) AS (group, other)"
    )
    pairs = (
        co_purchase_pairs(groups)
        .drop("order_id")
        .distinct()
        .selectExpr(bidirectional_expr)
    )
    edges = pairs.union(
        groups.select("product_id").distinct().select("product_id", "product_id")
    )
    for depth, prior_edges in enumerate(earlier, 1):
        prefixes = {
            f"coarse_{name}": F.slice(name, 1, depth) for name in ("group", "other")
        }
        edges = (
            edges.withColumns(prefixes)
            .join(prior_edges.toDF(*prefixes), list(prefixes), "left_anti")
            .select("group", "other")
        )
    return edges


def page_rank(
    basket_items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank, weighting each edge by the number of baskets its two products share.

    Edges are materialized only for small baskets. A product contributes the same amount to each neighbour in each
    of its baskets, so its incoming contribution from a large basket is the basket total minus its own. Each iteration
    is therefore linear in the number of basket items, regardless of basket size.
    """
    encoded_items, products = _encode_ids(basket_items)
    return products.join(
        _scores(encoded_items, products, iterations, damping), "product"
    ).select("product_id", "score")


def _scores(
    encoded_items: DataFrame, products: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run the PageRank iterations on encoded IDs.

    Edges and large baskets are bucketed by product and salt (``copy``) so that joining the scores does not shuffle them.
    """
    num_buckets = max(
        encoded_items.rdd.getNumPartitions(),
        encoded_items.sparkSession.sparkContext.defaultParallelism,
    )

    def salt_and_bucket(df: DataFrame, salt_by: str) -> DataFrame:
        salt = pmod(xxhash64(salt_by), col("last_copy") + 1)
        return create_bucketed_table(
            df.withColumn("copy", salt).drop("last_copy"),
            ["product", "copy"],
            num_buckets,
        )

    is_small = col("others") < LISTED_BASKET
    small_baskets = encoded_items.filter(is_small)
    pairs = small_baskets.join(
        small_baskets.selectExpr("basket", "product AS partner"), "basket"
    ).filter("product <> partner")
    edges = salt_and_bucket(
        pairs.groupBy("product", "last_copy", "partner").agg(
            count("*").alias("shared")
        ),
        "partner",
    )
    large_baskets = salt_and_bucket(
        encoded_items.filter(~is_small).drop("others"), "basket"
    )

    uniform_score = 1 / max(products.count(), 1)
    score = (1 - damping) * uniform_score + damping * F.sum("received")
    weights = products.select("product", "weight", "last_copy")
    scores = weights.withColumn("score", lit(uniform_score))
    for _ in range(iterations):
        contribs = scores.selectExpr(
            "product",
            "explode(sequence(0, last_copy)) AS copy",
            "score / weight AS offer",
        )
        edge_contribs = edges.join(contribs, ["product", "copy"]).selectExpr(
            "partner AS product", "shared * offer AS received"
        )
        item_contribs = large_baskets.join(contribs, ["product", "copy"])
        basket_totals = item_contribs.groupBy("basket").agg(F.sum("offer").alias("pot"))
        basket_contribs = lookup_join(
            item_contribs, basket_totals, "basket"
        ).selectExpr("product", "pot - offer AS received")
        scores = scratch_table(
            union_all([edge_contribs, basket_contribs, weights])
            .groupBy("product")
            .agg(
                F.max("weight").alias("weight"),
                F.max("last_copy").alias("last_copy"),
                score.alias("score"),
            )
        )
    return scores.select("product", "score")


def _encode_ids(basket_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Encode basket and product IDs as integers, which are much cheaper to shuffle than strings.

    Return the encoded items (``basket``, ``product`` and ``others``, the count of other products in the basket)
    and the products (``product_id``, ``product`` and total edge ``weight``), excluding single-product baskets.
    Both include ``last_copy``, the product's maximum salt value.
    """
    surrogate_id = monotonically_increasing_id()
    baskets = (
        basket_items.groupBy("order_id")
        .agg((count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    co_purchased = basket_items.join(
        scratch_table(baskets.withColumn("basket", surrogate_id)), "order_id"
    )
    co_purchased = scratch_table(co_purchased.drop("order_id"))
    max_salt = floor(count("*") / ROWS_PER_COPY).alias("last_copy")
    products = co_purchased.groupBy("product_id").agg(
        F.sum("others").alias("weight"), max_salt
    )
    products = scratch_table(products.withColumn("product", surrogate_id))
    encoded_items = co_purchased.join(products, "product_id").select(
        "basket", "product", "others", "last_copy"
    )
    return scratch_table(encoded_items), products


def product_rank(basket_items: DataFrame) -> DataFrame:
    """Return the degree (``partner_count``) and PageRank score of each product with at least one co-purchase."""
    encoded_items, products = _encode_ids(scratch_table(basket_items))
    encoded_ids = encoded_items.selectExpr(
        "basket AS order_id", "product AS product_id"
    )
    ranked = (
        partner_counts(encoded_ids)
        .join(page_rank(encoded_ids), "product_id")
        .withColumnRenamed("product_id", "product")
    )
    return ranked.join(products, "product").select(
        "product_id", "partner_count", "score"
    )
