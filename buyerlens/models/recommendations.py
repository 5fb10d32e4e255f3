"""Product recommendations based on co-purchase clusters, identified by the ``taste`` column.

A product's score for a customer is the number of products they bought in its cluster, times the
product's share of that cluster's purchases. The ranking within a cluster is the same for every
customer, so the exact top N can be found from the top-ranked products of each of their clusters.
This avoids both a customer-product cross join and pairwise product comparisons.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    signum,
    struct,
    to_date,
    when,
    xxhash64,
)

from buyerlens.models.evaluation import cutoff_date, report_quality
from buyerlens.operators.joins import lookup_join, union_all
from buyerlens.operators.ranking import top_per_group
from buyerlens.operators.running import sum_after, sum_before, with_running_aggregates
from buyerlens.sources.parquet import parquet_sink
from buyerlens.sources.scratch import scratch_table
from buyerlens.tables import PERSON_ID, PURCHASED_AT

# Smoothing term added to each cluster's purchase count, so tiny clusters don't get overconfident scores.
PRIOR_PURCHASES = 20

# Fallback cluster containing every product. It scores zero and backfills recommendations with bestsellers.
_CATALOGUE = ""

# Ranks are generated in chunks of this size to avoid huge arrays for customers with many purchases.
_RANKS_PER_STEP = 4096


def learn_tastes(
    history: DataFrame, num_iterations: int = 4, seeds: DataFrame | None = None
) -> DataFrame:
    """Assign products to ``taste`` clusters by label propagation on the customer-product graph.

    In each iteration, a customer votes for their most frequent cluster, and a product joins the cluster
    best supported by its buyers' other purchases. Both steps penalise cluster size, which prevents
    the catalogue from collapsing into a single cluster.

    Each product starts in its own cluster, whose numeric label breaks ties: its ``taste`` in ``seeds`` if given,
    otherwise a hash of its ID. In the result, each cluster is labelled with its smallest product ID.
    """
    product_counts = (
        history.groupBy(PERSON_ID)
        .agg(F.count("*").alias("breadth"))
        .filter("breadth > 1")
    )
    edges = scratch_table(lookup_join(history, product_counts, PERSON_ID))
    edge_count = max(edges.count(), 1)
    products = edges.groupBy("product_id").agg(F.count("*").alias("buyers"))
    if seeds is None:
        products = products.withColumn("taste", xxhash64("product_id"))
    else:
        products = products.join(seeds.select("product_id", "taste"), "product_id")

    for _ in range(num_iterations):
        cluster_sizes = products.groupBy("taste").agg(
            (F.sum("buyers") / edge_count).alias("size")
        )
        products = scratch_table(lookup_join(products, cluster_sizes, "taste"))
        labelled_edges = edges.join(products, "product_id")

        purchase_counts = labelled_edges.groupBy(
            PERSON_ID, "breadth", "taste", "size"
        ).agg(F.count("*").alias("owned"))
        # A single purchase shows no preference; such ties go to the larger cluster, which lets clusters merge.
        affinity = expr("if(owned > 1, owned - 2 * breadth * size, 1)")
        sort_key = struct(affinity, "size", "taste", "owned")
        preferences = purchase_counts.groupBy(PERSON_ID).agg(
            F.max(sort_key).alias("backs")
        )

        # A buyer's vote is weighted by the fraction of their other products in their preferred cluster.
        # Decimal sums are order-independent, which keeps tie-breaking between clusters deterministic.
        vote_weight = expr(
            "cast((backs.owned - int(backs.taste = taste)) / (breadth - 1) AS decimal(8, 6))"
        )
        votes = lookup_join(labelled_edges, preferences, PERSON_ID).groupBy(
            "product_id", "buyers", "backs.taste", "backs.size"
        )
        margin = expr("votes - buyers * size / 2")
        products = (
            votes.agg(F.sum(vote_weight).alias("votes"))
            .groupBy("product_id", "buyers")
            .agg(F.max(struct(margin, "taste"))["taste"].alias("taste"))
        )
        products = scratch_table(products)
    cluster_names = products.groupBy("taste").agg(
        F.min("product_id").cast("string").alias("name")
    )
    return scratch_table(
        lookup_join(products, cluster_names, "taste").selectExpr(
            "product_id", "name AS taste"
        )
    )


def recommend(
    history: DataFrame,
    clusters: DataFrame | None,
    count: int = 10,
    persons: DataFrame | None = None,
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, using bestsellers if ``clusters`` is None.

    If given, ``persons`` limits the output to those customers. Products are still ranked on the full history.
    """
    buyer_counts = history.groupBy("product_id").agg(F.count("*").alias("buyers"))
    fallback_cluster = lit(_CATALOGUE).alias("taste")

    def with_clusters(df: DataFrame) -> DataFrame:
        return union_all(
            [
                df.select("*", fallback_cluster),
                *([] if clusters is None else [df.join(clusters, "product_id")]),
            ]
        )

    rankings = with_running_aggregates(
        with_clusters(buyer_counts).withColumn("descending", -col("buyers")),
        ["taste"],
        ["descending", "product_id"],
        place=sum_before(lit(1)),
        above=sum_before("buyers"),
        below=sum_after("buyers"),
    )
    smoothed_share = col("buyers") / (expr("above + buyers + below") + PRIOR_PURCHASES)
    rankings = scratch_table(
        rankings.select(
            "taste", "place", "product_id", "buyers", smoothed_share.alias("share")
        )
    )
    if persons is not None:
        history = scratch_table(
            lookup_join(
                history, persons.select(PERSON_ID).distinct(), PERSON_ID, "left_semi"
            )
        )
    purchase_counts = (
        with_clusters(history)
        .groupBy(PERSON_ID, "taste")
        .agg(F.count("*").alias("owned"))
    )
    if clusters is not None:
        purchase_counts = _drop_unneeded_fallback(
            scratch_table(purchase_counts), rankings, count
        )

    # If a customer bought n products in a cluster, only its top count + n products need to be considered.
    max_rank = col("owned") + count - 1
    rank_chunks = purchase_counts.withColumn(
        "first", explode(sequence(lit(0), max_rank, lit(_RANKS_PER_STEP)))
    )
    ranks = sequence("first", least(col("first") + _RANKS_PER_STEP - 1, max_rank))
    candidate_ranks = rank_chunks.withColumn("place", explode(ranks))
    candidates = lookup_join(candidate_ranks, rankings, ["taste", "place"]).join(
        history, [PERSON_ID, "product_id"], "left_anti"
    )

    score = when(col("taste") != _CATALOGUE, col("owned") * col("share")).otherwise(0)
    scored = candidates.groupBy(PERSON_ID, "product_id", "buyers").agg(
        F.max(score).alias("score")
    )
    top_products = top_per_group(
        scored,
        [PERSON_ID],
        [desc("score"), desc("buyers"), asc("product_id")],
        count,
        "list_rank",
    )
    return top_products.select(PERSON_ID, "list_rank", "product_id")


def _drop_unneeded_fallback(
    purchase_counts: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Drop the bestseller fallback for customers with enough cluster candidates, since those always outscore it."""
    is_fallback = col("taste") == _CATALOGUE
    with_sizes = lookup_join(
        purchase_counts.filter(~is_fallback),
        rankings.groupBy("taste").agg(F.count("*").alias("stock")),
        "taste",
    )
    candidate_counts = with_sizes.groupBy(PERSON_ID).agg(
        F.max(col("stock") - col("owned")).alias("choice")
    )
    fallback_rows = purchase_counts.filter(is_fallback).join(
        candidate_counts.filter(col("choice") >= count), PERSON_ID, "left_anti"
    )
    return purchase_counts.filter(~is_fallback).unionByName(fallback_rows)


def hit_rate(recommendations: DataFrame, holdout: DataFrame) -> float | None:
    """Return the fraction of customers in ``holdout`` who bought at least one product recommended to them."""
    joined = holdout.join(recommendations, [PERSON_ID, "product_id"], "left")
    return (
        joined.groupBy(PERSON_ID)
        .agg(signum(F.count("list_rank")).alias("hit"))
        .agg(avg("hit"))
        .first()[0]
    )


def product_recommendations(
    purchases: DataFrame, items: DataFrame, output: str, held_out_days: int = 180
) -> DataFrame:
    """Train on purchases up to the cutoff, write the recommendations, and report their hit rate on later purchases."""
    orders = scratch_table(purchases.select("order_id", PERSON_ID, PURCHASED_AT))
    in_training_period = to_date(F.min(PURCHASED_AT)) <= cutoff_date(
        orders, held_out_days
    )
    order_items = items.filter(isnotnull("product_id")).join(orders, "order_id")
    interactions = scratch_table(
        order_items.groupBy(PERSON_ID, "product_id").agg(
            in_training_period.alias("known")
        )
    )
    interactions, person_lookup, product_lookup = _encode_ids(interactions)
    history = interactions.filter("known").drop("known")
    seeds = product_lookup.select("product_id", xxhash64("product_name").alias("taste"))
    recommendations = scratch_table(
        recommend(history, learn_tastes(history, seeds=seeds))
    )
    decoded = recommendations.join(product_lookup, "product_id").join(
        person_lookup, PERSON_ID
    )
    decoded = decoded.selectExpr(
        f"person_name AS {PERSON_ID}", "list_rank", "product_name AS product_id"
    )
    stored = parquet_sink(decoded, f"{output}/recommendations")

    holdout = lookup_join(
        interactions.filter("NOT known"),
        history.select(PERSON_ID).distinct(),
        PERSON_ID,
        "left_semi",
    )
    holdout = scratch_table(holdout)
    hit_rates = (
        hit_rate(recommendations, holdout),
        hit_rate(recommend(history, None, persons=holdout), holdout),
    )
    report_quality(stored.sparkSession, output, {"hit_rate": hit_rates})
    return stored


def _encode_ids(interactions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the interactions with integer IDs, plus person and product lookup tables for decoding them.

    Integers are far cheaper to shuffle. Product IDs keep their sort order, so tie-breaking is unchanged.
    """
    renamed = interactions.withColumnsRenamed(
        {PERSON_ID: "person_name", "product_id": "product_name"}
    )
    person_lookup = scratch_table(
        renamed.select("person_name")
        .distinct()
        .withColumn(PERSON_ID, monotonically_increasing_id())
    )
    product_lookup = renamed.select("product_name").distinct()
    product_lookup = scratch_table(
        with_running_aggregates(
            product_lookup, [], ["product_name"], product_id=sum_before(lit(1))
        )
    )
    encoded = (
        renamed.join(person_lookup, "person_name")
        .join(product_lookup, "product_name")
        .select(interactions.columns)
    )
    return scratch_table(encoded), person_lookup, product_lookup
