"""SCD Type 2 history tables and point-in-time features for each order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit

from buyerlens.functions.dates import calendar_days
from buyerlens.functions.money import Amount, amount_columns, ratio
from buyerlens.operators.joins import union_all
from buyerlens.operators.periods import merge_consecutive_versions
from buyerlens.operators.running import max_before, sum_before, with_running_aggregates
from buyerlens.sources.scratch import checkpoint
from buyerlens.tables import ANSWERED_AT, PERSON_ID, PURCHASED_AT, STATE


def order_status_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each order's SCD Type 2 status history. The exported row comes first, with a null ``valid_from``."""
    history = merge_consecutive_versions(
        union_all([orders, updates]), "order_id", ["exported_at"], ["order_status"]
    )
    return history.drop("version_count").withColumn("is_current", isnull("valid_to"))


def customer_address_history(purchases: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 address history. Returning to an old address starts a new period."""
    history = merge_consecutive_versions(
        purchases,
        PERSON_ID,
        [PURCHASED_AT, "order_id"],
        ["customer_zip_code_prefix", "customer_city", STATE],
    )
    return history.withColumnRenamed("version_count", "order_count")


def point_in_time_features(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the customer's order, spend and review features from events strictly before each purchase.

    A self-join to earlier orders would be quadratic in a customer's order count. Instead, fact and
    lookup rows are unioned into one timeline per customer, and each lookup row reads the running totals.
    Lookups sort first on equal timestamps, so facts with the same timestamp are excluded.
    """
    value_columns = amount_columns("order_value")
    orders = checkpoint(
        purchases.select(
            "order_id", PERSON_ID, col(PURCHASED_AT).alias("time"), *value_columns
        )
    )
    lookups = orders.select(PERSON_ID, "time", lit(False).alias("is_fact"), "order_id")
    order_facts = orders.withColumns(
        {"is_fact": lit(True), "orders": lit(1), "ordered_at": col("time")}
    )
    review_facts = (
        reviews.filter(isnotnull(ANSWERED_AT))
        .join(orders, "order_id")
        .select(
            PERSON_ID,
            # A review only counts after both the purchase and the review answer timestamps.
            greatest("time", ANSWERED_AT).alias("time"),
            lit(True).alias("is_fact"),
            "order_id",
            "review_id",
            lit(1).alias("reviews"),
            "review_score",
        )
    )
    timeline = with_running_aggregates(
        union_all([lookups, order_facts, review_facts]),
        [PERSON_ID],
        ["time", "is_fact", "order_id", "review_id"],
        prior_orders=sum_before("orders"),
        **dict(zip(amount_columns("prior_spend"), map(sum_before, value_columns))),
        previous_order=max_before("ordered_at"),
        prior_reviews=sum_before("reviews"),
        prior_scores=sum_before("review_score"),
    )
    return timeline.filter("NOT is_fact").select(
        "order_id",
        PERSON_ID,
        col("time").alias(PURCHASED_AT),
        "prior_orders",
        Amount.at("prior_spend").double().alias("prior_spend"),
        calendar_days("previous_order", "time").alias("days_since_previous"),
        "prior_reviews",
        ratio("prior_scores", "prior_reviews").alias("prior_avg_review_score"),
    )
