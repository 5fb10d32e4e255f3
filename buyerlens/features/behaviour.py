"""Behavioural features per customer: recent activity, delivery experience, and product and seller affinity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    lit,
    percentile,
    posexplode,
    struct,
    to_date,
    when,
)

from buyerlens.features.staging import (
    days_late,
    delivery_days,
    is_delivery,
    resolve_customer,
)
from buyerlens.functions.dates import calendar_days
from buyerlens.functions.money import Amount, amount_columns, total
from buyerlens.operators.joins import lookup_join, global_aggregate
from buyerlens.sources.scratch import checkpoint
from buyerlens.tables import EXCLUDED_STATUSES, PERSON_ID, PURCHASED_AT


def daily_purchases(purchases: DataFrame) -> DataFrame:
    """Aggregate order count and exact spend per customer and ``day``, limiting even heavy buyers to one row per day."""
    grouped = purchases.groupBy(PERSON_ID, to_date(PURCHASED_AT).alias("day"))
    return grouped.agg(
        count("*").alias("orders"), *Amount.at("order_value").sum().named("spend")
    )


def customer_window_features(
    purchases: DataFrame, lookback_days: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Compute each customer's order gaps, and orders and spend in windows ending at the dataset's latest purchase."""
    daily = checkpoint(daily_purchases(purchases))
    gap_days = calendar_days(
        lag("day").over(Window.partitionBy(PERSON_ID).orderBy("day")), "day"
    )
    daily_with_gaps = daily.withColumns(
        {
            "age": calendar_days("day", global_aggregate(daily, F.max("day"))),
            "gap": gap_days,
        }
    )

    # A day's first order gets the gap since the previous order date; its other orders get a gap of 0.
    first_order = struct("gap", lit(1).alias("orders"))
    other_orders = struct(lit(0).alias("gap"), (col("orders") - 1).alias("orders"))
    exploded = posexplode(array(first_order, other_orders)).alias("place", "part")
    gaps = (
        daily_with_gaps.select(PERSON_ID, "age", *amount_columns("spend"), exploded)
        .select("*", "part.*")
        .filter("orders > 0")
    )

    window_filters = {f"{days}d": col("age") < days for days in lookback_days}
    is_first = col("place") == 0
    order_aggs = [
        total(when(in_window, col("orders"))).alias(f"orders_{suffix}")
        for suffix, in_window in window_filters.items()
    ]
    spend_aggs = [
        Amount.at("spend")
        .total(window_filters[suffix] & is_first)
        .double()
        .alias(f"spend_{suffix}")
        for suffix in window_filters
    ]
    gap_aggs = [
        percentile("gap", 0.5, col("orders")).alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"),
    ]
    return gaps.groupBy(PERSON_ID).agg(*order_aggs, *spend_aggs, *gap_aggs)


def customer_delivery_features(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute cancellation, delivery time and late delivery features per customer, over orders of any status."""
    delay_days = when(is_delivery(), days_late())
    return (
        resolve_customer(orders, customers.filter(isnotnull(PERSON_ID)))
        .groupBy(PERSON_ID)
        .agg(
            count("*").alias("orders_placed"),
            (count_if(col("order_status").isin(*EXCLUDED_STATUSES)) / count("*")).alias(
                "excluded_ratio"
            ),
            count_if(is_delivery()).alias("delivery_count"),
            avg(when(is_delivery(), delivery_days())).alias("avg_delivery_days"),
            avg((delay_days > 0).cast("int")).alias("late_ratio"),
            F.max(delay_days).alias("max_days_late"),
        )
    )


def customer_affinity_features(stg_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each customer's distinct product and seller counts, reordered product count and top seller."""
    customer_items = lookup_join(
        items,
        stg_orders.select("order_id", PERSON_ID).filter(isnotnull(PERSON_ID)),
        "order_id",
    )
    # Unpivot the product and seller IDs to count both in one shuffle.
    unpivoted = customer_items.select(
        PERSON_ID,
        "order_id",
        expr("stack(2, false, product_id, true, seller_id) AS (is_seller, id)"),
    )
    item_counts = unpivoted.groupBy(PERSON_ID, "is_seller", "id").agg(
        count("*").alias("items"),
        (F.min("order_id") != F.max("order_id")).alias("reordered"),
    )
    is_seller = col("is_seller")
    has_id = isnotnull("id")
    features = item_counts.groupBy(PERSON_ID).agg(
        F.sum(when(is_seller, col("items"))).alias("item_count"),
        count_if(has_id & ~is_seller).alias("distinct_products"),
        count_if(has_id & is_seller).alias("distinct_sellers"),
        count_if(has_id & ~is_seller & col("reordered")).alias("repeat_products"),
        F.min(when(has_id & is_seller, struct(-col("items"), "id", "items"))).alias(
            "top"
        ),
    )
    top_seller_columns = {
        "top_seller_id": col("top.id"),
        "top_seller_share": col("top.items") / col("item_count"),
    }
    return features.withColumns(top_seller_columns).drop("top")
