"""Reports on delivery performance, order backlog, review scores by delay, and seller performance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    to_date,
    when,
)

from buyerlens.features.reviews import attach_reviews, review_totals
from buyerlens.features.staging import days_late, delivery_days, is_delivery
from buyerlens.functions.dates import month_of
from buyerlens.functions.money import Amount, ratio
from buyerlens.operators.joins import lookup_join, null_safe_join
from buyerlens.operators.levels import count_active_intervals_by_day
from buyerlens.operators.quantiles import exact_quantiles
from buyerlens.sources.scratch import checkpoint
from buyerlens.tables import (
    DELIVERED_AT,
    PERSON_ID,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    STATE,
)


def delivery_performance(orders: DataFrame) -> DataFrame:
    """Compute delivery time (mean and exact percentiles) and the late delivery rate per state and purchase month."""
    group_cols = [STATE, "order_month"]
    deliveries = checkpoint(
        orders.filter(is_delivery()).select(
            STATE,
            month_of(PURCHASED_AT).alias("order_month"),
            delivery_days().alias("days"),
            (days_late() > 0).cast("int").alias("late"),
        )
    )
    means = deliveries.groupBy(group_cols).agg(
        count("*").alias("delivery_count"),
        avg("days").alias("avg_days"),
        avg("late").alias("late_ratio"),
    )
    percentiles = exact_quantiles(
        deliveries, group_cols, "days", {"median_days": 0.5, "p90_days": 0.9}
    )
    report = null_safe_join(means, percentiles, group_cols)
    return report.select(
        *group_cols,
        "delivery_count",
        "avg_days",
        "median_days",
        "p90_days",
        "late_ratio",
    )


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Count the valid orders still open at the end of each day, and how many of them are overdue, per state.

    Orders marked delivered without a delivery timestamp are excluded, since they would stay open indefinitely.
    """
    missing_delivery_time = (col("order_status") == "delivered") & isnull(DELIVERED_AT)
    eligible = orders.filter(isnotnull(PURCHASED_AT) & ~missing_delivery_time)
    with_date = eligible.withColumn("backlog_date", to_date(PURCHASED_AT))
    open_date = col("backlog_date")
    close_date = to_date(DELIVERED_AT)
    due_date = when(
        isnotnull(ESTIMATED_DELIVERY_AT),
        greatest(open_date, to_date(ESTIMATED_DELIVERY_AT)),
    )
    intervals = {
        "open_orders": (open_date, close_date),
        "overdue_orders": (due_date, close_date),
    }
    return count_active_intervals_by_day(
        with_date, "backlog_date", intervals, [STATE]
    ).filter("open_orders > 0")


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate the reviews of valid orders by days late, relative to the estimated delivery date."""
    review_count = F.sum("review_count")
    return (
        attach_reviews(orders, review_totals(reviews))
        .groupBy(days_late().alias("days_late"))
        .agg(
            review_count.alias("review_count"),
            ratio(F.sum("score_sum"), review_count).alias("avg_review_score"),
            ratio(F.sum("low_count"), review_count).alias("low_score_ratio"),
            ratio(F.sum("comment_count"), review_count).alias("comment_ratio"),
        )
    )


def seller_scorecard(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each seller's sales, customer count, median price, late shipment rate and review score on valid orders.

    Items are first aggregated to one row per seller and order, so a review counts once for each seller
    in its order. To limit skew, a dominant seller's rows stay partitioned by order and customer until
    the final aggregation.
    """
    sold_items = checkpoint(
        lookup_join(items.filter(isnotnull("seller_id")), orders, "order_id").select(
            "seller_id",
            "order_id",
            PERSON_ID,
            "price",
            (col(SHIPPED_AT) > col("shipping_limit_date")).alias("shipped_late"),
        )
    )
    seller_orders = sold_items.groupBy("seller_id", "order_id", PERSON_ID).agg(
        count("*").alias("items"),
        *Amount.of("price").sum().named("revenue"),
        count_if("shipped_late").alias("late_items"),
        count("shipped_late").alias("timed_items"),
    )
    seller_metrics = (
        lookup_join(seller_orders, review_totals(reviews), "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("item_count"),
            count("*").alias("order_count"),
            count_distinct(PERSON_ID).alias("customer_count"),
            Amount.at("revenue").total().double().alias("item_revenue"),
            ratio(F.sum("late_items"), F.sum("timed_items")).alias(
                "late_shipment_ratio"
            ),
            ratio(F.sum("score_sum"), F.sum("review_count")).alias("avg_review_score"),
        )
    )
    medians = exact_quantiles(sold_items, ["seller_id"], "price", {"median_price": 0.5})
    return seller_metrics.join(medians, "seller_id", "left").select(
        "seller_id",
        "item_count",
        "order_count",
        "customer_count",
        "item_revenue",
        "median_price",
        "late_shipment_ratio",
        "avg_review_score",
    )
