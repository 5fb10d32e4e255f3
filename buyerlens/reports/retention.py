"""Customer activity and retention reports.

Orders are aggregated to one row per person and day or month before any window function runs. The size
of a window per person, or over the final report, is therefore bounded by the number of calendar periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    first,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    months_between,
    product,
    sequence,
    to_date,
    when,
)

from buyerlens.functions.dates import calendar_days, month_of
from buyerlens.functions.money import Amount, ratio, total
from buyerlens.operators.joins import global_aggregate
from buyerlens.operators.levels import count_active_intervals_by_day
from buyerlens.reports.revenue import person_months
from buyerlens.sources.scratch import checkpoint
from buyerlens.tables import PERSON_ID, PURCHASED_AT, STATE

# A sketch has 2^14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute active customers, retention and cumulative revenue per customer by cohort and month offset."""
    activity = checkpoint(
        person_months(purchases)
        .groupBy("cohort_month", "order_month")
        .agg(count("*").alias("active"), *Amount.at("spend").sum().named("spend"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("order_month")
    end_month = add_months(global_aggregate(activity, F.max("order_month")), 1)
    next_active_month = coalesce(lead("order_month").over(cohort_window), end_month)
    # Each active month starts a range that is exploded to fill in the inactive months after it.
    month_ranges = activity.select(
        "cohort_month",
        "active",
        first("active").over(cohort_window).alias("cohort_size"),
        Amount.at("spend").running(cohort_window).double().alias("revenue"),
        months_between("order_month", "cohort_month").cast("long").alias("first"),
        months_between(next_active_month, "cohort_month").cast("long").alias("next"),
    )
    active_customers = when(
        col("months_since") == col("first"), col("active")
    ).otherwise(0)
    return month_ranges.withColumn(
        "months_since", explode(sequence("first", col("next") - 1))
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        active_customers.alias("active_customers"),
        ratio(active_customers, "cohort_size").alias("retention"),
        ratio("revenue", "cohort_size").alias("revenue_per_customer"),
    )


def _active_days(purchases: DataFrame) -> DataFrame:
    """Count ``orders`` per person and day, and add the person's previous and next purchase dates."""
    daily = purchases.groupBy(PERSON_ID, to_date(PURCHASED_AT).alias("day")).agg(
        count("*").alias("orders")
    )
    window = Window.partitionBy(PERSON_ID).orderBy("day")
    return daily.withColumns(
        {"previous_day": lag("day").over(window), "next_day": lead("day").over(window)}
    )


def repurchase_survival(purchases: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for days to a second order.

    One-time buyers are right-censored at the latest purchase date in the dataset.
    """
    second_order_date = when(col("orders") > 1, col("day")).otherwise(col("next_day"))
    intervals = checkpoint(
        _active_days(purchases)
        .groupBy(
            isnull("previous_day").alias("is_first"),
            "day",
            second_order_date.alias("return_day"),
        )
        .agg(count("*").alias("persons"))
    )
    duration = calendar_days(
        "day", coalesce("return_day", global_aggregate(intervals, F.max("day")))
    )
    event_table = (
        intervals.filter("is_first")
        .withColumn("duration_days", duration)
        .groupBy("duration_days")
        .agg(
            F.sum(F.sum("persons"))
            .over(Window.orderBy(desc("duration_days")))
            .alias("at_risk"),
            total(when(isnotnull("return_day"), col("persons"))).alias("repurchased"),
            total(when(isnull("return_day"), col("persons"))).alias("censored"),
        )
    )
    return event_table.withColumn(
        "survival",
        product(1 - ratio("repurchased", "at_risk")).over(
            Window.orderBy("duration_days")
        ),
    )


def rolling_active_customers(
    purchases: DataFrame, window_days: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Compute the exact daily count of distinct buyers for each trailing window length in ``window_days``.

    A purchase keeps its buyer active for the window's length or until their next purchase. These
    intervals never overlap for one person, so the interval count equals the distinct buyer count.
    """
    active_days = _active_days(purchases).withColumnRenamed("day", "activity_date")
    start = col("activity_date")
    intervals = {
        f"active_{days}d": (start, least(date_add(start, days), "next_day"))
        for days in window_days
    }
    return count_active_intervals_by_day(active_days, "activity_date", intervals)


def buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of buyers per state and month."""
    return purchases.groupBy(STATE, month_of(PURCHASED_AT).alias("order_month")).agg(
        count("*").alias("order_count"),
        hll_sketch_agg(PERSON_ID, SKETCH_PRECISION).alias("buyers"),
    )


def approx_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Build a state-by-month cube of order counts and approximate distinct buyers from ``buyer_sketches`` output."""
    cube = sketches.cube(STATE, "order_month").agg(
        (grouping(STATE) == 1).alias("all_states"),
        (grouping("order_month") == 1).alias("all_months"),
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
    )
    return cube.select(
        "all_states",
        "all_months",
        STATE,
        "order_month",
        "order_count",
        "approx_customers",
    )
