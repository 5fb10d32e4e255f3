"""Revenue reports by month, customer and payment type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    percentile_approx,
    when,
)

from buyerlens.functions.columns import first_match
from buyerlens.functions.dates import month_of
from buyerlens.functions.money import Amount, amount_columns, amounts_as_doubles, ratio
from buyerlens.operators.joins import lookup_join
from buyerlens.operators.running import sum_after, sum_before, with_running_aggregates
from buyerlens.tables import PERSON_ID, PURCHASED_AT, STATE

# A customer gets the first class whose limit exceeds the cumulative revenue percentage of higher-ranked customers.
ABC_LIMITS = {"A": 80, "B": 95}


def person_months(purchases: DataFrame) -> DataFrame:
    """Aggregate orders and spend per person and ``order_month``, adding the first purchase's ``cohort_month``."""
    monthly = purchases.groupBy(
        PERSON_ID, month_of(PURCHASED_AT).alias("order_month")
    ).agg(count("*").alias("orders"), *Amount.at("order_value").sum().named("spend"))
    return monthly.withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy(PERSON_ID))
    )


def monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Compute monthly orders, total and new customers and their revenue, cumulative revenue and growth."""
    is_new = col("order_month") == col("cohort_month")
    monthly = (
        person_months(purchases)
        .groupBy("order_month")
        .agg(
            F.sum("orders").alias("order_count"),
            count("*").alias("customer_count"),
            count_if(is_new).alias("new_customers"),
            *Amount.at("spend").sum().named("revenue"),
            *Amount.at("spend").total(is_new).named("new_customer_revenue"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    window = Window.orderBy("order_month")
    is_consecutive = lag("order_month").over(window) == add_months("order_month", -1)
    revenue = Amount.at("revenue")
    trend_columns = {
        "cumulative_revenue": revenue.running(window).double(),
        "revenue_growth": when(
            is_consecutive,
            ratio(revenue.double(), lag(revenue.double()).over(window)) - 1,
        ),
    }
    return amounts_as_doubles(monthly.withColumns(trend_columns))


def revenue_concentration(measures: DataFrame) -> DataFrame:
    """Compute each paying customer's spend rank, cumulative revenue share and ABC class."""
    payers = measures.filter(isnotnull(PERSON_ID) & (col("monetary") > 0))
    ranked = with_running_aggregates(
        payers.select(
            PERSON_ID,
            "monetary",
            *Amount.of("monetary").named("spend"),
            expr("-monetary AS descending"),
        ),
        [],
        ["descending", PERSON_ID],
        persons_above=sum_before(lit(1)),
        **dict(zip(amount_columns("above"), map(sum_before, amount_columns("spend")))),
        **dict(zip(amount_columns("below"), map(sum_after, amount_columns("spend")))),
    )
    preceding_spend = Amount.at("above")
    cumulative_spend = preceding_spend + Amount.at("spend")
    revenue = cumulative_spend + Amount.at("below")
    classes = {
        label: (preceding_spend * 100 - revenue * percent).double() < 0
        for label, percent in ABC_LIMITS.items()
    }
    return ranked.select(
        PERSON_ID,
        "monetary",
        (col("persons_above") + 1).alias("spend_rank"),
        ratio(cumulative_spend.double(), revenue.double()).alias("cumulative_share"),
        first_match(classes, otherwise="C").alias("abc_class"),
    )


def payment_mix(stg_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payments, orders, value, monthly value share and installments by purchase month and payment type."""
    order_payments = payments.groupBy("order_id", "payment_type").agg(
        count("*").alias("payments"),
        *Amount.of("payment_value").sum().named("paid"),
        F.sum("payment_installments").alias("installments"),
        count("payment_installments").alias("plans"),
    )
    months = stg_orders.filter(isnotnull(PURCHASED_AT)).select(
        "order_id", month_of(PURCHASED_AT).alias("order_month")
    )
    paid = Amount.at("paid").total()
    monthly_payments = (
        lookup_join(order_payments, months, "order_id")
        .groupBy("order_month", "payment_type")
        .agg(
            F.sum("payments").alias("payment_count"),
            count("*").alias("order_count"),
            *paid.named("paid_value"),
            ratio(
                paid.double(), paid.running(Window.partitionBy("order_month")).double()
            ).alias("value_share"),
            ratio(F.sum("installments"), F.sum("plans")).alias("avg_installments"),
        )
    )
    return amounts_as_doubles(monthly_payments)


def approx_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per state using mergeable sketches with a rank error of at most 1 in 10,000."""
    probabilities = [percentile / 100 for percentile in percentiles]
    state_stats = orders.groupBy(STATE).agg(
        count("*").alias("order_count"),
        percentile_approx(
            Amount.at("order_value").double(), probabilities, accuracy=10_000
        ).alias("order_value"),
    )
    points = arrays_zip(
        lit(list(percentiles)).cast("array<bigint>").alias("percent_point"),
        "order_value",
    )
    quantiles = state_stats.select(STATE, "order_count", inline(points))
    return quantiles.select(STATE, "percent_point", "order_count", "order_value")
