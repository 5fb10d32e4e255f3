"""Daily revenue forecasts by state.

Daily revenue is dominated by a few large orders, while order counts are stable. The forecast is therefore
the product of the state's recent order rate, global day-of-week seasonality and a mean order value.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    to_date,
    weekday,
)

from buyerlens.functions.dates import calendar_days
from buyerlens.functions.money import Amount, ratio
from buyerlens.models.evaluation import cutoff_date, report_quality
from buyerlens.operators.joins import join_group_aggregates
from buyerlens.sources.parquet import parquet_sink
from buyerlens.sources.scratch import checkpoint
from buyerlens.tables import PURCHASED_AT, STATE

HALF_LIFE_DAYS = 42

# Pseudo-count of average orders used to shrink a state's mean order value towards the global mean.
PRIOR_ORDERS = 200

_WEEK = 7


def daily_sales(purchases: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by state and purchase date."""
    by_state_and_date = purchases.groupBy(
        STATE, to_date(PURCHASED_AT).alias(PURCHASED_AT)
    )
    return by_state_and_date.agg(
        count("*").alias("orders"),
        Amount.at("order_value").sum().double().alias("revenue"),
    )


def forecast_revenue(sales: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return ``predicted_revenue`` by state and future ``forecast_date``, using ``daily_sales`` up to the cutoff."""
    history = sales.withColumn("age", calendar_days(PURCHASED_AT, lit(cutoff))).filter(
        "age >= 0"
    )
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    global_stats = history.agg(
        ratio(F.sum("revenue"), F.sum("orders")).alias("typical_value"),
        # Sum of the decay weights for all days since the first sale, including days with no orders.
        ((1 - F.pow(decay, F.max("age") + 1)) / (1 - decay)).alias("weighted_days"),
    )
    state_sales = history.filter(isnotnull(STATE)).groupBy(STATE)
    state_sales = state_sales.agg(
        F.sum(col("orders") * F.pow(decay, "age")).alias("weighted_orders"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    weekday_factors = history.groupBy(weekday(PURCHASED_AT).alias("weekday")).agg(
        (
            _WEEK * F.sum("orders") / F.sum(F.sum("orders")).over(Window.partitionBy())
        ).alias("weekday_factor")
    )

    order_rate = (
        col("weighted_orders")
        / col("weighted_days")
        * coalesce("weekday_factor", lit(0))
    )
    order_value = (col("revenue") + PRIOR_ORDERS * col("typical_value")) / (
        col("orders") + PRIOR_ORDERS
    )
    forecast_dates = sequence(
        date_add(lit(cutoff), 1), date_add(lit(cutoff), horizon_days)
    )
    return (
        join_group_aggregates(state_sales, global_stats)
        .withColumn("forecast_date", explode(forecast_dates))
        .join(
            broadcast(weekday_factors),
            weekday("forecast_date") == col("weekday"),
            "left",
        )
        .select(
            STATE,
            "forecast_date",
            (order_rate * greatest(order_value, lit(0))).alias("predicted_revenue"),
        )
    )


def revenue_forecast(
    purchases: DataFrame, output: str, horizon_days: int = 28
) -> DataFrame:
    """Backtest on the last ``horizon_days``, save the forecast, and compare it with a weekly seasonal naive baseline."""
    sales = checkpoint(daily_sales(purchases))
    cutoff = cutoff_date(sales, horizon_days)

    def join_revenue(df: DataFrame, date_column: str, revenue_column: str) -> DataFrame:
        return df.join(
            sales.drop("orders").toDF(STATE, date_column, revenue_column),
            [STATE, date_column],
            "left",
        ).fillna(0.0, revenue_column)

    forecast = join_revenue(
        forecast_revenue(sales, cutoff, horizon_days), "forecast_date", "actual_revenue"
    )
    saved_forecast = parquet_sink(
        forecast.select(STATE, "forecast_date", "actual_revenue", "predicted_revenue"),
        f"{output}/forecast",
    )

    baseline_date = date_sub(
        lit(cutoff), pmod(datediff(lit(cutoff), "forecast_date"), _WEEK)
    )
    evaluation_df = join_revenue(
        saved_forecast.withColumn("last_known", baseline_date),
        "last_known",
        "repeated_revenue",
    )
    errors = [
        F.sum(F.abs(col(name) - col("actual_revenue")))
        for name in ("predicted_revenue", "repeated_revenue")
    ]
    report_quality(
        saved_forecast.sparkSession,
        output,
        {"total_absolute_error": evaluation_df.agg(*errors).first()},
    )
    return saved_forecast
