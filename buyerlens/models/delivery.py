"""Delivery time prediction from features available at purchase.

The model is multiplicative: an intercept and effects for destination, payment type (a bank slip must
clear first) and seller. Effects are stored in lookup tables, so the model scales to any number of
sellers and scoring is a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    min_by,
    percentile_approx,
    to_date,
)

from buyerlens.features.staging import delivery_days
from buyerlens.models.evaluation import cutoff_date, report_quality
from buyerlens.operators.joins import join_group_aggregates, global_aggregate
from buyerlens.sources.parquet import read_parquet, parquet_sink
from buyerlens.sources.scratch import checkpoint
from buyerlens.tables import DELIVERED_AT, PURCHASED_AT, STATE

# Factors in fitting order, mapped to their pseudo-counts: the number of orders at which an effect is shrunk by half.
FACTORS = {STATE: 2, "payment_type": 20, "seller_id": 20}


def add_order_features(
    staged_orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add the first item's seller and the first payment's type to each order."""
    sellers = items.groupBy("order_id").agg(
        min_by("seller_id", "order_item_id").alias("seller_id")
    )
    payment_types = payments.groupBy("order_id").agg(
        min_by("payment_type", "payment_sequential").alias("payment_type")
    )
    return staged_orders.join(sellers, "order_id", "left").join(
        payment_types, "order_id", "left"
    )


def _add_effect(orders: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    """Add the factor's effect to ``log_days``. Unseen categories have zero effect."""
    adjusted_log_days = col("log_days") + coalesce("effect", lit(0))
    return (
        orders.join(effects, factor, "left")
        .withColumn("log_days", adjusted_log_days)
        .drop("effect")
    )


def fit_delivery_time(deliveries: DataFrame, model_path: str) -> None:
    """Fit and save a model of ``actual_days``, fitting each factor to the residuals of the previous ones."""
    actual_log_days = log1p("actual_days")
    intercept = deliveries.agg(
        coalesce(avg(actual_log_days), lit(0.0)).alias("log_days")
    )
    fitted = join_group_aggregates(
        deliveries, parquet_sink(intercept, f"{model_path}/level")
    )
    for factor, prior_orders in FACTORS.items():
        effect = F.sum(actual_log_days - col("log_days")) / (count("*") + prior_orders)
        effects = (
            fitted.filter(isnotnull(factor)).groupBy(factor).agg(effect.alias("effect"))
        )
        fitted = _add_effect(
            fitted, parquet_sink(effects, f"{model_path}/{factor}"), factor
        )


def predict_delivery_time(orders: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_days`` from the saved model.

    Averaging in log space estimates the median, which minimises the absolute error.
    """
    scored = join_group_aggregates(
        orders, read_parquet(orders.sparkSession, f"{model_path}/level")
    )
    for factor in FACTORS:
        scored = _add_effect(
            scored, read_parquet(orders.sparkSession, f"{model_path}/{factor}"), factor
        )
    return scored.withColumn(
        "predicted_days", greatest(expm1("log_days"), lit(0.0))
    ).drop("log_days")


def delivery_time_model(
    staged_orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    output: str,
    held_out_days: int = 90,
) -> DataFrame:
    """Train on orders delivered by the cutoff and return actual and predicted days for orders placed after it."""
    order_features = add_order_features(
        staged_orders.filter(isnotnull(PURCHASED_AT)), items, payments
    )
    orders = checkpoint(
        order_features.select(
            "order_id",
            PURCHASED_AT,
            DELIVERED_AT,
            delivery_days().alias("actual_days"),
            *FACTORS,
        )
    )
    cutoff = cutoff_date(orders, held_out_days)
    train_df = orders.filter(
        isnotnull("actual_days") & (to_date(DELIVERED_AT) <= cutoff)
    )
    fit_delivery_time(train_df, f"{output}/model")

    scored = predict_delivery_time(
        orders.filter(to_date(PURCHASED_AT) > cutoff), f"{output}/model"
    )
    result = checkpoint(scored.select("order_id", "actual_days", "predicted_days"))
    evaluation_df = result.withColumn(
        "median_days", global_aggregate(train_df, percentile_approx("actual_days", 0.5))
    )
    errors = [
        avg(F.abs(col(name) - col("actual_days")))
        for name in ("predicted_days", "median_days")
    ]
    report_quality(
        result.sparkSession,
        output,
        {"mean_absolute_error": evaluation_df.agg(*errors).first()},
    )
    return result
