"""Consistency checks for order payments and timestamps."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from buyerlens.functions.columns import first_match
from buyerlens.functions.dates import elapsed_seconds
from buyerlens.functions.money import Amount
from buyerlens.tables import APPROVED_AT, DELIVERED_AT, PURCHASED_AT, SHIPPED_AT

# Order lifecycle steps, in sequence, mapped to their timestamp columns.
LIFECYCLE = {
    "purchase": PURCHASED_AT,
    "approval": APPROVED_AT,
    "carrier": SHIPPED_AT,
    "delivery": DELIVERED_AT,
}


def payment_reconciliation(
    valid_orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Return the valid orders whose payments cannot be reconciled with price plus freight within ``tolerance``."""
    item_totals = items.groupBy("order_id").agg(
        *(Amount.of("price").total() + Amount.of("freight_value").total()).named(
            "billed"
        ),
        bool_or(isnull("price") | isnull("freight_value")).alias("bill_has_gaps"),
    )
    payment_totals = payments.groupBy("order_id").agg(
        *Amount.of("payment_value").sum().named("paid"),
        bool_or(isnull("payment_value")).alias("receipt_has_gaps"),
    )
    billed = Amount.at("billed").or_zero()
    paid = Amount.at("paid").or_zero()
    orders = (
        valid_orders.join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .withColumns(
            {
                "billed": billed.double(),
                "paid": paid.double(),
                "difference": (paid - billed).double(),
            }
        )
    )
    issue = first_match(
        {
            "no_items": isnull("bill_has_gaps"),
            "no_payment": isnull("receipt_has_gaps"),
            "unknown_amount": col("bill_has_gaps") | col("receipt_has_gaps"),
            "underpaid": col("difference") < -tolerance,
            "overpaid": col("difference") > tolerance,
        }
    )
    issues = orders.select(
        "order_id", issue.alias("issue"), "billed", "paid", "difference"
    )
    return issues.filter(isnotnull("issue"))


def order_timeline_check(orders: DataFrame) -> DataFrame:
    """Return one row per order and out-of-sequence lifecycle step.

    Each step is compared with the nearest preceding step that has a non-null timestamp.
    """
    first_step, *later_steps = [
        when(
            isnotnull(time_col),
            struct(lit(name).alias("name"), col(time_col).alias("time")),
        )
        for name, time_col in LIFECYCLE.items()
    ]
    pairs, previous_step = [], first_step
    for step in later_steps:
        pairs.append(struct(step.alias("step"), previous_step.alias("previous")))
        previous_step = coalesce(step, previous_step)
    return (
        orders.select("order_id", inline(array(*pairs)))
        .filter(col("step.time") < col("previous.time"))
        .select(
            "order_id",
            col("step.name").alias("step_name"),
            col("previous.name").alias("previous_step"),
            elapsed_seconds("step.time", "previous.time").alias("seconds_early"),
        )
    )
