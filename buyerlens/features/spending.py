"""Basket and payment features per customer.

Items and payments are each pre-aggregated to one row per order before any join. This prevents
join fan-out and avoids skew from orders with very many rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, isnull, lit, struct, when

from buyerlens.functions.columns import named
from buyerlens.functions.money import Amount, rounded_mean
from buyerlens.tables import PAYMENT_TYPES, PERSON_ID

BASKET_FEATURES = (
    "avg_basket_size",
    "avg_item_price",
    "total_freight",
    "freight_to_price_ratio",
)
PAYMENT_FEATURES = (
    "avg_installments",
    "max_installments",
    *(f"{payment_type}_share" for payment_type in PAYMENT_TYPES),
)


def order_basket(items: DataFrame) -> DataFrame:
    """Aggregate items per order into an item count and exact price and freight totals."""
    return items.groupBy("order_id").agg(
        count("*").alias("items_in_order"),
        *Amount.of("price").sum().named("items_value"),
        *Amount.of("freight_value").sum().named("freight_value"),
    )


def payment_totals(
    payments: DataFrame, types: Sequence[str] = PAYMENT_TYPES
) -> DataFrame:
    """Aggregate payments per order into a count, installment totals, and exact amounts overall and per type."""
    paid = Amount.at("paid")
    totals_by_type = [
        col
        for payment_type in types
        for col in paid.total(F.col("payment_type") == payment_type).named(
            f"paid_by_{payment_type}"
        )
    ]
    return (
        payments.withColumns(Amount.of("payment_value").columns("paid"))
        .groupBy("order_id")
        .agg(
            count("*").alias("payment_count"),
            *paid.sum().named("order_value"),
            count("payment_installments").alias("installment_plans"),
            F.sum("payment_installments").alias("installment_sum"),
            F.max("payment_installments").alias("longest_plan"),
            *totals_by_type,
        )
    )


def attach_baskets(valid_orders: DataFrame, baskets: DataFrame) -> DataFrame:
    """Join valid orders to their basket totals, dropping orders without items."""
    return valid_orders.join(baskets, "order_id")


def attach_payments(valid_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Join valid orders to their payments or payment totals, dropping unpaid orders."""
    return valid_orders.join(payments, "order_id")


def basket_aggregates() -> dict[str, Column]:
    """Return the basket feature aggregates over ``order_basket`` rows. Items with a null price are still counted."""
    item_count = F.sum("items_in_order")
    items_value = Amount.at("items_value").sum()
    freight = Amount.at("freight_value").sum()
    return {
        "avg_basket_size": rounded_mean(item_count, count("items_in_order"), 2),
        "avg_item_price": items_value.per(item_count, 2),
        "total_freight": freight.double(2),
        "freight_to_price_ratio": freight.per(items_value, 4),
    }


def installment_aggregates() -> dict[str, Column]:
    """Return the installment feature aggregates over ``payment_totals`` rows."""
    return {
        "avg_installments": rounded_mean(
            F.sum("installment_sum"), F.sum("installment_plans"), 2
        ),
        "max_installments": F.max("longest_plan").cast("long"),
    }


def share_aggregates(types: Sequence[str] = PAYMENT_TYPES) -> dict[str, Column]:
    """Return aggregates over ``payment_totals`` rows for each payment type's share of the total paid.

    Unlisted types are included in the denominator, so the shares may not sum to 1.
    """
    total_paid = Amount.at("order_value").sum()
    return {
        f"{payment_type}_share": Amount.at(f"paid_by_{payment_type}")
        .sum()
        .per(total_paid, 4)
        for payment_type in types
    }


def basket_features(order_baskets: DataFrame) -> DataFrame:
    """Compute each customer's average basket size, average item price, total freight and freight-to-price ratio."""
    return order_baskets.groupBy(PERSON_ID).agg(*named(basket_aggregates()))


def installment_features(paid_orders: DataFrame) -> DataFrame:
    """Compute the average and maximum number of installments across each customer's payments."""
    return paid_orders.groupBy(PERSON_ID).agg(*named(installment_aggregates()))


def payment_shares(
    paid_orders: DataFrame, types: Sequence[str] = PAYMENT_TYPES
) -> DataFrame:
    """Compute each customer's share of spend by payment type."""
    return paid_orders.groupBy(PERSON_ID).agg(*named(share_aggregates(types)))


def merge_feature_sets(basket_df: DataFrame, payment_df: DataFrame) -> DataFrame:
    """Full outer join the feature sets on ``PERSON_ID``. Null keys never match, so each side keeps its null-key row."""
    return basket_df.join(payment_df, PERSON_ID, "full")


def customer_basket_payment_features(
    valid_orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute basket and payment features for each customer with an item or a payment in a valid order.

    As in ``merge_feature_sets``, orders with a null ``PERSON_ID`` produce separate basket and payment rows.
    """
    baskets = order_basket(items)
    order_payments = payment_totals(payments)
    totals = valid_orders.select("order_id", PERSON_ID).join(
        baskets.join(order_payments, "order_id", "full"), "order_id"
    )
    flags = {
        "has_items": count("items_in_order") > 0,
        "has_payments": count("payment_count") > 0,
    }
    features = basket_aggregates() | installment_aggregates() | share_aggregates()
    return select_spending_features(
        totals.groupBy(PERSON_ID).agg(*named(flags | features))
    )


def select_spending_features(features_df: DataFrame) -> DataFrame:
    """Reproduce ``merge_feature_sets`` without a join, using the ``has_items`` and ``has_payments`` flags."""
    has_items = F.col("has_items")
    has_payments = F.col("has_payments")
    false_lit = lit(False)

    def make_flags(basket_flag: Column, payment_flag: Column) -> Column:
        return struct(basket_flag.alias("_basket"), payment_flag.alias("_payment"))

    split_rows = array(
        make_flags(has_items, false_lit), make_flags(false_lit, has_payments)
    )
    merged_row = array(make_flags(has_items, has_payments))
    exploded = features_df.select(
        "*", inline(when(isnull(PERSON_ID), split_rows).otherwise(merged_row))
    )
    flag_by_feature = dict.fromkeys(BASKET_FEATURES, "_basket") | dict.fromkeys(
        PAYMENT_FEATURES, "_payment"
    )
    feature_exprs = [
        f"if({flag}, {name}, NULL) AS {name}"
        for name, flag in flag_by_feature.items()
        if name in features_df.columns
    ]
    return exploded.filter("_basket OR _payment").selectExpr(PERSON_ID, *feature_exprs)
