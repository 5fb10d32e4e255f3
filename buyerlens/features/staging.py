"""Staging layer for all features: valid orders enriched with ``PERSON_ID`` and address."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from buyerlens.functions.dates import calendar_days, elapsed_days
from buyerlens.operators.cleaning import drop_null_keys, exclude_values
from buyerlens.operators.joins import lookup_join
from buyerlens.tables import (
    ADDRESS_COLUMNS,
    DELIVERED_AT,
    EXCLUDED_STATUSES,
    PERSON_ID,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)


def resolve_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``PERSON_ID`` and address to each order, dropping orders without a customer record."""
    return lookup_join(orders, customers, "customer_id")


def stg_orders(
    orders: DataFrame,
    customers: DataFrame,
    extra: Sequence[str] = (),
    excluded_statuses: Sequence[str] = EXCLUDED_STATUSES,
) -> DataFrame:
    """Return one row per valid order, meaning one with a customer record and a status that isn't excluded.

    Valid orders are not necessarily delivered. ``extra`` lists additional order columns to keep.
    """
    resolved = resolve_customer(
        exclude_values(orders, "order_status", excluded_statuses), customers
    )
    return resolved.select(
        "order_id", PERSON_ID, "order_status", PURCHASED_AT, *ADDRESS_COLUMNS, *extra
    )


def purchases(valid_orders: DataFrame) -> DataFrame:
    """Return valid orders with a non-null ``PERSON_ID`` and purchase timestamp."""
    return drop_null_keys(valid_orders, [PERSON_ID, PURCHASED_AT])


def delivery_days() -> Column:
    """Return elapsed days from purchase to delivery, or null if either is null or delivery precedes purchase."""
    return when(
        col(DELIVERED_AT) >= col(PURCHASED_AT), elapsed_days(PURCHASED_AT, DELIVERED_AT)
    )


def is_delivery() -> Column:
    """Return whether an order has status ``delivered`` and a delivery timestamp at or after its purchase."""
    return (col("order_status") == "delivered") & (
        col(DELIVERED_AT) >= col(PURCHASED_AT)
    )


def days_late() -> Column:
    """Return calendar days from the estimated to the actual delivery date, negative for early deliveries."""
    return calendar_days(ESTIMATED_DELIVERY_AT, DELIVERED_AT)
