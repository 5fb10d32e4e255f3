"""Queries that build the feature tables from a folder of raw exports.

The four marts overwrite their Gold table in the warehouse at ``output`` (or a temporary one) and return it as stored.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from buyerlens.exports import Exports
from buyerlens.features import (
    behaviour,
    history,
    identity,
    reviews,
    rfm,
    snapshots,
    spending,
    store,
)
from buyerlens.sources.scratch import create_scratch_folder
from buyerlens.sources.warehouse import GOLD, Warehouse
from buyerlens.tables import (
    CUSTOMERS,
    ITEMS,
    REVIEW_MESSAGE,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PERSON_ID,
    REVIEWS,
)


def _write_to_gold(name: str, mart: DataFrame, output: str | None) -> DataFrame:
    return Warehouse.at(mart.sparkSession, output).replace(GOLD, name, mart)


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid orders with their person ID and address."""
    return Exports(spark, folder).valid_orders()


def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per valid order with its basket, payment and review totals."""
    return store.order_facts(Exports(spark, folder).feature_inputs())


def customer_rfm(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build each customer's recency, frequency and monetary measures, scores and segment."""
    return _write_to_gold(
        "customer_rfm", rfm.customer_rfm(Exports(spark, folder).valued_orders()), output
    )


def customer_review_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build review count, score and comment features for each customer who left a review."""
    exports = Exports(spark, folder)
    mart = reviews.customer_review_features(
        exports.valid_orders(), exports.clean(REVIEWS, REVIEW_MESSAGE)
    )
    return _write_to_gold("customer_review_features", mart, output)


def customer_basket_payment_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build basket, freight, installment and payment-type features for each customer."""
    exports = Exports(spark, folder)
    mart = spending.customer_basket_payment_features(
        exports.valid_orders(), exports.clean(ITEMS), exports.clean(PAYMENTS)
    )
    return _write_to_gold("customer_basket_payment_features", mart, output)


def customer_360(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the feature table: address, RFM, review, basket and payment features for each customer."""
    return _write_to_gold(
        "customer_360",
        store.customer_360(Exports(spark, folder).feature_inputs()),
        output,
    )


def approx_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute RFM scores and segments from approximate quartiles, with equal scores for equal values."""
    return rfm.approx_rfm_scores(
        rfm.rfm_measures(Exports(spark, folder).valued_orders())
    )


def customer_window_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's orders and spend over the last 30, 90 and 365 days, and the gaps between orders."""
    return behaviour.customer_window_features(Exports(spark, folder).valued_purchases())


def customer_delivery_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cancellation, delivery time and late delivery features for each customer."""
    exports = Exports(spark, folder)
    return behaviour.customer_delivery_features(
        exports.clean(ORDERS), exports.clean(CUSTOMERS, PERSON_ID)
    )


def customer_affinity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's distinct product and seller counts, reordered product count and top seller."""
    exports = Exports(spark, folder)
    return behaviour.customer_affinity_features(
        exports.valid_orders(), exports.clean(ITEMS, "seller_id")
    )


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each customer's SCD Type 2 address history."""
    return history.customer_address_history(Exports(spark, folder).purchases())


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each order's SCD Type 2 status history from the export and its updates."""
    exports = Exports(spark, folder)
    return history.order_status_history(
        exports.clean(ORDERS, "order_status"),
        exports.clean(ORDER_UPDATES, "order_status"),
    )


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute customer features as of each order's purchase time."""
    exports = Exports(spark, folder)
    return history.point_in_time_features(
        exports.valued_purchases(), exports.clean(REVIEWS)
    )


def rfm_monthly_snapshots(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    only: Sequence[date] | None = None,
) -> DataFrame:
    """Write RFM snapshots for every month end, or those in ``only``, and return the full history table."""
    path = f"{output or create_scratch_folder(spark, 'snapshots')}/rfm_history"
    return snapshots.write_snapshots(
        Exports(spark, folder).valued_purchases(), path, only
    )


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count customer transitions between RFM segments from one month end to the next."""
    return snapshots.segment_migration(
        snapshots.rfm_monthly_snapshots(Exports(spark, folder).valued_purchases())
    )


def segment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast RFM segment sizes for current customers over the next twelve months."""
    return snapshots.segment_forecast(segment_migration(spark, folder))


def identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve person IDs linked by re-keyed customer records to a master ID."""
    return identity.identity_resolution(
        Exports(spark, folder).typed(CUSTOMERS.narrowed(PERSON_ID))
    )
