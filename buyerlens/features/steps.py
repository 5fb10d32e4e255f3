"""Standalone queries for each step of the feature pipeline, for tracing a feature value back to its orders."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.exports import Exports
from buyerlens.features import reviews, rfm, spending, staging, store
from buyerlens.functions.money import amounts_as_doubles
from buyerlens.sources.scratch import checkpoint
from buyerlens.tables import (
    CUSTOMERS,
    ITEMS,
    REVIEW_MESSAGE,
    ORDERS,
    PAYMENTS,
    PERSON_ID,
    REVIEWS,
)


def _orders_with_payments(exports: Exports) -> DataFrame:
    return spending.attach_payments(
        exports.valid_orders(), spending.payment_totals(exports.clean(PAYMENTS))
    )


def _orders_with_baskets(exports: Exports) -> DataFrame:
    return spending.attach_baskets(
        exports.valid_orders(), spending.order_basket(exports.clean(ITEMS))
    )


def _orders_with_reviews(exports: Exports) -> DataFrame:
    return reviews.attach_reviews(
        exports.valid_orders(),
        reviews.review_totals(exports.clean(REVIEWS, REVIEW_MESSAGE)),
    )


def resolve_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders of any status with their ``PERSON_ID`` and address."""
    exports = Exports(spark, folder)
    return staging.resolve_customer(exports.clean(ORDERS), exports.clean(CUSTOMERS))


def order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payment count and total per order."""
    return amounts_as_doubles(rfm.order_value(Exports(spark, folder).clean(PAYMENTS)))


def attach_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid orders with their payment totals."""
    return amounts_as_doubles(Exports(spark, folder).valued_orders())


def rfm_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's order count, total spend, and first and last purchase timestamps."""
    return rfm.rfm_measures(Exports(spark, folder).valued_orders())


def reference_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid purchase timestamp, used as the reference time for recency."""
    return rfm.reference_time(Exports(spark, folder).valid_orders())


def attach_reference_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the RFM measures with the latest purchase timestamp across all customers."""
    measures = checkpoint(rfm_measures(spark, folder))
    return rfm.attach_reference_time(
        measures, rfm.reference_time(measures, "last_order_ts")
    )


def recency_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of days since each customer's last order."""
    return rfm.recency_days(attach_reference_time(spark, folder)).select(
        PERSON_ID, "last_order_ts", "recency_days"
    )


def recency_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's recency quartile."""
    return rfm.recency_score(recency_days(spark, folder)).select(
        PERSON_ID, "recency_days", "r_score"
    )


def frequency_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's frequency score."""
    return rfm.frequency_score(
        rfm_measures(spark, folder).select(PERSON_ID, "frequency")
    )


def monetary_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's spend quartile."""
    return rfm.monetary_score(
        checkpoint(rfm_measures(spark, folder).select(PERSON_ID, "monetary"))
    )


def rfm_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's RFM scores and segment."""
    return rfm.add_rfm_scores(rfm_measures(spark, folder)).select(
        PERSON_ID, *rfm.SCORES
    )


def attach_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return every review of a valid order, with the order's ``PERSON_ID`` and address."""
    exports = Exports(spark, folder)
    return reviews.attach_reviews(exports.valid_orders(), exports.clean(REVIEWS))


def review_score_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's review count, average score and share of low scores."""
    return reviews.review_score_features(_orders_with_reviews(Exports(spark, folder)))


def review_comment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's review comment frequency and length."""
    return reviews.review_comment_features(_orders_with_reviews(Exports(spark, folder)))


def order_basket(spark: SparkSession, folder: str) -> DataFrame:
    """Return the item count, total price and total freight per order."""
    return amounts_as_doubles(
        spending.order_basket(Exports(spark, folder).clean(ITEMS))
    )


def attach_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid orders that have items, with their basket totals."""
    return amounts_as_doubles(_orders_with_baskets(Exports(spark, folder)))


def basket_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's basket size, item price and freight features."""
    return spending.basket_features(_orders_with_baskets(Exports(spark, folder)))


def attach_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return every payment for a valid order, with the order's ``PERSON_ID`` and address."""
    exports = Exports(spark, folder)
    return spending.attach_payments(exports.valid_orders(), exports.clean(PAYMENTS))


def installment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's average and maximum number of installments."""
    return spending.installment_features(_orders_with_payments(Exports(spark, folder)))


def payment_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's share of spend by payment type."""
    return spending.payment_shares(_orders_with_payments(Exports(spark, folder)))


def merge_feature_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full outer join of basket features and payment shares."""
    return spending.merge_feature_sets(
        basket_features(spark, folder), payment_shares(spark, folder)
    )


def latest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the address from each customer's latest valid order."""
    return store.latest_profile(Exports(spark, folder).valid_orders())


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the RFM measures joined with the latest address and the review score features."""
    exports = Exports(spark, folder)
    orders = checkpoint(exports.valued_orders())
    reviewed_orders = reviews.attach_reviews(
        orders, reviews.review_totals(exports.clean(REVIEWS, REVIEW_MESSAGE))
    )
    return store.assemble_features(
        rfm.rfm_measures(orders),
        store.latest_profile(orders),
        reviews.review_score_features(reviewed_orders),
    )


def stamp_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published feature columns with the run timestamp, without writing the feature table."""
    return store.stamp_features(Exports(spark, folder).features(*store.FEATURE_COLUMNS))
