"""Model entry points for a folder of raw exports. Models and ``quality`` metrics go to ``output`` or a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.exports import Exports
from buyerlens.features import rfm, store
from buyerlens.models import (
    anomalies,
    buyers,
    clusters,
    comments,
    delivery,
    forecast,
    lookalikes,
    recommendations,
)
from buyerlens.operators.dedup import dedup_in_place
from buyerlens.sources.scratch import checkpoint, create_scratch_folder
from buyerlens.tables import DELIVERED_AT, ITEMS, PAYMENTS, PERSON_ID, REVIEWS


def customer_clusters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value (RFM)."""
    rfm_features = rfm.with_recency(
        checkpoint(rfm.rfm_measures(Exports(spark, folder).valued_orders()))
    )
    return clusters.customer_clusters(
        rfm_features, output or create_scratch_folder(spark, "clusters")
    )


def lookalike_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five most similar non-loyal customers for each loyal customer."""
    return lookalikes.lookalike_customers(
        Exports(spark, folder).features(
            PERSON_ID, "rfm_segment", *lookalikes.SIMILARITY_FEATURES
        )
    )


def customer_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's anomaly score and identify what drives it, for manual review."""
    return anomalies.customer_anomalies(
        Exports(spark, folder).features(PERSON_ID, *store.BASE_FEATURES)
    )


def repeat_purchase_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each customer's probability of a repeat purchase within 180 days, with the actual outcome."""
    exports = Exports(spark, folder)
    order_details = (
        exports.clean(ITEMS, "order_item_id"),
        exports.clean(PAYMENTS),
        exports.clean(REVIEWS),
    )
    return buyers.repeat_purchase_model(
        exports.purchases(),
        *order_details,
        output or create_scratch_folder(spark, "repeat")
    )


def customer_value_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each customer's predicted and actual spend over 180 days."""
    return buyers.customer_value_model(
        Exports(spark, folder).valued_purchases(),
        output or create_scratch_folder(spark, "value"),
    )


def delivery_time_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return predicted and actual delivery times for orders from the latest 90 days."""
    exports = Exports(spark, folder)
    orders = exports.valid_orders(DELIVERED_AT)
    items = exports.clean(ITEMS, "seller_id")
    payments = exports.clean(PAYMENTS, "payment_type")
    return delivery.delivery_time_model(
        orders, items, payments, output or create_scratch_folder(spark, "delivery")
    )


def product_recommendations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recommend ten products to each customer that they haven't bought yet."""
    exports = Exports(spark, folder, dedup_in_place)
    output = output or create_scratch_folder(spark, "recommendations")
    return recommendations.product_recommendations(
        exports.purchases(), exports.clean(ITEMS, "product_id"), output
    )


def revenue_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each state's forecast and actual revenue for the latest 28 days."""
    return forecast.revenue_forecast(
        Exports(spark, folder).valued_purchases(),
        output or create_scratch_folder(spark, "forecast"),
    )


def review_sentiment_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each review comment is negative, using only its text."""
    reviews = Exports(spark, folder).clean(REVIEWS, "review_creation_date")
    return comments.review_sentiment_model(
        reviews, output or create_scratch_folder(spark, "sentiment")
    )


def review_topics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Infer the topics of each review comment."""
    reviews = Exports(spark, folder).clean(REVIEWS, "review_creation_date")
    return comments.review_topics(
        reviews, output or create_scratch_folder(spark, "topics")
    )
