"""Entry points that build reports from a folder of raw exports.

Reports that write files do so under ``output``, or in a scratch folder by default.
"""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.exports import Exports
from buyerlens.features import rfm, snapshots
from buyerlens.features.store import NUMERIC_FEATURES
from buyerlens.reports import (
    comments,
    dashboard,
    logistics,
    monitoring,
    retention,
    revenue,
)
from buyerlens.sources.csv_files import csv_sink
from buyerlens.sources.parquet import parquet_sink
from buyerlens.sources.scratch import create_scratch_folder
from buyerlens.tables import (
    ADDRESS_COLUMNS,
    DELIVERED_AT,
    ITEMS,
    REVIEW_MESSAGE,
    PAYMENTS,
    PERSON_ID,
    ESTIMATED_DELIVERY_AT,
    REVIEWS,
    SHIPPED_AT,
    STATE,
)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard KPIs: customer count, revenue and mean review score."""
    return dashboard.kpi_summary(
        Exports(spark, folder).features("monetary", "avg_review_score")
    )


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer count and revenue, grouped by each customer's latest state."""
    return dashboard.revenue_by_state(
        Exports(spark, folder).features(STATE, "monetary")
    )


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top state by revenue and its share of the total."""
    return dashboard.top_states(Exports(spark, folder).features(STATE, "monetary"))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dashboard metrics for every combination of state and segment."""
    features = Exports(spark, folder).features(
        STATE, "rfm_segment", "frequency", "monetary", "avg_review_score"
    )
    return dashboard.dashboard_cube(features)


def winback_audience(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export each state's top 100 at-risk customers by spend as CSV."""
    features = Exports(spark, folder).features(
        PERSON_ID, *ADDRESS_COLUMNS, "monetary", "recency_days", "rfm_segment"
    )
    return csv_sink(
        dashboard.winback_audience(features),
        f"{output or create_scratch_folder(spark, 'winback')}/audience",
    )


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly revenue and buyers, with new customers, growth and a running total."""
    return revenue.monthly_revenue(Exports(spark, folder).valued_purchases())


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by spend, with cumulative revenue share and ABC class."""
    return revenue.revenue_concentration(
        rfm.rfm_measures(Exports(spark, folder).valued_orders())
    )


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize payment types and installments by month."""
    exports = Exports(spark, folder)
    return revenue.payment_mix(exports.valid_orders(), exports.clean(PAYMENTS))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate order value percentiles per state."""
    return revenue.approx_order_value_quantiles(Exports(spark, folder).valued_orders())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and cumulative revenue per customer for each monthly cohort."""
    return retention.cohort_retention(Exports(spark, folder).valued_purchases())


def repurchase_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the survival curve for time to a second order."""
    return retention.repurchase_survival(Exports(spark, folder).purchases())


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily counts of distinct buyers over rolling 1, 7, 30 and 90-day windows."""
    return retention.rolling_active_customers(Exports(spark, folder).purchases())


def approx_distinct_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct buyers by state and month, with totals, from sketches written to Parquet."""
    sketches = retention.buyer_sketches(Exports(spark, folder).purchases())
    stored_sketches = parquet_sink(
        sketches, f"{output or create_scratch_folder(spark, 'buyers')}/buyer_sketches"
    )
    return retention.approx_distinct_customers(stored_sketches)


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delivery time percentiles and the late delivery rate per state and month."""
    return logistics.delivery_performance(
        Exports(spark, folder).valid_orders(DELIVERED_AT, ESTIMATED_DELIVERY_AT)
    )


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count open and overdue orders at the end of each day, per state."""
    return logistics.open_order_backlog(
        Exports(spark, folder).valid_orders(DELIVERED_AT, ESTIMATED_DELIVERY_AT)
    )


def review_score_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate review scores by delivery delay in days."""
    exports = Exports(spark, folder)
    return logistics.review_score_by_delay(
        exports.valid_orders(DELIVERED_AT, ESTIMATED_DELIVERY_AT),
        exports.clean(REVIEWS, REVIEW_MESSAGE),
    )


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales, customer count, late shipment rate and review score per seller."""
    exports = Exports(spark, folder)
    return logistics.seller_scorecard(
        exports.valid_orders(SHIPPED_AT),
        exports.clean(ITEMS, "price"),
        exports.clean(REVIEWS, REVIEW_MESSAGE),
    )


def review_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Compare how often each term appears in low-scoring and other review comments."""
    return comments.review_terms(Exports(spark, folder).clean(REVIEWS, REVIEW_MESSAGE))


def feature_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for every numeric feature, overall and per segment."""
    return monitoring.feature_statistics(
        Exports(spark, folder).features("rfm_segment", *NUMERIC_FEATURES)
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features to identify redundant ones."""
    return monitoring.feature_correlations(
        Exports(spark, folder).features(*NUMERIC_FEATURES)
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month distribution drift for the RFM measures."""
    return monitoring.feature_drift(
        snapshots.monthly_measures(Exports(spark, folder).valued_purchases())
    )
