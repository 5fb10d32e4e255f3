"""Standalone queries for inspecting the effect of each cleaning and loading step on the exports."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.exports import Exports
from buyerlens.features import store
from buyerlens.operators import cleaning, dedup
from buyerlens.plans import bronze
from buyerlens.sources import parquet
from buyerlens.sources.scratch import create_scratch_folder
from buyerlens.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse
from buyerlens.tables import (
    CUSTOMERS,
    EXCLUDED_STATUSES,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SCORE_RANGE,
    STATE,
    TABLES,
    ColumnType,
)


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Trim the strings in the review export and replace blanks with null."""
    return cleaning.blank_to_null(Exports(spark, folder).raw(REVIEWS))


def normalize_case(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trimmed customer export with lowercase cities and uppercase states."""
    customers = cleaning.blank_to_null(Exports(spark, folder).raw(CUSTOMERS))
    return cleaning.normalize_case(customers, lower=["customer_city"], upper=[STATE])


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Trim the payment export and cast its numeric columns."""
    payments = cleaning.blank_to_null(Exports(spark, folder).raw(PAYMENTS))
    return cleaning.cast_columns(
        payments,
        {
            "payment_sequential": "int",
            "payment_installments": "int",
            "payment_value": "double",
        },
    )


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the five timestamp columns of the order export."""
    timestamp_columns = ORDERS.columns_of(ColumnType.TIME)
    orders = cleaning.blank_to_null(
        Exports(spark, folder).raw(ORDERS).select("order_id", *timestamp_columns)
    )
    return cleaning.parse_timestamps(orders, timestamp_columns)


def filter_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed review rows with a score from 1 to 5."""
    return cleaning.filter_range(
        Exports(spark, folder).typed(REVIEWS), "review_score", *SCORE_RANGE
    )


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed item rows with a non-null order ID and line number."""
    return cleaning.drop_null_keys(Exports(spark, folder).typed(ITEMS), ITEMS.key)


def exclude_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned orders whose status is neither null nor excluded."""
    return cleaning.exclude_values(
        Exports(spark, folder).clean(ORDERS), "order_status", EXCLUDED_STATUSES
    )


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the typed item rows by key, including null keys, and add the input row count per key."""
    return dedup.dedup_by_key(
        Exports(spark, folder).typed(ITEMS), ITEMS.key, count_as="row_count"
    )


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all customer rows, trimmed and case-normalized, without enforcing key constraints."""
    return cleaning.clean_rows(Exports(spark, folder).raw(CUSTOMERS), CUSTOMERS)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return all order rows with a lowercase status and parsed timestamps, without enforcing key constraints."""
    return cleaning.clean_rows(Exports(spark, folder).raw(ORDERS), ORDERS)


def clean_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return all typed item rows without enforcing key constraints."""
    return cleaning.clean_rows(Exports(spark, folder).raw(ITEMS), ITEMS)


def clean_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return all typed payment rows without enforcing key constraints."""
    return cleaning.clean_rows(Exports(spark, folder).raw(PAYMENTS), PAYMENTS)


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return all typed review rows with a valid score, without enforcing key constraints."""
    return cleaning.clean_rows(Exports(spark, folder).raw(REVIEWS), REVIEWS)


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retained and dropped row counts per export from a dry run of the cleaning step."""
    exports = Exports(spark, folder)
    return bronze.ingest_summary(
        {
            spec.name: cleaning.clean_table_with_counts(exports.raw(spec), spec)
            for spec in TABLES
        }
    )


def parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned orders to Parquet and read them back."""
    return parquet.parquet_sink(
        Exports(spark, folder).clean(ORDERS), create_scratch_folder(spark, "orders")
    )


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned payments to Bronze and promote them to a Silver table."""
    warehouse = Warehouse.at(spark)
    parquet.parquet_sink(
        Exports(spark, folder).clean(PAYMENTS), warehouse.path(BRONZE, PAYMENTS.name)
    )
    return warehouse.promote(PAYMENTS.name)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned customers to a Silver path not yet registered in the catalog, then read the table by name."""
    warehouse = Warehouse.at(spark)
    parquet.parquet_sink(
        Exports(spark, folder).clean(CUSTOMERS), warehouse.path(SILVER, CUSTOMERS.name)
    )
    return warehouse.read(SILVER, CUSTOMERS.name)


def materialize(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize each customer's latest address as a Gold table."""
    profiles = store.latest_profile(Exports(spark, folder).valid_orders())
    return Warehouse.at(spark).replace(GOLD, "latest_profile", profiles)
