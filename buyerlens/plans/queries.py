"""Batch jobs over a folder of raw Parquet exports. Each job writes to ``output``, or to a scratch folder by default."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buyerlens.exports import Exports
from buyerlens.features import store
from buyerlens.operators.cleaning import clean_table
from buyerlens.operators.dedup import dedup_in_place
from buyerlens.plans import (
    bronze,
    change_feed,
    deliveries,
    gold,
    incremental,
    purge,
    silver,
    upsert,
)
from buyerlens.session import in_parallel
from buyerlens.sources.csv_text import read_csv_records, zero_byte_files
from buyerlens.sources.keyed_table import KeyedTable
from buyerlens.sources.parquet import read_parquet, parquet_sink
from buyerlens.sources.scratch import create_scratch_folder, scratch_table
from buyerlens.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse
from buyerlens.tables import (
    CUSTOMERS,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PERSON_ID,
    REVIEWS,
    TABLES,
    TableSpec,
)

log = logging.getLogger(__name__)


def _ingest_one(
    spark: SparkSession, folder: str, output: str | None, spec: TableSpec
) -> DataFrame:
    bronze_path = f"{output or create_scratch_folder(spark, 'ingest')}/{BRONZE}"
    bronze.write_bronze(
        spark, {spec.name: Exports(spark, folder).delivered(spec)}, bronze_path, [spec]
    )
    return read_parquet(spark, f"{bronze_path}/{spec.name}")


def ingest_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest customers into Bronze, with one address record per customer ID."""
    return _ingest_one(spark, folder, output, CUSTOMERS)


def ingest_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest orders into Bronze, with one row per order, a lowercase status and five parsed timestamps."""
    return _ingest_one(spark, folder, output, ORDERS)


def ingest_order_items(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest order items into Bronze, with one typed row per line item."""
    return _ingest_one(spark, folder, output, ITEMS)


def ingest_order_payments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest payments into Bronze, with one typed row per order payment."""
    return _ingest_one(spark, folder, output, PAYMENTS)


def ingest_order_reviews(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest reviews scored from 1 to 5 into Bronze, with one row per review and order."""
    return _ingest_one(spark, folder, output, REVIEWS)


def ingest_bronze(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run Bronze ingestion on CSV copies of the exports and return the retained and dropped row counts."""
    source = Exports(spark, folder).as_csv()
    return bronze.ingest(
        spark, source, f"{output or create_scratch_folder(spark, 'ingest')}/{BRONZE}"
    )


def ingest_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rows dropped during cleaning and return each row's rejection reason and key."""
    exports = Exports(spark, folder)
    raw_tables = {spec.name: exports.delivered(spec) for spec in TABLES}
    return bronze.write_quarantine(
        spark,
        raw_tables,
        f"{output or create_scratch_folder(spark, 'ingest')}/quarantine",
    )


def load_silver(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the ingestion pipeline on CSV copies of the exports and return the Silver key audit."""
    return silver.load_silver(
        Warehouse.at(spark, output), Exports(spark, folder).as_csv()
    )


def _with_silver(spark: SparkSession, folder: str, output: str | None) -> Warehouse:
    exports = Exports(spark, folder)
    warehouse = Warehouse.at(spark, output)
    cleaned_tables = {
        spec.name: clean_table(exports.delivered(spec), spec, dedup_in_place)
        for spec in TABLES
    }
    silver.replace_silver(
        warehouse, lambda name: warehouse.replace(SILVER, name, cleaned_tables[name])
    )
    return warehouse


def load_deliveries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the cleaned exports into Silver, merge the second channel's deliveries, and return the run log."""
    files = Exports(spark, folder).landing_files()
    return deliveries.load_deliveries(_with_silver(spark, folder, output), files).drop(
        "verdict"
    )


def build_gold(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the cleaned exports into Silver, build Gold, and return each Gold table's size and test results."""
    warehouse = _with_silver(spark, folder, output)
    return gold.summarize_tables(warehouse, gold.build_gold(warehouse), [GOLD]).drop(
        "layer"
    )


def full_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild all layers from CSV copies of the exports and return each table's row count and failed tests."""
    warehouse = Warehouse.at(spark, output)
    report = gold.refresh(warehouse, Exports(spark, folder).as_csv())
    return gold.summarize_tables(warehouse, report).select(
        "layer", "table_name", "row_count", "failed_tests"
    )


def retention_purge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build all layers, purge customers with no purchase in over a year, and count the deleted rows per table."""
    warehouse = Warehouse.at(spark, output)
    join_keys = ["layer", "table_name"]
    before = gold.summarize_tables(
        warehouse, gold.refresh(warehouse, Exports(spark, folder).as_csv())
    )
    after = gold.summarize_tables(warehouse, purge.purge_expired(warehouse))
    counts = before.selectExpr(*join_keys, "row_count AS rows_before")
    counts = counts.join(
        after.selectExpr(*join_keys, "row_count AS rows_after"), join_keys
    )
    return counts.withColumn("erased_rows", col("rows_before") - col("rows_after"))


def csv_scan(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Read the delivered review files as strings, mapping columns by each file's header, and report empty files."""
    files = (
        Exports(spark, folder)
        .landing_files()
        .filter(col("source_table") == REVIEWS.name)
    )
    report_path = f"{output or create_scratch_folder(spark, 'scan')}/zero_byte_files"
    if empty_count := parquet_sink(zero_byte_files(files), report_path).count():
        log.warning("%d review files have zero bytes; see %s", empty_count, report_path)
    return read_csv_records(files, list(REVIEWS.columns))


def orders_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned orders, upsert the order updates, and return the resulting table."""
    exports = Exports(spark, folder)
    root = output or create_scratch_folder(spark, "upsert")
    orders = upsert.orders_table(spark, f"{root}/orders")
    upsert.seed_orders(orders, exports.clean(ORDERS))
    upsert.merge_order_updates(
        orders, exports.delivered(ORDER_UPDATES), rejects=f"{root}/rejected"
    )
    return orders.read()


def customer_360_incremental(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the feature table, apply the order updates incrementally, and return the resulting table."""
    return _feature_versions(
        spark, folder, output or create_scratch_folder(spark, "incremental")
    )[1]


def feature_change_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the feature table's change feed for the order updates and return the affected customers."""
    root = output or create_scratch_folder(spark, "changes")
    changes = change_feed.feature_changes(*_feature_versions(spark, folder, root))
    return parquet_sink(changes, f"{root}/feature_changes").drop("new_row")


def _feature_versions(
    spark: SparkSession, folder: str, root: str
) -> tuple[DataFrame, DataFrame]:
    """Build the feature table and return its snapshots before and after applying the order updates."""
    exports = Exports(spark, folder, dedup_in_place)
    cleaned_tables = exports.feature_inputs() | {ORDERS.name: exports.clean(ORDERS)}
    tables = dict(
        zip(cleaned_tables, in_parallel(spark, scratch_table, cleaned_tables.values()))
    )
    orders = upsert.orders_table(spark, f"{root}/orders")
    upsert.seed_orders(orders, tables[ORDERS.name])

    initial_features = store.customer_360(tables)
    features = KeyedTable(
        spark, f"{root}/customer_360", [PERSON_ID], initial_features.schema
    )
    features.replace(initial_features)
    before = features.read()
    incremental.apply_order_updates(
        features, orders, tables, exports.delivered(ORDER_UPDATES), f"{root}/rejected"
    )
    return before, features.read()
