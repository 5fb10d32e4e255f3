"""Upsert order updates into the orders table without a full reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, unix_micros

from buyerlens.operators.cleaning import is_valid, type_table, filter_valid_rows
from buyerlens.operators.dedup import select_rows_to_upsert
from buyerlens.sources.keyed_table import KeyedTable
from buyerlens.sources.parquet import parquet_sink
from buyerlens.tables import ORDER_UPDATES, ORDERS


def orders_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed orders table, whose rows are versioned by ``exported_at``."""
    return KeyedTable(spark, path, ORDERS.key, ORDER_UPDATES.schema)


def seed_orders(table: KeyedTable, orders: DataFrame) -> None:
    """Seed the table with the cleaned orders. Their ``exported_at`` is null, so any update supersedes them."""
    table.replace(orders.withColumn("exported_at", lit(None)))


def newer_versions(table: KeyedTable, raw_updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each order, if it supersedes the existing row.

    Ties are broken by the deduplication rule used during cleaning.
    """
    updates = filter_valid_rows(
        raw_updates.select(*ORDER_UPDATES.columns), ORDER_UPDATES
    )
    existing = table.lookup(updates.select(*ORDERS.key))
    return select_rows_to_upsert(
        existing, updates, ORDERS.key, order_by=[-unix_micros("exported_at")]
    )


def quarantine_invalid_updates(raw_updates: DataFrame, path: str) -> None:
    """Write updates that lack an order ID or a parsable export timestamp to ``path`` in their raw form."""
    typed_updates = type_table(
        raw_updates.withColumn("_original", struct("*")), ORDER_UPDATES
    )
    parquet_sink(
        typed_updates.filter(~is_valid(ORDER_UPDATES)).select("_original.*"), path
    )


def merge_order_updates(
    table: KeyedTable, raw_updates: DataFrame, rejects: str
) -> None:
    """Upsert newer order versions and quarantine invalid updates. Merges are idempotent and can run in any order."""
    quarantine_invalid_updates(raw_updates, rejects)
    table.upsert(newer_versions(table, raw_updates))
