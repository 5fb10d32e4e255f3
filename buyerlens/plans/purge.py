"""Delete inactive customers and their dependent rows according to the retention policy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from buyerlens.features.store import Tables
from buyerlens.functions.dates import calendar_days
from buyerlens.operators.joins import lookup_join, global_aggregate
from buyerlens.operators.screens import semi_join_keys, without_many_keys
from buyerlens.plans.gold import build_gold
from buyerlens.plans.rewrite import Table, rewrite_tables
from buyerlens.sources.parquet import read_parquet
from buyerlens.sources.scratch import scratch_table
from buyerlens.sources.warehouse import BRONZE, SILVER, Warehouse
from buyerlens.tables import CUSTOMERS, ORDERS, PERSON_ID, PURCHASED_AT, TABLE_KEYS

RETENTION_DAYS = 365


def drop_expired_customers(
    tables: Tables, days: int = RETENTION_DAYS
) -> dict[str, DataFrame]:
    """Return the five cleaned tables with expired customers and their dependent rows removed.

    A customer expires when their last order is more than ``days`` days older than the latest order in the dataset.
    Orders of any status count. Customers with no purchase timestamp and rows not linked to a customer are retained.
    """
    customers = (
        tables[CUSTOMERS.name]
        .filter(isnotnull(PERSON_ID))
        .select("customer_id", PERSON_ID)
    )
    orders = tables[ORDERS.name].select("order_id", "customer_id", PURCHASED_AT)
    last_purchases = (
        lookup_join(orders, customers, "customer_id")
        .groupBy(PERSON_ID)
        .agg(F.max(PURCHASED_AT).alias("last"))
    )
    expired = last_purchases.filter(
        calendar_days("last", global_aggregate(orders, F.max(PURCHASED_AT))) > days
    )
    expired_customers = scratch_table(
        semi_join_keys(customers, scratch_table(expired.select(PERSON_ID))).select(
            "customer_id"
        )
    )
    expired_orders = scratch_table(
        semi_join_keys(orders, expired_customers).select("order_id")
    )

    def drop_expired_rows(name: str) -> DataFrame:
        expired_keys = expired_customers if name == CUSTOMERS.name else expired_orders
        return without_many_keys(tables[name], expired_keys)

    return {name: drop_expired_rows(name) for name in TABLE_KEYS}


def purge_expired(warehouse: Warehouse, days: int = RETENTION_DAYS) -> DataFrame:
    """Purge expired customers from Bronze and Silver, rebuild Gold, and return the data quality report.

    Purged rows are physically removed from all three layers. Rerunning completes a purge interrupted at any point.
    """

    def build_purged_tables() -> dict[Table, DataFrame]:
        purged_tables = {}
        for layer in (BRONZE, SILVER):
            layer_tables = {
                name: read_parquet(warehouse.spark, warehouse.path(layer, name))
                for name in TABLE_KEYS
            }
            purged_tables |= {
                (layer, name): df
                for name, df in drop_expired_customers(layer_tables, days).items()
            }
        return purged_tables

    rewrite_tables(
        warehouse,
        "purging",
        [(layer, name) for layer in (BRONZE, SILVER) for name in TABLE_KEYS],
        build_purged_tables,
    )
    return build_gold(warehouse)
