"""Source-to-Gold reconciliation: the rows and amounts that reach the feature table, and where the rest are dropped."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from buyerlens.functions.columns import first_match
from buyerlens.functions.money import Amount
from buyerlens.operators.cleaning import clean_table, type_table
from buyerlens.operators.joins import lookup_join, union_all
from buyerlens.quality.keys import drop_reason
from buyerlens.sources.scratch import scratch_table
from buyerlens.tables import (
    CUSTOMERS,
    EXCLUDED_STATUSES,
    ORDERS,
    TABLES,
    ColumnType,
    TableSpec,
)

COUNTED = "counted"


def reconcile_row_counts(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count raw rows per export and ``outcome``, with exact amount totals for items and payments."""

    def clean(spec: TableSpec, *required_cols: str) -> DataFrame:
        spec = spec.narrowed(*required_cols, *spec.columns_of(ColumnType.AMOUNT))
        return clean_table(raw_tables[spec.name].select(*spec.columns), spec)

    customers = clean(CUSTOMERS).withColumn("known", lit(True))
    is_excluded = isnull("order_status") | col("order_status").isin(*EXCLUDED_STATUSES)
    outcome = first_match(
        {"unknown_customer": isnull("known"), "excluded_status": is_excluded}, COUNTED
    )
    orders = lookup_join(
        clean(ORDERS, "order_status"), customers, "customer_id", "left"
    )
    orders = scratch_table(
        orders.select("order_id", "customer_id", outcome.alias("outcome"))
    )

    def classify_clean_rows(spec: TableSpec) -> DataFrame:
        if spec is ORDERS:
            return orders
        if spec is CUSTOMERS:
            counted_customers = (
                orders.filter(col("outcome") == COUNTED).drop("order_id").distinct()
            )
            return customers.join(counted_customers, "customer_id", "left").fillna(
                "no_valid_order", "outcome"
            )
        return lookup_join(clean(spec), orders, "order_id", "left").fillna(
            "unknown_order", "outcome"
        )

    return union_all(
        _outcomes(
            type_table(raw_tables[spec.name], spec), classify_clean_rows(spec), spec
        )
        for spec in TABLES
    )


def _outcomes(typed: DataFrame, cleaned: DataFrame, spec: TableSpec) -> DataFrame:
    """Aggregate row counts and amounts by outcome.

    All valid rows are first counted as duplicates. Each cleaned row is then subtracted from ``duplicate``
    and added to its actual outcome.
    """
    amount_cols = spec.columns_of(ColumnType.AMOUNT)
    initial = typed.select(
        drop_reason(spec).alias("outcome"), lit(1).alias("sign"), *amount_cols
    )
    adjustments = cleaned.selectExpr(
        "stack(2, 'duplicate', -1, outcome, 1)", *amount_cols
    )
    sums = [(Amount.of(name) * col("sign")).total() for name in amount_cols]
    amount = reduce(add, sums).double() if sums else lit(None).cast("double")
    outcomes = initial.union(adjustments).groupBy(
        lit(spec.name).alias("table_name"), "outcome"
    )
    return outcomes.agg(
        F.sum("sign").alias("row_count"), amount.alias("amount")
    ).filter("row_count > 0")
