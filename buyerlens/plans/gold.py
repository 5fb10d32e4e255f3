"""Build and test the Gold feature tables from Silver, or run a full refresh of all layers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from buyerlens.features import rfm, store
from buyerlens.operators.joins import union_all
from buyerlens.plans.bronze import DEFAULT_LAYOUT, Layout
from buyerlens.plans.silver import RETRY_DELAY_SECONDS, load_silver, read_silver
from buyerlens.quality.checks import quality_report
from buyerlens.quality.declared import ALL_CHECKS
from buyerlens.session import in_parallel
from buyerlens.sources.parquet import read_parquet
from buyerlens.sources.summaries import settled
from buyerlens.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse
from buyerlens.tables import ADDRESS_COLUMNS, PERSON_ID, TABLE_KEYS

GOLD_TABLES = (
    "customer_rfm",
    "customer_review_features",
    "customer_basket_payment_features",
    "customer_360",
)
LAYER_TABLES = {BRONZE: tuple(TABLE_KEYS), SILVER: tuple(TABLE_KEYS), GOLD: GOLD_TABLES}


def build_gold(warehouse: Warehouse, generated_at: datetime | None = None) -> DataFrame:
    """Rebuild the four Gold tables from Silver and return the data quality report for the stored tables.

    Failed checks are reported but do not roll back the new tables. To block a bad table, see ``publish_if_valid``.
    """
    features = rfm.add_rfm_scores(store.build_base_features(read_silver(warehouse)))
    marts = store.feature_marts(features)
    spine, *other_marts = in_parallel(
        warehouse.spark, lambda name: warehouse.replace(GOLD, name, marts[name]), marts
    )

    customer_360 = store.assemble_features(
        spine, features.select(PERSON_ID, *ADDRESS_COLUMNS), *other_marts
    )
    warehouse.replace(
        GOLD,
        "customer_360",
        store.stamp_features(customer_360, generated_at=generated_at),
    )
    return check_tables(warehouse)


def check_tables(warehouse: Warehouse) -> DataFrame:
    """Run all data quality checks on the stored Silver and Gold tables, and return the report."""
    tables = read_silver(warehouse) | {
        name: warehouse.read(GOLD, name) for name in GOLD_TABLES
    }
    return settled(quality_report(tables, ALL_CHECKS))


def refresh(
    warehouse: Warehouse,
    source: str,
    layout: Layout = DEFAULT_LAYOUT,
    pause: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Rebuild all three layers from the CSV exports and return the data quality report.

    Every step overwrites its entire output, so an interrupted run can be recovered by rerunning it.
    """
    load_silver(warehouse, source, layout, pause)
    return build_gold(warehouse)


def summarize_tables(
    warehouse: Warehouse, report: DataFrame, layers: Sequence[str] = tuple(LAYER_TABLES)
) -> DataFrame:
    """Return row and column counts per stored table, plus the number of checks run and failed for Silver and Gold."""

    def describe_table(table: tuple[str, str]) -> DataFrame:
        layer, name = table
        df = (
            read_parquet(warehouse.spark, warehouse.path(*table))
            if layer == BRONZE
            else warehouse.read(*table)
        )
        return df.agg(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).cast("long").alias("column_count"),
        )

    tables = [(layer, name) for layer in layers for name in LAYER_TABLES[layer]]
    tested_layer = when(col("table_name").isin(*GOLD_TABLES), GOLD).otherwise(SILVER)
    test_counts = report.groupBy(tested_layer.alias("layer"), "table_name").agg(
        count("*").alias("tests_run"), count_if(~col("passed")).alias("failed_tests")
    )
    sizes = union_all(in_parallel(warehouse.spark, describe_table, tables))
    return settled(sizes.join(test_counts, ["layer", "table_name"], "left"))
