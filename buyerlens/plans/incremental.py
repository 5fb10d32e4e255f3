"""Incrementally update the stored feature table from order updates, with the same result as a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct

from buyerlens.features import rfm, store
from buyerlens.operators.joins import null_safe_join, union_all
from buyerlens.operators.screens import prefilter_by_keys, semi_join_keys, without_keys
from buyerlens.plans.bronze import require_columns
from buyerlens.plans.silver import read_silver
from buyerlens.plans.upsert import (
    newer_versions,
    orders_table,
    seed_orders,
    quarantine_invalid_updates,
)
from buyerlens.sources.files import HadoopFileSystem
from buyerlens.sources.keyed_table import KeyedTable
from buyerlens.sources.scratch import checkpoint, scratch_table
from buyerlens.sources.warehouse import GOLD, LIVE, Warehouse
from buyerlens.tables import (
    CUSTOMERS,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PERSON_ID,
    PURCHASED_AT,
    REVIEWS,
)


def live_tables(warehouse: Warehouse) -> tuple[KeyedTable, KeyedTable]:
    """Return the updatable copies of the feature and orders tables, reseeding them after each Gold build."""
    spark = warehouse.spark
    gold_df = warehouse.read(GOLD, "customer_360")
    features = KeyedTable(
        spark, warehouse.path(LIVE, "customer_360"), [PERSON_ID], gold_df.schema
    )
    orders = orders_table(spark, warehouse.path(LIVE, ORDERS.name))

    fs = HadoopFileSystem(spark)
    marker_path = warehouse.path(LIVE, "_GOLD_BUILT_AT")
    built_at = str(gold_df.agg(F.max(store.GENERATED_AT).cast("string")).first()[0])
    if fs.read_note(marker_path) != built_at:
        seed_orders(orders, read_silver(warehouse)[ORDERS.name])
        features.replace(gold_df)
        fs.write_note(marker_path, built_at)
    return features, orders


def update_warehouse(warehouse: Warehouse, raw_updates: DataFrame) -> DataFrame:
    """Apply order updates to the warehouse's ``live_tables``, and return the live feature table."""
    require_columns({ORDER_UPDATES.name: raw_updates}, [ORDER_UPDATES])
    features, orders = live_tables(warehouse)
    apply_order_updates(
        features,
        orders,
        read_silver(warehouse),
        raw_updates,
        warehouse.path(LIVE, "rejected"),
    )
    return features.read()


def apply_order_updates(
    features: KeyedTable,
    orders: KeyedTable,
    tables: store.Tables,
    raw_updates: DataFrame,
    rejects: str,
) -> None:
    """Upsert updates into ``orders`` and propagate the changes to ``features``.

    ``tables`` holds the clean customers, items, payments and reviews. Only persons with an added, removed or
    updated order are reaggregated. Everyone is rescored, since recency and quartiles are relative.
    Changed rows are upserted, unless they make up at least half of the table, which is then overwritten.

    The features are written first. If the job fails between the two writes, the next run finds the
    same updates still pending and converges to the same state.
    """
    quarantine_invalid_updates(raw_updates, rejects)
    changed = scratch_table(newer_versions(orders, raw_updates))
    inputs = _inputs_of_affected_persons(tables, orders.read(), changed)
    affected_ids = inputs[CUSTOMERS.name].select(PERSON_ID).distinct()
    rebuilt = checkpoint(
        store.finalize_features(
            store.build_base_features(inputs), (PERSON_ID, *store.BASE_FEATURES)
        )
    )

    relative_features = struct(*store.RELATIVE_FEATURES)
    unaffected = null_safe_join(features.read(), affected_ids, [PERSON_ID], "left_anti")
    scored = rfm.add_rfm_scores(
        union_all(
            [
                rebuilt,
                unaffected.select(*rebuilt.columns, relative_features.alias("stored")),
            ]
        )
    )
    needs_update = ~relative_features.eqNullSafe(col("stored"))

    if scored.agg(2 * count_if(needs_update) >= count("*")).first()[0]:
        features.replace(store.stamp_features(scored))
    else:
        deleted_ids = null_safe_join(
            affected_ids, rebuilt.select(PERSON_ID), [PERSON_ID], "left_anti"
        )
        feature_updates = union_all(
            [store.stamp_features(scored.filter(needs_update)), deleted_ids]
        )
        features.upsert(feature_updates, delete_where=isnull(store.GENERATED_AT))
    orders.upsert(changed)


def _inputs_of_affected_persons(
    tables: store.Tables, stored_orders: DataFrame, changed: DataFrame
) -> dict[str, DataFrame]:
    """Return the five input tables after the update, filtered to the old and new owners of the changed orders."""
    customers = tables[CUSTOMERS.name]
    changed_ids = changed.select("order_id")
    versions = changed.unionByName(semi_join_keys(stored_orders, changed_ids))
    owners = semi_join_keys(
        customers, scratch_table(versions.select("customer_id").distinct())
    )
    person_ids = scratch_table(owners.select(PERSON_ID).distinct())
    affected_customers = scratch_table(
        null_safe_join(
            prefilter_by_keys(customers, person_ids),
            person_ids,
            [PERSON_ID],
            "left_semi",
        )
    )

    merged = changed.unionByName(without_keys(stored_orders, changed_ids)).select(
        *ORDERS.narrowed(PURCHASED_AT).columns
    )
    affected_orders = scratch_table(
        semi_join_keys(merged, affected_customers.select("customer_id"))
    )
    order_ids = affected_orders.select("order_id")
    details = {
        spec.name: semi_join_keys(tables[spec.name], order_ids)
        for spec in (ITEMS, PAYMENTS, REVIEWS)
    }
    return {CUSTOMERS.name: affected_customers, ORDERS.name: affected_orders, **details}
