"""Entry points that run data quality checks on a folder of raw exports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from buyerlens.exports import Exports
from buyerlens.features import rfm, store
from buyerlens.operators.joins import union_all
from buyerlens.quality import checks, deliveries, keys, lineage, orders, profiles
from buyerlens.quality.declared import (
    ALL_CHECKS,
    GOLD_CHECKS,
    NON_NEGATIVE,
    SILVER_CHECKS,
)
from buyerlens.session import in_parallel
from buyerlens.sources.scratch import checkpoint
from buyerlens.tables import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PERSON_ID,
    PURCHASED_AT,
    REVIEWS,
    TABLE_KEYS,
    TABLES,
    TableSpec,
)

_SPECS = {spec.name: spec for spec in TABLES}

# Columns prone to skew from shared accounts, shared address records, bestsellers or dominant sellers.
_HOT_KEY_COLUMNS = (
    (CUSTOMERS, PERSON_ID),
    (ORDERS, "customer_id"),
    (ITEMS, "product_id"),
    (ITEMS, "seller_id"),
)


def _add_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*[lit(value).alias(name) for name, value in labels.items()], "*")


def _per_table(
    exports: Exports, build_report: Callable[[DataFrame, TableSpec], DataFrame]
) -> DataFrame:
    reports = in_parallel(
        exports.spark, lambda spec: build_report(exports.raw(spec), spec), TABLES
    )
    return union_all(
        _add_labels(report, table_name=spec.name)
        for spec, report in zip(TABLES, reports)
    )


def _per_check(
    kind: type[checks.Check], find_violations: Callable[[checks.Check], DataFrame]
) -> DataFrame:
    selected = [check for check in SILVER_CHECKS if isinstance(check, kind)]
    return union_all(
        _add_labels(
            find_violations(check), table_name=check.table, column_name=check.column
        )
        for check in selected
    )


def _check_incoming_rows(exports: Exports, check: checks.Check) -> DataFrame:
    """Return a check's violations in the typed rows, before cleaning drops any of them."""
    return check.violations({check.table: exports.typed(_SPECS[check.table])})


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incoming values that violate a declared uniqueness check."""
    exports = Exports(spark, folder)
    return _per_check(checks.Unique, lambda check: _check_incoming_rows(exports, check))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incoming rows that violate a declared not-null check."""
    exports = Exports(spark, folder)
    return _per_check(
        checks.NotNull,
        lambda check: _check_incoming_rows(exports, check).select(
            keys.key_as_text(_SPECS[check.table])
        ),
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incoming order statuses and review scores that are not accepted values, with counts."""
    exports = Exports(spark, folder)
    return _per_check(
        checks.AcceptedValues, lambda check: _check_incoming_rows(exports, check)
    )


def check_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphan rows in the cleaned tables: orders without a customer, and items and payments without an order."""
    exports = Exports(spark, folder)

    def find_orphans(check: checks.Relationship) -> DataFrame:
        join_keys = ((check.table, check.column), (check.parent, check.field))
        orphans = check.violations(
            {table: exports.clean(_SPECS[table], column) for table, column in join_keys}
        )
        return orphans.select(
            *keys.key_as_text(_SPECS[check.table]),
            col(check.column).alias("missing_id")
        )

    return _per_check(checks.Relationship, find_orphans)


def check_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers with negative spend or negative recency."""
    features = Exports(spark, folder).features(PERSON_ID, "monetary", "recency_days")
    return checks.check_rule(features, NON_NEGATIVE.violation, [PERSON_ID, "monetary"])


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run all 25 declared checks on the cleaned tables and feature tables, and report their failures."""
    exports = Exports(spark, folder)
    # No check uses item details, review text or most of the features, so they are never read or computed.
    required_cols = {
        ORDERS.name: [PURCHASED_AT],
        ITEMS.name: ["order_id"],
        REVIEWS.name: ["review_score"],
    }

    def clean_and_checkpoint(spec: TableSpec) -> DataFrame:
        return checkpoint(exports.clean(spec, *required_cols.get(spec.name, []))).to(
            spec.schema
        )

    silver = dict(zip(TABLE_KEYS, in_parallel(spark, clean_and_checkpoint, TABLES)))
    feature_cols = {check.column for check in GOLD_CHECKS} | {
        *rfm.MEASURES,
        *store.PRESENCE_FLAGS,
    }
    features = store.build_base_features(silver)
    features = rfm.add_rfm_scores(
        features.select([name for name in features.columns if name in feature_cols])
    )
    gold = store.feature_marts(features) | {
        "customer_360": store.select_features(features, features.columns)
    }
    return checks.quality_report(silver | gold, ALL_CHECKS)


def key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each export for duplicate and null keys, before any rows are dropped."""
    exports = Exports(spark, folder)
    return keys.key_audit(
        {spec.name: exports.typed(spec.narrowed()) for spec in TABLES}, TABLE_KEYS
    )


def dedup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys with conflicting duplicates, where deduplication loses information."""
    return _per_table(Exports(spark, folder), keys.dedup_conflicts)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the blank, padded, unparseable and distinct values in every export column."""
    return _per_table(Exports(spark, folder), profiles.column_profile)


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts, address records, products and sellers that make up at least 1% of their export."""
    exports = Exports(spark, folder)
    return union_all(
        _add_labels(
            profiles.hot_keys(exports.raw(spec), column),
            table_name=spec.name,
            column_name=column,
        )
        for spec, column in _HOT_KEY_COLUMNS
    )


def csv_layout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report header drift and ragged records for each delivered file."""
    return deliveries.csv_layout_report(Exports(spark, folder).landing_files())


def key_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each table in each delivery passes pre-load validation."""
    return deliveries.validate_deliveries(Exports(spark, folder).landing_files())


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid orders whose payments don't match their item prices plus freight."""
    exports = Exports(spark, folder)
    return orders.payment_reconciliation(
        exports.valid_orders(), exports.clean(ITEMS), exports.clean(PAYMENTS)
    )


def order_timeline_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders whose lifecycle timestamps are out of sequence."""
    return orders.order_timeline_check(
        Exports(spark, folder).clean(ORDERS, *orders.LIFECYCLE.values())
    )


def source_to_gold_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the exported row counts and amounts that reach the feature table, and where the rest are dropped."""
    exports = Exports(spark, folder)
    return lineage.reconcile_row_counts(
        {spec.name: exports.raw(spec) for spec in TABLES}
    )
