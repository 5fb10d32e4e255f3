"""Tests that each declared data quality check passes on valid tables and fails on an injected defect."""

import pytest
from pyspark.sql.functions import col, lit

from buyerlens.errors import KeyCheckError
from buyerlens.quality import queries
from buyerlens.quality.checks import quality_report
from buyerlens.quality.declared import ALL_CHECKS
from buyerlens.quality.keys import dropped_rows, key_audit, validate_keys
from buyerlens.tables import PERSON_ID, REVIEWS
from tests.support import assert_same_rows, rows, table


def test_valid_data_passes_all_checks(spark, small_shop):
    assert rows(
        queries.quality_report(spark, small_shop).groupBy("passed").count()
    ) == [(True, 25)]


def test_each_check_detects_defect_and_reports_violation_count(spark):
    person_ids = [("a",), ("a",), ("a",), ("b",), (None,), (None,)]
    child_df = table(
        spark, "order_id string", [("o",), ("lost",), ("lost",), ("O",), (None,)]
    )
    mart_df = table(spark, f"{PERSON_ID} string", person_ids)
    tables = {
        "customers": mart_df.withColumn("customer_id", col(PERSON_ID)),
        "orders": table(
            spark,
            "order_id string, customer_id string, order_status string",
            [
                ("o", "a", "returned"),
                ("o", "lost", "returned"),
                (None, None, None),
                ("p", "b", "shipped"),
            ],
        ),
        "order_items": child_df,
        "order_payments": child_df,
        "order_reviews": table(
            spark, "review_score int", [(0,), (5,), (6,), (6,), (None,)]
        ),
        "customer_rfm": mart_df.withColumns(
            {"r_score": lit(5), "rfm_segment": lit("Loyal")}
        ),
        "customer_review_features": mart_df,
        "customer_basket_payment_features": mart_df,
        "customer_360": table(
            spark,
            f"{PERSON_ID} string, customer_state string, monetary double, recency_days int",
            [("a", "SP", -5.0, None), ("a", None, 0.0, -1), (None, "SP", 0.0, None)],
        ),
    }
    report = {row[:3]: row[3:] for row in rows(quality_report(tables, ALL_CHECKS))}
    assert report == {
        (c.table, c.name, c.column): (c.violations(tables).count(), False)
        for c in ALL_CHECKS
    }
    assert report["order_items", "relationships", "order_id"][0] == 3
    assert report["order_reviews", "accepted_values", "review_score"][0] == 2
    assert report["customers", "unique", "customer_id"][0] == 1


def test_key_audit_counts_null_as_value_and_validation_lists_all_failing_tables(spark):
    records_by_table = {
        "gaps": [(1, 1), (1, None), (1, None), (None, None)],
        "empty": [],
        "sound": [(1, 1), (1, 2)],
    }
    tables = {
        name: table(spark, "a int, b int", records)
        for name, records in records_by_table.items()
    }
    keys = dict.fromkeys(tables, ("a", "b"))
    assert rows(key_audit(tables, keys)) == [
        ("empty", 0, 0, 0, False),
        ("gaps", 4, 3, 3, False),
        ("sound", 2, 2, 0, True),
    ]
    with pytest.raises(KeyCheckError) as exc_info:
        validate_keys(tables, keys)
    assert [name for name in tables if name in str(exc_info.value)] == ["gaps", "empty"]


def test_dropped_rows_preserve_raw_values(spark):
    partial_rows = [
        ("r", "o", "1"),
        (" r ", "o", "2"),
        (" r ", "o", "2"),
        ("r", "  ", "3"),
        (None, "o", "seven"),
    ]
    raw_df = table(
        spark,
        REVIEWS.raw_schema,
        [(*row, None, None, None, None) for row in partial_rows],
    )
    dropped_df = dropped_rows(raw_df, REVIEWS).select(
        "reason", "original.review_id", "original.order_id", "original.review_score"
    )
    reasons = ["duplicate", "duplicate", "null_key", "invalid_score"]
    assert_same_rows(
        dropped_df, [(reason, *row) for reason, row in zip(reasons, partial_rows[1:])]
    )
