"""Tests that merging a file drop shuffles only the existing rows it may replace."""

from datetime import datetime

from buyerlens.plans import deliveries
from buyerlens.sources.csv_text import LANDING_SCHEMA
from buyerlens.tables import CUSTOMERS, TABLES
from tests import shops
from tests.support import rows, table
from tests.test_plans import get_final_plan


def test_merge_does_not_shuffle_unaffected_rows(spark, spread_out):
    csv_by_table = {
        spec.name: shops.csv_text(list(spec.columns), [["1"] * len(spec.columns)])
        for spec in TABLES
    }
    landing_rows = [
        (file_id, 1, name, datetime(2024, 1, 1), csv_by_table[name])
        for file_id, name in enumerate(csv_by_table)
    ]
    files_df = table(spark, LANDING_SCHEMA, landing_rows)
    existing_df = table(
        spark, CUSTOMERS.schema, [(key, "old", None, None, None) for key in "12"]
    )
    merged_df, _ = deliveries._merge(
        existing_df, files_df, deliveries._check_drops(files_df), CUSTOMERS
    )
    assert [row[:2] for row in rows(merged_df)] == [("1", "1"), ("2", "old")]
    assert "Exchange" not in get_final_plan(merged_df).split("LocalTableScan")[0]
