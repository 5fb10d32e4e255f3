"""Tests that stored feature versions are built without shuffling entire exports."""

from buyerlens.operators import dedup
from buyerlens.plans import incremental, queries
from tests import shops


def test_deduplicates_only_rows_with_duplicate_keys(spark, tmp_path, monkeypatch):
    shop = shops.make_small_shop()
    dedup_inputs = []
    original_dedup = dedup.dedup_by_key
    shop["customers"] = [*shop["customers"], shop["customers"][0]]
    monkeypatch.setattr(
        dedup,
        "dedup_by_key",
        lambda df, *args: dedup_inputs.append(df) or original_dedup(df, *args),
    )
    monkeypatch.setattr(incremental, "apply_order_updates", lambda *_: None)
    assert queries.feature_change_feed(
        spark, shops.write_parquet_exports(tmp_path, shop)
    ).isEmpty()
    assert [df.count() for df in dedup_inputs if "customer_city" in df.columns] == [2]
