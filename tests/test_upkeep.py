"""Test the jobs that modify a populated warehouse: deliveries, purges and the change feed. All faults are simulated."""

from datetime import datetime

import duckdb
import pytest

from buyerlens.errors import IncompleteInputError
from buyerlens.exports import Exports
from buyerlens.features.store import FEATURE_COLUMNS, GENERATED_AT, customer_360
from buyerlens.plans import gold, queries
from buyerlens.plans.change_feed import feature_changes, apply_changes
from buyerlens.plans.deliveries import load_deliveries
from buyerlens.plans.purge import purge_expired
from buyerlens.sources.csv_text import LANDING_SCHEMA
from buyerlens.sources.keyed_table import KeyedTable
from buyerlens.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse
from buyerlens.tables import PERSON_ID, TABLE_KEYS, TABLES
from tests import shops
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    connect_duckdb,
    get_data_folder,
    rows,
    fetch_sql_rows,
    table,
)
from tests.test_csv import clean_records_with_sql, read_landing_files


@pytest.fixture
def warehouse(spark, monkeypatch):
    """Return a temporary warehouse, patched in as the default for queries."""
    temp_warehouse = Warehouse.at(spark)
    monkeypatch.setattr(Warehouse, "at", lambda *_: temp_warehouse)
    return temp_warehouse


def test_load_deliveries_matches_sequential_upserts_and_is_idempotent(spark, warehouse):
    folder = get_data_folder("sf0.01")
    db = duckdb.connect()
    files = read_landing_files(folder, *TABLES)
    expected = []
    silver = {
        t.name: {
            r[: len(t.key)]: r
            for r in fetch_sql_rows(connect_duckdb(folder), f"FROM ingest_{t.name}")
        }
        for t in TABLES
    }
    landed_at = {
        file["drop_id"]: file["landed_at"]
        for file in sorted(files, key=lambda file: file["landed_at"])
    }
    for drop_id in sorted(landed_at, key=lambda drop_id: (landed_at[drop_id], drop_id)):
        batches = []
        for spec in TABLES:
            table_files = [
                file
                for file in files
                if (file["drop_id"], file["source_table"]) == (drop_id, spec.name)
            ]
            raw = [record for file in table_files for record in file["bound"]]
            empty_file_ids = sorted(
                file["file_id"] for file in table_files if not file["csv_text"]
            )
            batches.append(
                (
                    spec,
                    empty_file_ids,
                    len(raw),
                    clean_records_with_sql(db, spec, raw, f"FROM ingest_{spec.name}"),
                )
            )
        loaded = all(
            clean and not empty_file_ids for _, empty_file_ids, _, clean in batches
        )
        for spec, empty_file_ids, raw, clean in batches:
            stored = silver[spec.name]
            count_before = len(silver[spec.name])
            stored.update({row[: len(spec.key)]: row for row in clean if loaded})
            counts = (
                len(stored) - count_before,
                loaded * len(clean) - len(stored) + count_before,
                len(stored),
            )
            expected.append(
                (
                    drop_id,
                    spec.name,
                    loaded,
                    empty_file_ids,
                    raw,
                    raw - len(clean),
                    *counts,
                )
            )

    assert_same_rows(queries.load_deliveries(spark, folder), expected)
    assert_same_rows(
        load_deliveries(warehouse, Exports(spark, folder).landing_files()).drop(
            "verdict"
        ),
        expected,
    )
    for spec in TABLES:
        assert_same_rows(
            warehouse.read(SILVER, spec.name).select(*spec.columns),
            silver[spec.name].values(),
        )


def test_latest_drop_replaces_entire_row_and_preserves_unknown_columns(
    spark, small_shop, warehouse
):
    def make_drop(drop_id: int, day: int, note: str) -> list[tuple]:
        texts = {
            t.name: shops.csv_text(
                [*t.columns, "turn"], [["1"] * len(t.columns) + [note]]
            )
            for t in TABLES
        }
        return [
            (10 * drop_id + n, drop_id, name, datetime(2024, 1, day), texts[name])
            for n, name in enumerate(texts)
        ]

    assert queries.load_deliveries(spark, small_shop).isEmpty()
    files = table(
        spark,
        LANDING_SCHEMA,
        make_drop(1, 9, " late ")
        + make_drop(2, 3, "early")
        + make_drop(3, 20, "refused")[1:],
    )
    entries = load_deliveries(warehouse, files).filter("table_name = 'customers'")
    counts = entries.select(
        "drop_id", "verdict", "inserted_rows", "replaced_rows", "stored_rows"
    )
    assert rows(counts) == [
        (1, "ok", 0, 1, 13),
        (2, "ok", 1, 0, 13),
        (3, "missing", 0, 0, 13),
    ]
    assert rows(warehouse.read(SILVER, "customers").select("turn").distinct()) == [
        ("late",),
        (None,),
    ]


class SimulatedCrash(BaseException):
    """Simulates process termination. Extends BaseException so that retry handlers do not catch it."""


def test_interrupted_purge_completes_on_rerun(
    spark, small_shop, warehouse, monkeypatch, tmp_path
):
    gold.refresh(warehouse, Exports(spark, small_shop).as_csv())
    original_replace = Warehouse.replace

    def crash_on_order_items(self, layer, name, df):
        if name == "order_items":
            raise SimulatedCrash
        return original_replace(self, layer, name, df)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "replace", crash_on_order_items)
        purge_expired(warehouse, days=81)
    with pytest.raises(IncompleteInputError):
        gold.build_gold(warehouse)
    purge_expired(warehouse, days=81)

    # The latest order is dated July 20. E last purchased 81 days earlier and is retained; F and G are purged.
    purged_ids = {"c9", "c10", "o9", "o10"}
    shop = {
        name: [row for row in records if purged_ids.isdisjoint(row)]
        for name, records in shops.make_small_shop().items()
    }
    db = connect_duckdb(shops.write_parquet_exports(tmp_path, shop))
    for name in TABLE_KEYS:
        for layer in (BRONZE, SILVER):
            assert_matches_definition(
                spark.read.parquet(warehouse.path(layer, name)), db, f"ingest_{name}"
            )
    for name in gold.GOLD_TABLES:
        assert_matches_definition(warehouse.read(GOLD, name), db, name)


def test_applying_change_feed_to_old_snapshot_reproduces_new_snapshot(
    spark, awkward_shop, tmp_path
):
    feed = queries.feature_change_feed(spark, awkward_shop, str(tmp_path))
    old_df = customer_360(Exports(spark, awkward_shop).feature_inputs())
    new_df = KeyedTable(
        spark, str(tmp_path / "customer_360"), [PERSON_ID], old_df.schema
    ).read()
    before, after = (
        {row[0]: dict(zip(FEATURE_COLUMNS, row)) for row in rows(df)}
        for df in (old_df, new_df)
    )
    expected = []
    for person in before.keys() | after.keys():
        old_row, new_row = before.get(person, {}), after.get(person, {})
        if changed := [
            name
            for name in FEATURE_COLUMNS[1:]
            if old_row.get(name) != new_row.get(name)
        ]:
            change_type = (
                "update" if old_row and new_row else "insert" if new_row else "delete"
            )
            spend_delta = round(
                new_row.get("monetary", 0.0) - old_row.get("monetary", 0.0), 2
            )
            expected.append(
                (
                    person,
                    change_type,
                    changed,
                    old_row.get("rfm_segment"),
                    new_row.get("rfm_segment"),
                    spend_delta,
                )
            )
    assert expected
    assert_same_rows(feed, expected)

    replica = KeyedTable(spark, str(tmp_path / "copy"), [PERSON_ID], old_df.schema)
    replica.replace(old_df)
    apply_changes(replica, spark.read.parquet(str(tmp_path / "feature_changes")))
    assert_same_rows(replica.read().drop(GENERATED_AT), new_df.drop(GENERATED_AT))
    apply_changes(replica, feature_changes(new_df, new_df.limit(0)))
    assert replica.read().isEmpty()
