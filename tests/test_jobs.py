"""Tests for batch job output, validation and failure recovery. All failures are simulated."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from buyerlens import cli
from buyerlens.definitions import get_definition_sql
from buyerlens.errors import (
    IncompleteInputError,
    KeyCheckError,
    NamespaceConflictError,
    SourceFileError,
)
from buyerlens.exports import Exports
from buyerlens.features.store import GENERATED_AT
from buyerlens.plans import gold, incremental, queries, silver, upsert
from buyerlens.plans.bronze import Layout, ingest
from buyerlens.plans.publish import publish_if_valid
from buyerlens.sources.files import HadoopFileSystem
from buyerlens.sources.keyed_table import KeyedTable
from buyerlens.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse
from buyerlens.tables import CUSTOMERS, ORDER_UPDATES, PERSON_ID, TABLE_KEYS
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


@pytest.fixture
def source(tmp_path):
    return shops.write_csv_exports(tmp_path / "source", shops.make_small_shop())


def test_cli_refreshes_and_queries_warehouse(
    spark, source, small_shop, tmp_path, capsys
):
    root = str(tmp_path / "warehouse")
    shop_with_orphan = shops.make_small_shop()
    shop_with_orphan["order_items"].append(("orphan", "1"))
    assert (
        cli.main(
            [
                "refresh",
                shops.write_csv_exports(tmp_path / "earlier", shop_with_orphan),
                root,
            ]
        )
        == cli.FAILED_TESTS
    )
    assert spark.table("gold.customer_360").count() == 7

    assert (
        cli.main(["load-silver", source, root, "--single-line", "orders"])
        == cli.SUCCESS
    )
    # Simulate a new process without a metastore: the directories exist, but the tables are not registered.
    for name in TABLE_KEYS:
        spark.sql(f"DROP TABLE silver.{name}")
    assert cli.main(["build-gold", root]) == cli.SUCCESS
    assert {entry.name for entry in spark.catalog.listTables("gold")} == set(
        gold.GOLD_TABLES
    )
    for name in gold.GOLD_TABLES:
        assert_matches_definition(
            spark.table(f"gold.{name}"), connect_duckdb(small_shop), name
        )
    for name in TABLE_KEYS:
        assert_matches_definition(
            spark.table(f"silver.{name}"), connect_duckdb(small_shop), f"ingest_{name}"
        )
    assert (
        pq.read_table(f"{root}/bronze/orders")
        .schema.field("order_purchase_timestamp")
        .type.unit
        == "us"
    )

    assert cli.main(["kpis", root]) == cli.SUCCESS
    assert "810.0" in capsys.readouterr().out
    assert (
        cli.main(["query", "kpi_summary", root, "--save", str(tmp_path)]) == cli.SUCCESS
    )
    assert rows(spark.read.parquet(str(tmp_path / "kpi_summary"))) == [(7, 810, 3.39)]
    assert Path(source, "orders.csv").exists()
    assert cli.main(["query", "key_audit", root]) == cli.BAD_DATA


def test_cli_updates_and_publishes_features(spark, source, tmp_path):
    root = tmp_path / "warehouse"

    def run_cli(command: str, *args: str) -> int:
        return cli.main([command, *args, "--suffix", "_daily"])

    def apply_updates(*updates: tuple) -> int:
        records = [
            (*update, "2018-06-20", None, None, None, None, "2018-08-01")
            for update in updates
        ]
        (tmp_path / "updates.csv").write_text(
            shops.csv_text(ORDER_UPDATES.columns, records)
        )
        return run_cli("update", str(root), str(tmp_path / "updates.csv"))

    def read_frequencies(subdir: str) -> dict[str, int]:
        feature_table = KeyedTable(
            spark,
            str(root / subdir / "customer_360"),
            [PERSON_ID],
            f"{PERSON_ID} string, frequency bigint",
        )
        return dict(rows(feature_table.read()))

    with Path(source, "customers.csv").open("a") as customers_file:
        customers_file.write("stateless,Z,,,\n")
    assert (
        run_cli("refresh", source, str(root))
        == run_cli("check", str(root))
        == run_cli("publish", str(root))
        == cli.SUCCESS
    )
    initial_frequencies = read_frequencies("published")
    assert initial_frequencies == {
        "A": 3,
        "B": 1,
        "C": 1,
        "D": 2,
        "E": 1,
        "F": 1,
        "G": 1,
    }

    assert apply_updates(("o5", "stateless", "delivered")) == cli.SUCCESS
    assert read_frequencies("live") == {
        person.replace("C", "Z"): count for person, count in initial_frequencies.items()
    }
    assert run_cli("publish", str(root), "--live") == cli.FAILED_TESTS
    assert read_frequencies("published") == initial_frequencies
    assert run_cli("publish", str(root), "--live", "--sound-rows") == cli.SUCCESS
    assert read_frequencies("published").keys() == initial_frequencies.keys() - {"C"}

    assert (
        run_cli("build-gold", str(root))
        == run_cli("publish", str(root), "--live")
        == cli.SUCCESS
    )
    assert read_frequencies("live") == initial_frequencies


@pytest.mark.parametrize(
    "columns",
    [
        list(CUSTOMERS.columns)[::-1],
        ["customer_id", PERSON_ID],
        [*CUSTOMERS.columns, "x"],
    ],
)
@pytest.mark.parametrize("records", [1, 200])
def test_ingest_handles_different_headers_within_one_export(
    spark, source, tmp_path, columns, records
):
    new_customers = [{"customer_id": f"new{i}", PERSON_ID: "Z"} for i in range(records)]
    csv_text = shops.csv_text(
        columns, [[record.get(name) for name in columns] for record in new_customers]
    )
    Path(source, "customers_more.csv").write_text(csv_text)
    ingest(spark, source, str(tmp_path / "bronze"), [CUSTOMERS], Layout("{table}*.csv"))
    bronze_df = spark.read.parquet(str(tmp_path / "bronze" / "customers")).select(
        "customer_id", PERSON_ID
    )
    expected = [record[:2] for record in shops.make_small_shop()["customers"]] + [
        tuple(record.values()) for record in new_customers
    ]
    assert_same_rows(bronze_df, expected)


@pytest.mark.parametrize("single_line", [[], [CUSTOMERS.name]])
def test_ingest_handles_bom_and_crlf_line_endings(
    spark, small_shop, tmp_path, caplog, single_line
):
    csv_text = shops.csv_text(
        CUSTOMERS.columns, shops.make_small_shop()["customers"], lineterminator="\r\n"
    )
    (tmp_path / "customers.csv").write_bytes(csv_text.encode("utf-8-sig"))
    ingest(
        spark,
        str(tmp_path),
        str(tmp_path / "bronze"),
        [CUSTOMERS],
        Layout(single_line=single_line),
    )
    bronze_df = spark.read.parquet(str(tmp_path / "bronze" / "customers"))
    assert_matches_definition(bronze_df, connect_duckdb(small_shop), "ingest_customers")
    assert "header" not in caplog.text


def test_ingest_reports_all_missing_and_empty_files_before_writing(
    spark, source, tmp_path, caplog
):
    Path(source, "orders.csv").unlink()
    Path(source, "order_items.csv").write_text("")
    assert cli.main(["ingest", source, str(tmp_path / "bronze")]) == cli.BAD_DATA
    assert (
        "orders.csv is missing" in caplog.text
        and "order_items.csv has zero bytes" in caplog.text
    )
    assert not (tmp_path / "bronze").exists()


@pytest.mark.parametrize("job", [silver.load_silver, gold.refresh])
def test_load_fails_on_empty_part_file(spark, source, job):
    Path(source, "orders_2.csv").touch()
    Path(source, "customers_more.csv").mkdir()
    for name in ("part-1.csv", "_SUCCESS", ".hidden"):
        Path(source, "customers_more.csv", name).touch()
    warehouse = Warehouse.at(spark)
    with pytest.raises(
        SourceFileError, match="part-1.csv has zero bytes.*orders_2.csv has zero bytes"
    ) as exc_info:
        job(warehouse, source, Layout("{table}*.csv"))
    assert str(exc_info.value).count("zero bytes") == 2 and not HadoopFileSystem(
        spark
    ).exists(warehouse.path(BRONZE))


def test_ingest_preserves_extra_columns_and_logs_row_counts(spark, tmp_path, caplog):
    extra_columns = ["col1", "_first", "_rows", "_raw_rows", "v0"]
    records = [("c", "P", "1", "x", "sp", *extra_columns)] * 2
    (tmp_path / "customers.csv").write_text(
        shops.csv_text([*CUSTOMERS.columns, *extra_columns], records)
    )
    with caplog.at_level("INFO", "buyerlens"):
        ingest(spark, str(tmp_path), str(tmp_path / "bronze"), [CUSTOMERS])
    assert rows(
        spark.read.parquet(str(tmp_path / "bronze" / "customers")).select(extra_columns)
    ) == [tuple(extra_columns)]
    assert caplog.text.count("customers: 2 raw rows, 1 clean, 1 dropped") == 1


def test_invalid_export_leaves_bronze_unchanged(spark, source, tmp_path):
    bronze_dir = tmp_path / "bronze"
    for file in Path(source).glob("*.csv"):
        (tmp_path / f"shop_{file.stem}_v2.csv").write_bytes(file.read_bytes())
    assert ("orders", 12, 12, 0) in rows(
        ingest(
            spark, str(tmp_path), str(bronze_dir), layout=Layout("shop_{table}_*.csv")
        )
    )
    original_paths = sorted(bronze_dir.rglob("*"))

    with pytest.raises(KeyCheckError, match="order_reviews has 0 rows"):
        ingest(
            spark,
            shops.write_csv_exports(
                tmp_path / "bad", shops.make_small_shop() | {"order_reviews": []}
            ),
            str(bronze_dir),
        )
    Path(source, "customers.csv").write_text("customer_id\nc1\n")
    with pytest.raises(SourceFileError, match="customers.customer_state"):
        ingest(spark, source, str(bronze_dir))
    assert sorted(bronze_dir.rglob("*")) == original_paths


def test_rerunning_refresh_recovers_from_failed_silver_load(
    spark, awkward_shop, monkeypatch, pauses
):
    warehouse = Warehouse.at(spark)
    source = Exports(spark, awkward_shop).as_csv()
    original_promote = Warehouse.promote
    failures_left = [3]

    def flaky_promote(self, name):
        if name == "order_items" and failures_left[0]:
            failures_left[0] -= 1
            self.replace(SILVER, name, table(spark, "leftover int", [(1,)]))
            raise OSError("the store is unreachable")
        return original_promote(self, name)

    monkeypatch.setattr(Warehouse, "promote", flaky_promote)
    with pytest.raises(OSError):
        gold.refresh(warehouse, source, pause=7)
    assert failures_left == [1] and pauses == [7]
    with pytest.raises(IncompleteInputError):
        gold.build_gold(warehouse)

    gold.refresh(warehouse, source)
    for name in gold.GOLD_TABLES:
        assert_matches_definition(
            warehouse.read(GOLD, name), connect_duckdb(awkward_shop), name
        )
    for name in TABLE_KEYS:
        assert_matches_definition(
            warehouse.read(SILVER, name), connect_duckdb(awkward_shop), f"ingest_{name}"
        )


def test_failed_key_audit_is_not_retried_and_blocks_gold(spark):
    warehouse, loaded_tables = Warehouse.at(spark), []

    def load_with_duplicate_keys(name):
        loaded_tables.append(name)
        key_columns = TABLE_KEYS[name]
        return table(
            spark,
            ", ".join(f"{column} string" for column in key_columns),
            [("k",) * len(key_columns)] * (1 if name == "orders" else 2),
        )

    with pytest.raises(KeyCheckError) as exc_info:
        silver.retry_once(
            lambda: silver.replace_silver(warehouse, load_with_duplicate_keys)
        )
    assert str(exc_info.value).count(" has 2 rows") == 4 and sorted(
        loaded_tables
    ) == sorted(TABLE_KEYS)
    with pytest.raises(IncompleteInputError):
        gold.build_gold(warehouse)


def test_warehouse_supports_relative_path_with_spaces(spark, tmp_path):
    warehouse = Warehouse(
        spark, os.path.relpath(tmp_path / "my shop"), suffix="_relative"
    )
    warehouse.replace(GOLD, "figures", table(spark, "n int", [(1,)]))
    assert pq.read_table(tmp_path / "my shop" / "gold" / "figures").num_rows == 1
    assert rows(
        Warehouse(spark, f"{tmp_path}/my shop/", suffix="_relative").read(
            GOLD, "figures"
        )
    ) == [(1,)]


def test_two_warehouses_cannot_share_a_namespace(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "first"), suffix="_shared")
    with pytest.raises(NamespaceConflictError, match="first"):
        Warehouse(spark, str(tmp_path / "second"), suffix="_shared")


def test_bronze_table_without_success_marker_is_not_promoted(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), suffix="_half")
    table(spark, "order_id string", [("o",)]).write.parquet(
        warehouse.path(BRONZE, "orders")
    )
    (tmp_path / BRONZE / "orders" / "_SUCCESS").unlink()
    with pytest.raises(IncompleteInputError):
        warehouse.promote("orders")


def test_rerun_overwrites_quarantine(spark, awkward_shop, small_shop, tmp_path):
    assert queries.ingest_quarantine(spark, awkward_shop, str(tmp_path)).count() > 0
    assert queries.ingest_quarantine(spark, small_shop, str(tmp_path)).count() == 0
    assert spark.read.parquet(str(tmp_path / "quarantine" / "orders")).count() == 0


def test_orders_upsert_is_idempotent(spark, awkward_shop, tmp_path):
    queries.orders_upsert(spark, awkward_shop, str(tmp_path))
    updates = Exports(spark, awkward_shop).delivered(ORDER_UPDATES)
    assert (
        upsert.newer_versions(
            upsert.orders_table(spark, str(tmp_path / "orders")), updates
        ).count()
        == 0
    )

    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    invalid_rows = fetch_sql_rows(
        connect_duckdb(awkward_shop),
        "SELECT 1 FROM typed_updates WHERE order_id IS NULL OR exported_at IS NULL",
    )
    assert (
        rejected_df.count() == len(invalid_rows) > 0
        and rejected_df.exceptAll(updates).count() == 0
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_incremental_features_match_full_rebuild(spark, awkward_shop, tmp_path, data):
    folder = awkward_shop if data == "awkward" else get_data_folder("sf0.01")
    result = queries.customer_360_incremental(spark, folder, str(tmp_path))
    db = connect_duckdb(folder)
    db.sql(
        f"CREATE TABLE merged AS SELECT COLUMNS(* EXCLUDE (exported_at))::VARCHAR FROM ({get_definition_sql('orders_upsert')})"
    )
    db.sql("CREATE OR REPLACE VIEW raw_orders AS SELECT * FROM merged")
    assert_matches_definition(result, db, "customer_360")

    # Remove the latest commit marker to simulate a crash between the features write and the orders write.
    (max((tmp_path / "orders").iterdir()) / "_SUCCESS").unlink()
    exports = Exports(spark, folder)
    orders = upsert.orders_table(spark, str(tmp_path / "orders"))
    features = KeyedTable(
        spark, str(tmp_path / "customer_360"), [PERSON_ID], result.schema
    )
    incremental.apply_order_updates(
        features,
        orders,
        exports.feature_inputs(),
        exports.delivered(ORDER_UPDATES),
        str(tmp_path / "rejected"),
    )
    assert_same_rows(features.read().drop(GENERATED_AT), result.drop(GENERATED_AT))
    assert_matches_definition(orders.read(), connect_duckdb(folder), "orders_upsert")


def test_advancing_latest_order_date_does_not_accumulate_row_versions(
    spark, small_shop, tmp_path
):
    schema = queries.customer_360_incremental(spark, small_shop, str(tmp_path)).schema
    features = KeyedTable(spark, str(tmp_path / "customer_360"), [PERSON_ID], schema)
    orders = upsert.orders_table(spark, str(tmp_path / "orders"))
    inputs = Exports(spark, small_shop).feature_inputs()
    update = table(
        spark,
        ORDER_UPDATES.raw_schema,
        [("o1", "c1", "shipped", "2018-09-01", *[None] * 4, "2018-09-02")],
    )
    incremental.apply_order_updates(
        features, orders, inputs, update, str(tmp_path / "rejected")
    )
    assert (
        spark.read.parquet(*features.read().inputFiles()).count()
        == features.read().count()
        == 7
    )


def test_failed_publish_keeps_last_valid_version(spark, tmp_path):
    schema = (
        f"{PERSON_ID} string, customer_state string, monetary double, recency_days int"
    )
    published_table = KeyedTable(
        spark, str(tmp_path / "published"), [PERSON_ID], schema
    )
    quarantine_path = str(tmp_path / "quarantine")
    valid_rows = [("a", "SP", 0.0, None)]
    invalid_rows = [
        (None, None, 1.0, 1),
        ("b", None, 1.0, 1),
        ("c", "SP", -0.01, None),
        ("d", "SP", 1.0, -1),
    ]

    assert publish_if_valid(
        table(spark, schema, valid_rows), published_table, quarantine_path
    ) == (1, 0, True)
    assert publish_if_valid(
        table(spark, schema, []), published_table, quarantine_path
    ) == (0, 0, False)
    assert publish_if_valid(
        table(spark, schema, [("e", "RJ", 1.0, 1), *invalid_rows]),
        published_table,
        quarantine_path,
    ) == (5, 4, False)
    assert rows(published_table.read()) == valid_rows
    assert_same_rows(spark.read.parquet(quarantine_path), invalid_rows)


def test_restarted_load_rebuilds_bronze_only_if_exports_changed(
    spark, source, monkeypatch
):
    warehouse = Warehouse.at(spark)
    fs = HadoopFileSystem(spark)
    monkeypatch.setattr(Warehouse, "promote", lambda *_: 1 / 0)

    def run_failing_load_and_list_bronze():
        with pytest.raises(ZeroDivisionError):
            silver.load_silver(warehouse, source)
        return set(fs.data_files(warehouse.path(BRONZE)))

    initial_files = run_failing_load_and_list_bronze()
    assert initial_files and run_failing_load_and_list_bronze() == initial_files
    with open(f"{source}/customers.csv", "a") as customers_file:
        customers_file.write("\n")
    assert run_failing_load_and_list_bronze().isdisjoint(initial_files)
