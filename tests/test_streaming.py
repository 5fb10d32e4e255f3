"""Test streaming jobs with late-arriving corrections and simulated mid-batch failures."""

from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from buyerlens import cli
from buyerlens.exports import Exports
from buyerlens.sources.keyed_table import KeyedTable
from buyerlens.streaming import queries
from buyerlens.streaming.catalog import FEED_SCHEMAS, STREAMS
from buyerlens.streaming.feeds import read_feed
from buyerlens.streaming.ingest import KeyedIngest
from buyerlens.tables import CUSTOMERS, ITEMS, ORDERS, PAYMENTS
from tests.support import assert_same_rows, connect_duckdb, rows, fetch_sql_rows, table
from tests.test_plans import get_final_plan


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2023, 1, day, hour, minute)


class StreamJobHarness:
    """Feeds test rows to a streaming job. The static tables contain persons A and B, with orders o1 and o2."""

    def __init__(self, spark, root, name: str):
        self.spark = spark
        self.root = root
        self.stream = STREAMS[name]
        clean_tables = {
            CUSTOMERS.name: table(
                spark,
                CUSTOMERS.schema,
                [("a", "A", None, None, "SP"), ("b", "B", None, None, None)],
            ),
            ORDERS.name: table(
                spark,
                ORDERS.schema,
                [
                    (f"o{n}", customer, "shipped", *[None] * 5)
                    for n, customer in enumerate("ab", 1)
                ],
            ),
        }
        self.fixed = (
            [self.stream.fixed_table(clean_tables)] if self.stream.fixed_table else []
        )

    def deliver(self, crash: bool = False, **feeds: list[tuple]) -> list[tuple]:
        """Append rows to the feeds, process them with a new job instance and return the result rows.

        With ``crash``, first run an instance that fails after writing its batch.
        """
        sources = []
        for name in self.stream.feeds:
            schema = table(self.spark, FEED_SCHEMAS[name], []).schema
            records = [
                (*record, *[None] * (len(schema) - len(record)))
                for record in feeds.get(name, [])
            ]
            table(self.spark, schema, records).coalesce(1).write.mode("append").parquet(
                str(self.root / name)
            )
            sources.append(read_feed(self.spark, str(self.root / name), schema))
        if crash:
            failing_job = self.job()
            original_apply = failing_job.apply
            failing_job.apply = lambda batch, batch_id: (
                original_apply(batch, batch_id),
                1 / 0,
            )
            with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
                failing_job.start(*sources).awaitTermination()
        self.job().start(*sources).awaitTermination()
        return rows(self.job().result())

    def job(self):
        return self.stream.job(self.spark, str(self.root / "output"), *self.fixed)


def test_revenue_buffers_early_payment_and_retracts_it_on_late_cancellation(
    spark, tmp_path
):
    harness = StreamJobHarness(spark, tmp_path, "daily_revenue")
    assert harness.deliver(order_payments=[("o", "1", "voucher", "1", "7")]) == []
    orders = [("o", "a", "shipped", str(at(1))), ("unpaid", "b", "shipped", str(at(1)))]
    result = harness.deliver(
        crash=True, orders=orders, order_payments=[("o", "01", "boleto", "1", "5")]
    )
    assert result == [
        (date(2023, 1, 1), "SP", 1, 0, 5.0),
        (date(2023, 1, 1), None, 1, 1, 0.0),
    ]
    assert harness.deliver(orders=[("o", "a", "canceled", str(at(1)))]) == result[1:]


def test_late_correction_reassigns_order_to_another_person(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, "rfm_measures")
    orders = [("o1", "b", "shipped", str(at(1))), ("o2", "b", "shipped", str(at(9)))]
    payments = [
        ("o1", "1", "boleto", "1", "0.004"),
        ("o2", "1", "boleto", "1", "0.004"),
    ]
    assert harness.deliver(orders=orders, order_payments=payments) == [
        ("B", 2, 0.01, at(1), at(9), 2)
    ]
    reassigned = harness.deliver(
        crash=True, orders=[("o2", "a", "shipped", str(at(9)))]
    )
    assert reassigned == [
        ("A", 1, 0.0, at(9), at(9), 1),
        ("B", 1, 0.0, at(1), at(1), 1),
    ]
    updated = harness.deliver(
        orders=[("o3", "a", "shipped", str(at(5))), ("o1", "b", "canceled", str(at(1)))]
    )
    assert updated == [("A", 2, 0.0, at(5), at(9), 2)]


def test_single_order_batch_reads_one_bucket_per_table(
    spark, awkward_shop, tmp_path, monkeypatch
):
    exports = Exports(spark, awkward_shop)
    job = STREAMS["rfm_measures"].job(spark, str(tmp_path), exports.clean(CUSTOMERS))
    entries = job.prepare(exports.raw(ORDERS), exports.raw(PAYMENTS))
    job.apply(entries, 0)
    original_scan = KeyedTable._scan
    buckets = defaultdict(set)

    def record_scan(keyed_table, parts):
        buckets[keyed_table].update(part.bucket for part in parts)
        return original_scan(keyed_table, parts)

    monkeypatch.setattr(KeyedTable, "_scan", record_scan)
    order_id = exports.purchases().first().order_id
    job.apply(
        entries.filter(entries.order_id == order_id)
        .filter("customer_id IS NOT NULL")
        .limit(1),
        1,
    )
    assert [
        len(buckets[keyed_table])
        for keyed_table in (job.customers, job.ledger, job.persons, job.times)
    ] == [1, 1, 1, 1]


def test_late_correction_replaces_stored_review(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, "review_features")
    assert harness.deliver(order_reviews=[("r", "o1", "5", None, "bom")]) == [
        ("A", 1, 5.0, 0.0, 1.0, 3.0)
    ]
    corrected = harness.deliver(
        crash=True, order_reviews=[("r", "o1", "1"), ("r", "o1", "0")]
    )
    assert corrected == [("A", 1, 1.0, 1.0, 0.0, None)]


def test_late_purchase_merges_two_sessions(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, "purchase_sessions")
    first, middle, last, isolated = (
        (f"o{n}", "a", "shipped", str(at(1, *time)))
        for n, time in enumerate([(0, 0), (0, 30), (1, 0), (1, 31)])
    )
    assert len(harness.deliver(orders=[first, last, isolated])) == 3
    merged = harness.deliver(crash=True, orders=[middle, first])
    assert merged == [("A", at(1), at(1, 1), 3), ("A", at(1, 1, 31), at(1, 1, 31), 1)]


def test_alerts_clear_on_positive_reviews_and_ignore_duplicates(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, "low_score_alerts")
    reviews = [
        (f"r{n}", "o1", "1" if n < 3 else "5", None, None, None, str(at(10)))
        for n in range(12)
    ]
    assert_same_rows(
        harness.deliver(order_reviews=reviews),
        [("SP", date(2023, 1, day), 12, 3, 0.25) for day in range(4, 11)],
    )
    updated = harness.deliver(
        crash=True,
        order_reviews=[*reviews, ("r", "o1", "5", None, None, None, str(at(11)))],
    )
    assert updated == [("SP", date(2023, 1, 4), 12, 3, 0.25)]


def test_event_time_triggers_reminders_and_on_time_review_retracts_one(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, "review_reminders")

    def make_review(order_id: str, answered_at: datetime) -> tuple:
        return "r", order_id, "5", None, None, None, str(answered_at)

    orders = [
        (order_id, "a", "delivered", None, None, None, str(at(1)))
        for order_id in ("o1", "o2")
    ]
    assert (
        harness.deliver(orders=orders, order_reviews=[make_review("other", at(15))])
        == []
    )
    reminders = harness.deliver(
        crash=True, order_reviews=[make_review("o1", at(15, 0, 1))]
    )
    assert reminders == [("o1", at(1), at(15)), ("o2", at(1), at(15))]
    assert harness.deliver(order_reviews=[make_review("o2", at(15))]) == reminders[:1]


def test_upsert_ignores_stale_versions(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, "orders_upsert")

    def make_update(status: str, exported_at: str) -> tuple:
        return "o1", "a", status, *[None] * 5, exported_at, at(20)

    harness.deliver(order_updates=[make_update("delivered", str(at(5)))])
    result = harness.deliver(
        crash=True,
        order_updates=[
            make_update("approved", str(at(4))),
            make_update("canceled", "unreadable"),
        ],
    )
    assert [(row[0], row[2], row[-1]) for row in result] == [
        ("o1", "delivered", at(5)),
        ("o2", "shipped", None),
    ]
    assert rows(
        spark.read.parquet(str(tmp_path / "output" / "rejected")).select("exported_at")
    ) == [("unreadable",)]


def test_records_without_keys_and_empty_files_are_quarantined(spark, tmp_path):
    files = [
        (1, 1, "orders", at(1), "order_status,order_id\nShipped,o\n lost ,\n"),
        (2, 1, "orders", at(1), ""),
    ]
    result = StreamJobHarness(spark, tmp_path, "order_files").deliver(
        crash=True, landing_files=files
    )
    assert result == [(1, "o", None, "shipped", *[None] * 5)]
    rejected = spark.read.parquet(str(tmp_path / "output" / "rejected"))
    assert rows(rejected.select("file_id", "order_status")) == [(1, " lost ")]
    assert rows(
        spark.read.parquet(str(tmp_path / "output" / "zero_byte_files")).select(
            "file_id"
        )
    ) == [(2,)]


def test_each_key_is_appended_exactly_once_despite_crash(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, "order_items")
    harness.deliver(order_items=[("o", "1", "z")])
    result = harness.deliver(
        crash=True, order_items=[("o", "+1", "a"), ("o", "2", "b"), ("o", "x", "c")]
    )
    assert [row[:3] for row in result] == [("o", 1, "z"), ("o", 2, "b")]


def test_streamed_items_match_batch_keys_and_keep_input_rows_intact(
    spark, awkward_shop
):
    db = connect_duckdb(awkward_shop)
    result = rows(queries.stream_ingest_order_items(spark, awkward_shop))
    assert_same_rows(
        [row[:2] for row in result],
        fetch_sql_rows(db, "SELECT order_id, order_item_id FROM ingest_order_items"),
    )
    assert set(result) <= set(fetch_sql_rows(db, "SELECT * FROM clean_items"))


def test_cli_stream_processes_all_available_input(spark, small_shop, tmp_path):
    exports = Exports(spark, small_shop)
    exports.raw(ITEMS).write.parquet(str(tmp_path / "feeds" / "order_items"))
    assert (
        cli.main(["stream", str(tmp_path), "order_items", str(tmp_path / "feeds")])
        == cli.SUCCESS
    )
    assert_same_rows(
        KeyedIngest(spark, str(tmp_path / "streams" / "order_items")).result(),
        exports.clean(ITEMS),
    )


def test_lookup_prefilters_stored_rows_before_shuffle(spark, tmp_path, spread_out):
    keyed_table = KeyedTable(spark, str(tmp_path / "table"), ["k"], "k string, v int")
    keyed_table.replace(
        table(spark, "k string, v int", [("a", 1), ("b", 2), (None, 3)])
    )
    matched = keyed_table.lookup(table(spark, "k string", [("a",), (None,)]))
    assert_same_rows(matched, [("a", 1), (None, 3)])
    assert "bit_or" in get_final_plan(matched)
