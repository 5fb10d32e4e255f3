"""Incremental revenue and RFM measures from separate order and payment streams.

A payment can arrive long before its order, and a late duplicate can cancel an order or reassign it to
another person. A stream-stream join cannot retract rows it has emitted. Instead, a ledger stores the
deduplicated row for every order and payment, and each batch subtracts the affected orders' previous
contributions and adds their current ones.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, to_date, when

from buyerlens.features import rfm
from buyerlens.functions.money import (
    Amount,
    amount_columns,
    amount_fields,
    amounts_as_doubles,
)
from buyerlens.operators.cleaning import exclude_values, filter_valid_rows
from buyerlens.operators.dedup import (
    dedup_by_key,
    dedup_in_place,
    select_rows_to_upsert,
)
from buyerlens.operators.joins import lookup_join, union_all
from buyerlens.streaming.job import StreamJob, compute_running_totals
from buyerlens.tables import (
    EXCLUDED_STATUSES,
    ORDERS,
    PAYMENTS,
    PERSON_ID,
    PURCHASED_AT,
    STATE,
)

_NARROW_ORDERS_SPEC = ORDERS.narrowed(PURCHASED_AT)


class LedgerJob(StreamJob):
    """Base class for jobs that consume orders and payments. Order rows in the ledger have a null ``payment_sequential``."""

    def __init__(self, spark: SparkSession, output: str, customers: DataFrame):
        super().__init__(spark, output)
        customer_lookup = customers.select(
            "customer_id", PERSON_ID, STATE, lit(True).alias("has_customer")
        )
        self.customers = self.fixed(customer_lookup, "customer_id")
        self.ledger = self.table(
            "ledger",
            PAYMENTS.key,
            "order_id string, payment_sequential int, customer_id string, order_status string, "
            f"{PURCHASED_AT} timestamp, payment_type string, payment_installments int, payment_value double, "
            f"{PERSON_ID} string, {STATE} string, has_customer boolean",
        )

    def prepare(self, raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
        feeds = ((raw_orders, _NARROW_ORDERS_SPEC), (raw_payments, PAYMENTS))
        return union_all(
            filter_valid_rows(raw_df.select(*spec.columns), spec)
            for raw_df, spec in feeds
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.staged(batch_df)
        # Payments have a null join key, so they bypass the join to avoid skewing a single partition.
        keyed_df = batch_df.filter("customer_id IS NOT NULL")
        null_key_df = batch_df.filter("customer_id IS NULL")
        customers = self.customers.lookup(keyed_df.select("customer_id"))
        entries = self.staged(
            union_all(
                [lookup_join(keyed_df, customers, "customer_id", "left"), null_key_df]
            ),
            "entries",
        )

        before_df = self.staged(
            self.ledger.lookup(batch_df.select("order_id"), before_batch=batch_id),
            "before",
        )
        updates = select_rows_to_upsert(
            before_df, entries, self.ledger.key, dedup=dedup_in_place
        )
        upserted_df = self.ledger.upsert(updates, batch=batch_id)
        after_df = dedup_in_place(before_df.unionByName(upserted_df), self.ledger.key)
        order_changes = self._valid_orders(
            before_df.withColumn("sign", lit(-1)), after_df.withColumn("sign", lit(1))
        )
        self.book(order_changes, batch_id)

    @abstractmethod
    def book(self, order_changes: DataFrame, batch_id: int) -> None:
        """Update the job's table from the before (``sign`` -1) and after (``sign`` 1) images of affected valid orders."""

    def _valid_orders(self, *entries: DataFrame) -> DataFrame:
        # These columns are null on payment rows, so max() returns the value from the order row.
        order_aggs = [
            F.max(name).alias(name)
            for name in ("has_customer", "order_status", PURCHASED_AT, PERSON_ID, STATE)
        ]
        order_value = Amount.of("payment_value").total()
        payment_aggs = [
            count("payment_sequential").alias("payment_count"),
            *order_value.named("order_value"),
        ]
        orders = (
            union_all(entries)
            .groupBy("order_id", "sign")
            .agg(*order_aggs, *payment_aggs)
        )
        return exclude_values(
            orders.filter("has_customer"), "order_status", EXCLUDED_STATUSES
        )


class DailyRevenue(LedgerJob):
    """Maintain order counts, unpaid order counts and revenue per purchase date and state."""

    def __init__(self, spark: SparkSession, output: str, customers: DataFrame):
        super().__init__(spark, output, customers)
        self.days = self.table(
            "daily_revenue",
            ["order_date", STATE],
            f"order_date date, {STATE} string, order_count bigint, unpaid_orders bigint, {amount_fields('revenue')}",
        )

    def book(self, order_changes: DataFrame, batch_id: int) -> None:
        deltas = (
            order_changes.filter(isnotnull(PURCHASED_AT))
            .groupBy(to_date(PURCHASED_AT).alias("order_date"), STATE)
            .agg(
                F.sum("sign").alias("order_count"),
                F.sum(when(col("payment_count") == 0, col("sign"))).alias(
                    "unpaid_orders"
                ),
                *(Amount.at("order_value") * col("sign")).sum().named("revenue"),
            )
        )
        totals = compute_running_totals(
            self.days, self.staged(deltas, "deltas"), batch_id
        )
        self.days.upsert(totals, delete_where=col("order_count") == 0, batch=batch_id)

    def result(self) -> DataFrame:
        return amounts_as_doubles(self.days.read())


class RfmMeasures(LedgerJob):
    """Maintain each person's order count, spend, first and last purchase times, and frequency score."""

    def __init__(self, spark: SparkSession, output: str, customers: DataFrame):
        super().__init__(spark, output, customers)
        self.persons = self.table(
            "rfm_measures",
            [PERSON_ID],
            f"{PERSON_ID} string, frequency bigint, monetary double, first_order_ts timestamp, last_order_ts timestamp, "
            f"f_score bigint, {amount_fields('exact_spend')}",
        )
        self.times = self.table(
            "order_times",
            [PERSON_ID, "order_id"],
            f"{PERSON_ID} string, order_id string, {PURCHASED_AT} timestamp",
        )

    def book(self, order_changes: DataFrame, batch_id: int) -> None:
        order_changes = self.staged(order_changes, "orders")
        latest_changes = dedup_by_key(order_changes, self.times.key, [-col("sign")])
        self.times.upsert(latest_changes, delete_where=col("sign") < 0, batch=batch_id)

        new_ts, old_ts = (
            when(col("sign") == sign, col(PURCHASED_AT)) for sign in (1, -1)
        )
        covers_old_range = (
            (F.min(new_ts) <= F.min(old_ts)) & (F.max(new_ts) >= F.max(old_ts))
        ).eqNullSafe(True)
        deltas = order_changes.groupBy(PERSON_ID).agg(
            F.sum("sign").alias("frequency"),
            *(Amount.at("order_value") * col("sign")).sum().named("exact_spend"),
            F.min(new_ts).alias("first_order_ts"),
            F.max(new_ts).alias("last_order_ts"),
            ((count(old_ts) > 0) & ~covers_old_range).alias("shrank"),
        )
        deltas = self.staged(deltas, "deltas")
        previous_measures = self.persons.lookup(
            deltas.select(PERSON_ID), before_batch=batch_id
        )

        # Min and max cannot be retracted incrementally. Reread the full order history only for the few
        # people whose first or last purchase may have been removed.
        order_history = self.times.lookup(
            deltas.filter("shrank").select(PERSON_ID)
        ).select(PERSON_ID, PURCHASED_AT)
        needs_recompute = bool_or("shrank")
        measures = (
            union_all([deltas, previous_measures, order_history])
            .groupBy(PERSON_ID)
            .agg(
                F.sum("frequency").alias("frequency"),
                *Amount.at("exact_spend").sum().named("exact_spend"),
                when(needs_recompute, F.min(PURCHASED_AT))
                .otherwise(F.min("first_order_ts"))
                .alias("first_order_ts"),
                when(needs_recompute, F.max(PURCHASED_AT))
                .otherwise(F.max("last_order_ts"))
                .alias("last_order_ts"),
            )
        )
        scored_df = rfm.frequency_score(
            measures.withColumn("monetary", Amount.at("exact_spend").double(2))
        )
        self.persons.upsert(
            scored_df, delete_where=col("frequency") == 0, batch=batch_id
        )

    def result(self) -> DataFrame:
        return self.persons.read().drop(*amount_columns("exact_spend"))
