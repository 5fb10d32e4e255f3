"""Sessionize purchases so that a split checkout is not counted as a repeat visit."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    sequence,
    to_date,
    unix_micros,
)

from buyerlens.features.staging import purchases, stg_orders
from buyerlens.operators.cleaning import filter_valid_rows
from buyerlens.operators.joins import union_all
from buyerlens.streaming.job import StreamJob
from buyerlens.tables import CUSTOMERS, ORDERS, PERSON_ID, PURCHASED_AT

_NARROW_ORDERS_SPEC = ORDERS.narrowed(PURCHASED_AT)


class PurchaseSessions(StreamJob):
    """Group each person's purchases into sessions split by inactivity longer than ``gap``. Late events can merge sessions.

    Spark's session windows require a watermark and shuffle all of a person's events to one task. This job
    pre-aggregates new events into time buckets of width ``gap``, which cannot contain a session boundary. Even
    for a hot key, the number of buckets and sessions is then bounded by how many fit in the days a batch covers.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        customers: DataFrame,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, output)
        self.customers = self.fixed(customers.select(*CUSTOMERS.columns), "customer_id")
        self.gap = gap
        self.events = self.table(
            "events",
            ["order_id", PERSON_ID, PURCHASED_AT],
            f"order_id string, {PERSON_ID} string, {PURCHASED_AT} timestamp",
        )
        self.sessions = self.table(
            "sessions",
            [PERSON_ID, "session_start"],
            f"{PERSON_ID} string, session_start timestamp, session_end timestamp, order_count bigint",
        )

    def prepare(self, raw_orders: DataFrame) -> DataFrame:
        return filter_valid_rows(
            raw_orders.select(*_NARROW_ORDERS_SPEC.columns), _NARROW_ORDERS_SPEC
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.staged(batch_df)
        customers = self.customers.lookup(batch_df.select("customer_id"))
        events = self.staged(
            purchases(stg_orders(batch_df, customers))
            .select(self.events.key)
            .distinct(),
            "events",
        )
        new_events = events.join(
            self.events.lookup(events, batch_id), self.events.key, "left_anti"
        )
        inserted_events = self.events.upsert(new_events, batch=batch_id)

        time_bucket = floor(
            unix_micros(PURCHASED_AT) / (self.gap / timedelta(microseconds=1))
        )
        partial_sessions = inserted_events.groupBy(
            PERSON_ID, time_bucket.alias("cell")
        ).agg(
            F.min(PURCHASED_AT).alias("session_start"),
            F.max(PURCHASED_AT).alias("session_end"),
            count("*").alias("order_count"),
        )
        merged_sessions = self._merge(
            union_all(
                [partial_sessions, self._sessions_near(inserted_events, batch_id)]
            )
        )
        self.sessions.upsert(
            merged_sessions, delete_where=~col("opens"), batch=batch_id
        )

    def _sessions_near(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Return stored sessions within ``gap`` of any day on which the same person has a row in ``events``."""
        session_days = sequence(
            to_date(col("session_start") - self.gap),
            to_date(col("session_end") + self.gap),
        )
        existing_df = self.sessions.lookup(
            events.select(PERSON_ID), batch_id
        ).withColumn("day", explode(session_days))
        event_days = events.select(
            PERSON_ID, to_date(PURCHASED_AT).alias("day")
        ).distinct()
        return (
            existing_df.join(event_days, [PERSON_ID, "day"], "left_semi")
            .drop("day")
            .distinct()
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals and return the sessions with new events, plus stored ones they supersede (``opens`` is false)."""
        intervals_by_start = intervals.groupBy(PERSON_ID, "session_start").agg(
            F.max("session_end").alias("session_end"),
            F.sum("order_count").alias("order_count"),
            bool_or(isnotnull("cell")).alias("has_news"),
            bool_or(isnull("cell")).alias("is_stored"),
        )
        person_window = Window.partitionBy(PERSON_ID).orderBy("session_start")
        session_cutoff = (
            F.max("session_end").over(
                person_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            + self.gap
        )
        session_window = Window.partitionBy(PERSON_ID, "session")
        return (
            intervals_by_start.withColumn(
                "opens", ~(col("session_start") <= session_cutoff).eqNullSafe(True)
            )
            .withColumn("session", count_if("opens").over(person_window))
            .withColumns(
                {
                    "session_end": F.max("session_end").over(session_window),
                    "order_count": F.sum("order_count").over(session_window),
                    "has_news": bool_or("has_news").over(session_window),
                }
            )
            .filter("has_news AND (opens OR is_stored)")
        )

    def result(self) -> DataFrame:
        return self.sessions.read()
