"""Registry of streaming jobs, with the input feeds and optional static table for each."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from buyerlens.features.staging import stg_orders
from buyerlens.sources.csv_text import LANDING_SCHEMA
from buyerlens.streaming.ingest import (
    FeedMonitor,
    FileIngest,
    KeyedIngest,
    OrdersUpsert,
)
from buyerlens.streaming.job import StreamJob
from buyerlens.streaming.revenue import DailyRevenue, RfmMeasures
from buyerlens.streaming.reviews import LowScoreAlerts, ReviewFeatures, ReviewReminders
from buyerlens.streaming.sessions import PurchaseSessions
from buyerlens.tables import CUSTOMERS, ORDER_UPDATES, ORDERS, TABLES

FEED_SCHEMAS = {
    **{spec.name: spec.raw_schema for spec in TABLES},
    ORDER_UPDATES.name: StructType(
        [*ORDER_UPDATES.raw_schema, StructField("received_at", TimestampNTZType())]
    ),
    "landing_files": LANDING_SCHEMA,
}


class StreamSpec(NamedTuple):
    job: type[StreamJob]
    feeds: tuple[str, ...]
    fixed_table: Callable[[Mapping[str, DataFrame]], DataFrame] | None = None


def _get_customers(clean: Mapping[str, DataFrame]) -> DataFrame:
    return clean[CUSTOMERS.name]


def _valid_orders(clean: Mapping[str, DataFrame]) -> DataFrame:
    return stg_orders(clean[ORDERS.name], clean[CUSTOMERS.name])


STREAMS = {
    "order_files": StreamSpec(FileIngest, ("landing_files",)),
    "order_items": StreamSpec(KeyedIngest, ("order_items",)),
    "orders_upsert": StreamSpec(
        OrdersUpsert, ("order_updates",), lambda clean: clean[ORDERS.name]
    ),
    "feed_monitor": StreamSpec(FeedMonitor, ("order_updates",)),
    "daily_revenue": StreamSpec(
        DailyRevenue, ("orders", "order_payments"), _get_customers
    ),
    "rfm_measures": StreamSpec(
        RfmMeasures, ("orders", "order_payments"), _get_customers
    ),
    "purchase_sessions": StreamSpec(PurchaseSessions, ("orders",), _get_customers),
    "review_features": StreamSpec(ReviewFeatures, ("order_reviews",), _valid_orders),
    "low_score_alerts": StreamSpec(LowScoreAlerts, ("order_reviews",), _valid_orders),
    "review_reminders": StreamSpec(ReviewReminders, ("orders", "order_reviews")),
}
