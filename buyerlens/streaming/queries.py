"""Entry points that replay a folder of raw exports through a streaming job and return its final output table.

Tables and checkpoints are written to a new scratch folder. For a long-running stream, create the job with
a persistent ``output`` and start it on ``read_feed``.
"""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.exports import Exports
from buyerlens.sources.scratch import create_scratch_folder
from buyerlens.streaming.feeds import replay
from buyerlens.streaming.ingest import (
    FeedMonitor,
    FileIngest,
    KeyedIngest,
    OrdersUpsert,
)
from buyerlens.streaming.revenue import DailyRevenue, RfmMeasures
from buyerlens.streaming.reviews import LowScoreAlerts, ReviewFeatures, ReviewReminders
from buyerlens.streaming.sessions import PurchaseSessions
from buyerlens.tables import CUSTOMERS, ITEMS, ORDER_UPDATES, ORDERS, PAYMENTS, REVIEWS


def stream_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incoming order files and append each one to Bronze exactly once."""
    return replay(
        FileIngest(spark, create_scratch_folder(spark, "files")),
        Exports(spark, folder).landing_files(),
    )


def stream_ingest_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Clean order items, deduplicate them by key and append them to Bronze."""
    return replay(
        KeyedIngest(spark, create_scratch_folder(spark, "items"), ITEMS),
        Exports(spark, folder).raw(ITEMS),
    )


def stream_orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the update feed into the orders table."""
    exports = Exports(spark, folder)
    job = OrdersUpsert(
        spark, create_scratch_folder(spark, "orders"), exports.clean(ORDERS)
    )
    return replay(job, exports.delivered(ORDER_UPDATES))


def stream_feed_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly counts of null keys, unknown statuses and late rows in the update feed."""
    return replay(
        FeedMonitor(spark, create_scratch_folder(spark, "monitor")),
        Exports(spark, folder).delivered(ORDER_UPDATES),
    )


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily order counts and revenue per state from separate order and payment streams."""
    exports = Exports(spark, folder)
    job = DailyRevenue(
        spark, create_scratch_folder(spark, "revenue"), exports.clean(CUSTOMERS)
    )
    return replay(job, exports.raw(ORDERS), exports.raw(PAYMENTS))


def stream_rfm_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Update each person's order count, spend, and first and last purchase times as orders and payments arrive."""
    exports = Exports(spark, folder)
    job = RfmMeasures(
        spark, create_scratch_folder(spark, "measures"), exports.clean(CUSTOMERS)
    )
    return replay(job, exports.raw(ORDERS), exports.raw(PAYMENTS))


def stream_review_features(spark: SparkSession, folder: str) -> DataFrame:
    """Update each person's review features as reviews arrive."""
    exports = Exports(spark, folder)
    return replay(
        ReviewFeatures(
            spark, create_scratch_folder(spark, "reviews"), exports.valid_orders()
        ),
        exports.raw(REVIEWS),
    )


def stream_purchase_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each person's orders into purchase sessions."""
    exports = Exports(spark, folder)
    job = PurchaseSessions(
        spark, create_scratch_folder(spark, "sessions"), exports.clean(CUSTOMERS)
    )
    return replay(job, exports.raw(ORDERS))


def stream_low_score_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 7-day sliding windows in which a state has a high ratio of low-score reviews."""
    exports = Exports(spark, folder)
    return replay(
        LowScoreAlerts(
            spark, create_scratch_folder(spark, "alerts"), exports.valid_orders()
        ),
        exports.raw(REVIEWS),
    )


def stream_unreviewed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that were not reviewed within 14 days of delivery."""
    exports = Exports(spark, folder)
    return replay(
        ReviewReminders(spark, create_scratch_folder(spark, "reminders")),
        exports.raw(ORDERS),
        exports.raw(REVIEWS),
    )
