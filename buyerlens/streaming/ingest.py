"""Streaming ingestion into the cleaned tables, and data quality monitoring for the update feed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_trunc, isnull, struct
from pyspark.sql.types import LongType, StructField, StructType

from buyerlens.functions.dates import SECONDS_PER_DAY, elapsed_seconds
from buyerlens.operators.cleaning import has_key, type_table, filter_valid_rows
from buyerlens.plans.upsert import merge_order_updates, orders_table, seed_orders
from buyerlens.sources.csv_text import read_csv_records, zero_byte_files
from buyerlens.streaming.job import StreamJob, deduplicate_stream
from buyerlens.tables import ITEMS, ORDER_STATUSES, ORDER_UPDATES, ORDERS, TableSpec

log = logging.getLogger(__name__)


class FileIngest(StreamJob):
    """Clean incoming CSV files and append each one to Bronze exactly once.

    The feed has one row per file. Records with a null key are written unchanged to ``rejected``, and
    empty files are listed in ``zero_byte_files``. Records are not deduplicated.
    """

    def __init__(self, spark: SparkSession, output: str, spec: TableSpec = ORDERS):
        super().__init__(spark, output)
        self.spec = spec
        self.schema = StructType([StructField("file_id", LongType()), *spec.schema])

    def prepare(self, files: DataFrame) -> DataFrame:
        return files.filter(col("source_table") == self.spec.name)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records = self.staged(
            read_csv_records(batch_df, list(self.spec.columns))
        ).withColumn("_original", struct("*"))
        typed_df = type_table(records, self.spec)
        has_valid_key = has_key(self.spec.key)
        self.append(
            f"bronze/{self.spec.name}",
            typed_df.filter(has_valid_key).select(self.schema.names),
            batch_id,
        )
        self.append(
            "rejected", typed_df.filter(~has_valid_key).select("_original.*"), batch_id
        )
        if empty_count := self.append(
            "zero_byte_files", zero_byte_files(batch_df), batch_id
        ).count():
            log.warning(
                "%d files of batch %d have zero bytes; see %s/zero_byte_files",
                empty_count,
                batch_id,
                self.output,
            )

    def result(self) -> DataFrame:
        return self.appended(f"bronze/{self.spec.name}", self.schema)


class KeyedIngest(StreamJob):
    """Clean incoming rows and append one row per key to Bronze, regardless of how late duplicates arrive."""

    def __init__(self, spark: SparkSession, output: str, spec: TableSpec = ITEMS):
        super().__init__(spark, output)
        self.spec = spec

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return deduplicate_stream(filter_valid_rows(raw_df, self.spec), self.spec.key)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append(f"bronze/{self.spec.name}", batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.appended(f"bronze/{self.spec.name}", self.spec.schema)


class OrdersUpsert(StreamJob):
    """Upsert each batch of order updates into an orders table seeded from ``clean_orders``.

    Stale versions that arrive out of order are ignored.
    """

    def __init__(self, spark: SparkSession, output: str, clean_orders: DataFrame):
        super().__init__(spark, output)
        self.orders = orders_table(spark, f"{output}/orders")
        if not self.orders.exists():
            seed_orders(self.orders, clean_orders)

    def prepare(self, raw_updates: DataFrame) -> DataFrame:
        return raw_updates

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_order_updates(
            self.orders, batch_df, rejects=self.batch_folder("rejected", batch_id)
        )

    def result(self) -> DataFrame:
        return self.orders.read()


class FeedMonitor(StreamJob):
    """Count updates, null keys, null export times, unknown statuses and late rows per arrival hour."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        late_after_seconds: int = SECONDS_PER_DAY,
    ):
        super().__init__(spark, output)
        self.late_after_seconds = late_after_seconds
        self.hours = self.table(
            "hours",
            ["hour_start"],
            "hour_start timestamp, row_count bigint, null_keys bigint, null_export_times bigint, "
            "unknown_statuses bigint, late_rows bigint, max_delay_seconds double",
        )

    def prepare(self, raw_updates: DataFrame) -> DataFrame:
        received_at = col("received_at").cast("timestamp_ltz")
        delay_seconds = elapsed_seconds("exported_at", received_at)
        return (
            type_table(raw_updates, ORDER_UPDATES)
            .groupBy(date_trunc("hour", received_at).alias("hour_start"))
            .agg(
                count("*").alias("row_count"),
                count_if(isnull("order_id")).alias("null_keys"),
                count_if(isnull("exported_at")).alias("null_export_times"),
                count_if(~col("order_status").isin(*ORDER_STATUSES)).alias(
                    "unknown_statuses"
                ),
                count_if(delay_seconds > self.late_after_seconds).alias("late_rows"),
                F.max(delay_seconds).alias("max_delay_seconds"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(self.staged(batch_df), batch=batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()
