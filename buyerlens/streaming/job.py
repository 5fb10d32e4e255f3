"""Base class and shared helpers for streaming jobs.

Exports arrive days to months late and late rows must not be dropped, so the jobs use no watermark.
Spark's checkpoint records each micro-batch's input, and every write is tied to its batch ID, so
retrying a batch after a failure is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from buyerlens.functions.money import total
from buyerlens.session import configure
from buyerlens.sources.files import HadoopFileSystem
from buyerlens.sources.keyed_table import KeyedTable
from buyerlens.sources.parquet import parquet_sink
from buyerlens.sources.scratch import create_scratch_folder


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint under ``output``."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = configure(spark)
        self.output = output

    @abstractmethod
    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Transform the raw feeds into a single stream whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, *feeds: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume from the checkpoint. Trigger every ``interval`` or, if omitted, stop once caught up."""
        writer = (
            self.prepare(*feeds)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.output}/_checkpoint").start()

    def table(
        self, name: str, key_cols: Sequence[str], schema: str | StructType
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output}/{name}", key_cols, schema)

    def fixed(self, df: DataFrame, key_col: str) -> KeyedTable:
        """Store ``df`` as a static lookup table, bucketed so that a batch reads only the buckets for its keys."""
        table = KeyedTable(
            self.spark, create_scratch_folder(self.spark, "fixed"), [key_col], df.schema
        )
        table.replace(df)
        return table

    def staged(self, df: DataFrame, name: str = "batch") -> DataFrame:
        """Materialize ``df`` for reuse within a batch. The next batch overwrites the staging folder."""
        path = f"{self.output}/_staging/{name}"
        parquet_sink(df, path)
        # Read through the job's session to restore adaptive query execution, which the streaming session may disable.
        return self.spark.read.schema(df.schema).parquet(path)

    def batch_folder(self, name: str, batch_id: int) -> str:
        return f"{self.output}/{name}/batch={batch_id}"

    def append(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows to their own partition of an append-only folder."""
        return parquet_sink(df, self.batch_folder(name, batch_id))

    def appended(self, name: str, schema: StructType) -> DataFrame:
        """Read all rows from an append-only folder."""
        path = f"{self.output}/{name}"
        HadoopFileSystem(self.spark).make_folder(path)
        return self.spark.read.schema(schema).parquet(path).select(schema.names)


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the batch where that key first appears.

    Streaming ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas an
    aggregation is partially computed before the shuffle. A key is new when the first
    and latest batch timestamps in its aggregation state are equal.
    """
    value_cols = [name for name in stream_df.columns if name not in key_cols]
    # In a stream, current_timestamp() is the batch timestamp. Spark checkpoints it, so it is stable across retries.
    timestamped_df = stream_df.withColumn("_batch", current_timestamp())
    state_df = timestamped_df.groupBy(*key_cols).agg(
        F.min(struct("_batch", *value_cols)).alias("_first"),
        F.max("_batch").alias("_latest"),
    )
    first_seen_df = state_df.filter(col("_first._batch") == col("_latest"))
    return first_seen_df.select(
        *[name if name in key_cols else f"_first.{name}" for name in stream_df.columns]
    )


def compute_running_totals(
    table: KeyedTable, deltas: DataFrame, batch_id: int
) -> DataFrame:
    """Return updated totals for the keys in ``deltas`` by adding each non-key column to its stored value."""
    previous_totals = table.lookup(
        deltas.select(table.key), before_batch=batch_id
    ).select(deltas.columns)
    sum_exprs = [
        total(name).alias(name) for name in deltas.columns if name not in table.key
    ]
    return previous_totals.unionByName(deltas).groupBy(table.key).agg(*sum_exprs)
