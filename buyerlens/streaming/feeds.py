"""Read Parquet folders as streams and replay stored tables through a streaming job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, pmod
from pyspark.sql.types import StructType

from buyerlens.session import in_parallel
from buyerlens.sources.files import HadoopFileSystem
from buyerlens.sources.parquet import create_parquet_writer
from buyerlens.sources.scratch import create_scratch_folder
from buyerlens.streaming.job import StreamJob


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    max_batch_bytes: int = 1 << 38,
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` in micro-batches of at most ``max_batch_bytes``."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes)
        .parquet(folder)
    )


def replay(job: StreamJob, *tables: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay all rows of ``tables`` through a job, as in a backfill, and return its result.

    Rows are assigned to batches round-robin, so they arrive out of order and duplicates span
    batches. The job starts and stops once per batch to simulate scheduled runs.
    """
    spark, fs = job.spark, HadoopFileSystem(job.spark)
    root = create_scratch_folder(spark, "replay")

    def stage_feed(index: int) -> DataFrame:
        batched_df = tables[index].withColumn(
            "delivery", pmod(monotonically_increasing_id(), num_batches)
        )
        create_parquet_writer(batched_df).partitionBy("delivery").save(
            f"{root}/waiting/{index}"
        )
        fs.make_folder(f"{root}/landed/{index}")
        return read_feed(spark, f"{root}/landed/{index}", tables[index].schema)

    feeds = in_parallel(spark, stage_feed, range(len(tables)))
    for batch_index in range(num_batches):
        for partition_dir in (
            f"{index}/delivery={batch_index}" for index in range(len(tables))
        ):
            if fs.exists(f"{root}/waiting/{partition_dir}"):
                fs.move(
                    f"{root}/waiting/{partition_dir}", f"{root}/landed/{partition_dir}"
                )
        job.start(*feeds).awaitTermination()
    return job.result()
