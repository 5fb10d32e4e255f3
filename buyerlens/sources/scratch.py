"""Intermediate data, stored in the cluster's shared checkpoint folder so that it survives executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from buyerlens.sources.files import HadoopFileSystem
from buyerlens.sources.parquet import parquet_sink, create_parquet_writer

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, falling back to the SQL warehouse if unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if folder is None:
            folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch-{uuid.uuid4().hex}"
            HadoopFileSystem(spark).make_temporary_folder(folder)
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    HadoopFileSystem(spark).make_temporary_folder(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that downstream steps can reuse it without recomputation."""
    get_shared_folder(df.sparkSession)
    # Renaming assigns new expression IDs, without which Spark can fail to join a checkpoint to its source.
    return df.toDF(*df.columns).checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet to enable column pruning and accurate size estimates for joins."""
    return parquet_sink(df, f"{create_scratch_folder(df.sparkSession, 'table')}/rows")


def create_bucketed_table(
    df: DataFrame, key: str | list[str], num_buckets: int
) -> DataFrame:
    """Create a scratch table bucketed by ``key``, so that later joins and aggregations on it avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    key = [key] if isinstance(key, str) else key
    writer = create_parquet_writer(df.repartition(num_buckets, *key)).bucketBy(
        num_buckets, key
    )
    writer.saveAsTable(
        table_name, path=f"{create_scratch_folder(spark, 'buckets')}/rows"
    )
    table = spark.table(table_name)
    # The DataFrame retains the bucketing metadata, and dropping an external table does not delete its files.
    spark.sql(f"DROP TABLE {table_name}")
    return table
