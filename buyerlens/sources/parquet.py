"""Read and write Parquet datasets."""

from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from buyerlens.errors import IncompleteInputError
from buyerlens.functions.columns import quoted
from buyerlens.session import configure
from buyerlens.sources.files import HadoopFileSystem


def create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that stores timestamps in microseconds and writes a success marker on completion.

    Uses Zstandard unless the session sets a codec: Snappy does not compress the string IDs that dominate these tables.
    """
    codec = configure(df.sparkSession).conf.get(
        "spark.sql.parquet.compression.codec", "zstd"
    )
    writer = df.write.format("parquet").option("compression", codec)
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def parquet_sink(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet dataset with ``df`` and read it back."""
    create_parquet_writer(df).mode("overwrite").save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_col: str, values: Collection | None = None
) -> DataFrame:
    """Overwrite all partitions with ``df``, or only those for the given ``values``, and return the full dataset.

    A targeted partition is left empty if ``df`` has no rows for it.
    """
    fs = HadoopFileSystem(df.sparkSession)
    for folder in filter(
        fs.exists, [f"{path}/{partition_col}={value}" for value in values or ()]
    ):
        parquet_sink(df.drop(partition_col).limit(0), folder)
    writer = (
        create_parquet_writer(df.hint("rebalance", partition_col))
        .partitionBy(partition_col)
        .mode("overwrite")
    )
    writer.option(
        "partitionOverwriteMode", "static" if values is None else "dynamic"
    ).save(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset written by Spark, raising ``IncompleteInputError`` if its success marker is missing."""
    if not HadoopFileSystem(spark).is_finished(path):
        raise IncompleteInputError(f"{path} is missing or was not written to its end")
    return spark.read.parquet(path)
