"""Corpus-scale intermediate tables, written to shared storage so that losing an executor only reruns its own tasks."""

from pyspark.sql import DataFrame

from buyerlens.session import settings
from buyerlens.sources.scratch import create_bucketed_table, scratch_table

_WRITE_CONF = {
    # A step's shuffle files are unused once its table is written, so clean them up instead of letting them accumulate.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Rows can be megabytes long, and writers and readers hold a whole row group in memory.
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a DataFrame that reads from it."""
    with settings(df.sparkSession, _WRITE_CONF):
        return scratch_table(df)


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like ``materialize``, but bucket the table so that grouping by ``key`` needs no shuffle."""
    with settings(df.sparkSession, _WRITE_CONF):
        return create_bucketed_table(df, key, num_buckets)
