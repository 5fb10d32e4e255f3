"""Column profiling and hot key detection for the raw exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    posexplode,
    struct,
    unix_micros,
)

from buyerlens.functions.parsing import read_text
from buyerlens.operators.cleaning import type_table
from buyerlens.sources.summaries import create_summary_df
from buyerlens.tables import ColumnType, TableSpec

_COUNTS = ("row_count", "blank_count", "padded_count", "unreadable_count")


def column_profile(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Profile all columns in one scan: blank, padded, unparseable and distinct cleaned values, and maximum length.

    Pay attention to ``unreadable_count``, since cleaning silently converts unparseable values to null.
    """
    typed = type_table(raw.withColumn("_original", struct(*spec.columns)), spec)
    # Values are only compared, and casting a number to a string is far cheaper than formatting a timestamp.
    typed = typed.withColumns(
        {name: unix_micros(name) for name in spec.columns_of(ColumnType.TIME)}
    )
    cells = [
        struct(
            col("_original")[name].alias("text"),
            col(name).cast("string").alias("value"),
        )
        for name in spec.columns
    ]
    trimmed = read_text(col("text"))
    value_stats = (
        typed.select(posexplode(array(*cells)).alias("position", "cell"))
        .select("position", "cell.*")
        .groupBy("position", "value")
        .agg(
            count("*").alias("row_count"),
            count_if(trimmed.isNull()).alias("blank_count"),
            count_if(trimmed != col("text")).alias("padded_count"),
            count_if(trimmed.isNotNull() & isnull("value")).alias("unreadable_count"),
            F.max(length("text")).alias("max_length"),
        )
    )
    profile = value_stats.groupBy("position").agg(
        *[F.sum(name).alias(name) for name in _COUNTS],
        count("value").alias("distinct_count"),
        F.max("max_length").cast("long").alias("max_length"),
    )
    columns = create_summary_df(
        raw.sparkSession, enumerate(spec.columns), "position int, column_name string"
    )
    report = columns.join(broadcast(profile), "position", "left").drop("position")
    return report.fillna(0, [*_COUNTS, "distinct_count"])


def hot_keys(raw: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Return the trimmed values that account for at least ``min_share`` of a column's non-blank rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates, which include every hot key.
    A second scan counts only those candidates, so the shuffle size does not grow with the data.
    """
    values = raw.select(read_text(col(column)).alias("value")).filter(
        isnotnull("value")
    )
    candidates = values.freqItems(["value"], min_share / 2).select(
        explode("value_freqItems").alias("key_value")
    )
    counts = (
        values.join(broadcast(candidates), col("value") == col("key_value"), "left")
        .groupBy("key_value")
        .agg(count("*").alias("approx_count"))
        .withColumn("total_count", F.sum("approx_count").over(Window.partitionBy()))
    )
    return counts.filter(
        isnotnull("key_value") & (col("approx_count") / col("total_count") >= min_share)
    )
