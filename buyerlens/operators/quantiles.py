"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` keeps all distinct values of a group in one task's memory. This module
keeps them in a distributed histogram and uses cumulative counts to find the value at each position.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, when

from buyerlens.operators.running import sum_after, sum_before, with_running_aggregates


def ranked_histogram(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null ``value`` of ``value_col``.

    ``rows`` is the value's frequency, ``rows_below`` counts rows with smaller values, ``group_rows`` is the group size.
    """
    values = df.select(*group, col(value_col).alias("value")).filter(
        col("value").isNotNull()
    )
    histogram = values.groupBy(*group, "value").agg(count("*").alias("rows"))
    ranked = with_running_aggregates(
        histogram,
        group,
        ["value"],
        rows_below=sum_before("rows"),
        rows_above=sum_after("rows"),
    )
    return ranked.withColumn("group_rows", expr("rows_below + rows + rows_above")).drop(
        "rows_above"
    )


def value_at(position: Column) -> Column:
    """Aggregate a ``ranked_histogram`` to the value at a zero-based position in the sorted group."""
    return F.max(when(col("rows_below") <= position, col("value")))


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one column per probability ``p``, interpolated at ``p * (n - 1)``, for each group with non-null values."""

    def quantile(probability: float) -> Column:
        position = (col("group_rows") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    quantiles = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return ranked_histogram(df, group, value_col).groupBy(*group).agg(*quantiles)
