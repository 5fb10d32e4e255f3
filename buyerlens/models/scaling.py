"""Feature standardisation for distance-based models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    try_divide,
    when,
)

from buyerlens.operators.joins import join_group_aggregates


def log_spend() -> Column:
    """Return log1p of spend, clipping negative values (net refunds) to zero."""
    return log1p(greatest("monetary", lit(0.0)))


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with each column's mean and population standard deviation (null for a constant column)."""
    means = [avg(name).alias(f"{name}_mean") for name in columns]
    stddevs = [
        when(F.min(name) < F.max(name), stddev_pop(name)).alias(f"{name}_spread")
        for name in columns
    ]
    return df.agg(*means, *stddevs)


def standardise(
    df: DataFrame, scaling_stats: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace each column with its z-score. Nulls and constant columns become 0."""
    z_scores = {
        name: coalesce(
            try_divide(col(name) - col(f"{name}_mean"), f"{name}_spread"), lit(0.0)
        )
        for name in columns
    }
    return (
        join_group_aggregates(df, scaling_stats)
        .withColumns(z_scores)
        .drop(*scaling_stats.columns)
    )
