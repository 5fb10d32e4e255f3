"""Joins and unions shared by the jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from buyerlens.functions.columns import all_of

_MAX_PARTITIONS = 1_000_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join that is eligible for adaptive query execution (AQE) skew handling.

    AQE splits a skewed join only if both sides come directly from a shuffle. A lookup that was just
    grouped by the join key would reuse its partitioning instead, sending all rows of a hot key to one
    task. Coalescing to more partitions than exist merges nothing, but discards the lookup's known
    output partitioning. A lookup that turns out to be small is still broadcast.
    """
    return df.join(lookup.coalesce(_MAX_PARTITIONS), key, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other. Key columns are returned once."""
    right_aliases = {name: f"_right_{name}" for name in key}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery."""
    return df.agg(aggregate).scalar()


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's aggregates. Without ``group_cols``, ``aggregates`` must be a single global row."""
    if group_cols:
        return null_safe_join(
            df, aggregates.coalesce(_MAX_PARTITIONS), group_cols, "left"
        )
    aggregates_struct = aggregates.select(struct("*")).scalar()
    return (
        df.withColumn("_figures", aggregates_struct)
        .select("*", "_figures.*")
        .drop("_figures")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
