"""Running aggregates over ordered groups of any size.

A window function moves a whole group to one task, which fails on skewed data, such as one account with
a third of all orders. This module range-partitions the table by group and sort key into evenly sized
slices and runs windows within each slice. Only the first and last group of a slice can span other
slices, so at most two rows of partial aggregates per slice are carried over.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from buyerlens.functions.columns import ColumnOrName, named
from buyerlens.operators.joins import null_safe_join
from buyerlens.sources.scratch import checkpoint

SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows of a group that strictly precede, or strictly follow, the current row."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    after: bool = False

    def frame(self, partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        # Spark recomputes a shrinking frame for every row, so sort descending to aggregate the following rows.
        direction = desc if self.after else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def _add(first: Column, second: Column) -> Column:
    return coalesce(first, lit(0)) + coalesce(second, lit(0))


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum over the preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _add)


def sum_after(value: ColumnOrName) -> RunningAggregate:
    """Sum over the following rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _add, after=True)


def max_before(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def min_after(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.min, least, after=True)


def with_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group. ``order_by`` sorts ascending, nulls first, and must be unique in a group."""
    return aggregate_over_slices(
        slice_rows(df, group, order_by), group, order_by, **columns
    ).drop(SLICE)


def slice_rows(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign each row a slice ID. Range bounds are sampled, so a checkpoint keeps them stable across reads."""
    return checkpoint(
        df.repartitionByRange(*group, *order_by).withColumn(SLICE, spark_partition_id())
    )


def aggregate_over_slices(
    sliced: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Like ``with_running_aggregates``, but for the output of ``slice_rows`` or any subset of it."""
    slice_key = [*group, SLICE]
    partials = _boundary_rows(sliced, group).groupBy(*slice_key)
    partials = partials.agg(
        *named({name: spec.aggregate(spec.value) for name, spec in columns.items()})
    )
    carryover = {
        f"_carried_{name}": spec.aggregate(name).over(spec.frame(group, [SLICE]))
        for name, spec in columns.items()
    }
    local_aggs = {
        name: spec.aggregate(spec.value).over(spec.frame(slice_key, order_by))
        for name, spec in columns.items()
    }
    # Hash partitioning would put several slices of a skewed group into one partition.
    num_partitions = int(sliced.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    windowed = sliced.repartitionById(num_partitions, SLICE).withColumns(local_aggs)
    joined = null_safe_join(
        windowed,
        broadcast(partials.select(*slice_key, *named(carryover))),
        slice_key,
        "left",
    )
    combined = {
        name: spec.combine(col(name), col(f"_carried_{name}"))
        for name, spec in columns.items()
    }
    return joined.withColumns(combined).drop(*carryover)


def _boundary_rows(sliced: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the rows of the first and last group in each slice."""
    if not group:
        return sliced
    key = struct(*group)
    bounds = sliced.groupBy(SLICE).agg(
        F.min(key).alias("_first"), F.max(key).alias("_last")
    )
    return sliced.join(broadcast(bounds), SLICE).filter(
        (key == col("_first")) | (key == col("_last"))
    )
