"""Daily counts of overlapping intervals, without exploding each interval into one row per day."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from buyerlens.functions.money import total
from buyerlens.operators.joins import global_aggregate
from buyerlens.sources.scratch import checkpoint


def count_active_intervals_by_day(
    df: DataFrame,
    date_col: str,
    intervals: Mapping[str, tuple[Column, Column]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count active intervals per group and day, with one output column per entry in ``intervals``.

    Each interval is a half-open date range [start, end) that must not start before the row's ``date_col``.
    A null start makes it empty, and a null end makes it open-ended. The output runs from each group's
    earliest ``date_col`` to the latest one in all of ``df``.

    Each interval becomes a +1 event at its start and a -1 event at its end. Events are aggregated by day
    before windowing, so the running total processes at most one row per group and calendar day.
    """

    def make_event(date: Column, interval_index: int, delta: int) -> Column:
        return struct(
            date.alias("on"),
            lit(interval_index).alias("level"),
            lit(delta).alias("step"),
        )

    # Index -1 is a sentinel that marks dates present in the input without affecting any count.
    events = [make_event(col(date_col), interval_index=-1, delta=0)]
    for i, (start, end) in enumerate(intervals.values()):
        is_non_empty = start.isNotNull() & (end.isNull() | (start < end))
        events += [
            make_event(when(is_non_empty, start), i, 1),
            make_event(when(is_non_empty, end), i, -1),
        ]
    delta_sums = [
        total(when(col("level") == i, col("step"))).alias(name)
        for i, name in enumerate(intervals)
    ]
    daily_deltas = checkpoint(
        df.select(*group_cols, inline(array(*events)))
        .filter(col("on").isNotNull())
        .groupBy(*group_cols, "on")
        .agg(*delta_sums, bool_or(col("level") < 0).alias("has_rows"))
    )

    date_window = Window.partitionBy(*group_cols).orderBy("on")
    valid_until = coalesce(date_sub(lead("on").over(date_window), 1), "last_day")
    return (
        daily_deltas.withColumn(
            "last_day", global_aggregate(daily_deltas.filter("has_rows"), F.max("on"))
        )
        .filter(col("on") <= col("last_day"))
        .withColumns(
            {name: F.sum(name).over(date_window) for name in intervals}
            | {"until": valid_until}
        )
        .select(
            explode(sequence("on", "until")).alias(date_col), *group_cols, *intervals
        )
    )
