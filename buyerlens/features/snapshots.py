"""Month-end RFM snapshots and customer transitions between segments."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lag,
    last_day,
    lead,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from buyerlens.features import rfm
from buyerlens.functions.money import Amount
from buyerlens.operators.joins import join_group_aggregates
from buyerlens.sources.parquet import overwrite_partitions
from buyerlens.sources.scratch import checkpoint
from buyerlens.sources.summaries import settled, create_summary_df
from buyerlens.tables import PERSON_ID, PURCHASED_AT

NEW_CUSTOMER_SEGMENT = "none"


def monthly_measures(
    purchases: DataFrame, only: Sequence[date] | None = None
) -> DataFrame:
    """Compute customer RFM measures and recency at the end of each month with a purchase, or those in ``only``.

    Orders are scanned once, regardless of the number of months. They are aggregated per customer and month,
    converted to running totals, and forward-filled until the customer's next month with an order.
    """
    monthly = purchases.groupBy(PERSON_ID, last_day(PURCHASED_AT).alias("month")).agg(
        count("*").alias("orders"),
        *Amount.at("order_value").sum().named("spend"),
        F.max(PURCHASED_AT).alias("last_order_ts"),
    )
    customer_window = Window.partitionBy(PERSON_ID).orderBy("month")
    running_totals = checkpoint(
        monthly.select(
            PERSON_ID,
            "month",
            lead("month").over(customer_window).alias("next_month"),
            F.sum("orders").over(customer_window).alias("frequency"),
            Amount.at("spend").running(customer_window).double(2).alias("monetary"),
            # Only the date is needed, and casting here avoids doing it for every snapshot.
            to_date("last_order_ts").alias("last_order_ts"),
        )
    )

    months = running_totals.groupBy(col("month").alias("snapshot_date")).agg(
        F.max("last_order_ts").alias("ref_ts")
    )
    calendar = settled(
        months.agg(sort_array(collect_list(struct("*"))).alias("calendar"))
    )
    start, end = (
        array_position("calendar.snapshot_date", col(name))
        for name in ("month", "next_month")
    )
    covered_months = F.slice("calendar", start, coalesce(end - start, size("calendar")))
    measure_columns = (PERSON_ID, "frequency", "monetary", "last_order_ts")
    snapshots = join_group_aggregates(running_totals, calendar).select(
        inline(covered_months), *measure_columns
    )
    if only is not None:
        snapshots = snapshots.filter(col("snapshot_date").isin(list(only)))
    return rfm.recency_days(snapshots)


def rfm_monthly_snapshots(
    purchases: DataFrame, only: Sequence[date] | None = None
) -> DataFrame:
    """Compute each customer's scores and segment as of each month end, ignoring later purchases."""
    scored = rfm.quantile_scores(
        monthly_measures(purchases, only), group=["snapshot_date"]
    )
    segmented = rfm.rfm_segment(rfm.frequency_score(scored))
    return segmented.select(
        "snapshot_date", PERSON_ID, "recency_days", "frequency", "monetary", *rfm.SCORES
    )


def write_snapshots(
    purchases: DataFrame, path: str, only: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite the history table at ``path``, or just the partitions in ``only``, and return the full table."""
    return overwrite_partitions(
        rfm_monthly_snapshots(purchases, only), path, "snapshot_date", only
    )


def segment_migration(snapshots: DataFrame) -> DataFrame:
    """Count customers by month end, previous segment and current segment. New customers transition from ``none``."""
    previous_segment = lag("rfm_segment", default=NEW_CUSTOMER_SEGMENT).over(
        Window.partitionBy(PERSON_ID).orderBy("snapshot_date")
    )
    transitions = snapshots.select(
        "snapshot_date",
        previous_segment.alias("from_segment"),
        col("rfm_segment").alias("to_segment"),
    )
    counts = transitions.groupBy(transitions.columns).agg(
        count("*").alias("customer_count")
    )
    from_segment_total = F.sum("customer_count").over(
        Window.partitionBy("snapshot_date", "from_segment")
    )
    return counts.withColumn("from_share", col("customer_count") / from_segment_total)


def segment_forecast(migration: DataFrame, horizon_months: int = 12) -> DataFrame:
    """Forecast monthly segment sizes with a Markov chain, assuming historical transition probabilities stay constant.

    Spark aggregates the transitions to one row per segment pair; only that fixed-size matrix is multiplied on the driver.
    """
    is_latest = col("snapshot_date") == F.max("snapshot_date").over(
        Window.partitionBy()
    )
    transition_totals = (
        migration.withColumn(
            "latest_count", when(is_latest, col("customer_count")).otherwise(0)
        )
        .groupBy("from_segment", "to_segment")
        .agg(F.sum("customer_count"), F.sum("latest_count"))
    )
    segment_index = {segment: position for position, segment in enumerate(rfm.SEGMENTS)}
    segment_sizes = np.zeros(len(segment_index))
    transition_counts = np.zeros((len(segment_index), len(segment_index)))
    for (
        from_segment,
        to_segment,
        total_count,
        latest_count,
    ) in transition_totals.collect():
        segment_sizes[segment_index[to_segment]] += latest_count
        if from_segment != NEW_CUSTOMER_SEGMENT:
            transition_counts[
                segment_index[from_segment], segment_index[to_segment]
            ] = total_count

    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    rows = [
        (months_ahead, segment, float(expected))
        for months_ahead in range(horizon_months + 1)
        for segment, expected in zip(
            rfm.SEGMENTS,
            segment_sizes @ np.linalg.matrix_power(transition_matrix, months_ahead),
        )
    ]
    return create_summary_df(
        migration.sparkSession,
        rows,
        "months_ahead bigint, rfm_segment string, expected_customers double",
    )
