"""Ntile bucketing and top-N selection without a global sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    get,
    lit,
    log1p,
    nanvl,
    percentile_approx,
    posexplode,
    row_number,
    signum,
    size,
    sort_array,
    struct,
    when,
)

from buyerlens.operators.joins import join_group_aggregates, null_safe_join
from buyerlens.operators.running import sum_before, with_running_aggregates
from buyerlens.sources.summaries import settled

# Approximate relative width of a band (a log-scale histogram bin). The full range of doubles spans 1.5 million bands.
BAND_WIDTH = 0.001

# A band with more rows than this is sorted across multiple tasks.
ROWS_PER_TASK = 200_000


def with_ntiles(
    df: DataFrame,
    orders: Mapping[str, Column],
    tiebreaker: str,
    buckets: int,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add one column per entry of ``orders``, equal to ``ntile(buckets)`` ordered by that value and ``tiebreaker``.

    Both sort ascending with nulls first, and ``tiebreaker`` must be unique within a group. The built-in
    would sort each group in one task. Instead, a histogram locates the narrow band of values where each bucket
    starts, only those bands are sorted, and each row is compared with the bucket boundary keys.

    Groups may be of any size, but their cardinality must be bounded (e.g. months). ``df`` is read
    three times, so checkpoint it if it is expensive to compute.
    """
    keys = {
        name: struct(value.cast("double").alias("value"), col(tiebreaker).alias("tie"))
        for name, value in orders.items()
    }
    stacked = df.select(
        *group, posexplode(array(*keys.values())).alias("ordering", "key")
    )
    boundary_keys = _bucket_boundary_keys(stacked, [*group, "ordering"], buckets)
    boundary_arrays = [
        sort_array(collect_list(when(col("ordering") == index, col("key")))).alias(
            f"_{name}_starts"
        )
        for index, name in enumerate(keys)
    ]
    bounds = settled(boundary_keys.groupBy(*group).agg(*boundary_arrays))

    def assign_bucket(name: str) -> Column:
        starts = col(f"_{name}_starts")
        cases = [
            when(keys[name] >= get(starts, bucket - 2), bucket)
            for bucket in range(buckets, 1, -1)
        ]
        return coalesce(*cases, lit(1)).cast("long")

    joined = (
        null_safe_join(df, broadcast(bounds), group, "left")
        if group
        else join_group_aggregates(df, bounds)
    )
    return joined.withColumns({name: assign_bucket(name) for name in keys}).drop(
        *(f"_{name}_starts" for name in keys)
    )


def _band(value: Column) -> Column:
    """Map a value to a monotonically non-decreasing band index, with null first and NaN last."""
    signed_log = nanvl(signum(value) * log1p(F.abs(value)), lit(float("inf")))
    return floor(signed_log / BAND_WIDTH)


def _bucket_boundary_keys(
    rows: DataFrame, partition_by: Sequence[str], buckets: int
) -> DataFrame:
    """Return the row with the lowest ``key`` in every bucket except the first, per window partition."""
    band_cols = [*partition_by, "band"]
    rows = rows.withColumn("band", _band(col("key.value")))
    boundary_bands = settled(
        _bucket_boundary_bands(
            rows.groupBy(band_cols).agg(F.count("*").alias("size")),
            partition_by,
            buckets,
        )
    )
    candidates = null_safe_join(rows, broadcast(boundary_bands.drop("size")), band_cols)
    if boundary_bands.filter(col("size") > ROWS_PER_TASK).isEmpty():
        ranked = candidates.withColumn(
            "place", row_number().over(Window.partitionBy(band_cols).orderBy("key")) - 1
        )
    else:
        ranked = with_running_aggregates(
            candidates, band_cols, ["key"], place=sum_before(lit(1))
        )
    return ranked.filter(array_contains("places", col("place")))


def _bucket_boundary_bands(
    histogram: DataFrame, partition_by: Sequence[str], buckets: int
) -> DataFrame:
    """Return the bands where any bucket but the first starts, with zero-based offsets in the band as ``places``."""
    window = Window.partitionBy(*partition_by)
    with_counts = histogram.withColumns(
        {
            "before": F.sum("size").over(window.orderBy("band")) - col("size"),
            "rows": F.sum("size").over(window),
        }
    )
    # Each bucket has `rows div buckets` rows, and the first `rows % buckets` buckets have one extra.
    start = f"filled * (rows div {buckets}) + least(filled, rows % {buckets})"
    offsets = f"transform(sequence(1, {buckets}), filled -> {start} - before)"
    band_offsets = expr(f"filter({offsets}, place -> place >= 0 AND place < size)")
    return with_counts.select(
        *partition_by, "band", "size", band_offsets.alias("places")
    ).filter(size("places") > 0)


def with_approximate_ntiles(
    df: DataFrame, orders: Mapping[str, Column], buckets: int
) -> DataFrame:
    """Like ``with_ntiles``, but use approximate percentiles instead of sorting. Equal values share a bucket."""
    probabilities = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(
        *[
            percentile_approx(value, probabilities).alias(f"_{name}_cuts")
            for name, value in orders.items()
        ]
    )

    def assign_bucket(name: str) -> Column:
        return (
            size(F.filter(f"_{name}_cuts", lambda bound: bound < orders[name])) + 1
        ).cast("long")

    return (
        join_group_aggregates(df, bounds)
        .withColumns({name: assign_bucket(name) for name in orders})
        .drop(*bounds.columns)
    )


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_as: str,
) -> DataFrame:
    """Return the top ``count`` rows of each group, ranked from 1.

    For counts up to 1,000, Spark applies the limit in every task before the shuffle, so only the
    top rows of a large group are shuffled.
    """
    ranked = df.withColumn(
        rank_as, row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    return ranked.filter(col(rank_as) <= count).withColumn(
        rank_as, col(rank_as).cast("long")
    )
