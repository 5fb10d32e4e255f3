"""Build validity periods from a version history (slowly changing dimension, SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from buyerlens.operators.running import (
    SLICE,
    max_before,
    min_after,
    aggregate_over_slices,
    slice_rows,
    sum_after,
    sum_before,
)
from buyerlens.sources.scratch import checkpoint


def merge_consecutive_versions(
    versions: DataFrame, key: str, order_by: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's consecutive versions with equal ``tracked_cols`` into one row, using null-safe equality.

    ``order_by`` must start with the version timestamp and be unique within a key; null timestamps sort first.
    Returns the key, ``version_no``, the tracked columns, ``valid_from``, ``valid_to`` (null for the
    current period) and ``version_count``. A key's history does not need to fit in a single task.
    """
    with_previous = aggregate_over_slices(
        slice_rows(
            versions.select(key, *order_by, struct(*tracked_cols).alias("held")),
            [key],
            order_by,
        ),
        [key],
        order_by,
        previous=max_before(struct(*order_by, "held")),
        remaining=sum_after(lit(1)),
    )
    # A period starts where the values change. Its version count is its `remaining` minus that of the next period.
    changes = with_previous.filter(~col("previous.held").eqNullSafe(col("held")))
    periods = aggregate_over_slices(
        checkpoint(changes.select(key, *order_by, "held", "remaining", SLICE)),
        [key],
        order_by,
        earlier=sum_before(lit(1)),
        following=min_after(struct(*order_by, "remaining")),
    )
    return periods.select(
        key,
        (col("earlier") + 1).alias("version_no"),
        "held.*",
        col(order_by[0]).alias("valid_from"),
        col("following")[order_by[0]].alias("valid_to"),
        (col("remaining") - coalesce("following.remaining", lit(-1))).alias(
            "version_count"
        ),
    )
