"""Deterministic deduplication by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, struct, xxhash64

from buyerlens.functions.columns import ColumnOrName, column, quoted, make_unique_name
from buyerlens.operators.screens import split_by_hash
from buyerlens.sources.scratch import checkpoint, scratch_table

# Any function with the same arguments and result as ``dedup_by_key``.
Dedup = Callable[..., DataFrame]


def nulls_last(columns: Sequence[ColumnOrName]) -> Column:
    """Build a struct sort key over ``columns``, ascending with nulls last. Fields v0, v1, ... hold the values."""
    return struct(
        *[
            field
            for i, col in enumerate(map(column, columns))
            for field in (isnull(col).alias(f"n{i}"), col.alias(f"v{i}"))
        ]
    )


def dedup_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by`` and then the remaining columns, with nulls last.

    The result doesn't depend on row order or partitioning. Partial aggregation removes duplicates
    within each task before the shuffle, so heavily duplicated keys don't cause skew.
    If set, ``count_as`` names an extra column with the number of input rows per key.
    """
    non_key_cols = [name for name in df.columns if name not in key]
    order_by_names = {col for col in order_by if isinstance(col, str)}
    sort_cols = [
        *order_by,
        *(name for name in non_key_cols if name not in order_by_names),
    ]
    first_row_col, count_col = (
        make_unique_name(name, key) for name in ("_first", "_rows")
    )
    aggregated = df.groupBy(*map(quoted, key)).agg(
        F.min(nulls_last(sort_cols)).alias(first_row_col), count("*").alias(count_col)
    )
    positions = {col: i for i, col in enumerate(sort_cols) if isinstance(col, str)}
    select_exprs = [
        (
            quoted(name)
            if name in key
            else f"{first_row_col}.v{positions[name]} AS {quoted(name)}"
        )
        for name in df.columns
    ]
    return aggregated.selectExpr(
        *select_exprs, *([f"{count_col} AS {quoted(count_as)}"] if count_as else [])
    )


def dedup_in_place(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName] = (),
    count_as: str | None = None,
    store: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Deduplicate like ``dedup_by_key``, optimised for a materialised table with mostly unique keys.

    For rows with unique keys, only the key hash is shuffled, at the cost of scanning ``df`` three times. If the
    result is reused, pass ``store`` to materialise the duplicate hashes and their deduplicated rows.
    """
    key_hash = xxhash64(*map(quoted, key))
    duplicate_hashes = store(
        df.groupBy(key_hash.alias("hash")).count().filter("count > 1").drop("count")
    )
    duplicate_candidates, unique_rows = split_by_hash(df, key_hash, duplicate_hashes)
    if count_as:
        unique_rows = unique_rows.select("*", lit(1).cast("long").alias(count_as))
    return unique_rows.union(
        store(dedup_by_key(duplicate_candidates, key, order_by, count_as))
    )


def dedup_staged(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate like ``dedup_by_key``, staging the data in the checkpoint folder so ``df`` is scanned only once."""
    if df.rdd.getNumPartitions() <= 1:
        # The shuffle redistributes single-partition input across tasks.
        return checkpoint(dedup_by_key(df, key, order_by, count_as))
    return dedup_in_place(checkpoint(df), key, order_by, count_as, scratch_table)


def find_duplicate_candidates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate keys, plus rare false positives from hash collisions.

    Most keys are unique, so counting eight-byte hashes first avoids nearly all full-row comparisons.
    """
    hashed = df.withColumn("_key_hash", xxhash64(*map(quoted, key)))
    duplicate_hashes = scratch_table(
        hashed.groupBy("_key_hash").count().filter("count > 1").drop("count")
    )
    return hashed.join(duplicate_hashes, "_key_hash", "left_semi").drop("_key_hash")


def select_rows_to_upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName] = (),
    dedup: Dedup = dedup_by_key,
) -> DataFrame:
    """Return the first incoming row per key, if the key is new or the row sorts before the existing one."""
    combined = existing.withColumn("_incoming", lit(False)).unionByName(
        incoming.withColumn("_incoming", lit(True))
    )
    return dedup(combined, key, order_by).filter("_incoming").drop("_incoming")
