"""Key audits, key validation, and reports on deduplication conflicts and dropped rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from buyerlens.errors import KeyCheckError
from buyerlens.functions.columns import first_match
from buyerlens.functions.money import total
from buyerlens.operators.cleaning import (
    has_key,
    in_ranges,
    is_valid,
    type_table,
    filter_valid_rows,
)
from buyerlens.operators.dedup import dedup_by_key, find_duplicate_candidates
from buyerlens.operators.joins import union_all
from buyerlens.sources.scratch import checkpoint
from buyerlens.sources.summaries import settled
from buyerlens.tables import TableSpec


def key_as_text(spec: TableSpec) -> list[Column]:
    """Return the key as string columns ``key_1`` and ``key_2``, so all tables share one report schema.

    ``key_2`` is an empty string for a single-column key.
    """
    first, second, *_ = [*(col(name).cast("string") for name in spec.key), lit("")]
    return [first.alias("key_1"), second.alias("key_2")]


def key_audit(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count rows, distinct keys (null counts as a value) and null-key rows per table, with a ``passed`` flag."""
    audits = union_all(
        # Grouping by the key itself needs no shuffle if the table was just deduplicated.
        table.groupBy(*keys[name])
        .agg(count("*").alias("_rows"))
        .agg(
            lit(name).alias("table_name"),
            total("_rows").alias("total"),
            count("*").alias("distinct_keys"),
            total(when(~has_key(keys[name]), col("_rows"))).alias("null_keys"),
        )
        for name, table in tables.items()
    )
    return audits.withColumn(
        "passed", expr("total > 0 AND distinct_keys = total AND null_keys = 0")
    )


def validate_keys(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Run ``key_audit`` eagerly and return the result, or raise ``KeyCheckError`` listing every failing table.

    Distinct hashes imply distinct keys, so the full keys are shuffled only if the audit of their hashes fails.
    """
    hashes = {
        name: table.select(
            when(has_key(keys[name]), xxhash64(*keys[name])).alias("hash")
        )
        for name, table in tables.items()
    }
    audit = settled(key_audit(hashes, dict.fromkeys(tables, ["hash"])))
    if not audit.filter("NOT passed").isEmpty():
        audit = settled(key_audit(tables, keys))
    failures = [
        f"{row.table_name} has {row.total} rows, {row.distinct_keys} distinct keys and {row.null_keys} null keys"
        for row in audit.filter("NOT passed").collect()
    ]
    if failures:
        raise KeyCheckError("; ".join(failures))
    return audit


def dedup_conflicts(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the keys whose valid rows still conflict after cleaning, along with the columns that differ."""
    candidates = find_duplicate_candidates(filter_valid_rows(raw, spec), spec.key)
    versions = candidates.groupBy(*spec.columns).agg(count("*").alias("copies"))

    def name_if_conflicting(name: str) -> Column:
        is_partially_null = count(name).between(1, count("*") - 1)
        return when(is_partially_null | (F.min(name) != F.max(name)), name)

    return (
        versions.groupBy(*key_as_text(spec))
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            array_compact(array(*map(name_if_conflicting, spec.attributes))).alias(
                "differing_columns"
            ),
        )
        .filter("version_count > 1")
    )


def drop_reason(spec: TableSpec) -> Column:
    """Return the reason cleaning would drop a typed row. Valid rows default to ``duplicate``."""
    return first_match(
        {"invalid_score": ~in_ranges(spec), "null_key": ~has_key(spec.key)},
        otherwise="duplicate",
    )


def dropped_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Return every row that cleaning drops, with its ``reason``, cleaned key as text, and raw ``original`` row."""
    typed = type_table(raw.withColumn("_original", struct("*")), spec)
    candidates = find_duplicate_candidates(typed.filter(is_valid(spec)), spec.key)
    # Only a row id can distinguish exact duplicates. Checkpoint so that the id is stable across both reads.
    candidates = checkpoint(
        candidates.withColumn("_row_id", monotonically_increasing_id())
    )
    retained_ids = dedup_by_key(
        candidates.drop("_original"), spec.key, spec.attributes
    ).select("_row_id")
    dropped = union_all(
        [
            typed.filter(~is_valid(spec)),
            candidates.join(retained_ids, "_row_id", "left_anti"),
        ]
    )
    return dropped.select(
        drop_reason(spec).alias("reason"),
        *key_as_text(spec),
        col("_original").alias("original"),
    )
