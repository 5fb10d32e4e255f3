"""Pre-load validation of delivered CSV files."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    size,
    when,
)

from buyerlens.functions.columns import first_match
from buyerlens.operators.cleaning import is_valid, type_table
from buyerlens.sources.csv_text import explode_records, read_csv_records, split_fields
from buyerlens.tables import TABLES, TableSpec


def _by_source_table(
    specs: Sequence[TableSpec], build_expr: Callable[[TableSpec], Column]
) -> Column:
    return coalesce(
        *[when(col("source_table") == spec.name, build_expr(spec)) for spec in specs]
    )


def _filter_files_by_table(files: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    return files.filter(col("source_table").isin([spec.name for spec in specs]))


def csv_layout_report(
    files: DataFrame, specs: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Report ragged records and missing, extra or reordered columns per file. A permissive read hides all of these."""
    header = col("header")
    expected = col("expected")
    file_stats = (
        explode_records(
            _filter_files_by_table(files, specs), ["file_id", "source_table", "header"]
        )
        .withColumn("surplus", array_size(split_fields(col("record"))) - size(header))
        .groupBy("file_id", "source_table", "header")
        .agg(
            count("surplus").alias("record_count"),
            count_if(col("surplus") < 0).alias("short_records"),
            count_if(col("surplus") > 0).alias("long_records"),
        )
        .withColumn(
            "expected", _by_source_table(specs, lambda spec: lit(list(spec.columns)))
        )
    )
    return file_stats.select(
        "file_id",
        "source_table",
        "record_count",
        "short_records",
        "long_records",
        array_except(expected, header).alias("missing_columns"),
        F.filter(header, lambda name: ~array_contains(expected, name)).alias(
            "extra_columns"
        ),
        (array_intersect(header, expected) != array_intersect(expected, header)).alias(
            "reordered"
        ),
    )


def validate_deliveries(
    files: DataFrame, specs: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Check that each table in each file drop has at least one file, no empty files, and rows left after cleaning."""
    group_cols = ["drop_id", "table_name"]
    matches_table = col("source_table") == col("table_name")
    file_stats = (
        files.withColumn("is_empty", col("csv_text") == "")
        .withColumn("table_name", explode(lit([spec.name for spec in specs])))
        .groupBy(group_cols)
        .agg(
            count_if(matches_table).alias("file_count"),
            bool_or(matches_table & col("is_empty")).alias("has_empty_file"),
        )
    )
    verdict = first_match(
        {
            "missing": col("file_count") == 0,
            "zero_bytes": col("has_empty_file"),
            "no_rows": col("clean_rows") == 0,
        },
        otherwise="ok",
    )
    return (
        file_stats.join(_row_counts(files, specs), group_cols, "left")
        .fillna(0, ["raw_rows", "clean_rows"])
        .select(
            *group_cols,
            "file_count",
            "raw_rows",
            "clean_rows",
            verdict.alias("verdict")
        )
        .withColumn(
            "drop_passed",
            bool_and(col("verdict") == "ok").over(Window.partitionBy("drop_id")),
        )
    )


def _row_counts(files: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Count records and distinct valid keys per file drop and table.

    The key and range-checked columns of all tables are read in a single pass.
    """
    checked_cols = {
        name: spec.columns[name] for spec in specs for name in (*spec.key, *spec.ranges)
    }
    records = read_csv_records(
        _filter_files_by_table(files, specs),
        list(checked_cols),
        keep=("drop_id", "source_table"),
    )
    valid_key = _by_source_table(
        specs,
        lambda spec: when(
            is_valid(spec), array(*[col(name).cast("string") for name in spec.key])
        ),
    )
    return (
        type_table(records, TableSpec("records", key=(), columns=checked_cols))
        .groupBy("drop_id", col("source_table").alias("table_name"))
        .agg(
            count("*").alias("raw_rows"), count_distinct(valid_key).alias("clean_rows")
        )
    )
