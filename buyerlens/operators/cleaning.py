"""Clean raw string exports into typed, keyed tables. Every step also supports streaming DataFrames."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, when
from pyspark.sql.types import StringType

from buyerlens.functions.columns import all_of, column, quoted, make_unique_name
from buyerlens.functions.parsing import read_amount, read_integer, read_text, read_time
from buyerlens.operators.dedup import Dedup, dedup_by_key
from buyerlens.tables import ColumnType, TableSpec

RAW_ROWS = "_raw_rows"

_PARSERS = {
    "int": read_integer,
    "double": read_amount,
    "string": lambda value: value.cast("string"),
}
_NUMBER_TYPES = {ColumnType.INTEGER: "int", ColumnType.AMOUNT: "double"}


def _replace(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return df.withColumns(columns) if columns else df


def blank_to_null(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Trim string columns and convert empty strings to null, except for the columns in ``skip``."""
    string_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in skip
    ]
    return _replace(df, {name: read_text(column(name)) for name in string_cols})


def normalize_case(
    df: DataFrame, lower: Sequence[str] = (), upper: Sequence[str] = ()
) -> DataFrame:
    """Lowercase the ``lower`` columns and uppercase the ``upper`` columns."""
    normalized = {name: F.lower(column(name)) for name in lower} | {
        name: F.upper(column(name)) for name in upper
    }
    return _replace(df, normalized)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``int``, ``double`` or ``string``. Unparseable values become null."""
    return _replace(
        df,
        {
            name: _PARSERS[target_type](column(name))
            for name, target_type in types.items()
        },
    )


def parse_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as timestamps. Unparseable values become null."""
    return _replace(df, {name: read_time(column(name)) for name in columns})


def filter_range(df: DataFrame, col_name: str, low: int, high: int) -> DataFrame:
    """Keep rows where the column is between ``low`` and ``high`` inclusive. Nulls are dropped."""
    return df.filter(column(col_name).between(low, high))


def drop_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows where any key column is null."""
    return df.filter(has_key(key))


def exclude_values(df: DataFrame, col_name: str, values: Sequence) -> DataFrame:
    """Drop rows where the column is null or one of ``values``."""
    return df.filter(~column(col_name).isin(*values))


def has_key(key: Sequence[str]) -> Column:
    return all_of(isnotnull(quoted(name)) for name in key)


def in_ranges(spec: TableSpec) -> Column:
    """Return whether a typed row satisfies all range constraints in ``spec``. Never evaluates to null."""
    range_checks = [
        column(name).between(low, high).eqNullSafe(True)
        for name, (low, high) in spec.ranges.items()
    ]
    return all_of([lit(True), *range_checks])


def is_valid(spec: TableSpec) -> Column:
    """Return whether ``filter_valid_rows`` would keep a typed row. Never evaluates to null."""
    return has_key(spec.key) & in_ranges(spec)


def type_table(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Trim, case-normalize and cast the columns of a raw export. Columns not in ``spec`` remain trimmed strings."""
    numeric_types = {
        name: _NUMBER_TYPES[col_type]
        for name, col_type in spec.columns.items()
        if col_type in _NUMBER_TYPES
    }
    timestamp_cols = spec.columns_of(ColumnType.TIME)
    return (
        # The numeric and timestamp parsers already ignore surrounding spaces.
        blank_to_null(raw_df, skip=[*numeric_types, *timestamp_cols])
        .transform(
            normalize_case,
            spec.columns_of(ColumnType.LOWER),
            spec.columns_of(ColumnType.UPPER),
        )
        .transform(cast_columns, numeric_types)
        .transform(parse_timestamps, timestamp_cols)
    )


def clean_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return typed rows that satisfy the table's range constraints, without validating keys."""
    typed_df = type_table(raw_df, spec)
    for name, (low, high) in spec.ranges.items():
        typed_df = filter_range(typed_df, name, low, high)
    return typed_df


def filter_valid_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return cleaned rows with non-null keys, including duplicates."""
    return drop_null_keys(clean_rows(raw_df, spec), spec.key)


def clean_table(
    raw_df: DataFrame, spec: TableSpec, dedup: Dedup = dedup_by_key
) -> DataFrame:
    """Return one typed row per key. Invalid rows are dropped first so they can't be chosen over a valid duplicate."""
    return dedup(filter_valid_rows(raw_df, spec), spec.key, spec.attributes)


def clean_table_with_counts(
    raw_df: DataFrame, spec: TableSpec, dedup: Dedup = dedup_by_key
) -> DataFrame:
    """Return the result of ``clean_table`` with a final column counting the raw rows per key.

    All invalid rows collapse into one extra row with a null key. A single pass over the export
    therefore yields both the clean table and exact counts, even when tasks are retried.
    """
    is_valid_row = is_valid(spec)
    keyed_df = type_table(raw_df, spec).withColumns(
        {name: when(is_valid_row, column(name)) for name in spec.key}
    )
    return dedup(
        keyed_df,
        spec.key,
        spec.attributes,
        count_as=make_unique_name(RAW_ROWS, raw_df.columns),
    )
