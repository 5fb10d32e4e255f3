"""Data quality checks that return violations, and a report that counts failures for many checks in one pass."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from buyerlens.operators.joins import lookup_join, union_all
from buyerlens.sources.summaries import create_summary_df


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(col(column).cast("string").alias("bad_value")).agg(
        count("*").alias("row_count")
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values as ``bad_value`` and ``row_count``."""
    return _value_counts(df.filter(isnotnull(column)), column).filter("row_count > 1")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(isnull(column))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return the non-null values that are not in ``values``, as ``bad_value`` and ``row_count``."""
    return _value_counts(df.filter(~col(column).isin(*values)), column)


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the orphan child rows whose non-null ``column`` has no matching ``parent_key`` in the parent."""
    return lookup_join(
        child.filter(isnotnull(column)),
        parent.select(col(parent_key).alias(column)),
        column,
        "left_anti",
    )


def check_rule(
    df: DataFrame, violation: Column | str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return the rows where the ``violation`` predicate is true. Rows where it evaluates to null pass."""
    return df.filter(violation).select(*columns)


class CheckInput(NamedTuple):
    """Input to a check: a table, a row filter (``rows``) and an optional column to group by (``by``)."""

    table: str
    rows: Column
    by: str | None = None
    is_parent: bool = False


@dataclass(frozen=True)
class Check(ABC):
    """Base class for declarative data quality checks on a column."""

    table: str
    column: str

    @abstractmethod
    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return one row per failure."""

    @abstractmethod
    def evidence(self) -> list[CheckInput]:
        """Return the inputs that ``quality_report`` aggregates to count failures."""

    def failures(self, row_count: Column, parent_count: Column) -> Column:
        """Return the failure count for one value, given its row counts in the checked and parent tables."""
        return row_count


class Unique(Check):
    """Check that values are unique. Each duplicated value counts as one failure, and nulls are ignored."""

    name = "unique"

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return check_unique(tables[self.table], self.column)

    def evidence(self) -> list[CheckInput]:
        return [CheckInput(self.table, isnotnull(self.column), self.column)]

    def failures(self, row_count: Column, parent_count: Column) -> Column:
        return when(row_count > 1, 1)


class NotNull(Check):
    """Check that the column contains no nulls."""

    name = "not_null"

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return check_not_null(tables[self.table], self.column)

    def evidence(self) -> list[CheckInput]:
        return [CheckInput(self.table, isnull(self.column))]


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that every non-null value is in ``values``. Each distinct invalid value counts as one failure."""

    values: tuple
    name = "accepted_values"

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return check_accepted_values(tables[self.table], self.column, self.values)

    def evidence(self) -> list[CheckInput]:
        return [
            CheckInput(self.table, ~col(self.column).isin(*self.values), self.column)
        ]

    def failures(self, row_count: Column, parent_count: Column) -> Column:
        return lit(1)


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity against ``field`` in ``parent``. Each orphan row is one failure, and nulls are ignored."""

    parent: str
    field: str
    name = "relationships"

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return check_relationship(
            tables[self.table], self.column, tables[self.parent], self.field
        )

    def evidence(self) -> list[CheckInput]:
        return [
            CheckInput(self.table, isnotnull(self.column), self.column),
            CheckInput(self.parent, isnotnull(self.field), self.field, is_parent=True),
        ]

    def failures(self, row_count: Column, parent_count: Column) -> Column:
        return when(parent_count == 0, row_count)


@dataclass(frozen=True)
class Rule(Check):
    """Custom check that fails for each row matching the SQL predicate ``violation``."""

    name: str
    violation: str

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return check_rule(tables[self.table], self.violation)

    def evidence(self) -> list[CheckInput]:
        return [CheckInput(self.table, expr(self.violation))]


def quality_report(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its failure count.

    Each table is scanned once regardless of the number of checks, and all checks share one shuffle keyed by check
    and value. Counts are partially aggregated before the shuffle, so hot keys do not cause skew.
    """
    entries_by_table = defaultdict(list)
    for check_id, check in enumerate(checks):
        for table, predicate, group_column, is_parent in check.evidence():
            value = (col(group_column) if group_column else lit(None)).cast("string")
            entry = struct(
                lit(check_id).alias("number"),
                value.alias("value"),
                lit(is_parent).alias("is_parent"),
            )
            entries_by_table[table].append(when(predicate, entry))
    check_rows = union_all(
        tables[table].select(inline(array(*entries)))
        for table, entries in entries_by_table.items()
    )

    counts = (
        check_rows.filter(isnotnull("number"))
        .groupBy("number", "value")
        .agg(
            count_if(~col("is_parent")).alias("rows"),
            count_if("is_parent").alias("parents"),
        )
    )
    failures = array(
        *[check.failures(col("rows"), col("parents")) for check in checks]
    )[col("number")]
    failure_counts = counts.groupBy("number").agg(F.sum(failures).alias("failures"))

    check_metadata = create_summary_df(
        check_rows.sparkSession,
        [
            (check_id, check.table, check.name, check.column)
            for check_id, check in enumerate(checks)
        ],
        "number int, table_name string, check_name string, column_name string",
    )
    report = (
        check_metadata.join(broadcast(failure_counts), "number", "left")
        .drop("number")
        .fillna(0, "failures")
    )
    return report.withColumn("passed", col("failures") == 0)
