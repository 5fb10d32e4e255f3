"""Bronze ingestion: clean raw exports into one typed, deduplicated Parquet directory per table."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from buyerlens.errors import SourceFileError
from buyerlens.functions.money import total
from buyerlens.operators.cleaning import (
    drop_null_keys,
    has_key,
    clean_table_with_counts,
)
from buyerlens.operators.dedup import dedup_staged
from buyerlens.operators.joins import union_all
from buyerlens.quality.keys import dropped_rows, validate_keys
from buyerlens.session import configure, in_parallel
from buyerlens.sources.csv_files import check_source_files, csv_scan
from buyerlens.sources.parquet import parquet_sink
from buyerlens.sources.summaries import settled
from buyerlens.tables import TABLES, TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layout:
    """File layout of the exports in the source directory.

    ``pattern`` is the template for a table's file, directory or glob. ``single_line`` lists the tables
    without multiline fields; their files are splittable, while any other file is read by a single task.
    """

    pattern: str = "{table}.csv"
    single_line: Collection[str] = ()


DEFAULT_LAYOUT = Layout()


def ingest(
    spark: SparkSession,
    source: str,
    bronze_path: str,
    specs: Sequence[TableSpec] = TABLES,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Clean the CSV exports in ``source`` into ``bronze_path/<table>`` and return the ``ingest_summary``."""
    paths = {
        spec.name: f"{source}/{layout.pattern.replace('{table}', spec.name)}"
        for spec in specs
    }
    check_source_files(configure(spark), list(paths.values()))
    tables = in_parallel(
        spark,
        lambda name: csv_scan(spark, paths[name], name not in layout.single_line),
        paths,
    )
    return write_bronze(spark, dict(zip(paths, tables)), bronze_path, specs)


def write_bronze(
    spark: SparkSession,
    raw_tables: Mapping[str, DataFrame],
    bronze_path: str,
    specs: Sequence[TableSpec] = TABLES,
) -> DataFrame:
    """Clean raw tables, overwrite their Bronze directories and return the ``ingest_summary``.

    Each export is read once and staged in the shared checkpoint directory. All tables are validated there before
    any is promoted, so a bad export leaves Bronze unchanged.
    """
    require_columns(raw_tables, specs)

    def stage_table(spec: TableSpec) -> tuple[DataFrame, DataFrame]:
        with_counts = clean_table_with_counts(raw_tables[spec.name], spec, dedup_staged)
        summary = settled(ingest_summary({spec.name: with_counts}, [spec]))
        log.info("%s: %d raw rows, %d clean, %d dropped", *summary.first())
        return (
            drop_null_keys(with_counts, spec.key).drop(with_counts.columns[-1]),
            summary,
        )

    staged, summaries = zip(*in_parallel(spark, stage_table, specs))
    clean_tables = {spec.name: df for spec, df in zip(specs, staged)}
    validate_keys(clean_tables, {spec.name: spec.key for spec in specs})
    in_parallel(
        spark,
        lambda name: parquet_sink(clean_tables[name], f"{bronze_path}/{name}"),
        clean_tables,
    )
    return union_all(summaries)


def require_columns(
    raw_tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> None:
    """Raise ``SourceFileError`` if any export lacks a declared column, listing all missing columns."""
    missing = [
        f"{spec.name}.{name}"
        for spec in specs
        for name in spec.columns
        if name not in raw_tables[spec.name].columns
    ]
    if missing:
        raise SourceFileError(f"the exports lack these columns: {', '.join(missing)}")


def ingest_summary(
    tables_with_counts: Mapping[str, DataFrame], specs: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Return raw, clean and dropped row counts per table, from the output of ``clean_table_with_counts``."""
    counts = union_all(
        tables_with_counts[spec.name].agg(
            lit(spec.name).alias("table_name"),
            total(tables_with_counts[spec.name].columns[-1]).alias("raw_rows"),
            count_if(has_key(spec.key)).alias("clean_rows"),
        )
        for spec in specs
    )
    return counts.withColumn("dropped_rows", col("raw_rows") - col("clean_rows"))


def write_quarantine(
    spark: SparkSession,
    raw_tables: Mapping[str, DataFrame],
    quarantine_path: str,
    specs: Sequence[TableSpec] = TABLES,
) -> DataFrame:
    """Overwrite ``quarantine_path/<table>`` with the rows dropped by cleaning, and return their reasons and keys."""

    def write_dropped_rows(spec: TableSpec) -> DataFrame:
        quarantined = parquet_sink(
            dropped_rows(raw_tables[spec.name], spec), f"{quarantine_path}/{spec.name}"
        )
        return quarantined.select(
            lit(spec.name).alias("table_name"), "reason", "key_1", "key_2"
        )

    return union_all(in_parallel(spark, write_dropped_rows, specs))
