"""Merge CSV file drops from the second sales channel into Silver, applying each drop atomically.

All pending drops are merged in one pass, with the same result as applying them in order: for each key,
the first drop inserts it and the last one determines its values.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
)

from buyerlens.errors import SourceFileError
from buyerlens.functions.columns import column, make_unique_name
from buyerlens.functions.money import total
from buyerlens.operators.cleaning import filter_valid_rows
from buyerlens.operators.dedup import dedup_by_key
from buyerlens.operators.joins import union_all
from buyerlens.operators.running import sum_before, with_running_aggregates
from buyerlens.operators.screens import prefilter_by_keys, without_keys
from buyerlens.plans.rewrite import Table, rewrite_tables
from buyerlens.plans.silver import RETRY_DELAY_SECONDS, read_silver
from buyerlens.quality.deliveries import validate_deliveries
from buyerlens.quality.keys import validate_keys
from buyerlens.session import in_parallel
from buyerlens.sources.csv_text import read_csv_records, split_files, zero_byte_files
from buyerlens.sources.files import HadoopFileSystem
from buyerlens.sources.parquet import read_parquet
from buyerlens.sources.scratch import scratch_table
from buyerlens.sources.warehouse import LOGS, SILVER, SILVER_LOAD_PATH, Warehouse
from buyerlens.tables import TABLE_KEYS, TABLES, TableSpec

log = logging.getLogger(__name__)

MAX_UNKNOWN_COLUMNS = 1000

_RUN_LOG_KEY = ["drop_id", "table_name"]


def load_deliveries(
    warehouse: Warehouse, files: DataFrame, pause: float = RETRY_DELAY_SECONDS
) -> DataFrame:
    """Load the drops in the landed ``files`` that are not yet in the run log, and return the full log.

    The log has one row per drop and table, with the validation ``verdict``, the ``empty_files`` and row counts. A drop
    with a missing, empty or unusable file is logged as not ``loaded`` and changes nothing. A full load of Silver
    starts a new log, so the drops are merged again.
    """
    spark = warehouse.spark
    run_log = (
        LOGS,
        f"deliveries-{HadoopFileSystem(spark).read_note(warehouse.path(SILVER_LOAD_PATH))}",
    )
    log_path = warehouse.path(*run_log)

    def prepare_tables() -> dict[Table, DataFrame]:
        existing_logs = (
            [read_parquet(spark, log_path)]
            if HadoopFileSystem(spark).exists(log_path)
            else []
        )
        pending = (
            files.join(existing_logs[0], "drop_id", "left_anti")
            if existing_logs
            else files
        )
        silver = read_silver(warehouse)
        report = _check_drops(pending)
        merged, entries = zip(
            *in_parallel(
                spark,
                lambda spec: _merge(silver[spec.name], pending, report, spec),
                TABLES,
            )
        )
        new_tables = {(SILVER, spec.name): df for spec, df in zip(TABLES, merged)}
        return new_tables | {run_log: union_all([*entries, *existing_logs])}

    def audit_tables() -> DataFrame:
        return validate_keys(
            {name: warehouse.read(SILVER, name) for name in TABLE_KEYS}, TABLE_KEYS
        )

    rewrite_tables(
        warehouse,
        "delivering",
        [*((SILVER, name) for name in TABLE_KEYS), run_log],
        prepare_tables,
        audit_tables,
        pause,
    )
    return read_parquet(spark, log_path)


def _check_drops(files: DataFrame) -> DataFrame:
    """Return the ``validate_deliveries`` report with each drop's load order (``turn``) and ``empty_files`` IDs."""
    drops = files.groupBy("drop_id").agg(F.max("landed_at").alias("landed_at"))
    load_order = with_running_aggregates(
        drops, [], ["landed_at", "drop_id"], turn=sum_before(lit(1))
    )
    empty_files = zero_byte_files(files).groupBy(
        "drop_id", col("source_table").alias("table_name")
    )
    empty_files = empty_files.agg(
        sort_array(collect_list("file_id")).alias("empty_files")
    )
    return scratch_table(
        validate_deliveries(files)
        .join(load_order, "drop_id")
        .join(empty_files, _RUN_LOG_KEY, "left")
    )


def _merge(
    target: DataFrame, files: DataFrame, report: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Return ``target`` with all accepted drops upserted, along with its run log entries."""
    report = report.filter(col("table_name") == spec.name)
    key = list(spec.key)
    accepted = report.filter("drop_passed")
    updates = _valid_records(
        files.filter(col("source_table") == spec.name).join(accepted, "drop_id"), spec
    )
    load_order_col = updates.columns[0]
    latest = dedup_by_key(
        updates, key, [-column(load_order_col), *spec.attributes]
    ).drop(load_order_col)
    merged = union_all([without_keys(target, updates.select(key)), latest])

    existing = prefilter_by_keys(target, updates.select(key))
    new_keys = (
        updates.groupBy(key)
        .agg(F.min(load_order_col).alias("turn"))
        .join(existing, key, "left_anti")
    )
    insert_counts = new_keys.groupBy("turn").agg(count("*").alias("inserted_rows"))
    entries = report.join(insert_counts, "turn", "left").fillna(0, "inserted_rows")
    entries = with_running_aggregates(
        entries, [], ["turn"], earlier=sum_before("inserted_rows")
    ).select(
        *_RUN_LOG_KEY,
        col("drop_passed").alias("loaded"),
        coalesce("empty_files", array()).alias("empty_files"),
        "raw_rows",
        expr("raw_rows - clean_rows AS dropped_rows"),
        "inserted_rows",
        expr("if(drop_passed, clean_rows - inserted_rows, 0) AS replaced_rows"),
        (target.count() + col("earlier") + col("inserted_rows")).alias("stored_rows"),
        "verdict",
    )
    raw_count, clean_count = accepted.agg(
        total("raw_rows"), total("clean_rows")
    ).first()
    log.info(
        "%s: %d raw rows, %d clean, %d dropped",
        spec.name,
        raw_count,
        clean_count,
        raw_count - clean_count,
    )
    return merged, entries


def _valid_records(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Read the typed rows with non-null keys. The load order column comes first, and columns not in the spec last."""
    extra_headers = split_files(files).select(
        explode(array_except("header", lit([*spec.columns, ""])))
    )
    unknown_cols = sorted(
        name for (name,) in extra_headers.distinct().take(MAX_UNKNOWN_COLUMNS + 1)
    )
    if len(unknown_cols) > MAX_UNKNOWN_COLUMNS:
        raise SourceFileError(
            f"the files of {spec.name} have over {MAX_UNKNOWN_COLUMNS} unknown columns"
        )
    columns = list(spec.columns)
    for name in unknown_cols:
        columns.append(make_unique_name(name, columns))
    records = read_csv_records(
        files, [*spec.columns, *unknown_cols], keep=["turn"]
    ).toDF(make_unique_name("turn", columns), *columns)
    return scratch_table(filter_valid_rows(records, spec))
