"""All-or-nothing rewrites of multiple tables with new versions derived from their current contents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from buyerlens.plans.silver import RETRY_DELAY_SECONDS, retry_once
from buyerlens.session import in_parallel
from buyerlens.sources.files import HadoopFileSystem
from buyerlens.sources.parquet import read_parquet, parquet_sink
from buyerlens.sources.warehouse import (
    AUDITED,
    SILVER,
    SILVER_STATUS_PATH,
    STAGING,
    Warehouse,
    require_audited_silver,
)

# Table identifier: (layer, table name).
Table = tuple[str, str]


def rewrite_tables(
    warehouse: Warehouse,
    job_name: str,
    tables: Sequence[Table],
    build_tables: Callable[[], Mapping[Table, DataFrame]],
    audit: Callable[[], object] = lambda: None,
    pause: float = RETRY_DELAY_SECONDS,
) -> None:
    """Stage the output of ``build_tables``, overwrite the target tables with it, and run ``audit``.

    During the commit, Silver's status is set to ``job_name`` to block other jobs. If the commit is
    interrupted, the job's next run first completes it from the staged data.
    """
    spark = warehouse.spark
    fs = HadoopFileSystem(warehouse.spark)
    status_path = warehouse.path(SILVER_STATUS_PATH)

    def for_each_table(step: Callable[[Table], object]) -> None:
        in_parallel(spark, lambda table: retry_once(lambda: step(table), pause), tables)

    def publish_table(table: Table) -> DataFrame:
        staged = read_parquet(spark, warehouse.path(STAGING, *table))
        return (
            warehouse.replace(*table, staged)
            if table[0] == SILVER
            else parquet_sink(staged, warehouse.path(*table))
        )

    def commit() -> None:
        for_each_table(publish_table)
        audit()
        fs.write_note(status_path, AUDITED)

    if fs.read_note(status_path) == job_name:
        commit()
    require_audited_silver(spark, warehouse.root)
    new_versions = retry_once(build_tables, pause)
    for_each_table(
        lambda table: parquet_sink(new_versions[table], warehouse.path(STAGING, *table))
    )
    fs.write_note(status_path, job_name)
    commit()
    for_each_table(
        lambda table: parquet_sink(spark.range(0), warehouse.path(STAGING, *table))
    )
