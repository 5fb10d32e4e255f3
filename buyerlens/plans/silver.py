"""Ingestion pipeline from CSV exports through Bronze to audited Silver tables."""

import logging
import time
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

from buyerlens.errors import DataError
from buyerlens.plans.bronze import DEFAULT_LAYOUT, Layout, ingest
from buyerlens.quality.keys import validate_keys
from buyerlens.session import in_parallel
from buyerlens.sources.files import HadoopFileSystem
from buyerlens.sources.warehouse import (
    AUDITED,
    BRONZE,
    LOADING,
    SILVER,
    SILVER_LOAD_PATH,
    SILVER_STATUS_PATH,
    Warehouse,
    require_audited_silver,
)
from buyerlens.tables import TABLE_KEYS

Result = TypeVar("Result")
log = logging.getLogger(__name__)

# Long enough for storage to recover from a transient outage.
RETRY_DELAY_SECONDS = 120.0


def retry_once(
    step: Callable[[], Result], pause: float = RETRY_DELAY_SECONDS
) -> Result:
    """Run an idempotent step, retrying once after ``pause`` seconds on any error except ``DataError``."""
    try:
        return step()
    except DataError:
        raise
    except Exception:
        log.warning(
            "A step failed and is tried once more in %g seconds", pause, exc_info=True
        )
        time.sleep(pause)
        return step()


def load_silver(
    warehouse: Warehouse,
    source: str,
    layout: Layout = DEFAULT_LAYOUT,
    pause: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Ingest the CSV exports into Bronze, overwrite Silver with the Bronze tables, and return the key audit.

    A load interrupted after Bronze resumes at Silver, provided the export and Bronze files are unchanged.
    """
    retry_once(lambda: _load_bronze(warehouse, source, layout), pause)
    return replace_silver(warehouse, warehouse.promote, pause)


def _load_bronze(warehouse: Warehouse, source: str, layout: Layout) -> None:
    fs = HadoopFileSystem(warehouse.spark)
    fingerprint_path = warehouse.path(SILVER, "_INPUT")
    bronze_paths = [warehouse.path(BRONZE, name) for name in TABLE_KEYS]
    source_fingerprint = fs.fingerprint(
        f"{source}/{layout.pattern.replace('{table}', name)}" for name in TABLE_KEYS
    )

    def compute_fingerprint() -> str:
        return f"{source_fingerprint} {sorted(layout.single_line)} {fs.fingerprint(bronze_paths)}"

    was_interrupted = fs.read_note(warehouse.path(SILVER_STATUS_PATH)) == LOADING
    if (
        was_interrupted
        and all(map(fs.is_finished, bronze_paths))
        and fs.read_note(fingerprint_path) == compute_fingerprint()
    ):
        log.info(
            "Bronze already holds these exports, so the stopped load goes on with Silver"
        )
        return
    ingest(warehouse.spark, source, warehouse.path(BRONZE), layout=layout)
    fs.write_note(fingerprint_path, compute_fingerprint())


def replace_silver(
    warehouse: Warehouse,
    write_table: Callable[[str], DataFrame],
    pause: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Overwrite each Silver table via ``write_table(name)``, validate the keys, and mark Silver as audited on success."""
    fs = HadoopFileSystem(warehouse.spark)
    status_path = warehouse.path(SILVER_STATUS_PATH)
    fs.write_note(status_path, LOADING)
    fs.write_note(warehouse.path(SILVER_LOAD_PATH), uuid.uuid4().hex)
    silver_tables = in_parallel(
        warehouse.spark,
        lambda name: retry_once(lambda: write_table(name), pause),
        TABLE_KEYS,
    )
    audit = retry_once(
        lambda: validate_keys(dict(zip(TABLE_KEYS, silver_tables)), TABLE_KEYS), pause
    )
    fs.write_note(status_path, AUDITED)
    return audit


def read_silver(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the Silver tables keyed by name. Raise if the last load is incomplete or failed its audit."""
    require_audited_silver(warehouse.spark, warehouse.root)
    return {name: warehouse.read(SILVER, name) for name in TABLE_KEYS}
