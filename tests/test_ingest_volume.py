"""Tests for the deduplication and compression that reduce ingest I/O without changing the results."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from buyerlens.exports import Exports
from buyerlens.operators.dedup import dedup_in_place, dedup_staged
from buyerlens.sources.parquet import parquet_sink
from tests.support import assert_same_rows, table


@pytest.mark.parametrize("dedup", [dedup_in_place, dedup_staged])
def test_dedup_keeps_unique_rows_and_first_duplicate_in_sort_order(spark, dedup):
    records = [
        ("a", "y", 1),
        ("a", None, 2),
        ("a", "x", 3),
        ("b", None, 4),
        (None, "z", 5),
        (None, "z", 5),
    ]
    deduped_df = dedup(
        table(spark, "hash string, `odd.name` string, _word int", records),
        ["hash"],
        count_as="rows",
    )
    assert deduped_df.columns == ["hash", "odd.name", "_word", "rows"]
    assert_same_rows(
        deduped_df, [("a", "x", 3, 3), ("b", None, 4, 1), (None, "z", 5, 2)]
    )


def test_staged_exports_and_output_tables_are_compressed(spark, small_shop, tmp_path):
    csv_dir = Path(urlparse(Exports(spark, small_shop).as_csv()).path)
    assert {file.suffix for file in csv_dir.glob("*/part-*")} == {".gz"}
    parquet_sink(spark.range(1, numPartitions=1), str(tmp_path))
    assert (
        pq.read_metadata(next(tmp_path.glob("part-*")))
        .row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )
