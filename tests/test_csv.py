"""Tests for CSV files on disk and in the landing table, against Python's CSV reader. Malformed files are synthetic."""

import csv
import io
from collections import defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from buyerlens.errors import SourceFileError
from buyerlens.plans import queries as plans
from buyerlens.quality import queries as quality
from buyerlens.session import settings
from buyerlens.sources.csv_files import csv_scan, csv_sink
from buyerlens.sources.csv_text import LARGE_FILE_BYTES, read_csv_records
from buyerlens.streaming import queries as streaming
from buyerlens.tables import ORDERS, REVIEWS, TABLES, TableSpec
from tests.shops import csv_text
from tests.support import assert_same_rows, get_data_folder, rows, fetch_sql_rows, table

SPECS = {spec.name: spec for spec in TABLES}


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_shop):
    return awkward_shop if request.param == "awkward" else get_data_folder("sf0.01")


def read_landing_files(folder: str, *specs: TableSpec) -> list[dict]:
    """Parse the given tables' landing files, adding ``header``, ``records`` and ``bound`` (schema-aligned records)."""
    table_names = [spec.name for spec in specs]
    files = [
        file
        for file in pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
        if file["source_table"] in table_names
    ]
    for file in files:
        lines = [
            line
            for line in csv.reader(
                io.StringIO(file["csv_text"].removeprefix("\ufeff"), newline="")
            )
            if line
        ]
        header, *records = lines or [[]]
        columns = SPECS[file["source_table"]].columns
        aligned_records = [
            tuple(dict(zip(header, record)).get(name) or None for name in columns)
            for record in records
        ]
        file.update(header=header, records=records, bound=aligned_records)
    return files


def clean_records_with_sql(
    conn, spec: TableSpec, records: list[tuple], statement: str
) -> list[tuple]:
    schema = pa.schema(dict.fromkeys(spec.columns, pa.string()))
    conn.register(
        f"raw_{spec.name}",
        pa.Table.from_pylist(
            [dict(zip(spec.columns, record)) for record in records], schema
        ),
    )
    return fetch_sql_rows(conn, statement)


def test_parses_each_landing_file_with_its_own_header(spark, folder):
    expected = [
        (file["file_id"], *record)
        for file in read_landing_files(folder, REVIEWS)
        for record in file["bound"]
    ]
    assert_same_rows(plans.csv_scan(spark, folder), expected)


def test_reports_zero_byte_files(spark, folder, tmp_path):
    plans.csv_scan(spark, folder, str(tmp_path))
    expected = [
        (file["file_id"],)
        for file in read_landing_files(folder, REVIEWS)
        if not file["csv_text"]
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "zero_byte_files")).select("file_id"),
        expected,
    )


def test_layout_report(spark, folder):
    def build_expected_row(file: dict) -> tuple:
        header = file["header"]
        expected_columns = list(SPECS[file["source_table"]].columns)
        field_count_diffs = [len(record) - len(header) for record in file["records"]]
        return (
            file["file_id"],
            file["source_table"],
            len(field_count_diffs),
            sum(n < 0 for n in field_count_diffs),
            sum(n > 0 for n in field_count_diffs),
            [name for name in expected_columns if name not in header],
            [name for name in header if name not in expected_columns],
            [name for name in header if name in expected_columns]
            != [name for name in expected_columns if name in header],
        )

    assert_same_rows(
        quality.csv_layout_report(spark, folder),
        map(build_expected_row, read_landing_files(folder, *TABLES)),
    )


def test_delivery_validation(spark, folder):
    conn = duckdb.connect()
    deliveries = defaultdict(list)
    for file in read_landing_files(folder, *TABLES):
        deliveries[file["drop_id"], file["source_table"]].append(file)

    def build_expected_row(drop_id: int, spec: TableSpec) -> tuple:
        files = deliveries[drop_id, spec.name]
        records = [record for file in files for record in file["bound"]]
        clean_count = len(
            clean_records_with_sql(
                conn, spec, records, f"SELECT 1 FROM ingest_{spec.name}"
            )
        )
        failures = {
            "missing": not files,
            "zero_bytes": any(not file["csv_text"] for file in files),
            "no_rows": not clean_count,
        }
        return (
            drop_id,
            spec.name,
            len(files),
            len(records),
            clean_count,
            next((name for name in failures if failures[name]), "ok"),
        )

    rows_per_drop = [
        [build_expected_row(drop_id, spec) for spec in TABLES]
        for drop_id in set(
            pq.read_table(f"{folder}/landing_files.parquet")["drop_id"].to_pylist()
        )
    ]
    expected = [
        (*row, all(other[-1] == "ok" for other in table_rows))
        for table_rows in rows_per_drop
        for row in table_rows
    ]
    assert_same_rows(quality.key_gate(spark, folder), expected)


def test_stream_ingests_each_file_exactly_once(spark, folder):
    conn = duckdb.connect()
    statement = "SELECT * FROM clean_orders WHERE order_id IS NOT NULL"
    expected = [
        (file["file_id"], *row)
        for file in read_landing_files(folder, ORDERS)
        for row in clean_records_with_sql(conn, ORDERS, file["bound"], statement)
    ]
    assert_same_rows(streaming.stream_file_ingest(spark, folder), expected)


def test_parses_very_long_fields_and_unescaped_quotes(spark):
    long_field = 'a "quoted", broken\nline ' * 20_000
    texts = [
        'a,b\n"' + long_field.replace('"', '""') + '",x',
        'a,b\n5" disk,"""y"""\n,\n',
        "\ufeff",
        "\ufeff\r\nb\r\n1",
    ]
    files_df = table(spark, "file_id int, csv_text string", enumerate(texts))
    assert_same_rows(
        read_csv_records(files_df, ["a", "b"]),
        [(0, long_field, "x"), (1, '5" disk', '"y"'), (1, None, None), (3, None, "1")],
    )


def test_distributes_large_file_records_across_all_partitions(spark, spread_out):
    text = "b,a\n" + '"the same\nrecord",1\n' * 60_000
    assert len(text) > LARGE_FILE_BYTES
    files_df = table(
        spark,
        "file_id int, csv_text string",
        [(0, text), (1, "a\n2"), (2, "a" + "\n" * LARGE_FILE_BYTES)],
    )
    records_df = read_csv_records(files_df, ["a", "b"]).withColumn(
        "task", spark_partition_id()
    )
    counts_df = records_df.groupBy("file_id", "a", "b").agg(
        count("*"), count_distinct("task")
    )
    assert rows(counts_df) == [
        (0, "1", "the same\nrecord", 60_000, 5),
        (1, "2", None, 1, 1),
    ]


def test_reads_reordered_header_when_ignore_corrupt_files_is_enabled(spark, tmp_path):
    (tmp_path / "x.csv").write_text("a,b\n1,2\n")
    (tmp_path / "y.csv").write_text("b,a\n3,4\n")
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": True}):
        assert rows(csv_scan(spark, str(tmp_path))) == [("1", "2"), ("4", "3")]


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        " padded ",
        "\ttab\t",
        'a,"b"',
        '"',
        '""',
        "end\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "null",
        "#x",
        "01001",
        "😀",
        None,
    ]
    records = [(text, text) for text in texts]
    assert_same_rows(
        csv_sink(table(spark, "a string, b string", records), str(tmp_path / "out")),
        records,
    )
    assert_same_rows(csv_scan(spark, str(tmp_path / "out")), records)


def test_merges_schemas_of_files_with_different_columns(spark, tmp_path):
    contents = {
        "plain.csv": "a,b\n1,2\n3\n4,5,6\n",
        "odd [name] 100%.csv": '\ufeff"b",a\r\n"x\ny",7\r\n',
        "wide.csv": "\nc,a\n8,9",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [
        ("1", "2", None),
        ("3", None, None),
        ("4", "5", None),
        ("7", "x\ny", None),
        ("9", None, "8"),
    ]
    assert_same_rows(csv_scan(spark, str(tmp_path)).select("a", "b", "c"), expected)


def test_splits_file_into_partitions_when_multi_line_is_disabled(spark, tmp_path):
    records = [(str(i), f'a, "quoted" {i}') for i in range(2000)]
    (tmp_path / "x.csv").write_text(csv_text(["a", "b"], records))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = csv_scan(spark, str(tmp_path / "x.csv"), multi_line=False)
        assert df.rdd.getNumPartitions() > 4
        assert_same_rows(df, records)


@pytest.mark.parametrize("content", [None, "", "\n\n", "a,A\n1,2\n"])
def test_raises_on_missing_file_empty_file_or_ambiguous_header(
    spark, tmp_path, content
):
    if content is not None:
        (tmp_path / "x.csv").write_text(content)
    with pytest.raises(SourceFileError):
        csv_scan(spark, str(tmp_path / "x.csv"))
