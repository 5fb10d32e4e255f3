"""Helpers shared by the tests."""

import math
import os
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from buyerlens.definitions import get_definition_sql, inline_dependencies
from buyerlens.features.store import GENERATED_AT
from buyerlens.sources.summaries import create_summary_df

# Maps a query name to its SQL definition when the two names differ.
SQL_DEFINITION_ALIASES = {
    "normalize_case": "clean_customers",
    "cast_columns": "clean_payments",
    "filter_range": "clean_reviews",
    "parquet_sink": "ingest_orders",
    "load_table": "ingest_order_payments",
    "table_scan": "ingest_customers",
    "materialize": "latest_profile",
    "ingest_bronze": "ingest_summary",
    "stamp_features": "customer_360",
    "approx_hot_keys": "hot_keys",
    "stream_orders_upsert": "orders_upsert",
    "stream_feed_monitor": "hourly_feed_health",
    "stream_daily_revenue": "daily_revenue",
    "stream_rfm_measures": "live_rfm_measures",
    "stream_review_features": "customer_review_features",
    "stream_purchase_sessions": "purchase_sessions",
    "stream_low_score_alerts": "low_score_alerts",
    "stream_unreviewed_orders": "unreviewed_orders",
}

FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 5,
}


def get_data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def connect_duckdb(folder: str):
    """Open an in-process DuckDB connection with the folder's exports registered as views."""
    conn = duckdb.connect()
    for path in [
        *Path(folder).glob("raw_*.parquet"),
        *Path(folder).glob("landing_files.parquet"),
    ]:
        conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return conn


def fetch_sql_rows(conn, statement: str) -> list[tuple]:
    """Run a statement and return its rows. It may reference the library's SQL definitions as tables."""
    return conn.sql(inline_dependencies(statement)).fetchall()


def table(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    return create_summary_df(spark, records, schema)


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows in a deterministic order, with timestamps as naive UTC regardless of the local time zone."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    naive_columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in column
        ]
        for column in columns
    ]
    return sort_rows(zip(*naive_columns))


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(record: tuple) -> tuple:
        non_floats = [repr(value) for value in record if not isinstance(value, float)]
        return non_floats, [
            (index, round(value, 6))
            for index, value in enumerate(record)
            if isinstance(value, float)
        ]

    return sorted(map(tuple, records), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order. Doubles are compared with a tolerance far below any rounding step."""
    actual, expected = (
        rows(data) if isinstance(data, DataFrame) else sort_rows(data)
        for data in (actual, expected)
    )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
        return left == right

    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_definition(df: DataFrame, conn, name: str) -> int:
    """Assert that a DataFrame matches the named SQL definition, and return the row count."""
    relation = conn.sql(get_definition_sql(name))
    df = df.drop(GENERATED_AT)
    assert df.columns == relation.columns, f"{df.columns} is not {relation.columns}"
    expected = relation.fetchall()
    assert_same_rows(df, expected)
    return len(expected)
