"""Edge cases: empty exports, boundary values for each data type, and non-default session settings."""

import pytest

from buyerlens.catalog import all_queries
from buyerlens.errors import KeyCheckError
from buyerlens.session import settings
from tests import shops
from tests.support import assert_matches_definition, connect_duckdb, rows

QUERIES = all_queries()


@pytest.fixture(scope="module")
def empty_shop(tmp_path_factory) -> str:
    return shops.write_parquet_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def extreme_shop(tmp_path_factory) -> str:
    return shops.write_parquet_exports(
        tmp_path_factory.mktemp("extreme"), shops.make_extreme_value_shop()
    )


@pytest.mark.parametrize(
    "name",
    [
        "key_audit",
        "kpi_summary",
        "customer_rfm",
        "segment_forecast",
        "seller_scorecard",
    ],
)
def test_reports_on_empty_exports(spark, empty_shop, name):
    assert_matches_definition(
        QUERIES[name](spark, empty_shop), connect_duckdb(empty_shop), name
    )


def test_profile_covers_all_columns_of_empty_exports(spark, empty_shop):
    profile = rows(QUERIES["column_profile"](spark, empty_shop))
    assert [row[2:] for row in profile] == [(0, 0, 0, 0, 0, None)] * 32


@pytest.mark.parametrize(
    ("name", "count"), [("feature_statistics", 18), ("feature_correlations", 153)]
)
def test_all_features_are_reported_without_orders(spark, empty_shop, name, count):
    assert [row[2] for row in rows(QUERIES[name](spark, empty_shop))] == [0] * count


def test_empty_export_is_not_written(spark, empty_shop, tmp_path):
    with pytest.raises(KeyCheckError):
        QUERIES["ingest_orders"](spark, empty_shop, str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "name",
    [
        "customer_360",
        "payment_reconciliation",
        "monthly_revenue",
        "order_timeline_check",
    ],
)
def test_extreme_values_do_not_overflow_or_lose_precision(spark, extreme_shop, name):
    assert (
        assert_matches_definition(
            QUERIES[name](spark, extreme_shop), connect_duckdb(extreme_shop), name
        )
        > 0
    )


def test_csv_ingest_preserves_extreme_values_in_bronze(spark, extreme_shop, tmp_path):
    for name, *_ in rows(QUERIES["ingest_bronze"](spark, extreme_shop, str(tmp_path))):
        bronze_df = spark.read.parquet(str(tmp_path / "bronze" / name))
        assert_matches_definition(
            bronze_df, connect_duckdb(extreme_shop), f"ingest_{name}"
        )


@pytest.mark.parametrize("name", ["feature_statistics", "point_in_time_features"])
def test_results_do_not_depend_on_session_settings(spark, awkward_shop, name):
    conf_overrides = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.ansi.enabled": False,
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.shuffle.partitions": 3,
    }
    with settings(spark, conf_overrides):
        assert (
            assert_matches_definition(
                QUERIES[name](spark, awkward_shop), connect_duckdb(awkward_shop), name
            )
            > 0
        )
