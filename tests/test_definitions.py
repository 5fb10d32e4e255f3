"""Tests that each query with a SQL definition returns the same rows as that definition run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from buyerlens.catalog import all_queries
from buyerlens.definitions import list_definition_names
from buyerlens.session import settings
from tests.support import (
    SQL_DEFINITION_ALIASES,
    FORCE_SHUFFLE_CONF,
    assert_matches_definition,
    connect_duckdb,
    get_data_folder,
)

QUERIES = all_queries()
QUERIES_WITH_DEFINITIONS = [
    name
    for name in QUERIES
    if SQL_DEFINITION_ALIASES.get(name, name) in list_definition_names()
]


def _compare_selected(request, spark, folder: str) -> dict:
    """Compare the selected queries with their SQL definitions concurrently, since small tables leave most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def compare(name: str) -> int:
        return assert_matches_definition(
            QUERIES[name](spark, folder),
            connect_duckdb(folder),
            SQL_DEFINITION_ALIASES.get(name, name),
        )

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(compare, name) for name in reversed(query_names)}


@pytest.fixture(scope="module")
def on_sample_data(request, spark):
    return _compare_selected(request, spark, get_data_folder("sf0.01"))


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, awkward_shop):
    with settings(spark, FORCE_SHUFFLE_CONF):
        return _compare_selected(request, spark, awkward_shop)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_matches_sql_definition_on_sample_data(on_sample_data, name):
    assert on_sample_data[name].result() > 0


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_matches_sql_definition_with_ties_nulls_and_hot_keys_across_partitions(
    on_awkward_data, name
):
    assert on_awkward_data[name].result() > 0
