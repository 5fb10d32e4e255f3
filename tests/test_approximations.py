"""Tests that sketch-based reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from buyerlens.features import queries as features
from buyerlens.reports import queries as reports
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_data_folder,
    rows,
    fetch_sql_rows,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_shop):
    return awkward_shop if request.param == "awkward" else get_data_folder("sf0.1")


def test_approx_distinct_customers_within_error_bound(spark, folder):
    statement = """
        SELECT grouping(customer_state) = 1, grouping(order_month) = 1, customer_state, order_month,
               count(*), count(DISTINCT customer_unique_id)
        FROM purchases GROUP BY CUBE (customer_state, order_month)"""
    exact = {
        row[:5]: row[5] for row in fetch_sql_rows(connect_duckdb(folder), statement)
    }
    estimated = {
        row[:5]: row[5]
        for row in rows(reports.approx_distinct_customers(spark, folder))
    }
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


def test_approx_order_value_quantiles_within_error_bound(spark, folder):
    values_by_state = dict(
        fetch_sql_rows(
            connect_duckdb(folder),
            "SELECT customer_state, list(paid::DOUBLE ORDER BY paid) FROM valued_orders GROUP BY 1",
        )
    )
    result = rows(reports.approx_order_value_quantiles(spark, folder))
    assert_same_rows(
        [row[:3] for row in result],
        [
            (state, p, len(values_by_state[state]))
            for state in values_by_state
            for p in (25, 50, 75, 90, 99)
        ],
    )
    for state, percentile, count, value in result:
        ranks = range(
            bisect_left(values_by_state[state], value) + 1,
            bisect_right(values_by_state[state], value) + 1,
        )
        assert any(
            abs(rank - count * percentile / 100) <= 0.001 * count + 1 for rank in ranks
        )


def test_approx_rfm_scores_within_error_bound(spark, folder):
    scores_df = features.approx_rfm_scores(spark, folder)
    exact_columns = [
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        "f_score",
    ]
    assert_same_rows(
        scores_df.select(exact_columns),
        fetch_sql_rows(
            connect_duckdb(folder),
            f"SELECT {', '.join(exact_columns)} FROM customer_rfm",
        ),
    )

    for sort_expr, score_column in (
        ("coalesce(-recency_days, 1)", "r_score"),
        ("monetary", "m_score"),
    ):
        ranked = sorted(rows(scores_df.selectExpr(sort_expr, score_column)))
        values = [value for value, _ in ranked]
        buckets = [bucket for _, bucket in ranked]
        assert buckets == sorted(buckets) and len(set(ranked)) == len(set(values))
        for value, bucket in set(ranked):
            assert bisect_left(values, value) / len(values) - 0.001 <= bucket / 4
            assert bisect_right(values, value) / len(values) + 0.001 >= (bucket - 1) / 4
