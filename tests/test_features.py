"""Check the features of the small shop dataset against manually computed values."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import lit

from buyerlens.exports import Exports
from buyerlens.features import queries, rfm, spending, store
from buyerlens.features.reviews import REVIEW_FEATURES
from buyerlens.reports import dashboard
from buyerlens.sources.scratch import checkpoint
from buyerlens.tables import PERSON_ID, STATE
from tests import shops
from tests.support import assert_same_rows, rows, table


@pytest.fixture(scope="module")
def features(spark, small_shop):
    inputs = Exports(spark, small_shop).feature_inputs()
    return checkpoint(
        store.customer_360(
            inputs, generated_at=datetime(2020, 1, 2, tzinfo=timezone.utc)
        )
    )


def test_rfm_scores_cover_all_five_segments(features):
    assert rows(
        features.select(
            PERSON_ID, STATE, "recency_days", "frequency", "monetary", *rfm.SCORES
        )
    ) == [
        ("A", "RJ", 0, 3, 180, 4, 3, 3, "loyal"),
        ("B", "SP", 1, 1, 300, 3, 1, 4, "new_high_value"),
        ("C", "MG", 10, 1, 20, 3, 1, 2, "recent"),
        ("D", "SP", 30, 2, 250, 2, 2, 3, "at_risk_high_value"),
        ("E", "RJ", 61, 1, 0, 2, 1, 1, "lapsed"),
        ("F", "PR", 91, 1, 60, 1, 1, 2, "lapsed"),
        ("G", "BA", 150, 1, 0, 1, 1, 1, "lapsed"),
    ]


def test_basket_and_payment_features(features):
    assert rows(
        features.select(
            PERSON_ID, *spending.BASKET_FEATURES, *spending.PAYMENT_FEATURES
        )
    ) == [
        ("A", 1.33, 40, 20, 0.125, 1.5, 3, 0.4444, 0.2778, 0.1111, 0.1667),
        ("B", 1, 280, 20, 0.0714, 10, 10, 1, 0, 0, 0),
        ("C", 1, 18, 2, 0.1111, 1, 1, 0, 1, 0, 0),
        ("D", 1, 112.5, 25, 0.1111, 1.5, 2, 0.4, 0, 0, 0),
        ("E", 1, 30, 10, 0.3333, None, None, None, None, None, None),
        ("F", None, None, None, None, 1, 1, 0, 1, 0, 0),
        ("G", 1, 0, 0, None, 1, 1, None, None, None, None),
    ]


def test_review_features_are_null_without_reviews(features):
    reviewed = [
        ("A", 3, 3.67, 0.3333, 0.6667, 5.0),
        ("B", 1, 4.0, 0.0, 0.0, None),
        ("D", 2, 2.5, 0.5, 1.0, 5.5),
    ]
    assert_same_rows(
        features.select(PERSON_ID, *REVIEW_FEATURES),
        reviewed + [(person, *[None] * 5) for person in "CEFG"],
    )


def test_last_column_is_constant_generation_timestamp(features):
    assert len(features.columns) == 29
    assert rows(features.select(features.columns[-1]).distinct()) == [
        (datetime(2020, 1, 2),)
    ]


def test_dashboard_metrics(features):
    assert rows(dashboard.kpi_summary(features)) == [(7, 810, 3.39)]
    assert rows(dashboard.revenue_by_state(features)) == [
        ("BA", 1, 0),
        ("MG", 1, 20),
        ("PR", 1, 60),
        ("RJ", 2, 180),
        ("SP", 2, 550),
    ]
    assert rows(dashboard.top_states(features, 2)) == [
        (1, "SP", 550, 550 / 810),
        (2, "RJ", 180, 180 / 810),
    ]


def test_business_rules_can_be_overridden(spark, features):
    segments = rfm.rfm_segment(
        features, {"big": {"m_score": 4}, "regular": {"f_score": 2}}, default="other"
    )
    matched_df = segments.filter("rfm_segment <> 'other'").select(
        PERSON_ID, "rfm_segment"
    )
    assert dict(rows(matched_df)) == {"A": "regular", "B": "big", "D": "regular"}

    schema = "order_id string, payment_type string, payment_installments int, payment_value double"
    totals = spending.payment_totals(
        table(spark, schema, [("o", "pix", 1, 1.0), ("o", "Pix", 1, 2.0)]), ["pix"]
    )
    assert rows(
        spending.payment_shares(totals.withColumn(PERSON_ID, lit("A")), ["pix"])
    ) == [("A", 0.3333)]


def test_rerunning_one_month_overwrites_only_that_snapshot(spark, small_shop, tmp_path):
    history_path = str(tmp_path / "history")
    march = date(2018, 3, 31)
    before = rows(queries.rfm_monthly_snapshots(spark, small_shop, history_path))

    corrected_shop = shops.make_small_shop()
    corrected_shop["order_payments"].append(("o1", "9", "voucher", "1", "1000"))
    after = rows(
        queries.rfm_monthly_snapshots(
            spark,
            shops.write_parquet_exports(tmp_path / "new", corrected_shop),
            history_path,
            only=[march],
        )
    )

    assert len(after) == len(before)
    assert [row for row in after if row[0] != march] == [
        row for row in before if row[0] != march
    ]
    assert [row[4] for row in after if row[:2] == (march, "A")] == [1150]


@pytest.mark.parametrize("only", [None, [date(2018, 4, 30)]])
def test_rerun_drops_snapshot_for_month_with_no_remaining_purchases(
    spark, small_shop, tmp_path, only
):
    history_path = str(tmp_path / "history")
    april = date(2018, 4, 30)
    months = {
        row[0]
        for row in rows(queries.rfm_monthly_snapshots(spark, small_shop, history_path))
    }
    corrected_shop = shops.make_small_shop()
    corrected_shop["orders"] = [
        order for order in corrected_shop["orders"] if order[0] != "o8"
    ]
    after = queries.rfm_monthly_snapshots(
        spark,
        shops.write_parquet_exports(tmp_path / "new", corrected_shop),
        history_path,
        only,
    )
    assert april in months and {row[0] for row in rows(after)} == months - {april}
