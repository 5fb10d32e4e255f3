"""Test exact sums and rounding, using Python's fractions as the reference."""

import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from buyerlens.catalog import all_queries
from buyerlens.functions.money import (
    Amount,
    exact,
    round_half_up,
    rounded_mean,
    rounded_ratio,
)
from tests import shops
from tests.support import rows, table

amounts = st.one_of(
    st.decimals(-5, 5, places=2),
    st.decimals(-999_999_999, 999_999_999, places=6),
    st.integers(-16, 16).map(Decimal),
)


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10**places + Fraction(1, 2)), value)
        / 10**places
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(amounts, amounts.filter(lambda divisor: not 0 < abs(divisor) < 0.01)),
        min_size=40,
        max_size=200,
    )
)
@example(
    [
        (Decimal("2.01"), Decimal(2)),
        (Decimal("-2.01"), Decimal(2)),
        (Decimal(1), Decimal(-8)),
        (Decimal(1), Decimal(0)),
    ]
)
@example(
    [
        (Decimal("49999.999999"), Decimal(1_000_000_000)),
        (Decimal("1004999.999999"), Decimal(1_000_000)),
    ]
)
def test_ratios_round_the_exact_quotient_half_away_from_zero(spark, pairs):
    df = table(
        spark,
        "row int, n double, d double",
        [(row, float(n), float(d)) for row, (n, d) in enumerate(pairs)],
    )
    result = df.select(
        "row", *[rounded_ratio(exact("n"), exact("d"), places) for places in (1, 2, 4)]
    )
    assert sorted(rows(result)) == [
        (
            row,
            *(
                (
                    round_half_away_from_zero(Fraction(n) / Fraction(d), places)
                    if d
                    else None
                )
                for places in (1, 2, 4)
            ),
        )
        for row, (n, d) in enumerate(pairs)
    ]


def test_rounded_ratio_resolves_near_ties_beyond_double_precision(spark):
    divisor = Decimal(10**14)
    midpoint = Decimal("1.005")
    dividends = [
        sign * (midpoint * divisor + Decimal(offset) / 10**6)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    df = table(
        spark,
        "n decimal(38,6), d decimal(38,6)",
        [(dividend, divisor) for dividend in dividends],
    )
    quotients = dict(
        rows(df.repartition(2).select("n", rounded_ratio(col("n"), col("d"), 2)))
    )
    assert [quotients[dividend] for dividend in dividends] == [
        1.0,
        1.01,
        1.01,
        -1.0,
        -1.01,
        -1.01,
    ]


def test_integer_means_round_half_away_from_zero(spark):
    pairs = [
        (total, count)
        for total in (*range(-45, 46), 10**12 + 1)
        for count in (0, 1, 3, 8, 32, 40, 200)
    ]
    df = table(spark, "n bigint, d bigint", pairs).repartition(2)
    result = df.select(
        "n", "d", *[rounded_mean(col("n"), col("d"), places) for places in (1, 2, 4)]
    )
    assert sorted(rows(result)) == [
        (
            n,
            d,
            *(
                round_half_away_from_zero(Fraction(n, d), places) if d else None
                for places in (1, 2, 4)
            ),
        )
        for n, d in pairs
    ]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(amounts, min_size=40, max_size=200))
@example(
    [
        Decimal(text)
        for text in (
            "999999999999999",
            "9999999999999.99",
            "999999999.999999",
            "-0.000001",
            "1e21",
        )
    ]
)
def test_exact_recovers_original_decimals_from_doubles(spark, decimals):
    df = table(spark, "amount double", [(float(amount),) for amount in decimals])
    assert sorted(amount for (amount,) in rows(df.select(exact("amount")))) == sorted(
        decimals
    )


def test_sum_preserves_precision_across_mixed_magnitudes(spark):
    df = table(
        spark, "amount double", [(1e14,), (0.001,), (0.004,), (-1e14,), (1.0,), (None,)]
    ).repartition(3)
    assert rows(df.agg(round_half_up(F.sum(exact("amount")), 2))) == [(1.01,)]


def test_ratios_and_sums_handle_extreme_amounts(spark):
    df = table(
        spark,
        "n double, d double",
        [(1e21, 1e-6), (1e300, 2.0), (math.nextafter(1e22, 0), 1.0)],
    ).repartition(2)
    for n, d, quotient in rows(
        df.select("n", "d", Amount.of("n").per(Amount.of("d"), 4))
    ):
        assert math.isclose(quotient, n / d)
    df = table(
        spark, "amount double", [(1e30,), (0.01,), (-1e30,), (None,)]
    ).repartition(3)
    assert rows(df.agg(Amount.of("amount").sum().double())) == [(0.01,)]


@pytest.fixture(scope="module")
def refunding_shop(tmp_path_factory) -> str:
    shop = shops.make_small_shop()
    shop["order_payments"].append(("o5", "2", "voucher", "1", "-1e22"))
    shop["order_items"].append(("o4", "2", "p", "s", None, "-1e22", "0"))
    return shops.write_parquet_exports(tmp_path_factory.mktemp("refunding"), shop)


@pytest.mark.parametrize(
    ("name", "amount"),
    [
        ("order_value", "order_value"),
        ("order_basket", "items_value"),
        ("check_rule", "monetary"),
        ("payment_reconciliation", "paid"),
        ("kpi_summary", "total_revenue"),
        ("monthly_revenue", "cumulative_revenue"),
        ("stream_daily_revenue", "revenue"),
        ("stream_rfm_measures", "monetary"),
    ],
)
def test_totals_include_refund_exceeding_decimal_range(
    spark, refunding_shop, name, amount
):
    assert (
        all_queries()[name](spark, refunding_shop).agg(F.min(amount)).first()[0]
        == -1e22
    )
