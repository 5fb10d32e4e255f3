"""Tests for parsing dirty values and deduplicating rows. The malformed values are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, concat, lit

from buyerlens.exports import Exports
from buyerlens.functions.parsing import read_amount, read_integer, read_text, read_time
from buyerlens.operators.cleaning import RAW_ROWS, clean_table, clean_table_with_counts
from buyerlens.operators.dedup import dedup_by_key, select_rows_to_upsert
from buyerlens.session import settings
from buyerlens.tables import CUSTOMERS, ITEMS, ORDER_UPDATES, ORDERS, PAYMENTS, REVIEWS
from tests.support import assert_same_rows, rows, table

PARSING_CASES = {
    read_text: {
        " a ": "a",
        "   ": None,
        "": None,
        "\ta": "\ta",
        " a\n ": "a\n",
        "\xa0": "\xa0",
    },
    read_integer: {
        **dict.fromkeys(
            ["4", "4 ", "+4", "04", "4.0", "4.7", "\t4\n", "0000000000004"], 4
        ),
        **{"-4.7": -4, "2147483647": 2147483647, "-2147483648": -2147483648},
        **dict.fromkeys(
            [
                "1e2",
                "x",
                "2147483648",
                "99999999999",
                "4 4",
                "4\xa0",
                "4\u2028",
                "٤",
                "",
                "-",
            ]
        ),
    },
    read_amount: {
        **{
            "1.5": 1.5,
            "1e2": 100.0,
            "-1.5E-1": -0.15,
            "+.5": 0.5,
            "5.": 5.0,
            "\t2\r\n": 2.0,
            "-0.00": 0.0,
        },
        **dict.fromkeys(
            [
                "1,5",
                "$ 12.50",
                "NaN",
                "Infinity",
                "inf",
                "1e999",
                "-1e999",
                "12d",
                "0x10",
                "1_000",
                ".",
                "",
            ]
        ),
    },
    read_time: {
        "2018-01-02": datetime(2018, 1, 2),
        "\t2018-01-02 03:04:05\n": datetime(2018, 1, 2, 3, 4, 5),
        "2018-01-02T03:04:05Z": datetime(2018, 1, 2, 3, 4, 5),
        "2018-01-02T23:04:05-03:00": datetime(2018, 1, 3, 2, 4, 5),
        "2018-01-02 03:04:05.1234569": datetime(2018, 1, 2, 3, 4, 5, 123456),
        **dict.fromkeys(
            [
                "2018-02-30 00:00:00",
                "02/01/2018",
                "0000-00-00 00:00:00",
                "2018-01-02 25:00:00",
            ]
        ),
        **dict.fromkeys(["now", "epoch", "12345", "12:30:00", ""]),
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("read", PARSING_CASES)
def test_parsing_is_independent_of_ansi_mode(spark, read, ansi):
    input_df = table(
        spark, "text string", [(text,) for text in PARSING_CASES[read]]
    ).repartition(2)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(rows(input_df.select("text", read(col("text")))))
            == PARSING_CASES[read]
        )


def test_unknown_columns_pass_through_and_dedup_ignores_column_order(spark):
    schema = "`sales.channel` string, customer_state string, customer_city string, customer_zip_code_prefix string, "
    raw_df = table(
        spark,
        schema + "customer_unique_id string, customer_id string",
        [
            (" a ", "aa", "x", "1", "second", "c"),
            (" web ", "sp", " SÃO Paulo ", "01001", "first", " c "),
        ],
    )
    assert rows(clean_table(raw_df, CUSTOMERS)) == [
        ("web", "SP", "são paulo", "01001", "first", "c")
    ]


def test_invalid_duplicate_never_replaces_valid_row(spark):
    scores = ["0", "4", "9", "x", None]
    raw_df = table(
        spark,
        REVIEWS.raw_schema,
        [("r", "o", score, None, None, None, None) for score in scores],
    )
    assert rows(clean_table(raw_df, REVIEWS).select("review_score")) == [(4,)]
    assert dict(
        rows(clean_table_with_counts(raw_df, REVIEWS).select("review_id", RAW_ROWS))
    ) == {"r": 1, None: 4}


def test_dedup_keeps_one_whole_row_ordered_by_typed_values_with_nulls_last(spark):
    records = [
        ("o", "1", None, "1", "1"),
        ("o", "+1", "a", "10", "2"),
        (" o ", "1.0", "a", "9", None),
        ("o", "x", "a", "1", "1"),
    ]
    assert rows(clean_table(table(spark, PAYMENTS.raw_schema, records), PAYMENTS)) == [
        ("o", 1, "a", 9, None)
    ]


def test_cleaning_ignores_row_order_duplicates_and_padding_and_is_idempotent(
    spark, awkward_shop
):
    raw_df = Exports(spark, awkward_shop).raw(CUSTOMERS)
    padded_df = raw_df.select(
        [concat(lit(" "), name, lit("  ")).alias(name) for name in raw_df.columns]
    )
    clean_df = clean_table(raw_df, CUSTOMERS)
    assert_same_rows(
        clean_table(padded_df.union(raw_df).repartition(7), CUSTOMERS), clean_df
    )
    assert_same_rows(clean_table(clean_df, CUSTOMERS), clean_df)


@pytest.mark.parametrize(
    ("spec", "needed"),
    [
        (ORDERS, "order_status"),
        (ITEMS, "seller_id"),
        (REVIEWS, "order_id"),
        (ORDER_UPDATES, "customer_id"),
    ],
)
def test_column_pruning_preserves_cleaned_values(spark, awkward_shop, spec, needed):
    exports = Exports(spark, awkward_shop)
    pruned_df = exports.clean(spec, needed)
    assert len(pruned_df.columns) < len(spec.columns)
    assert_same_rows(pruned_df, exports.clean(spec).select(pruned_df.columns))


def test_dedup_handles_table_with_only_key_columns(spark):
    keys_df = table(spark, "k int", [(1,), (1,), (None,)])
    assert_same_rows(dedup_by_key(keys_df, ["k"], count_as="n"), [(1, 2), (None, 1)])


def test_upsert_selects_only_new_or_higher_priority_rows(spark):
    existing_df = table(
        spark,
        "k string, v int",
        [("same", 1), ("better", 5), ("worse", 5), ("untouched", 1)],
    )
    incoming_df = table(
        spark,
        "k string, v int",
        [("same", 1), ("better", 4), ("better", 3), ("worse", None), ("new", 9)],
    )
    assert rows(select_rows_to_upsert(existing_df, incoming_df, ["k"])) == [
        ("better", 3),
        ("new", 9),
    ]
