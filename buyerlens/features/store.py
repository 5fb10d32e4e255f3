"""The ``customer_360`` feature table: 29 columns, one row per customer with a valid order."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct

from buyerlens.features import reviews, rfm, spending
from buyerlens.features.staging import stg_orders
from buyerlens.functions.columns import named
from buyerlens.functions.money import Amount, amount_columns, amounts_as_doubles, ratio
from buyerlens.sources.scratch import scratch_table
from buyerlens.tables import (
    ADDRESS_COLUMNS,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PERSON_ID,
    PURCHASED_AT,
    REVIEWS,
    STATE,
)

Tables = Mapping[str, DataFrame]

GENERATED_AT = "feature_generated_at"
BEHAVIOUR_FEATURES = (
    *reviews.REVIEW_FEATURES,
    *spending.BASKET_FEATURES,
    *spending.PAYMENT_FEATURES,
)
NUMERIC_FEATURES = ("recency_days", "frequency", "monetary", *BEHAVIOUR_FEATURES)
FEATURE_COLUMNS = (
    PERSON_ID,
    *ADDRESS_COLUMNS,
    "recency_days",
    *rfm.MEASURES,
    *rfm.SCORES,
    *BEHAVIOUR_FEATURES,
)

# Relative features depend on the whole customer population. Base features depend only on the customer's own orders.
RELATIVE_FEATURES = ("recency_days", *rfm.SCORES)
BASE_FEATURES = (*ADDRESS_COLUMNS, *rfm.MEASURES, *BEHAVIOUR_FEATURES)

# Flags for whether a customer has any items, payments or reviews. They determine which marts include the customer.
PRESENCE_FLAGS = {
    "has_items": "items_in_order",
    "has_payments": "payment_count",
    "has_reviews": "review_count",
}


def _latest_address() -> Column:
    """Aggregate to the latest order's address. Null timestamps rank oldest; the highest order ID breaks ties."""
    return F.max(struct(PURCHASED_AT, "order_id", *ADDRESS_COLUMNS))


def latest_profile(valid_orders: DataFrame) -> DataFrame:
    """Return the city, state and zip prefix from each customer's latest valid order."""
    latest_orders = valid_orders.groupBy(PERSON_ID).agg(
        _latest_address().alias("newest")
    )
    return latest_orders.select(
        PERSON_ID, *(f"newest.{name}" for name in ADDRESS_COLUMNS)
    )


def order_totals(tables: Tables) -> DataFrame:
    """Return one row per valid order with its basket, payment and review totals, null where missing.

    The totals are joined before the customers table to avoid a second shuffle on ``order_id``.
    """
    totals_dfs = (
        spending.order_basket(tables[ITEMS.name]),
        spending.payment_totals(tables[PAYMENTS.name]),
        reviews.review_totals(tables[REVIEWS.name]),
    )
    orders = tables[ORDERS.name].select(
        "order_id", "customer_id", "order_status", PURCHASED_AT
    )
    orders_with_totals = reduce(
        lambda acc, df: acc.join(df, "order_id", "left"), totals_dfs, orders
    )
    customers = tables[CUSTOMERS.name].select(
        "customer_id", PERSON_ID, *ADDRESS_COLUMNS
    )
    return stg_orders(
        orders_with_totals,
        customers,
        extra=orders_with_totals.drop(*orders.columns).columns,
    )


def order_facts(tables: Tables) -> DataFrame:
    """Build the order-level fact table: counts, unrounded amounts and average review score per valid order."""
    zero = lit(0)
    facts = order_totals(tables).select(
        "order_id",
        PERSON_ID,
        STATE,
        PURCHASED_AT,
        coalesce("items_in_order", zero).alias("item_count"),
        *amount_columns("items_value"),
        *amount_columns("freight_value"),
        coalesce("payment_count", zero).alias("payment_count"),
        *Amount.at("order_value").or_zero().named("order_value"),
        coalesce("review_count", zero).alias("review_count"),
        ratio("score_sum", "review_count").alias("avg_review_score"),
    )
    return amounts_as_doubles(facts)


def build_base_features(tables: Tables) -> DataFrame:
    """Compute ``BASE_FEATURES`` and ``PRESENCE_FLAGS`` per customer in a single aggregation over their orders.

    The result is lazy, so Spark prunes unneeded joins and scans when only some columns are selected.
    """
    aggregates = {
        "newest": _latest_address(),
        **{flag: count(count_col) > 0 for flag, count_col in PRESENCE_FLAGS.items()},
        **rfm.measure_aggregates(),
        **reviews.review_aggregates(),
        **spending.basket_aggregates(),
        **spending.installment_aggregates(),
        **spending.share_aggregates(),
    }
    features_df = order_totals(tables).groupBy(PERSON_ID).agg(*named(aggregates))
    address_cols = [f"newest.{name}" for name in ADDRESS_COLUMNS]
    return features_df.selectExpr(
        PERSON_ID, *address_cols, *rfm.MEASURES, *BEHAVIOUR_FEATURES, *PRESENCE_FLAGS
    )


def finalize_features(
    features_df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Derive the requested ``customer_360`` columns from all customers' base features, ranking only if needed."""
    features_df = features_df.selectExpr(
        PERSON_ID,
        *[name for name in BASE_FEATURES if name in columns or name in rfm.MEASURES],
    )
    if set(columns) & set(rfm.SCORES):
        features_df = rfm.add_rfm_scores(features_df)
    elif "recency_days" in columns:
        features_df = rfm.with_recency(scratch_table(features_df))
    return select_features(features_df, columns)


def select_features(
    features_df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Select columns as published in ``customer_360``.

    Orders with a null ``PERSON_ID`` roll up into one row of RFM metrics. That row doesn't represent
    a single customer, so its address and behaviour features are set to null.
    """
    customer_cols = {*ADDRESS_COLUMNS, *BEHAVIOUR_FEATURES}
    return features_df.selectExpr(
        *[
            (
                f"if({PERSON_ID} IS NULL, NULL, {name}) AS {name}"
                if name in customer_cols
                else name
            )
            for name in columns
        ]
    )


def stamp_features(
    df: DataFrame,
    columns: Sequence[str] = FEATURE_COLUMNS,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Select the published columns in order and append ``generated_at``, which defaults to the current time."""
    return df.selectExpr(*columns).withColumn(
        GENERATED_AT, lit(generated_at or datetime.now(timezone.utc))
    )


def customer_360(tables: Tables, generated_at: datetime | None = None) -> DataFrame:
    """Build the feature table from the five cleaned tables, keyed by name."""
    return stamp_features(
        finalize_features(build_base_features(tables)), generated_at=generated_at
    )


def feature_marts(scored_df: DataFrame) -> dict[str, DataFrame]:
    """Derive the three feature marts from scored ``build_base_features`` output, so orders are aggregated only once.

    Features dropped by the caller are also omitted from the marts.
    """
    review_cols = [
        name for name in reviews.REVIEW_FEATURES if name in scored_df.columns
    ]
    return {
        "customer_rfm": scored_df.select(*rfm.RFM_COLUMNS),
        "customer_review_features": scored_df.filter("has_reviews").select(
            PERSON_ID, *review_cols
        ),
        "customer_basket_payment_features": spending.select_spending_features(
            scored_df
        ),
    }


def assemble_features(spine: DataFrame, *feature_tables: DataFrame) -> DataFrame:
    """Left join per-customer feature tables onto the customer spine. Missing features are null."""
    return reduce(
        lambda acc, df: acc.join(df, PERSON_ID, "left"), feature_tables, spine
    )
