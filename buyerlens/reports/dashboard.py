"""Customer dashboard metrics, computed from the feature table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc, grouping, row_number

from buyerlens.functions.money import (
    Amount,
    amounts_as_doubles,
    exact,
    ratio,
    rounded_ratio,
)
from buyerlens.operators.cleaning import drop_null_keys
from buyerlens.operators.joins import global_aggregate
from buyerlens.operators.ranking import top_per_group
from buyerlens.sources.scratch import checkpoint
from buyerlens.tables import PERSON_ID, STATE


def kpi_summary(features: DataFrame) -> DataFrame:
    """Return one row with customer count, total revenue and mean review score, weighting customers equally."""
    return features.agg(
        count("*").alias("total_customers"),
        Amount.of("monetary").sum().double(2).alias("total_revenue"),
        rounded_ratio(
            F.sum(exact("avg_review_score")), count("avg_review_score"), 2
        ).alias("avg_review_score"),
    )


def _state_totals(features: DataFrame) -> DataFrame:
    revenue = Amount.of("monetary").sum()
    return features.groupBy(STATE).agg(
        count("*").alias("customer_count"), *revenue.named("revenue")
    )


def revenue_by_state(features: DataFrame) -> DataFrame:
    """Return customer count and revenue per state.

    A customer's total spend is attributed to the state of their latest order.
    """
    return amounts_as_doubles(_state_totals(features))


def top_states(features: DataFrame, top_n: int = 1) -> DataFrame:
    """Return the top states by revenue and their share of total revenue. The total includes unknown states."""
    state_totals = checkpoint(_state_totals(features))
    sort_order = [desc("revenue"), asc(STATE)]
    return (
        amounts_as_doubles(drop_null_keys(state_totals, [STATE]))
        .orderBy(sort_order)
        .limit(top_n)
        .select(
            row_number()
            .over(Window.orderBy(sort_order))
            .cast("long")
            .alias("state_rank"),
            STATE,
            col("revenue").cast("double"),
            ratio(
                "revenue",
                global_aggregate(state_totals, Amount.at("revenue").sum().double()),
            ).alias("revenue_share"),
        )
    )


def dashboard_cube(features: DataFrame) -> DataFrame:
    """Compute the dashboard metrics for every combination of state and segment filters."""
    metrics = [
        count("*").alias("customer_count"),
        F.sum("frequency").alias("order_count"),
        Amount.at("spend").sum().double().alias("revenue"),
        avg((col("frequency") >= 2).cast("int")).alias("repeat_ratio"),
        avg("avg_review_score").alias("avg_review_score"),
    ]
    grouping_flags = [
        (grouping(STATE) == 1).alias("all_states"),
        (grouping("rfm_segment") == 1).alias("all_segments"),
    ]
    with_spend = features.withColumns(Amount.of("monetary").columns("spend"))
    cube = with_spend.cube(STATE, "rfm_segment").agg(*grouping_flags, *metrics)
    return cube.selectExpr(
        "all_states", "all_segments", "* EXCEPT (all_states, all_segments)"
    )


def winback_audience(features: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` at-risk, high-value customers by spend in each state."""
    at_risk = drop_null_keys(features, [PERSON_ID, STATE]).filter(
        col("rfm_segment") == "at_risk_high_value"
    )
    top_spenders = top_per_group(
        at_risk,
        [STATE],
        [desc("monetary"), asc(PERSON_ID)],
        top_n,
        rank_as="state_rank",
    )
    return top_spenders.select(
        STATE,
        "state_rank",
        PERSON_ID,
        "customer_city",
        "customer_zip_code_prefix",
        "monetary",
        "recency_days",
    )
