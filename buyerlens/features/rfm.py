"""Recency, frequency and monetary (RFM) measures, scores and segmentation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, to_date, unix_date

from buyerlens.features.staging import stg_orders
from buyerlens.functions.columns import all_of, first_match, named
from buyerlens.functions.dates import calendar_days
from buyerlens.functions.money import Amount, amount_columns
from buyerlens.operators.joins import join_group_aggregates
from buyerlens.operators.ranking import with_approximate_ntiles, with_ntiles
from buyerlens.sources.scratch import checkpoint, scratch_table
from buyerlens.tables import PERSON_ID, PURCHASED_AT

SCORE_BUCKETS = 4
TOP_FREQUENCY_SCORE = 3

# Minimum scores for each segment. A customer is assigned to the first matching segment.
SEGMENT_RULES = {
    "loyal": {"r_score": 3, "f_score": 2},
    "new_high_value": {"r_score": 3, "m_score": 3},
    "recent": {"r_score": 3},
    "at_risk_high_value": {"m_score": 3},
}
DEFAULT_SEGMENT = "lapsed"
SEGMENTS = (*SEGMENT_RULES, DEFAULT_SEGMENT)

VALUE_COLUMNS = ("payment_count", *amount_columns("order_value"))
MEASURES = ("frequency", "monetary", "first_order_ts", "last_order_ts")
SCORES = ("r_score", "f_score", "m_score", "rfm_segment")
RFM_COLUMNS = (PERSON_ID, *MEASURES, "recency_days", *SCORES)


def order_value(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order into ``payment_count`` and ``order_value``, the exact sum paid."""
    total_paid = Amount.of("payment_value").sum()
    return payments.groupBy("order_id").agg(
        count("*").alias("payment_count"), *total_paid.named("order_value")
    )


def attach_order_value(orders: DataFrame, order_values: DataFrame) -> DataFrame:
    """Left join orders to the output of ``order_value``, filling in zeros for unpaid orders."""
    joined = orders.join(order_values, "order_id", "left")
    return joined.withColumns(
        {name: coalesce(name, lit(0)) for name in ("payment_count", "order_value")}
    )


def valued_orders(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return valid orders with their order value.

    Freshly cleaned orders are still partitioned by order ID, so joining payments before
    customers saves a shuffle.
    """
    return stg_orders(
        attach_order_value(orders, order_value(payments)),
        customers,
        extra=VALUE_COLUMNS,
    )


def measure_aggregates() -> dict[str, Column]:
    """Return the RFM measures as aggregate expressions. They assume one input row per order."""
    return {
        "frequency": count("*"),
        "monetary": Amount.at("order_value").total().double(2),
        "first_order_ts": F.min(PURCHASED_AT),
        "last_order_ts": F.max(PURCHASED_AT),
    }


def rfm_measures(orders: DataFrame) -> DataFrame:
    """Aggregate ``valued_orders`` into each customer's order count, spend, and first and last purchase time."""
    return orders.groupBy(PERSON_ID).agg(*named(measure_aggregates()))


def reference_time(df: DataFrame, timestamp_column: str = PURCHASED_AT) -> DataFrame:
    """Return one row with ``ref_ts``, the latest purchase time. Using it keeps recency independent of the run date."""
    return df.agg(F.max(timestamp_column).alias("ref_ts"))


def attach_reference_time(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Add ``ref_ts`` from ``reference_time`` to every row."""
    return join_group_aggregates(df, reference)


def recency_days(df: DataFrame) -> DataFrame:
    """Add the calendar days from ``last_order_ts`` to ``ref_ts``."""
    return df.withColumn("recency_days", calendar_days("last_order_ts", "ref_ts"))


def with_recency(measures: DataFrame) -> DataFrame:
    """Add ``recency_days``, relative to the latest purchase across all customers in ``measures``."""
    reference = reference_time(measures, "last_order_ts")
    return recency_days(attach_reference_time(measures, reference)).drop("ref_ts")


def _score_sort_keys() -> dict[str, Column]:
    """Return the ascending sort key for each quantile score. A null purchase time ranks as the most recent."""
    last_order_day = unix_date(to_date("last_order_ts"))
    return {
        "r_score": coalesce(last_order_day, lit(float("inf"))),
        "m_score": col("monetary"),
    }


def recency_score(df: DataFrame, num_buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Add ``r_score`` as an ntile, highest for the most recent buyers. Ties are broken by person ID."""
    return with_ntiles(
        df, {"r_score": _score_sort_keys()["r_score"]}, PERSON_ID, num_buckets
    )


def monetary_score(df: DataFrame, num_buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Add ``m_score`` as an ntile, highest for the biggest spenders. Ties are broken by person ID."""
    return with_ntiles(
        df, {"m_score": _score_sort_keys()["m_score"]}, PERSON_ID, num_buckets
    )


def quantile_scores(
    df: DataFrame, num_buckets: int = SCORE_BUCKETS, group: Sequence[str] = ()
) -> DataFrame:
    """Add ``r_score`` and ``m_score`` within each ``group``, computing both in the same passes."""
    return with_ntiles(df, _score_sort_keys(), PERSON_ID, num_buckets, group)


def frequency_score(df: DataFrame) -> DataFrame:
    """Add ``f_score``, the capped order count. Most customers buy once, so quantiles would be uninformative."""
    return df.withColumn("f_score", least("frequency", lit(TOP_FREQUENCY_SCORE)))


def rfm_segment(
    df: DataFrame,
    rules: Mapping[str, Mapping[str, int]] = SEGMENT_RULES,
    default: str = DEFAULT_SEGMENT,
) -> DataFrame:
    """Add ``rfm_segment``, the first segment in ``rules`` whose minimum scores the customer meets."""
    conditions = {
        segment: all_of(
            col(score) >= min_score for score, min_score in min_scores.items()
        )
        for segment, min_scores in rules.items()
    }
    return df.withColumn("rfm_segment", first_match(conditions, default))


def add_rfm_scores(measures: DataFrame) -> DataFrame:
    """Add recency, the three scores and the segment to a table that has the RFM measures of all customers."""
    # Materialize the input: the quartile passes need only three columns of a potentially wide table.
    measures = scratch_table(measures)
    scored = attach_reference_time(
        quantile_scores(measures), reference_time(measures, "last_order_ts")
    )
    return rfm_segment(frequency_score(recency_days(scored))).drop("ref_ts")


def customer_rfm(orders: DataFrame) -> DataFrame:
    """Compute RFM measures, scores and segment per customer from ``valued_orders``. Null person IDs form one row."""
    return add_rfm_scores(rfm_measures(orders)).select(*RFM_COLUMNS)


def approx_rfm_scores(
    measures: DataFrame, num_buckets: int = SCORE_BUCKETS
) -> DataFrame:
    """Compute scores and segments from approximate quantiles, without a sort. Equal values always get equal scores."""
    scored = with_approximate_ntiles(
        with_recency(checkpoint(measures)), _score_sort_keys(), num_buckets
    )
    return rfm_segment(frequency_score(scored)).select(
        PERSON_ID, "recency_days", "frequency", "monetary", *SCORES
    )
