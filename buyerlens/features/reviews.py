"""Review features per customer.

Reviews are pre-aggregated to totals per order. The totals are additive, so the same
feature definitions serve the mart, the feature table and the streaming job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length

from buyerlens.functions.columns import named
from buyerlens.functions.money import rounded_mean
from buyerlens.tables import LOW_SCORE_THRESHOLD, REVIEW_MESSAGE, PERSON_ID

REVIEW_TOTALS = (
    "review_count",
    "score_sum",
    "low_count",
    "comment_count",
    "comment_length_sum",
)
SCORE_FEATURES = ("review_count", "avg_review_score", "low_score_ratio")
COMMENT_FEATURES = ("comment_ratio", "avg_comment_length")
REVIEW_FEATURES = (*SCORE_FEATURES, *COMMENT_FEATURES)


def is_low_score() -> Column:
    return col("review_score") <= LOW_SCORE_THRESHOLD


def review_totals(reviews: DataFrame, group_key: str = "order_id") -> DataFrame:
    """Aggregate the ``REVIEW_TOTALS`` by ``group_key``. A review of two orders counts for both."""
    return reviews.groupBy(group_key).agg(
        count("*").alias("review_count"),
        F.sum("review_score").alias("score_sum"),
        count_if(is_low_score()).alias("low_count"),
        count(REVIEW_MESSAGE).alias("comment_count"),
        F.sum(length(REVIEW_MESSAGE)).alias("comment_length_sum"),
    )


def attach_reviews(stg_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Inner join valid orders to their reviews or review totals. Reviews of other orders are dropped."""
    return stg_orders.join(reviews, "order_id")


def review_aggregates() -> dict[str, Column]:
    """Return the review features as aggregate expressions over review totals; all are null if there are no reviews."""
    review_count, score_sum, low_count, comment_count, comment_length_sum = (
        F.sum(name) for name in REVIEW_TOTALS
    )
    return {
        "review_count": review_count,
        "avg_review_score": rounded_mean(score_sum, review_count, 2),
        "low_score_ratio": rounded_mean(low_count, review_count, 4),
        "comment_ratio": rounded_mean(comment_count, review_count, 4),
        "avg_comment_length": rounded_mean(comment_length_sum, comment_count, 1),
    }


def review_features(reviewed_orders: DataFrame) -> DataFrame:
    """Compute all review features per customer from orders with their review totals."""
    return reviewed_orders.groupBy(PERSON_ID).agg(*named(review_aggregates()))


def review_score_features(reviewed_orders: DataFrame) -> DataFrame:
    """Compute each customer's review count, mean score and share of low scores."""
    return review_features(reviewed_orders).select(PERSON_ID, *SCORE_FEATURES)


def review_comment_features(reviewed_orders: DataFrame) -> DataFrame:
    """Compute each customer's share of reviews with a comment and mean comment length in code points."""
    return review_features(reviewed_orders).select(PERSON_ID, *COMMENT_FEATURES)


def customer_review_features(stg_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the review features for each customer who reviewed a valid order."""
    return review_features(attach_reviews(stg_orders, review_totals(reviews)))
