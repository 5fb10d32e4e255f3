"""Term analysis of low-scoring review comments compared with all other comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count_if,
    explode,
    isnotnull,
    ln,
)

from buyerlens.features.reviews import is_low_score
from buyerlens.functions.text import tokenize_words
from buyerlens.operators.joins import join_group_aggregates
from buyerlens.sources.scratch import checkpoint
from buyerlens.tables import REVIEW_MESSAGE

# Sentinel term added to every message to compute the totals in the same pass. Real tokens are never empty.
_ALL_MESSAGES = ""


def review_terms(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Count the low-scoring and other reviews containing each term, with the smoothed log ratio of the two rates."""
    terms = array_append(
        array_distinct(tokenize_words(col(REVIEW_MESSAGE))), _ALL_MESSAGES
    )
    counts = checkpoint(
        reviews.filter(isnotnull(REVIEW_MESSAGE))
        .select("review_score", explode(terms).alias("term"))
        .groupBy("term")
        .agg(
            count_if(is_low_score()).alias("low_count"),
            count_if(~is_low_score()).alias("other_count"),
        )
        .filter(col("low_count") + col("other_count") >= min_reviews)
    )
    is_total = col("term") == _ALL_MESSAGES
    totals = counts.filter(is_total).drop("term").toDF("low_total", "other_total")

    def smoothed_rate(prefix: str) -> Column:
        return (col(f"{prefix}_count") + 1) / (col(f"{prefix}_total") + 2)

    return join_group_aggregates(counts.filter(~is_total), totals).select(
        *counts.columns,
        ln(smoothed_rate("low") / smoothed_rate("other")).alias("log_ratio"),
    )
