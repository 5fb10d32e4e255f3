"""Lookalike modelling: find customers outside the loyal segment who are similar to its members."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from buyerlens.models.scaling import fit_scaling, log_spend, standardise
from buyerlens.operators.neighbours import nearest_neighbours
from buyerlens.sources.scratch import checkpoint
from buyerlens.tables import PERSON_ID

SIMILARITY_FEATURES = (
    "recency_days",
    "monetary",
    "avg_basket_size",
    "avg_installments",
    "credit_card_share",
    "avg_review_score",
)


def lookalike_customers(
    features: DataFrame, k: int = 5, segment: str = "loyal"
) -> DataFrame:
    """Find each ``segment`` member's ``k`` nearest neighbours in other segments by standardised ``SIMILARITY_FEATURES``."""
    customers = checkpoint(
        features.filter(isnotnull(PERSON_ID))
        .withColumn("monetary", log_spend())
        .select(
            col(PERSON_ID).alias("id"),
            (col("rfm_segment") == segment).alias("is_seed"),
            *SIMILARITY_FEATURES
        )
    )
    points = standardise(
        customers,
        checkpoint(fit_scaling(customers, SIMILARITY_FEATURES)),
        SIMILARITY_FEATURES,
    )
    matches = nearest_neighbours(
        points.filter("is_seed"), points.filter("NOT is_seed"), SIMILARITY_FEATURES, k
    )
    return matches.select("id", "rank", "neighbour", "distance").toDF(
        PERSON_ID, "match_rank", "lookalike_id", "distance"
    )
