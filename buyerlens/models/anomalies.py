"""Anomaly detection that flags customers for manual review, such as resellers, shared accounts and voucher abusers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    ln,
    percentile_approx,
    struct,
)

from buyerlens.functions.columns import named
from buyerlens.functions.money import ratio
from buyerlens.operators.joins import lookup_join, global_aggregate
from buyerlens.operators.quantiles import ranked_histogram
from buyerlens.sources.scratch import checkpoint
from buyerlens.tables import PERSON_ID


def _signals() -> dict[str, Column]:
    """Return upper-tail anomaly signals. Shares are weighted by volume so that a single order cannot trigger a flag."""
    return {
        "many_orders": col("frequency"),
        "high_order_value": col("monetary") / col("frequency"),
        "large_baskets": col("avg_basket_size"),
        "voucher_use": col("voucher_share") * col("frequency"),
        "net_refunds": greatest(-col("monetary"), lit(0)),
        "high_freight": col("freight_to_price_ratio"),
        "many_complaints": F.round(col("low_score_ratio") * col("review_count")),
    }


def customer_anomalies(features: DataFrame, contamination: float = 0.01) -> DataFrame:
    """Compute each customer's anomaly score and most extreme signal, and flag the top ``contamination`` fraction.

    A signal's tail probability is the fraction of customers at or above its value. The score sums the
    negative log tail probabilities (ECOD; Li et al., 2022). The method is non-parametric, so one
    extreme outlier cannot distort the scale and mask the others.
    """
    signals = {name: value.cast("double") for name, value in _signals().items()}
    customers = checkpoint(
        features.filter(isnotnull(PERSON_ID)).select(PERSON_ID, *named(signals))
    )
    signal_values = customers.unpivot(PERSON_ID, list(signals), "signal", "value")
    tail_probabilities = ranked_histogram(signal_values, ["signal"], "value").select(
        "signal",
        "value",
        ratio(col("group_rows") - col("rows_below"), "group_rows").alias("tail_share"),
    )
    scores = checkpoint(
        lookup_join(signal_values, tail_probabilities, ["signal", "value"])
        .groupBy(PERSON_ID)
        .agg(
            F.sum(ln(1 / col("tail_share"))).alias("anomaly_score"),
            F.min(struct("tail_share", "signal", "value")).alias("rarest"),
        )
    )
    threshold = global_aggregate(
        scores, percentile_approx("anomaly_score", 1 - contamination)
    )
    return scores.select(
        PERSON_ID,
        "anomaly_score",
        (col("anomaly_score") > threshold).alias("flagged"),
        col("rarest.signal").alias("main_signal"),
        col("rarest.value").alias("signal_value"),
        col("rarest.tail_share").alias("signal_tail_share"),
    )
