"""Helpers for time-based holdout splits and model evaluation metrics."""

import logging
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from buyerlens.sources.parquet import parquet_sink
from buyerlens.sources.summaries import create_summary_df
from buyerlens.tables import PURCHASED_AT

log = logging.getLogger(__name__)


def cutoff_date(orders: DataFrame, held_out_days: int) -> date:
    """Return the last training date. With no purchases there is nothing to split, so count back from today."""
    (latest_date,) = orders.agg(F.max(to_date(PURCHASED_AT))).first()
    return (latest_date or date.today()) - timedelta(days=held_out_days)


def area_under_roc(
    scored: DataFrame, label_column: str, score_column: str
) -> float | None:
    """Return the ROC AUC, or None unless both classes are present."""
    if scored.select(label_column).distinct().count() < 2:
        return None
    predictions = scored.select(
        col(label_column).cast("double").alias("label"),
        col(score_column).alias("rawPrediction"),
    )
    return BinaryClassificationEvaluator().evaluate(predictions)


def report_quality(
    spark: SparkSession,
    output: str,
    metrics: Mapping[str, tuple[float | None, float | None]],
) -> None:
    """Log each metric's model and baseline values, and write them to ``output/quality``."""
    rows = [
        (name, *(None if value is None else float(value) for value in values))
        for name, values in metrics.items()
    ]
    for row in rows:
        log.info("%s: model %s, baseline %s", *row)
    parquet_sink(
        create_summary_df(spark, rows, "measure string, model double, baseline double"),
        f"{output}/quality",
    )
