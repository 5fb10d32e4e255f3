"""Streaming jobs for review features, low-score alerts and review reminders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    isnotnull,
    sequence,
    to_date,
)

from buyerlens.features.reviews import (
    REVIEW_FEATURES,
    REVIEW_TOTALS,
    is_low_score,
    review_aggregates,
    review_totals,
)
from buyerlens.functions.columns import named
from buyerlens.functions.money import ratio
from buyerlens.operators.cleaning import drop_null_keys, filter_valid_rows
from buyerlens.operators.dedup import select_rows_to_upsert
from buyerlens.operators.joins import lookup_join, global_aggregate, union_all
from buyerlens.streaming.job import (
    StreamJob,
    compute_running_totals,
    deduplicate_stream,
)
from buyerlens.tables import (
    ANSWERED_AT,
    DELIVERED_AT,
    REVIEW_MESSAGE,
    ORDERS,
    PERSON_ID,
    REVIEWS,
    STATE,
)

_NARROW_REVIEWS_SPEC = REVIEWS.narrowed(REVIEW_MESSAGE)


class ReviewFeatures(StreamJob):
    """Maintain each person's review features, retracting a stored review's totals when a duplicate supersedes it."""

    def __init__(self, spark: SparkSession, output: str, valid_orders: DataFrame):
        super().__init__(spark, output)
        self.owners = self.fixed(valid_orders.select("order_id", PERSON_ID), "order_id")
        self.reviews = self.table("reviews", REVIEWS.key, _NARROW_REVIEWS_SPEC.schema)
        column_types = dict.fromkeys(REVIEW_FEATURES, "double") | dict.fromkeys(
            REVIEW_TOTALS, "bigint"
        )
        schema = ", ".join(
            [f"{PERSON_ID} string", *map(" ".join, column_types.items())]
        )
        self.features = self.table("review_features", [PERSON_ID], schema)

    def prepare(self, raw_reviews: DataFrame) -> DataFrame:
        return filter_valid_rows(
            raw_reviews.select(*_NARROW_REVIEWS_SPEC.columns), _NARROW_REVIEWS_SPEC
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.staged(batch_df)
        key_cols = self.reviews.key
        existing_df = self.staged(
            self.reviews.lookup(batch_df.select(key_cols), before_batch=batch_id),
            "before",
        )
        upserted_df = self.reviews.upsert(
            select_rows_to_upsert(existing_df, batch_df, key_cols), batch=batch_id
        )
        superseded_totals = review_totals(
            existing_df.join(upserted_df, key_cols, "left_semi")
        )
        retractions = superseded_totals.withColumns(
            {name: -col(name) for name in REVIEW_TOTALS}
        )
        order_deltas = review_totals(upserted_df).unionByName(retractions)

        sums = {name: F.sum(name) for name in REVIEW_TOTALS}
        person_lookup = self.owners.lookup(upserted_df.select("order_id"))
        deltas = self.staged(
            order_deltas.join(person_lookup, "order_id")
            .groupBy(PERSON_ID)
            .agg(*named(sums)),
            "deltas",
        )
        features = (
            compute_running_totals(self.features, deltas, batch_id)
            .groupBy(PERSON_ID)
            .agg(*named(sums | review_aggregates()))
        )
        self.features.upsert(features, batch=batch_id)

    def result(self) -> DataFrame:
        return self.features.read().select(PERSON_ID, *REVIEW_FEATURES)


class LowScoreAlerts(StreamJob):
    """Flag sliding windows in which a state's review count and low-score ratio both reach their thresholds.

    A window starts every midnight. Duplicate reviews count once; a changed score or answer timestamp counts again.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        valid_orders: DataFrame,
        window_days: int = 7,
        min_reviews: int = 10,
        min_low_score_ratio: float = 0.25,
    ):
        super().__init__(spark, output)
        self.states = self.fixed(
            drop_null_keys(valid_orders, [STATE]).select("order_id", STATE), "order_id"
        )
        self.window_days = window_days
        self.is_alert = (col("review_count") >= min_reviews) & (
            col("low_score_ratio") >= min_low_score_ratio
        )
        counts_schema = (
            f"{STATE} string, window_start date, review_count bigint, low_count bigint"
        )
        self.windows = self.table("windows", [STATE, "window_start"], counts_schema)
        self.alerts = self.table(
            "alerts",
            [STATE, "window_start"],
            f"{counts_schema}, low_score_ratio double",
        )

    def prepare(self, raw_reviews: DataFrame) -> DataFrame:
        key_cols = [*REVIEWS.key, "review_score", ANSWERED_AT]
        return deduplicate_stream(
            drop_null_keys(
                filter_valid_rows(raw_reviews, REVIEWS), [ANSWERED_AT]
            ).select(key_cols),
            key_cols,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.staged(batch_df)
        daily_counts = (
            lookup_join(
                batch_df, self.states.lookup(batch_df.select("order_id")), "order_id"
            )
            .groupBy(STATE, to_date(ANSWERED_AT).alias("day"))
            .agg(
                count("*").alias("review_count"),
                count_if(is_low_score()).alias("low_count"),
            )
        )
        window_starts = explode(sequence(date_sub("day", self.window_days - 1), "day"))
        deltas = self.staged(
            daily_counts.withColumn("window_start", window_starts).drop("day"), "deltas"
        )
        updated_windows = self.windows.upsert(
            compute_running_totals(self.windows, deltas, batch_id), batch=batch_id
        )
        window_metrics = updated_windows.withColumn(
            "low_score_ratio", ratio("low_count", "review_count")
        )
        self.alerts.upsert(window_metrics, delete_where=~self.is_alert, batch=batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class ReviewReminders(StreamJob):
    """Track orders not reviewed within ``grace_period`` of delivery. Event time is the latest answer timestamp seen.

    A delivery stays in ``pending`` until event time passes its due time, then moves to ``reminders``.
    A review answered by the due time removes it from either table, however late the record arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        grace_period: timedelta = timedelta(days=14),
    ):
        super().__init__(spark, output)
        self.patience = grace_period
        self.answers = self.table(
            "answers",
            ["order_id"],
            "order_id string, earliest timestamp, latest timestamp",
        )
        key_cols = ["order_id", "delivered_at"]
        schema = "order_id string, delivered_at timestamp, due_at timestamp"
        self.pending = self.table("pending", key_cols, schema)
        self.reminders = self.table("reminders", key_cols, schema)

    def prepare(self, raw_orders: DataFrame, raw_reviews: DataFrame) -> DataFrame:
        is_delivered = (col("order_status") == "delivered") & isnotnull(DELIVERED_AT)
        deliveries = (
            filter_valid_rows(raw_orders, ORDERS)
            .filter(is_delivered)
            .withColumnRenamed(DELIVERED_AT, "delivered_at")
        )
        answered_reviews = filter_valid_rows(raw_reviews, REVIEWS).filter(
            isnotnull(ANSWERED_AT)
        )
        return union_all(
            [
                deliveries.select("order_id", "delivered_at"),
                answered_reviews.select("order_id", ANSWERED_AT),
            ]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.staged(batch_df)
        answer_ranges = self._record_answers(batch_df, batch_id)
        max_event_time = global_aggregate(answer_ranges, F.max("latest"))

        affected_order_ids = batch_df.select("order_id")
        deliveries = batch_df.filter(isnotnull("delivered_at")).withColumn(
            "due_at", col("delivered_at") + self.patience
        )
        candidates = union_all(
            [
                deliveries.drop(ANSWERED_AT),
                self.pending.read(batch_id).filter(col("due_at") < max_event_time),
                self.pending.lookup(affected_order_ids, batch_id),
                self.reminders.lookup(affected_order_ids, batch_id),
            ]
        )
        status_flags = {
            "answered": (col("earliest") <= col("due_at")).eqNullSafe(True),
            "is_due": (col("due_at") < max_event_time).eqNullSafe(True),
        }
        joined_df = lookup_join(
            candidates.distinct(), answer_ranges, "order_id", "left"
        )
        flagged_df = self.staged(joined_df.withColumns(status_flags), "judged")
        self.pending.upsert(
            flagged_df, delete_where=expr("answered OR is_due"), batch=batch_id
        )
        self.reminders.upsert(
            flagged_df.filter("is_due"), delete_where=col("answered"), batch=batch_id
        )

    def _record_answers(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return the answer time range of each order in the batch. A null ``order_id`` holds the global range."""
        new_ranges = batch_df.rollup("order_id").agg(
            F.min(ANSWERED_AT).alias("earliest"), F.max(ANSWERED_AT).alias("latest")
        )
        all_ranges = self.answers.lookup(
            new_ranges.select("order_id"), batch_id
        ).unionByName(new_ranges)
        merged_ranges = all_ranges.groupBy("order_id").agg(
            F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
        )
        return self.answers.upsert(merged_ranges, batch=batch_id)

    def result(self) -> DataFrame:
        return self.reminders.read()
