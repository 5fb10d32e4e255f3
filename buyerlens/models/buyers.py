"""Repeat purchase and customer value models.

Both models score customers as of a cutoff one horizon before the latest purchase. To avoid data leakage,
they are trained on a snapshot taken one horizon earlier, whose labels are fully observed by the cutoff.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    ln,
    log1p,
    percentile_approx,
    signum,
    to_date,
    var_pop,
    when,
)

from buyerlens.features.reviews import review_totals
from buyerlens.features.spending import payment_totals
from buyerlens.functions.dates import calendar_days
from buyerlens.functions.money import (
    Amount,
    amount_columns,
    amounts_as_doubles,
    ratio,
    total,
)
from buyerlens.models.evaluation import area_under_roc, cutoff_date, report_quality
from buyerlens.operators.joins import join_group_aggregates, global_aggregate
from buyerlens.sources.parquet import parquet_sink
from buyerlens.sources.scratch import checkpoint
from buyerlens.sources.summaries import create_summary_df
from buyerlens.tables import ANSWERED_AT, PERSON_ID, PURCHASED_AT

HORIZON_DAYS = 180

# Decay time constant for momentum: an order's weight falls by a factor of e over this many days.
MOMENTUM_DAYS = 90

# Pseudo-count of average orders used to shrink a customer's mean order value towards the global mean.
PRIOR_ORDERS = 3


def buyer_history(
    orders: DataFrame, as_of: date, horizon_days: int, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each existing customer's history up to ``as_of``, plus their orders and spend over the next horizon.

    ``sum_columns`` lists additional order columns to sum over the history.
    """
    age, spend = col("age"), Amount.at("spend")
    daily_totals = (
        orders.groupBy(PERSON_ID, calendar_days(PURCHASED_AT, lit(as_of)).alias("age"))
        .agg(
            count("*").alias("orders"),
            *Amount.at("order_value").total().named("spend"),
            *[F.sum(name).alias(name) for name in sum_columns],
        )
        .filter(age >= -horizon_days)
    )

    def mask_future(value: Column) -> Column:
        return when(age >= 0, value)

    customers = daily_totals.groupBy(PERSON_ID).agg(
        count(mask_future(age)).alias("active_days"),
        F.min(mask_future(age)).alias("recency"),
        F.max(mask_future(age)).alias("tenure"),
        F.sum(mask_future(col("orders") * exp(-age / MOMENTUM_DAYS))).alias("momentum"),
        *[
            total(mask_future(col(name))).alias(name)
            for name in ("orders", *sum_columns)
        ],
        *spend.total(age >= 0).named("spend"),
        *spend.total(age.between(0, horizon_days - 1)).named("recent_spend"),
        total(when(age < 0, col("orders"))).alias("later_orders"),
        *spend.total(age < 0).named("later_spend"),
    )
    return amounts_as_doubles(customers.filter("active_days > 0"))


def _log_momentum() -> Column:
    return ln(col("momentum") + 1e-4)


def _recency_frequency_features() -> list[Column]:
    """Return recency and frequency features, log-scaled to limit the influence of very large accounts."""
    repeat_days = col("active_days") - 1
    recency = col("recency")
    tenure = col("tenure")
    smoothing_days = 30
    return [
        ln("active_days"),
        ln("orders"),
        log1p(tenure),
        _log_momentum(),
        signum(repeat_days),
        log1p(HORIZON_DAYS * repeat_days / (tenure + smoothing_days)),
        # Recency relative to the customer's average interval between purchases.
        log1p(recency * repeat_days / (tenure - recency + smoothing_days)),
    ]


def _fit_and_score(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: list[Column],
    label: Column,
    family: str,
    model_path: str,
) -> DataFrame:
    """Fit a GLM, save it to ``model_path``, and add the saved model's ``prediction`` to ``scoring_df``."""
    feature_array = array(*features).cast("array<double>")
    examples = train_df.select(
        feature_array.alias("inputs"),
        label.cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    # A weak prior of one negative and one positive example keeps the fit defined when there is no training data yet.
    prior_rows = [([0.0] * len(features), outcome, 0.01) for outcome in (0.0, 1.0)]
    prior = create_summary_df(train_df.sparkSession, prior_rows, examples.schema)
    examples = checkpoint(
        examples.union(prior)
        .withColumn("features", array_to_vector(col("inputs")))
        .drop("inputs")
    )

    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=0.01, maxIter=50
    )
    estimator.fit(examples).write().overwrite().save(model_path)
    saved_model = GeneralizedLinearRegressionModel.load(model_path)
    return saved_model.transform(
        scoring_df.withColumn("features", array_to_vector(feature_array))
    )


def repeat_purchase_model(
    purchases: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    output: str,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit a logistic regression and return each customer's repeat purchase label and probability as of the cutoff."""
    orders = checkpoint(
        purchases.select("order_id", PERSON_ID, PURCHASED_AT)
        .join(
            items.groupBy("order_id").agg(count("*").alias("items_in_order")),
            "order_id",
            "left",
        )
        .join(payment_totals(payments, types=()), "order_id", "left")
    )
    cutoff = cutoff_date(orders, horizon_days)

    def build_snapshot(as_of: date) -> DataFrame:
        review_stats = review_totals(reviews.filter(to_date(ANSWERED_AT) <= as_of))
        sum_columns = (
            "items_in_order",
            "installment_sum",
            "installment_plans",
            "review_count",
            "low_count",
        )
        return buyer_history(
            orders.join(review_stats, "order_id", "left"),
            as_of,
            horizon_days,
            sum_columns,
        )

    ratio_features = [
        ratio("spend", "orders"),
        ratio("items_in_order", "orders"),
        ratio("installment_sum", "installment_plans"),
        ratio("low_count", "review_count"),
    ]
    features = _recency_frequency_features() + [
        log1p(greatest(feature, lit(0))) for feature in ratio_features
    ]
    has_repurchased = col("later_orders") > 0
    train_df = build_snapshot(cutoff - timedelta(horizon_days))
    scoring_df = build_snapshot(cutoff)
    scored = _fit_and_score(
        train_df, scoring_df, features, has_repurchased, "binomial", f"{output}/model"
    )
    result = checkpoint(
        scored.select(
            PERSON_ID,
            has_repurchased.alias("bought_again"),
            col("prediction").alias("probability"),
        )
    )

    label = col("bought_again").cast("double")
    mse_scores = result.agg(
        avg((col("probability") - label) ** 2), var_pop(label)
    ).first()
    auc_scores = (area_under_roc(result, "bought_again", "probability"), 0.5)
    report_quality(
        result.sparkSession,
        output,
        {"area_under_roc": auc_scores, "mean_squared_error": mse_scores},
    )
    return result


def customer_value_model(
    purchases: DataFrame, output: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return actual and predicted spend (expected orders times order value) for each customer known at the cutoff.

    Order counts are predicted by Poisson regression. Amounts are far noisier than counts, so order value
    is estimated as the customer's own mean, shrunk towards the global mean.
    """
    orders = checkpoint(
        purchases.select(PERSON_ID, PURCHASED_AT, *amount_columns("order_value"))
    )
    cutoff = cutoff_date(orders, horizon_days)
    scoring_df = checkpoint(buyer_history(orders, cutoff, horizon_days))
    train_df = buyer_history(orders, cutoff - timedelta(horizon_days), horizon_days)
    scored = _fit_and_score(
        train_df,
        scoring_df,
        _recency_frequency_features(),
        col("later_orders"),
        "poisson",
        f"{output}/model",
    )

    global_mean = parquet_sink(
        scoring_df.agg(ratio(F.sum("spend"), F.sum("orders")).alias("typical_value")),
        f"{output}/order_value",
    )
    order_value = (col("spend") + PRIOR_ORDERS * col("typical_value")) / (
        col("orders") + PRIOR_ORDERS
    )
    result = checkpoint(
        join_group_aggregates(scored, global_mean).select(
            PERSON_ID,
            col("later_spend").alias("actual_spend"),
            (col("prediction") * greatest(order_value, lit(0))).alias(
                "predicted_spend"
            ),
            "recent_spend",
        )
    )

    def compute_metrics(prediction_column: str) -> dict[str, float | None]:
        in_top_decile = col(prediction_column) > global_aggregate(
            result, percentile_approx(prediction_column, 0.9)
        )
        actual = col("actual_spend")
        metrics = result.withColumn("top", in_top_decile).agg(
            avg(F.abs(col(prediction_column) - actual)).alias("mean_absolute_error"),
            ratio(F.sum(when(col("top"), actual)), F.sum(actual)).alias(
                "top_tenth_share"
            ),
            ratio(F.sum(prediction_column), F.sum(actual)).alias("total_to_actual"),
        )
        return metrics.first().asDict()

    model_metrics = compute_metrics("predicted_spend")
    baseline_metrics = compute_metrics("recent_spend")
    report_quality(
        result.sparkSession,
        output,
        {name: (model_metrics[name], baseline_metrics[name]) for name in model_metrics},
    )
    return result.drop("recent_spend")
