"""Statistics, correlations and drift of the numeric features."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from buyerlens.features.store import NUMERIC_FEATURES
from buyerlens.functions.money import total
from buyerlens.operators.quantiles import exact_quantiles, ranked_histogram, value_at
from buyerlens.sources.scratch import checkpoint, scratch_table
from buyerlens.sources.summaries import create_summary_df

ALL_SEGMENTS = "all"
DRIFT_FEATURES = ("recency_days", "frequency", "monetary")

# The population stability index (PSI) takes the logarithm of bin shares, so they must be non-zero.
MIN_BIN_SHARE = 0.0001


def _unpivot_features(df: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    return df.unpivot(
        id_col,
        [col(name).cast("double").alias(name) for name in columns],
        "feature_name",
        "value",
    )


def feature_statistics(
    features: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute each feature's counts, mean, stddev, min, max and exact median, per segment and overall (``all``)."""
    group_cols = ["rfm_segment", "feature_name"]
    customers = scratch_table(features.select("rfm_segment", *columns))
    with_all_segment = customers.withColumn(
        "rfm_segment", explode(array("rfm_segment", lit(ALL_SEGMENTS)))
    )
    values = _unpivot_features(with_all_segment, "rfm_segment", columns)
    # Floating-point error from merging partial moments can give constant values a small non-zero variance.
    has_variance = (F.min("value") < F.max("value")).cast("int")
    stats = values.groupBy(group_cols).agg(
        count("value").alias("value_count"),
        count_if(isnull("value")).alias("null_count"),
        avg("value").alias("mean_value"),
        (stddev_samp("value") * has_variance).alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    medians = exact_quantiles(values, group_cols, "value", {"median_value": 0.5})
    required_groups = [(ALL_SEGMENTS, name) for name in columns]
    labels = create_summary_df(
        features.sparkSession,
        required_groups,
        "rfm_segment string, feature_name string",
    )
    stats = labels.join(stats, group_cols, "full").fillna(
        0, ["value_count", "null_count"]
    )
    return stats.join(medians, group_cols, "left").selectExpr(
        "* EXCEPT (max_value)", "max_value"
    )


def feature_correlations(
    features: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over the rows where both are non-null.

    The correlation is null if either feature is constant on those rows. Rows are exploded into a fixed set
    of column pairs and partially aggregated in the same task, so each task shuffles one row per column pair.
    """
    columns = sorted(columns)
    a, b = col("a"), col("b")
    both_not_null = a.isNotNull() & b.isNotNull()
    pairs = (
        features.select(array(*columns).cast("array<double>").alias("values"))
        .withColumn("first", explode(sequence(lit(0), lit(len(columns) - 2))))
        .select(
            "first",
            get("values", col("first")).alias("a"),
            posexplode("values").alias("second", "b"),
        )
        .filter("first < second")
        .withColumns({"a": when(both_not_null, a), "b": when(both_not_null, b)})
    )
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    correlations = pairs.groupBy("first", "second").agg(
        count(a).alias("pair_count"), when(both_vary, pearson).alias("correlation")
    )
    all_pairs = [
        (*first, *second) for first, second in combinations(enumerate(columns), 2)
    ]
    schema = "first int, feature_a string, second int, feature_b string"
    report = create_summary_df(features.sparkSession, all_pairs, schema).join(
        correlations, ["first", "second"], "left"
    )
    return report.drop("first", "second").fillna(0, "pair_count")


def feature_drift(
    snapshots: DataFrame, columns: Sequence[str] = DRIFT_FEATURES, bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index against the previous snapshot.

    Bin edges are the previous snapshot's quantiles (deciles by default).
    """
    group_cols = ["snapshot_date", "feature_name"]
    histogram = checkpoint(
        ranked_histogram(
            _unpivot_features(snapshots, "snapshot_date", columns), group_cols, "value"
        )
    )
    edges = [
        value_at(expr(f"({i} * group_rows - 1) div {bins}")) for i in range(1, bins)
    ]
    next_date = lead("snapshot_date").over(
        Window.partitionBy("feature_name").orderBy("snapshot_date")
    )
    # Emit two rows per month and feature, so the baseline's bin edges apply to both it and the next snapshot.
    comparisons = (
        histogram.groupBy(group_cols)
        .agg(array(*edges).alias("edges"))
        .select(
            "feature_name",
            "edges",
            col("snapshot_date").alias("baseline_date"),
            next_date.alias("compared_date"),
        )
        .filter(isnotnull("compared_date"))
        .withColumn("snapshot_date", explode(array("baseline_date", "compared_date")))
    )

    comparison_cols = ["compared_date", "feature_name", "baseline_date"]

    def bin_share(date_col: str) -> Column:
        row_count = total(when(col("snapshot_date") == col(date_col), col("rows")))
        return greatest(
            row_count / F.sum(row_count).over(Window.partitionBy(comparison_cols)),
            lit(MIN_BIN_SHARE),
        )

    shares = (
        histogram.join(broadcast(comparisons), group_cols)
        .withColumn("bin", size(F.filter("edges", lambda edge: edge < col("value"))))
        .groupBy(*comparison_cols, "bin")
        .agg(
            bin_share("compared_date").alias("now"),
            bin_share("baseline_date").alias("before"),
        )
    )
    drift = shares.groupBy(comparison_cols).agg(
        F.sum(expr("(now - before) * ln(now / before)")).alias("psi")
    )
    return drift.withColumnRenamed("compared_date", "snapshot_date")
