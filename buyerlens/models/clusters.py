"""K-means clustering of customers on RFM features, as an alternative to the rule-based segments."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    ln,
    sqrt,
    struct,
    transform,
)

from buyerlens.models.scaling import fit_scaling, log_spend, standardise
from buyerlens.operators.cleaning import drop_null_keys
from buyerlens.operators.joins import global_aggregate
from buyerlens.session import in_parallel
from buyerlens.sources.parquet import read_parquet, parquet_sink
from buyerlens.sources.scratch import checkpoint
from buyerlens.sources.summaries import create_summary_df
from buyerlens.tables import PERSON_ID

FEATURE_COLUMNS = ("recency", "log_frequency", "log_spend")


def _clustering_features(customers: DataFrame) -> DataFrame:
    valid_customers = drop_null_keys(customers, [PERSON_ID, "recency_days"])
    return valid_customers.select(
        PERSON_ID, "recency_days", ln("frequency"), log_spend()
    ).toDF(PERSON_ID, *FEATURE_COLUMNS)


def _distance(centroid: Column) -> Column:
    return sqrt(
        sum(
            (col(feature) - centroid[index]) ** 2
            for index, feature in enumerate(FEATURE_COLUMNS)
        )
    )


def _weighted_points(points: DataFrame) -> DataFrame:
    """Deduplicate points into ``features`` vectors, each weighted by its ``count`` of customers."""
    point_counts = points.groupBy(*FEATURE_COLUMNS).count()
    return checkpoint(
        point_counts.select(
            array_to_vector(array(*FEATURE_COLUMNS)).alias("features"), "count"
        )
    )


def fit_clusters(
    customers: DataFrame, model_path: str, num_clusters: int = 5, num_runs: int = 4
) -> None:
    """Fit k-means and save the ``scaling`` and ``centres`` tables under ``model_path``.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` random initialisations is kept.
    """
    points = _clustering_features(customers)
    scaling = parquet_sink(
        fit_scaling(points, FEATURE_COLUMNS), f"{model_path}/scaling"
    )
    train_df = _weighted_points(standardise(points, scaling, FEATURE_COLUMNS))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            weightCol="count",
            initSteps=4,
            maxIter=100,
            tol=1e-3,
            seed=seed,
        ).fit(train_df)

    centroids = []
    if not train_df.isEmpty():
        best_model = min(
            in_parallel(customers.sparkSession, fit_kmeans, range(num_runs)),
            key=lambda model: model.summary.trainingCost,
        )
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    centroids_df = create_summary_df(
        customers.sparkSession,
        enumerate(centroids),
        "cluster_id bigint, centre array<double>",
    )
    parquet_sink(centroids_df, f"{model_path}/centres")


def assign_clusters(customers: DataFrame, model_path: str) -> DataFrame:
    """Return standardised features and the nearest saved centroid's ``cluster_id`` for new or existing customers."""
    scaling, centroids = (
        read_parquet(customers.sparkSession, f"{model_path}/{name}")
        for name in ("scaling", "centres")
    )
    nearest = array_min(
        transform(
            "centres",
            lambda cluster: struct(
                _distance(cluster.centre), cluster.cluster_id.alias("id")
            ),
        )
    )
    return (
        standardise(_clustering_features(customers), scaling, FEATURE_COLUMNS)
        .withColumn(
            "centres",
            global_aggregate(centroids, collect_list(struct("cluster_id", "centre"))),
        )
        .select(PERSON_ID, *FEATURE_COLUMNS, nearest["id"].alias("cluster_id"))
    )


def customer_clusters(
    customers: DataFrame, model_path: str, num_clusters: int = 5
) -> DataFrame:
    """Fit and save the model, then return each customer's cluster and distance from the cluster mean."""
    fit_clusters(customers, model_path, num_clusters)
    assignments = checkpoint(assign_clusters(customers, model_path))
    cluster_means = assignments.groupBy("cluster_id").agg(
        array(*map(avg, FEATURE_COLUMNS)).alias("mean")
    )
    return assignments.join(broadcast(cluster_means), "cluster_id").select(
        PERSON_ID, "cluster_id", _distance(col("mean")).alias("distance")
    )
