"""Check that the models beat their baselines on holdout data and that none of it leaks into training."""

import shutil
from collections import Counter, defaultdict
from itertools import islice, product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from buyerlens.exports import Exports
from buyerlens.models import anomalies, clusters, comments, queries, recommendations
from buyerlens.tables import REVIEW_MESSAGE, PERSON_ID, REVIEWS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_data_folder,
    rows,
    fetch_sql_rows,
    table,
)

LATEST_ORDER_DATE_SQL = "(SELECT max(order_date) FROM purchases)"


@pytest.fixture(scope="module")
def folder():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def db(folder):
    return connect_duckdb(folder)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def read_quality_metrics(output_dir: Path) -> dict[str, tuple]:
    return {
        metric: (model, baseline)
        for metric, model, baseline in pd.read_parquet(
            output_dir / "quality"
        ).to_numpy()
    }


def copy_exports_with_override(
    folder: str, target_dir: Path, table_name: str, query: str
) -> str:
    """Copy the exports, replacing one table with the result of a SQL query, and return the new path."""
    target_dir.mkdir()
    for file in Path(folder).glob("raw_*.parquet"):
        if file.stem != table_name:
            shutil.copyfile(file, target_dir / file.name)
    connect_duckdb(folder).sql(f"COPY ({query}) TO '{target_dir / table_name}.parquet'")
    return str(target_dir)


@pytest.fixture(scope="module")
def other_future(folder, db, tmp_path_factory):
    """Copy the exports for leakage checks, dropping orders placed 2 to 21 days before the latest order date."""
    [(latest_date,)] = fetch_sql_rows(db, f"SELECT {LATEST_ORDER_DATE_SQL}")
    age_expr = (
        f"DATE '{latest_date}' - try_cast(order_purchase_timestamp AS TIMESTAMP)::DATE"
    )
    query = f"""
        FROM raw_orders
        QUALIFY NOT bool_and(coalesce({age_expr} BETWEEN 2 AND 21, false)) OVER (PARTITION BY trim(order_id))"""
    return copy_exports_with_override(
        folder, tmp_path_factory.mktemp("future") / "exports", "raw_orders", query
    )


def test_repeat_purchase(spark, folder, other_future, db, tmp_path):
    result = queries.repeat_purchase_model(spark, folder, str(tmp_path))
    labels_query = f"""
        SELECT {PERSON_ID}, max(order_date) > {LATEST_ORDER_DATE_SQL} - 180
        FROM purchases GROUP BY 1 HAVING min(order_date) <= {LATEST_ORDER_DATE_SQL} - 180"""
    assert_same_rows(result.drop("probability"), fetch_sql_rows(db, labels_query))

    pdf = result.toPandas()
    auc = area_under_roc(pdf.bought_again, pdf.probability)
    assert auc >= 0.75 and read_quality_metrics(tmp_path)[
        "area_under_roc"
    ] == pytest.approx((auc, 0.5), abs=0.002)
    assert ((pdf.probability - pdf.bought_again) ** 2).mean() < pdf.bought_again.var(
        ddof=0
    )

    perturbed_result = queries.repeat_purchase_model(spark, other_future)
    assert dict(rows(perturbed_result.drop("bought_again"))) == pytest.approx(
        dict(rows(result.drop("bought_again"))), abs=1e-9
    )


def test_customer_value(spark, folder, other_future, db, tmp_path):
    result = queries.customer_value_model(spark, folder, str(tmp_path))
    query = f"""
        SELECT {PERSON_ID}, sum(if(age < 180, paid, 0))::DOUBLE, sum(if(age BETWEEN 180 AND 359, paid, 0))::DOUBLE
        FROM (SELECT *, {LATEST_ORDER_DATE_SQL} - order_date AS age FROM purchases) GROUP BY 1 HAVING max(age) >= 180"""
    spend = fetch_sql_rows(db, query)
    assert_same_rows(result.drop("predicted_spend"), [row[:2] for row in spend])

    pdf = result.toPandas()
    mae = (pdf.predicted_spend - pdf.actual_spend).abs().mean()
    baseline_mae = np.mean(
        [abs(actual_spend - prior_spend) for _, actual_spend, prior_spend in spend]
    )
    assert mae < baseline_mae and read_quality_metrics(tmp_path)[
        "mean_absolute_error"
    ] == pytest.approx((mae, baseline_mae))
    assert (
        pdf.nlargest(len(pdf) // 10, "predicted_spend").actual_spend.sum()
        >= 0.4 * pdf.actual_spend.sum()
    )
    assert (
        0.5 <= pdf.predicted_spend.sum() / pdf.actual_spend.sum() <= 2
        and (pdf.predicted_spend >= 0).all()
    )

    perturbed_result = queries.customer_value_model(spark, other_future)
    assert dict(rows(perturbed_result.drop("actual_spend"))) == pytest.approx(
        dict(rows(result.drop("actual_spend")))
    )


def test_revenue_forecast(spark, folder, other_future, db, tmp_path):
    result = queries.revenue_forecast(spark, folder, str(tmp_path))
    query = f"""
        SELECT customer_state, order_date, order_date - ({LATEST_ORDER_DATE_SQL} - 28), sum(paid)::DOUBLE
        FROM purchases GROUP BY ALL"""
    revenue = {
        (state, horizon): value
        for state, _, horizon, value in fetch_sql_rows(db, query)
    }
    states = {state for state, horizon in revenue if state is not None and horizon <= 0}
    pdf = result.toPandas().assign(
        ahead=lambda df: df.forecast_date.rank(method="dense").astype(int)
    )
    actuals = [
        (state, horizon, revenue.get((state, horizon), 0.0))
        for state in states
        for horizon in range(1, 29)
    ]
    assert_same_rows(
        pdf[["customer_state", "ahead", "actual_revenue"]].itertuples(index=False),
        actuals,
    )

    error = (pdf.predicted_revenue - pdf.actual_revenue).abs().sum()
    baseline_error = sum(
        abs(value - revenue.get((state, (horizon - 1) % 7 - 6), 0))
        for state, horizon, value in actuals
    )
    assert error <= 0.95 * baseline_error and read_quality_metrics(tmp_path)[
        "total_absolute_error"
    ] == pytest.approx((error, baseline_error))
    assert_same_rows(
        queries.revenue_forecast(spark, other_future).drop("actual_revenue"),
        result.drop("actual_revenue"),
    )


def test_delivery_time(spark, folder, other_future, db, tmp_path):
    result = queries.delivery_time_model(spark, folder, str(tmp_path))
    orders_query = """
        SELECT *, max(order_purchase_timestamp::DATE) OVER () - 90 AS cutoff,
               (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS took
        FROM valid_order_details"""
    holdout_query = f"SELECT order_id, if(took >= 0, took, NULL) FROM ({orders_query}) WHERE order_purchase_timestamp::DATE > cutoff"
    assert_same_rows(result.drop("predicted_days"), fetch_sql_rows(db, holdout_query))

    [(median,)] = fetch_sql_rows(
        db,
        f"SELECT median(took) FROM ({orders_query}) WHERE took >= 0 AND order_delivered_customer_date::DATE <= cutoff",
    )
    pdf = result.toPandas()
    assert (pdf.predicted_days - pdf.actual_days).abs().mean() <= 0.85 * (
        median - pdf.actual_days
    ).abs().mean()

    predictions, perturbed_predictions = (
        dict(rows(df.drop("actual_days")))
        for df in (result, queries.delivery_time_model(spark, other_future))
    )
    assert 0 < len(perturbed_predictions) < len(
        predictions
    ) and perturbed_predictions == pytest.approx(
        {order: predictions[order] for order in perturbed_predictions}
    )


def test_recommendations(spark, folder, db, tmp_path):
    recs_by_person = defaultdict(dict)
    for person, rank, product_id in rows(
        queries.product_recommendations(spark, folder, str(tmp_path))
    ):
        recs_by_person[person][rank] = product_id
    query = f"""
        SELECT {PERSON_ID}, product_id, min(order_date) <= {LATEST_ORDER_DATE_SQL} - 180
        FROM purchases JOIN basket_contents USING (order_id) GROUP BY 1, 2"""
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for person, product_id, is_train in fetch_sql_rows(db, query):
        (train_items if is_train else holdout_items)[person].add(product_id)
    buyer_counts = Counter(
        product_id for products in train_items.values() for product_id in products
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )

    assert recs_by_person.keys() == train_items.keys()
    for person, recs in recs_by_person.items():
        assert (
            sorted(recs) == list(range(1, 11))
            and len(set(recs.values()) & buyer_counts.keys() - train_items[person])
            == 10
        )
    eval_customers = holdout_items.keys() & train_items.keys()
    hit_rate = np.mean(
        [
            bool(holdout_items[person] & set(recs_by_person[person].values()))
            for person in eval_customers
        ]
    )
    baseline_hit_rate = np.mean(
        [
            bool(
                holdout_items[p]
                & set(
                    islice(
                        (x for x in popularity_ranking if x not in train_items[p]), 10
                    )
                )
            )
            for p in eval_customers
        ]
    )
    assert hit_rate >= 1.3 * baseline_hit_rate and read_quality_metrics(tmp_path)[
        "hit_rate"
    ] == pytest.approx((hit_rate, baseline_hit_rate))


def test_recommends_all_remaining_products_when_few_are_unpurchased(spark):
    history = [("collector", f"p{n:04}") for n in range(5000)] + [
        ("other", product_id) for product_id in ("p0000", "x", "y")
    ]
    history = table(spark, f"{PERSON_ID} string, product_id string", history)
    product_groups = table(
        spark,
        "product_id string, taste string",
        [("p0000", "t"), ("p4999", "t"), ("y", "t")],
    )
    assert rows(recommendations.recommend(history, product_groups, count=3)) == [
        ("collector", 1, "y"),
        ("collector", 2, "x"),
        ("other", 1, "p4999"),
        ("other", 2, "p0001"),
        ("other", 3, "p0002"),
    ]


def test_sentiment(spark, folder, db, tmp_path):
    result = queries.review_sentiment_model(spark, folder, str(tmp_path))
    query = f"""
        SELECT review_id, order_id,
               coalesce(max(review_creation_date::DATE) OVER () - review_creation_date::DATE < 90, true),
               review_score < 3
        FROM ingest_order_reviews WHERE {REVIEW_MESSAGE} IS NOT NULL"""
    assert_same_rows(result.drop("negative_probability"), fetch_sql_rows(db, query))
    holdout_pdf = result.where("held_out").toPandas()
    assert (
        area_under_roc(holdout_pdf.is_negative, holdout_pdf.negative_probability)
        >= 0.85
    )

    # Synthetic comments: no letters, out-of-vocabulary words, and one sentence in two Unicode normalization forms.
    texts = [
        "123 👍",
        "zzyzx qwrt",
        "a entrega não foi rápida",
        "A ENTREGA NA\u0303O FOI RA\u0301PIDA",
        "a entrega foi rápida",
    ]
    scores = dict(
        rows(
            comments.score_sentiment(
                table(spark, f"{REVIEW_MESSAGE} string", zip(texts)),
                str(tmp_path / "model"),
            )
        )
    )
    assert (
        all(0 < score < 1 for score in scores.values())
        and scores[texts[2]] == scores[texts[3]] > scores[texts[4]]
    )

    reviews = (
        Exports(spark, folder)
        .clean(REVIEWS)
        .join(result.select(*REVIEWS.key, "held_out"), list(REVIEWS.key))
    )
    flipped_reviews = reviews.selectExpr(
        "* EXCEPT (review_score)",
        "if(held_out, 6 - review_score, review_score) AS review_score",
    )
    perturbed_result = comments.review_sentiment_model(
        flipped_reviews, str(tmp_path / "blind")
    )
    assert [
        row[-1] for row in rows(perturbed_result.drop("is_negative"))
    ] == pytest.approx([row[-1] for row in rows(result.drop("is_negative"))], abs=1e-9)


def test_topics_separate_comments_with_different_vocabularies(spark, tmp_path):
    # Synthetic comments, each sampled from one of two vocabularies, plus one with no words.
    rng = np.random.default_rng(5)
    vocabularies = [
        "entrega atraso correio prazo frete remessa".split(),
        "tecido costura botão cor tamanho material".split(),
    ]
    records = [
        (
            f"r{n}",
            "o",
            1 + 4 * (n % 2),
            " ".join(rng.choice(vocabularies[n % 2], 5)),
            None,
        )
        for n in range(300)
    ]
    schema = f"review_id string, order_id string, review_score int, {REVIEW_MESSAGE} string, review_creation_date timestamp"
    pdf = comments.review_topics(
        table(spark, schema, [*records, ("none", "o", 3, "!!!", None)]),
        str(tmp_path),
        topics=2,
    ).toPandas()

    assert pdf[pdf.topic_id.isna()].review_id.tolist() == ["none"]
    pdf = pdf.dropna()
    assert (
        sorted(pdf.groupby(["topic_id", "is_negative"]).size()) == [150, 150]
        and pdf.topic_id.nunique() == 2
    )
    assert np.allclose(np.stack(pdf.topic_mix).sum(axis=1), 1)
    most_negative_topic = (
        pd.read_parquet(tmp_path / "topics").nlargest(1, "negative_share").iloc[0]
    )
    assert (
        set(most_negative_topic.topic_terms.split()[:6]) == set(vocabularies[0])
        and most_negative_topic.negative_share > 0.9
    )


def test_rare_complaint_is_assigned_a_topic_with_large_vocabulary(spark, tmp_path):
    # Synthetic comments: 40,000 terms that occur six times each, and one rarer term that occurs five times.
    vocabulary = [
        "x" + "".join(letters)
        for letters in islice(product("bcdfghjklmnpqrs", repeat=4), 40_000)
    ]
    texts = [" ".join(vocabulary[start::400]) for start in range(400)] * 6 + [
        "quebrado"
    ] * 5
    schema = f"review_id string, order_id string, review_score int, {REVIEW_MESSAGE} string, review_creation_date timestamp"
    reviews = table(
        spark, schema, [(f"r{n}", "o", 1, text, None) for n, text in enumerate(texts)]
    )
    assert (
        comments.review_topics(reviews, str(tmp_path), topics=2)
        .where("topic_id IS NULL")
        .isEmpty()
    )


def test_most_negative_topic_in_sample_is_delivery(spark, folder, tmp_path):
    pdf = queries.review_topics(spark, folder, str(tmp_path)).toPandas()
    most_negative_topic = (
        pd.read_parquet(tmp_path / "topics").nlargest(1, "negative_share").iloc[0]
    )
    assert pdf.topic_id.notna().mean() > 0.9 and {"entrega", "atrasou"} <= set(
        most_negative_topic.topic_terms.split()
    )


def test_highest_frequency_customers_in_sample_are_flagged(spark, folder, db):
    top_customers_query = f"SELECT {PERSON_ID} FROM customer_rfm WHERE {PERSON_ID} IS NOT NULL ORDER BY frequency DESC LIMIT 3"
    flagged_df = (
        queries.customer_anomalies(spark, folder).where("flagged").select(PERSON_ID)
    )
    assert set(fetch_sql_rows(db, top_customers_query)) <= set(rows(flagged_df))


def standardise_features(records: list[tuple]) -> pd.DataFrame:
    pdf = pd.DataFrame(records).set_index(0).astype(float)
    return ((pdf - pdf.mean()) / pdf.std(ddof=0)).fillna(0)


def test_clusters(spark, folder, db, tmp_path):
    query = f"""
        SELECT {PERSON_ID}, recency_days, ln(frequency), ln(1 + greatest(monetary, 0))
        FROM customer_rfm WHERE {PERSON_ID} IS NOT NULL AND recency_days IS NOT NULL"""
    points = standardise_features(fetch_sql_rows(db, query)).sort_index()
    pdf = (
        queries.customer_clusters(spark, folder, str(tmp_path))
        .toPandas()
        .set_index(PERSON_ID)
        .sort_index()
    )
    assert pdf.index.equals(points.index) and set(pdf.cluster_id) == set(range(5))

    distances = np.linalg.norm(
        points.to_numpy()[:, None] - points.groupby(pdf.cluster_id).mean().to_numpy(),
        axis=2,
    )
    assert np.allclose(distances[np.arange(len(pdf)), pdf.cluster_id], pdf.distance)
    assert (distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.98
    assert (pdf.distance**2).sum() <= 0.35 * (points.to_numpy() ** 2).sum()

    new_customer = table(
        spark,
        f"{PERSON_ID} string, recency_days long, frequency long, monetary double",
        [("new", 3, 1, -5.0)],
    )
    assert clusters.assign_clusters(
        new_customer, str(tmp_path)
    ).first().cluster_id in range(5)


def test_clustering_uses_exact_weighted_points_for_large_inputs(spark):
    points = spark.range(9000).selectExpr(
        "id div 3 * 0.02 AS recency", "0d AS log_frequency", "0d AS log_spend"
    )
    assert rows(clusters._weighted_points(points).groupBy("count").count()) == [
        (3, 3000)
    ]


def test_five_distinct_points_produce_five_clusters(spark, tmp_path):
    customers = [
        (f"u{n}", recency, 1, 10.0)
        for n, recency in enumerate([0] * 500 + [1, 2, 3, 700])
    ]
    customers = table(
        spark,
        f"{PERSON_ID} string, recency_days long, frequency long, monetary double",
        customers,
    )
    result = clusters.customer_clusters(customers, str(tmp_path)).toPandas()
    assert set(result.cluster_id) == set(range(5)) and np.allclose(result.distance, 0)


def test_lookalikes_are_exact_nearest_neighbours(spark, folder, db):
    query = f"""
        SELECT {PERSON_ID}, recency_days, ln(1 + greatest(monetary, 0)), avg_basket_size, avg_installments,
               credit_card_share, avg_review_score, rfm_segment = 'loyal'
        FROM customer_360 WHERE {PERSON_ID} IS NOT NULL"""
    customers = fetch_sql_rows(db, query)
    points = standardise_features([row[:-1] for row in customers])
    is_loyal = np.array([row[-1] for row in customers])
    expected_distances = np.sort(
        np.linalg.norm(
            points[is_loyal].sort_index().to_numpy()[:, None]
            - points[~is_loyal].to_numpy(),
            axis=2,
        )
    )[:, :5]

    pdf = (
        queries.lookalike_customers(spark, folder)
        .toPandas()
        .sort_values([PERSON_ID, "match_rank"])
    )
    assert np.allclose(pdf.distance, expected_distances.ravel())
    feature_diffs = (
        points[is_loyal].loc[pdf[PERSON_ID]].to_numpy()
        - points[~is_loyal].loc[pdf.lookalike_id].to_numpy()
    )
    assert np.allclose(pdf.distance, np.linalg.norm(feature_diffs, axis=1))


def test_injected_anomalies_are_flagged_with_expected_signal(spark):
    # Synthetic customers: typical ones, plus three that are each an outlier on a single feature.
    default_features = dict(
        frequency=1,
        monetary=50,
        avg_basket_size=2,
        voucher_share=0,
        freight_to_price_ratio=None,
        low_score_ratio=0,
        review_count=1,
    )
    outliers = {
        "many_orders": {"frequency": 400},
        "voucher_use": {"voucher_share": 1},
        "net_refunds": {"monetary": -900},
    }
    customers = [
        (f"u{n}", *(default_features | {"monetary": 50 + n % 7}).values())
        for n in range(400)
    ]
    customers += [
        (name, *(default_features | overrides).values())
        for name, overrides in outliers.items()
    ]
    features = table(
        spark,
        ", ".join(
            [f"{PERSON_ID} string", *(f"{name} double" for name in default_features)]
        ),
        customers,
    )
    flagged_df = (
        anomalies.customer_anomalies(features)
        .where("flagged")
        .select(PERSON_ID, "main_signal")
    )
    assert_same_rows(flagged_df, zip(outliers, outliers))


def test_recommendations_train_on_numeric_ids_and_break_ties_by_product_id(
    spark, tmp_path, monkeypatch
):
    purchases = [("A", "p9"), ("B", "p10"), ("C", "p2")]
    orders = [(person, person, pd.Timestamp("2023-01-01")) for person, _ in purchases]
    orders = table(
        spark,
        f"order_id string, {PERSON_ID} string, order_purchase_timestamp timestamp",
        orders,
    )
    training_dtypes = []
    monkeypatch.setattr(
        recommendations,
        "learn_tastes",
        lambda history, **_: training_dtypes.extend(history.dtypes),
    )
    items = table(spark, "order_id string, product_id string", purchases)
    recs = rows(
        recommendations.product_recommendations(
            orders, items, str(tmp_path), held_out_days=0
        )
    )
    assert [product_id for *_, product_id in recs] == [
        "p10",
        "p2",
        "p2",
        "p9",
        "p10",
        "p9",
    ]
    assert training_dtypes == [(PERSON_ID, "bigint"), ("product_id", "bigint")]
