"""Tests for model accuracy against baselines, label leakage, and sparse or empty inputs."""

from collections import Counter, defaultdict
from datetime import date
from math import ceil

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import TODAY, create_df, collect_sorted_tuples
from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.models import forecast, queries, recommendations
from tillhouse.models.risk import RiskModel
from tillhouse.models.segments import assign_segments, fit_segments
from tillhouse.plans.mart import LiveMart

CUTOFF = date(2024, 1, 1)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def assert_beats_group_rates(
    history, scored, group_col: str, probability_col: str
) -> None:
    """Assert that the model has a lower holdout log loss than smoothed per-group label rates.

    ``history`` contains every row with its ``label``; rows not in ``scored`` are the training set.
    """
    merged = history.merge(scored[[scored.columns[0], probability_col]], how="left")
    train = merged[merged[probability_col].isna()]
    holdout = merged.dropna(subset=probability_col)
    stats = (
        train.groupby(group_col)
        .label.agg(["sum", "count"])
        .reindex(holdout[group_col])
        .fillna(0)
    )
    baseline = (
        (stats["sum"] + 20 * train.label.mean()) / (stats["count"] + 20)
    ).to_numpy()

    def log_loss(probabilities):
        return -np.log(np.where(holdout.label, probabilities, 1 - probabilities)).mean()

    assert train.order_date.max() < CUTOFF <= holdout.order_date.min()
    assert scored[probability_col].between(0, 1, inclusive="neither").all()
    assert log_loss(holdout[probability_col]) < log_loss(baseline)


def test_return_risk_beats_product_return_rate_baseline(spark, data_dir):
    lines = LiveMart.open(spark, data_dir, TODAY).sold_lines()
    lines = lines.withColumnRenamed("is_returned", "label")
    scored = queries.return_risk_model(spark, data_dir).toPandas()
    assert_beats_group_rates(
        lines.toPandas(), scored, "product_id", "return_probability"
    )


def test_late_shipment_risk_beats_store_late_rate_baseline(spark, data_dir):
    orders = LiveMart.open(spark, data_dir, TODAY).orders()
    resolved_orders = orders.where("shipment_status IN ('LATE', 'DELIVERED')")
    history = resolved_orders.selectExpr(
        "*", "shipment_status = 'LATE' AS label"
    ).toPandas()
    scored = queries.late_shipment_model(spark, data_dir).toPandas()
    assert_beats_group_rates(history, scored, "store_id", "late_probability")


def test_holdout_labels_do_not_leak_into_predictions(spark, warehouse):
    model = RiskModel("toy", "id", "bad", groups=("shop",), measures=("x",))

    def score_holdout(holdout_label: bool) -> dict[int, float]:
        labels = [i % 3 == 0 for i in range(300)] + [holdout_label] * 20
        rows = [
            (i, label, [1, 2, 3, None][i % 4], i % 6) for i, label in enumerate(labels)
        ]
        df = create_df(spark, "id bigint, bad boolean, shop bigint, x int", rows)
        scored = model.fit_and_score(df, col("id") < 300, warehouse)
        return dict(collect_sorted_tuples(scored, "id", "probability"))

    assert score_holdout(True) == pytest.approx(score_holdout(False))


@pytest.mark.parametrize("n_rows", [2, 12])
def test_risk_model_learns_from_small_training_set(spark, warehouse, n_rows):
    model = RiskModel("toy", "id", "bad", groups=("shop",), measures=("x",))
    rows = [(i, i % 2 == 1, 1, i % 2) for i in range(n_rows + 2)]
    df = create_df(spark, "id bigint, bad boolean, shop bigint, x int", rows)
    scored = model.fit_and_score(df, col("id") < n_rows, warehouse)
    (_, prob_without_x), (_, prob_with_x) = collect_sorted_tuples(
        scored, "x", "probability"
    )
    assert 0 < prob_without_x < prob_with_x < 1


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    result = queries.store_revenue_forecast(spark, data_dir).toPandas()
    actual = result.actual_net.astype(float)
    last_year = result.last_year_net.astype(float)
    assert set(result.groupby("store_id").month_start.nunique()) == {8}
    assert (result.forecast_net - actual).abs().sum() < (last_year - actual).abs().sum()


def test_forecast_extrapolates_trend_and_seasonality(spark):
    def compute_revenue(store: int, month: int) -> float:
        return store * (1000 + 10 * month) * (2 if month % 12 == 2 else 1)

    history = [
        (store, month, compute_revenue(store, month))
        for store in (1, 3)
        for month in range(-36, 0)
    ]
    predictions = forecast.forecast_store_revenue(
        create_df(spark, "store_id bigint, month int, net double", history), 4
    )
    expected = [compute_revenue(store, month) for store in (1, 3) for month in range(4)]
    assert [row[2] for row in collect_sorted_tuples(predictions)] == pytest.approx(
        expected, rel=0.02
    )


def test_segments_have_lower_inertia_than_spend_quintiles(spark, data_dir):
    segmented = queries.customer_value_clusters(spark, data_dir)
    customers = segmented.sort("payment_total", "customer_id").toPandas()
    log_features = np.log1p(
        customers[["recency_days", "order_count", "payment_total"]]
        .astype(float)
        .to_numpy()
    )
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )

    def squared_distances(labels):
        centroids = np.array(
            [scaled_features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)

    indices = np.arange(len(customers))
    cluster_ids = customers.cluster_id.to_numpy()
    quintiles = indices * 5 // len(customers)
    assert set(cluster_ids) == set(range(5))
    assert (squared_distances(cluster_ids).argmin(axis=1) == cluster_ids).mean() >= 0.98
    assert (
        squared_distances(cluster_ids)[indices, cluster_ids].sum()
        < squared_distances(quintiles)[indices, quintiles].sum()
    )


def test_identical_customers_form_one_segment(spark, warehouse):
    features = create_df(
        spark, "recency_days int, order_count int, payment_total int", [(0, 1, 0)] * 3
    )
    with warehouse.transaction() as txn:
        fit_segments(txn, features, 5)
    assert (
        collect_sorted_tuples(
            assign_segments(warehouse.snapshot(), features), "cluster_id"
        )
        == [(0,)] * 3
    )


def test_recommendations_match_brute_force_scoring(spark, awkward_dir):
    mart = LiveMart.open(spark, awkward_dir, TODAY)
    categories = dict(
        collect_sorted_tuples(mart.clean(PRODUCTS), "product_id", "category_id")
    )
    popularity = dict.fromkeys(categories, 1)
    purchased = defaultdict(set)
    unreturned = defaultdict(set)
    for line in mart.sold_lines().where(col("product_id").isin(*categories)).collect():
        purchased[line.customer_id].add(line.product_id)
        if not line.is_returned:
            unreturned[line.customer_id].add(line.product_id)
            half_lives = (
                TODAY - line.order_date
            ).days / recommendations.POPULARITY_HALF_LIFE_DAYS
            popularity[line.product_id] += ceil(
                recommendations.POINTS_PER_SALE * 0.5**half_lives
            )

    def compute_score(customer: int, product: int) -> float:
        same_category = {
            other for other in categories if categories[other] == categories[product]
        }
        category_popularity = sum(popularity[p] for p in same_category)
        prior = recommendations.PRIOR_PRODUCTS
        affinity = len(
            unreturned[customer] & same_category
        ) + prior * category_popularity / sum(popularity.values())
        return round(
            affinity
            / (len(unreturned[customer]) + prior)
            * popularity[product]
            / category_popularity,
            12,
        )

    recommended = defaultdict(list)
    for customer, _, product, score in collect_sorted_tuples(
        recommendations.recommend_products(mart, offers=3)
    ):
        assert score == pytest.approx(compute_score(customer, product), abs=1e-11)
        recommended[customer].append(product)
    for (customer,) in collect_sorted_tuples(mart.clean(CUSTOMERS), "customer_id"):
        ranking = sorted(
            (-compute_score(customer, p), p)
            for p in categories.keys() - purchased[customer]
        )
        assert recommended.pop(customer, []) == [product for _, product in ranking[:3]]
    assert not recommended


def test_recommendations_beat_best_seller_baseline(spark, data_dir):
    lines = LiveMart.open(spark, data_dir, TODAY).sold_lines().collect()
    train_pairs = {
        (line.customer_id, line.product_id)
        for line in lines
        if line.order_date < CUTOFF
    }
    holdout_pairs = {
        (line.customer_id, line.product_id) for line in lines
    } - train_pairs

    train_mart = LiveMart.open(spark, data_dir, TODAY)
    original_clean = train_mart.clean
    train_mart.clean = lambda e: (
        original_clean(e).where(col("order_date") < CUTOFF)
        if e is ORDERS
        else original_clean(e)
    )
    recommended = set(
        collect_sorted_tuples(
            recommendations.recommend_products(train_mart), "customer_id", "product_id"
        )
    )

    best_sellers = [
        product for product, _ in Counter(p for _, p in train_pairs).most_common()
    ]
    baseline = set()
    for customer in {customer for customer, _ in recommended}:
        baseline.update(
            [(customer, p) for p in best_sellers if (customer, p) not in train_pairs][
                :10
            ]
        )
    assert not recommended & train_pairs
    assert len(recommended & holdout_pairs) > len(baseline & holdout_pairs)


@pytest.mark.parametrize(
    "query",
    [
        queries.return_risk_model,
        queries.late_shipment_model,
        queries.store_revenue_forecast,
        queries.customer_value_clusters,
        queries.product_recommendations,
    ],
)
def test_models_handle_edge_cases_and_empty_input(spark, awkward_dir, empty_dir, query):
    predictions = [row[-1] for row in query(spark, awkward_dir).collect()]
    assert predictions and np.isfinite(predictions).all()
    assert query(spark, empty_dir).isEmpty()
