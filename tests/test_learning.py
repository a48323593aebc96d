"""Evaluate the ML models against simple baselines, using holdout data from after the training cutoff."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice, pairwise

import numpy as np
import pytest

from tillhouse.extract import MODEL_FIELDS, NOW, Extract
from tillhouse.learning.lifetime_value import lifetime_value_forecast
from tillhouse.learning.queries import TRAINING_CUTOFF
from tillhouse.learning.recommendations import recommend_products
from tillhouse.learning.repeat_purchase import repeat_purchase_scores
from tillhouse.learning.segments import FEATURES, rfm_clusters

HORIZON = NOW - TRAINING_CUTOFF


@pytest.fixture(scope="module")
def models(spark, samples):
    return Extract(spark, str(samples / "sf0.1")).models(MODEL_FIELDS)


def test_rfm_clusters_have_lower_inertia_than_score_quintiles(models):
    customers = rfm_clusters(models["analytics_customer_summary"]).toArrow().to_pandas()
    points = customers[list(FEATURES)].to_numpy()
    points, labels = (points - points.mean(0)) / points.std(
        0
    ), customers.cluster_id.to_numpy()

    def compute_inertia(groups) -> float:
        return sum(((group - group.mean(0)) ** 2).sum() for group in groups)

    clusters = [points[labels == cluster_id] for cluster_id in range(5)]
    quintiles = np.array_split(points[np.argsort(points @ [-1, 1, 1])], 5)
    assert compute_inertia(clusters) < 0.9 * compute_inertia(quintiles)
    nearest_centroids = np.argmin(
        [((points - group.mean(0)) ** 2).sum(1) for group in clusters], axis=0
    )
    assert (nearest_centroids == labels).mean() > 0.95


def test_repeat_purchase_scores_match_recency_auc_and_are_calibrated(models):
    buyers = (
        repeat_purchase_scores(models["stg_events"], TRAINING_CUTOFF, HORIZON)
        .toArrow()
        .to_pandas()
    )
    labels = buyers.ordered_again

    def compute_auc(scores) -> float:
        return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()

    assert compute_auc(buyers.score) > compute_auc(buyers.last_ordered_at) - 0.03
    assert ((buyers.score - labels) ** 2).mean() < labels.var(ddof=0)


def test_recommendations_have_more_hits_than_best_seller_baseline(models):
    order_items_df = models["analytics_order_items"]
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, ordered_at in (
        order_items_df.select("customer_id", "product_id", "ordered_at")
        .dropna()
        .collect()
    ):
        (train if ordered_at < TRAINING_CUTOFF else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        product in holdout[customer]
        for customer, purchased in train.items()
        for product in islice(
            (product for product in best_sellers if product not in purchased), 10
        )
    )

    recommendations = recommend_products(
        models["fct_orders"], models["fct_order_items"], TRAINING_CUTOFF
    ).collect()
    assert (
        sum(row.product_id in holdout[row.customer_id] for row in recommendations)
        > baseline_hits
    )


def test_revenue_forecast_outperforms_run_rate_baseline(models):
    orders = models["fct_orders"].select("customer_id", "ordered_at", "revenue")
    forecasts = (
        lifetime_value_forecast(orders, TRAINING_CUTOFF.date(), HORIZON)
        .toArrow()
        .to_pandas()
    )
    forecast = forecasts.set_index("customer_id").revenue_in_horizon
    orders = orders.toArrow().to_pandas()

    def sum_revenue(start, duration: timedelta):
        period_orders = orders[
            orders.ordered_at.between(start, start + duration, inclusive="left")
        ]
        return (
            period_orders.groupby("customer_id")
            .revenue.sum()
            .reindex(forecast.index, fill_value=0)
        )

    actual, run_rate = (
        sum_revenue(TRAINING_CUTOFF, HORIZON),
        sum_revenue(TRAINING_CUTOFF - 3 * HORIZON, 3 * HORIZON) / 3,
    )
    assert forecast["cust_guest"] == pytest.approx(actual["cust_guest"], rel=0.25)
    forecast, actual, run_rate = (
        series.drop("cust_guest") for series in (forecast, actual, run_rate)
    )
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.25)
    assert ((forecast - actual) ** 2).mean() < min(
        ((run_rate - actual) ** 2).mean(), actual.var(ddof=0)
    )


def test_forecast_changes_smoothly_with_order_count(spark, models):
    orders_df = models["fct_orders"].select("customer_id", "ordered_at", "revenue")
    bursts_df = spark.range(5, 80).selectExpr("id", "explode(sequence(1, id))")
    bursts_df = bursts_df.selectExpr(
        "concat('burst ', id)", "timestamp_ntz'2026-02-28 12:00'", "double(50)"
    )
    forecasts_df = lifetime_value_forecast(
        orders_df.union(bursts_df), date(2026, 3, 1)
    ).where("customer_id LIKE 'burst %'")
    predicted_orders = [
        row.orders_in_horizon for row in forecasts_df.orderBy("past_orders").collect()
    ]
    assert all(
        1 / 2 < current / previous < 2
        for previous, current in pairwise(predicted_orders)
    )
    assert all(
        1 < current / previous < 1.1
        for previous, current in pairwise(predicted_orders[25:])
    )


def test_forecast_matches_observed_rate_for_customer_outside_rate_grid(spark):
    frequent_orders_df = spark.range(365 * 24 * 60).selectExpr(
        "'guest' AS customer_id",
        "timestamp_ntz'2025-03-01' + id * INTERVAL 1 MINUTE AS ordered_at",
        "1d AS revenue",
    )
    forecast = lifetime_value_forecast(
        frequent_orders_df, date(2026, 3, 1), timedelta(days=1)
    ).first()
    assert forecast.orders_in_horizon == pytest.approx(24 * 60, rel=0.1)
