"""Tests that the ML models beat their baselines on held-out data, avoid leakage and handle small inputs."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests import samples
from tests.comparison import assert_matches_sql
from tests.samples import line, make_sales_df
from tillroll.learning.clusters import rfm_clusters
from tillroll.learning.propensity import repurchase_propensity
from tillroll.operators import rfm
from tillroll.queries import customers, customers_sql


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_clusters_are_compact_converged_and_deterministic(spark, data_dir, configure):
    result = customers.rfm_clusters(spark, data_dir).orderBy("CustomerID").toPandas()
    log_features = np.log1p(result[["Recency", "Frequency", "Monetary"]])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(result.Cluster).mean()
    nearest_cluster = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert result.groupby("Cluster").Monetary.mean().is_monotonic_increasing
    assert (nearest_cluster == result.Cluster).mean() >= 0.95
    assert compute_inertia(result.Cluster) <= 0.8 * compute_inertia(
        pd.qcut(result.Monetary.rank(), 5, labels=False)
    )

    configure("spark.sql.shuffle.partitions", "7")
    assert (
        customers.rfm_clusters(spark, data_dir)
        .orderBy("CustomerID")
        .toPandas()
        .equals(result)
    )


@pytest.mark.parametrize(
    ("prices", "clusters"),
    [
        ([5], [1]),
        ([5, 5], [1, 1]),
        ([7, 90, 5], [2, 3, 1]),
        ([90, 5, 90, 5], [2, 1, 2, 1]),
    ],
)
def test_customers_with_identical_features_share_a_cluster(spark, prices, clusters):
    lines = [line(price=price, customer=n) for n, price in enumerate(prices, start=1)]
    scores_df = rfm.customer_segments(make_sales_df(spark, lines))
    assert [
        row.Cluster for row in sorted(rfm_clusters(scores_df).collect())
    ] == clusters


def test_propensity_beats_recency_and_constant_baselines(spark, data_dir):
    result_df = customers.repurchase_propensity(spark, data_dir)
    assert_matches_sql(
        result_df.drop("Probability"), customers_sql.REPURCHASE_OUTCOMES_SQL, data_dir
    )
    preds = result_df.toPandas()
    assert preds.Probability.between(0, 1).all()
    assert area_under_curve(preds.Probability, preds.Repurchased) > area_under_curve(
        -preds.Recency, preds.Repurchased
    )
    assert (
        (preds.Probability - preds.Repurchased) ** 2
    ).mean() < preds.Repurchased.var(ddof=0)


def test_propensity_returns_valid_probability_without_training_data(spark):
    (pred,) = repurchase_propensity(
        make_sales_df(spark, [line(1, at="2011-01-01"), line(2, at="2011-04-01")])
    ).collect()
    assert pred[:4] == (1, 0, 1, True) and 0 < pred.Probability < 1


def test_propensity_handles_perfect_separation(spark):
    repeat_sales = [
        line(month, at=f"2011-{month:02}-01", customer=n)
        for n in range(1, 60)
        for month in range(1, 13)
    ]
    one_time_sales = [line(at="2011-01-01", customer=n) for n in range(100, 160)]
    preds = repurchase_propensity(
        make_sales_df(spark, repeat_sales + one_time_sales)
    ).collect()
    assert (
        all(abs(row.Probability - row.Repurchased) < 0.1 for row in preds)
        and len(preds) == 119
    )


def test_propensity_recovers_known_rate_with_constant_features(spark):
    def make_sales(customer_ids: range, days_ago: int) -> list:
        return [
            line(
                days_ago,
                at=datetime(2011, 12, 1) - timedelta(days=days_ago),
                customer=n,
            )
            for n in customer_ids
        ]

    # Every training row has one order. 300 customers had a 30-day recency at the start of a period; 50 repurchased.
    lapsed = make_sales(range(1, 101), 300)
    train = make_sales(range(101, 301), 210)
    holdout = make_sales(range(301, 311), 120)
    repeats = make_sales(range(101, 151), 100) + make_sales(range(1, 2), 0)
    preds = repurchase_propensity(
        make_sales_df(spark, lapsed + train + holdout + repeats)
    ).where("CustomerID > 300")
    assert [row.Probability for row in preds.collect()] == pytest.approx(
        [50 / 300] * 10, abs=0.01
    )


def test_propensity_is_high_when_all_labels_are_positive(spark):
    lines = [
        line(month, at=f"2011-{month:02}-01", customer=n)
        for n in range(1, 2001)
        for month in range(1, 13)
    ]
    assert (
        min(
            row.Probability
            for row in repurchase_propensity(make_sales_df(spark, lines)).collect()
        )
        > 0.9
    )


@pytest.mark.parametrize(
    ("days", "shape"),
    [(40, 1000), (130, 1000), (40, 1)],
    ids=["short", "longer", "uneven"],
)
def test_propensity_extrapolates_constant_rates_from_short_history_to_full_horizon(
    spark, days, shape
):
    rng = np.random.default_rng(days)
    purchased = rng.random((9000, days + 90)) < rng.gamma(
        shape, 0.012 / shape, (9000, 1)
    )
    start_date = datetime(2011, 1, 1)
    lines = [
        line(day, at=start_date + timedelta(day), customer=n + 1)
        for n, day in np.argwhere(purchased).tolist()
    ]
    preds = repurchase_propensity(make_sales_df(spark, lines)).toPandas()
    assert preds.Probability.mean() == pytest.approx(preds.Repurchased.mean(), abs=0.08)
