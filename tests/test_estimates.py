"""Tests that sketch estimates and clustering results stay within their error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricloom.operators.clustering import k_means
from metricloom.operators.rfm import RFM_COLUMNS
from metricloom.plans.audience.queries import approx_active_users
from metricloom.plans.purchases.queries import approx_order_quantiles, rfm_clusters
from metricloom.runtime import create_literal_df
from tests.comparing import assert_same_rows, run_reference_sql


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_audience_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = run_reference_sql(
        data_dir,
        """
        WITH active AS (
            SELECT DISTINCT user_id, ts::DATE AS day, coalesce(os, 'unknown') AS os
            FROM app_events LEFT JOIN app_users USING (user_id) WHERE event_type <> 'ad_click' AND user_id IS NOT NULL
        )
        SELECT d.day, d.os, count(DISTINCT user_id) FILTER (a.day = d.day) AS dau,
               count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS users_7d, count(DISTINCT user_id) AS users_30d
        FROM (SELECT DISTINCT day, os FROM active WHERE day BETWEEN '2024-01-01' AND '2024-06-30') d
        JOIN active a ON a.os = d.os AND a.day BETWEEN d.day - 29 AND d.day
        GROUP BY ALL
        """,
    )
    expected = {
        (day.date(), os): counts
        for day, os, *counts in exact_counts.itertuples(index=False)
    }
    actual = {
        (day, os): counts
        for day, os, *counts in approx_active_users(spark, data_dir).collect()
    }
    assert actual == {
        key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in expected.items()
    }


def test_order_quantiles_are_within_rank_error_bound(spark, data_dir):
    orders = run_reference_sql(
        data_dir,
        "SELECT date_trunc('month', ts) AS month, amount_cents FROM purchases "
        "WHERE status = 'delivered' AND amount_cents IS NOT NULL",
    )
    amounts = {
        month.date(): group.amount_cents for month, group in orders.groupby("month")
    }
    quantiles = approx_order_quantiles(spark, data_dir).collect()
    assert {(row.month, row.percent) for row in quantiles} == {
        (month, percent) for month in amounts for percent in (25, 50, 75, 90, 99)
    }
    for month, percent, n, amount in quantiles:
        min_rank = (amounts[month] < amount).sum() + 1
        max_rank = (amounts[month] <= amount).sum()
        assert n == len(amounts[month]) and min_rank <= max_rank
        assert (
            min_rank - (0.001 * n + 1)
            <= n * percent / 100
            <= max_rank + (0.001 * n + 1)
        )


def squared_distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_inertia(points: np.ndarray, k: int) -> float:
    rng = np.random.default_rng(7)
    best_inertia = np.inf
    for _ in range(15):
        labels = (
            ((points[:, None] - rng.choice(points, k, replace=False)) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        for _ in range(40):
            labels = squared_distances_to_centroids(points, labels).argmin(axis=1)
        best_inertia = min(
            best_inertia,
            squared_distances_to_centroids(points, labels).min(axis=1).sum(),
        )
    return best_inertia


def test_rfm_clusters_converge_with_low_inertia(spark, data_dir):
    buyers = rfm_clusters(spark, data_dir).toPandas()
    expected = run_reference_sql(
        data_dir, "SELECT * FROM ($rfm_by_quarter) WHERE as_of = '2024-07-01'"
    )
    assert_same_rows(
        *(
            df[["user_id", *RFM_COLUMNS]].itertuples(index=False)
            for df in (buyers, expected)
        )
    )
    if buyers.empty:
        return
    points = np.log1p(buyers[list(RFM_COLUMNS)].clip(lower=0).to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = buyers.cluster_id.to_numpy() - 1
    distances = squared_distances_to_centroids(points, labels)
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[np.arange(len(points)), labels].sum() <= 1.1 * best_kmeans_inertia(
        points, 5
    )


@pytest.mark.parametrize(
    ("values", "clusters"),
    [
        pytest.param([3.0] * 9, 1, id="one point"),
        pytest.param([1.0, 2.0, 2.0, 9.0], 3, id="fewer points than clusters"),
        pytest.param(
            [0.0, 0.001, 0.002, 0.003, 0.004, 0.005, 1000.0],
            5,
            id="points that share a cell",
        ),
    ],
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, values, clusters):
    clustering = k_means(
        create_literal_df(spark, zip(values), "x double"),
        {"first": F.col("x"), "flat": F.lit(1.0)},
        5,
    )
    members = clustering.members.collect()
    assert {row.cluster_id for row in members} == set(range(1, clusters + 1))
    assert len(set(members)) == len(set(values))
    assert sum(row.size for row in clustering.centres.collect()) == len(values)


def test_clusters_are_independent_of_partitioning(spark):
    points = create_literal_df(
        spark,
        np.random.default_rng(8).normal(size=(2000, 2)).tolist(),
        "x double, y double",
    )
    features = {"a": F.col("x"), "b": F.col("y")}
    assert_same_rows(
        *(
            k_means(df, features, 5).members.collect()
            for df in (points, points.repartition(7))
        )
    )
