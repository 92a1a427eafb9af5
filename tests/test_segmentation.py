"""Test k-means against an independent best-of-ten reference, and the resulting segments."""

import numpy as np
import pytest

from cartlens.operators import kmeans
from cartlens.operators.frames import literal_table
from cartlens.operators.kmeans import fit_kmeans
from cartlens.plans import segmentation
from cartlens.queries import models
from cartlens.sources.scratch import stage
from tests.comparison import assert_rows, collect_rows

Z_SCORE_COLUMNS = ["recency_z", "frequency_z", "monetary_z"]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids) ** 2).sum(axis=2)


def compute_reference_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost from ten runs of k-means++ and Lloyd's algorithm on all points."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            min_sq_dists = squared_distances(points, centroids).min(axis=1)
            centroids = np.r_[
                centroids, rng.choice(points, 1, p=min_sq_dists / min_sq_dists.sum())
            ]
        for _ in range(100):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == i].mean(axis=0) for i in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def features(request, spark):
    return stage(models.rfm_features(spark, request.getfixturevalue(request.param)))


@pytest.fixture(scope="module")
def segments(features):
    return segmentation.assign_kmeans_segments(features)


def test_recovers_well_separated_clusters(spark):
    centroids = np.array([[-2.0, 0.0], [0.0, 2.0], [2.0, -1.0]])
    noise = np.random.default_rng(3).normal(0, 0.1, (1000, 2))
    points = np.repeat(centroids, [900, 90, 10], axis=0) + noise
    clustering = fit_kmeans(
        literal_table(spark, points, "x double, y double"), ["x", "y"], [3]
    )[3]
    assert clustering.sizes.tolist() == [900, 90, 10]
    assert clustering.centres == pytest.approx(centroids, abs=0.1)


def test_k_is_limited_by_exact_distinct_point_count(spark):
    points_df = literal_table(spark, [(0.0,), (0.0,), (1e-4,), (3.0,)], "x double")
    clusterings = fit_kmeans(points_df, ["x"], [2, 3, 4])
    assert {k: clustering.sizes.tolist() for k, clustering in clusterings.items()} == {
        2: [3, 1],
        3: [2, 1, 1],
    }
    assert fit_kmeans(points_df.limit(0), ["x"], [2]) == {}


def test_converges_from_poor_initialization_with_empty_cluster(spark, monkeypatch):
    points_df = literal_table(
        spark, [(x,) for x in (0.0, 0.2, 5.0, 5.2, 9.0)], "x double"
    )
    monkeypatch.setattr(
        kmeans, "_starts", lambda *_: [np.array([[0.0], [0.3], [99.0]])]
    )
    assert fit_kmeans(points_df, ["x"], [3])[3].centres.ravel() == pytest.approx(
        [0.1, 5.1, 9]
    )


def test_over_relaxation_reduces_iterations_without_increasing_cost(spark, monkeypatch):
    points_df = spark.range(1000).selectExpr("id / 250 AS x")
    measure_clusters = kmeans._measure_clusters

    def compute_cost_history(max_step_size: float) -> list[float]:
        history = []

        def measure_clusters_spy(*args):
            history.append(measure_clusters(*args))
            return history[-1]

        monkeypatch.setattr(kmeans, "_measure_clusters", measure_clusters_spy)
        monkeypatch.setattr(kmeans, "_LONGEST_STRIDE", max_step_size)
        centroids = fit_kmeans(points_df, ["x"], [3])[3].centres.ravel()
        assert centroids == pytest.approx([2 / 3, 2, 10 / 3], abs=0.03)
        return [clustering.costs.sum() for [clustering] in history]

    monkeypatch.setattr(kmeans, "_starts", lambda *_: [np.array([[0.0], [0.1], [0.2]])])
    costs = compute_cost_history(kmeans._LONGEST_STRIDE)
    baseline_costs = compute_cost_history(1)
    assert costs == sorted(costs, reverse=True) and len(costs) < 0.7 * len(
        baseline_costs
    )


def test_initial_centroids_are_sampled_from_all_points(spark):
    points_df = spark.range(50_000).selectExpr("if(id = 777, 900, id / 50000) AS x")
    initializations = kmeans._starts(points_df, ["x"], {2}, starts=10, seed=42)
    assert len({centroids[0, 0] for centroids in initializations}) == 10
    assert all(centroids[1, 0] == 900 for centroids in initializations)


def test_segments_converge_near_reference_cost(features, segments):
    customers_pdf = segments.join(
        features.drop(*segmentation.RFM), "customer_unique_id"
    ).toPandas()
    assert len(customers_pdf) == features.where("recency IS NOT NULL").count()
    points = customers_pdf[Z_SCORE_COLUMNS].to_numpy()
    labels = customers_pdf.customer_segment.to_numpy()
    means = customers_pdf.groupby("customer_segment")[Z_SCORE_COLUMNS].mean()
    assert list(means.index) == [0, 1, 2, 3] and means.recency_z.is_monotonic_increasing

    distances = squared_distances(points, means.to_numpy())
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[
        np.arange(len(points)), labels
    ].sum() <= 1.05 * compute_reference_kmeans_cost(points, 4)


def test_segments_are_independent_of_partitioning(features, segments):
    assert_rows(
        segmentation.assign_kmeans_segments(features.repartition(5)),
        collect_rows(segments),
    )


def test_cluster_profile_and_names_match_segments(segments):
    customers_pdf = segmentation.label_customer_segments(segments).toPandas()
    groups = customers_pdf.groupby("customer_segment")
    profile_pdf = (
        segmentation.build_cluster_profile(segments)
        .toPandas()
        .sort_values("customer_segment")
    )
    assert profile_pdf.customers.tolist() == groups.size().tolist()
    assert set(profile_pdf.total_customers) == {len(customers_pdf)}
    for column in segmentation.RFM:
        expected = pytest.approx(groups[column].mean().tolist(), abs=0.005)
        assert profile_pdf[f"avg_{column}"].tolist() == expected
    assert (groups.segment_name.nunique() == 1).all()
    assert (
        customers_pdf.campaign == customers_pdf.segment_name.map(segmentation.CAMPAIGNS)
    ).all()


def test_sweep_is_consistent_and_cost_never_increases_with_k(features):
    points = features.toPandas().dropna()[Z_SCORE_COLUMNS].to_numpy()
    sweep_pdf = segmentation.sweep_cluster_counts(features).toPandas()
    assert sweep_pdf.groupby("k").cost.sum().is_monotonic_decreasing
    assert sweep_pdf.groupby("k").size().to_dict() == {k: k for k in range(1, 7)}
    for k, clusters in sweep_pdf.sort_values("cluster_number").groupby("k"):
        centroids = clusters[Z_SCORE_COLUMNS].to_numpy()
        distances = squared_distances(points, centroids)
        labels = distances.argmin(axis=1)
        means = np.array([points[labels == i].mean(axis=0) for i in range(k)])
        assert clusters.recency_z.is_monotonic_increasing
        assert clusters.customers.tolist() == np.bincount(labels).tolist()
        assert clusters.cost.tolist() == pytest.approx(
            np.bincount(labels, distances.min(axis=1))
        )
        assert np.linalg.norm(means - centroids, axis=1).max() <= 0.01
        assert clusters.cost.sum() <= 1.1 * compute_reference_kmeans_cost(points, k)


def test_segment_names_are_assigned_from_rfm_means(spark):
    # Customer count, then mean recency, frequency and spend. Overall means are 238, 1.1 and 262.
    expected_names = {
        (300, 60, 1.0, 200): segmentation.NEW,
        (10, 90, 8.0, 3000): segmentation.LOYAL,
        (5, 250, 1.4, 9000): segmentation.BIG_TICKET,
        (300, 150, 1.0, 200): segmentation.OCCASIONAL,
        (200, 400, 1.0, 150): segmentation.AT_RISK,
        (185, 500, 1.0, 200): segmentation.AT_RISK,
    }
    schema = (
        "customers long, avg_recency double, avg_frequency double, avg_monetary double"
    )
    result_df = segmentation.with_segment_names(
        literal_table(spark, expected_names, schema)
    )
    assert_rows(
        result_df.drop("campaign"),
        [(*profile, name) for profile, name in expected_names.items()],
    )
