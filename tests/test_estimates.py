"""Test percentile sketches, PCA and silhouette scores against their mathematical definitions."""

import numpy as np
import pytest

from skytypes.operators.kmeans.assign import with_nearest
from skytypes.operators.kmeans.quality import compute_silhouette
from skytypes.operators.statistics import percentiles
from skytypes.plans import inventory, weather_types
from skytypes.schema import FEATURES
from tests.brute_force import (
    assign_clusters,
    read_center_set,
    close,
    squared_distances,
    standardize,
    values,
)


def assert_rank(population, estimate, percent, rank_error):
    assert np.isclose(population, estimate).any()
    assert (population < estimate - 1e-9).mean() <= percent / 100 + rank_error
    assert (population <= estimate + 1e-9).mean() >= percent / 100 - rank_error


def test_feature_percentiles(spark, data_dir):
    rows = inventory.approx_feature_quantiles(spark, data_dir).collect()
    readings = values(data_dir, columns=[*FEATURES, "station_id"])
    assert len({row[:3] for row in rows}) == len(rows) == 35 * len(set(readings[:, -1]))
    for row in rows:
        population = readings[
            readings[:, -1] == row.station_id, FEATURES.index(row.feature)
        ]
        assert row.n == len(population)
        assert_rank(population, row.estimate, row.percent, 0.002)


def test_merged_percentile_sketches_stay_within_rank_error(spark):
    df = spark.range(200_000, numPartitions=40).selectExpr(
        "0 AS g", "double(id * 7 % 200000) AS x"
    )
    for row in percentiles(df, ["x"], "g", [1, 50, 99], rank_error=0.002).collect():
        assert_rank(np.arange(200_000), row.estimate, row.percent, 0.002)


def test_cluster_radii(spark, data_dir):
    rows = weather_types.approx_cluster_radii(spark, data_dir).collect()
    labels, sq_distances = assign_clusters(
        standardize(values(data_dir)), read_center_set(data_dir, "base")
    )
    assert len(rows) == 3 * len(set(labels))
    for row in rows:
        assert row.n == (labels == row.cluster_no).sum()
        assert_rank(
            np.sqrt(sq_distances[labels == row.cluster_no]),
            row.radius,
            row.percent,
            0.0005,
        )


def test_principal_components_are_uncorrelated_and_preserve_total_variance(
    spark, data_dir
):
    rows = inventory.feature_principal_components(spark, data_dir).collect()
    components = np.array([row.loadings for row in rows])
    variances = [row.variance for row in rows]
    close(components @ components.T, np.eye(len(FEATURES)))
    close(np.cov(components @ standardize(values(data_dir)).T), np.diag(variances))
    close([row.cumulative_share for row in rows], np.cumsum(variances) / len(FEATURES))
    assert variances == sorted(variances, reverse=True)
    assert (components.max(axis=1) == np.abs(components).max(axis=1)).all()


def test_empty_input_returns_no_principal_components(spark, empty_dir):
    assert inventory.feature_principal_components(spark, empty_dir).count() == 0


def test_silhouette_matches_pairwise_definition(spark, data_dir):
    rows = weather_types.cluster_silhouette(spark, data_dir).collect()
    points = standardize(values(data_dir))
    labels, _ = assign_clusters(points, read_center_set(data_dir, "base"))
    scores = np.zeros(len(points))
    for i, distances in enumerate(squared_distances(points, points)):
        intra_cluster_distances = distances[labels == labels[i]]
        if len(intra_cluster_distances) > 1:
            a = intra_cluster_distances.sum() / (len(intra_cluster_distances) - 1)
            b = min(
                distances[labels == other].mean()
                for other in np.setdiff1d(labels, labels[i])
            )
            scores[i] = (b - a) / max(a, b)
    assert {row.cluster_no for row in rows} == set(labels)
    for row in rows:
        cluster_scores = scores[labels == row.cluster_no]
        close(row[1:], [len(cluster_scores), cluster_scores.mean(), scores.mean()])


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        ([0.0, 1.0], [(0, 2, 0.0, 0.0)]),
        ([0.1, 0.1, 0.1, 9.0], [(0, 3, 1.0, 0.75), (1, 1, 0.0, 0.75)]),
    ],
)
def test_silhouette_handles_empty_input_single_cluster_and_singletons(
    spark, vectors, expected
):
    centers = np.array([[0.0], [10.0]])
    df = spark.createDataFrame([([x],) for x in vectors], "features array<double>")
    assert (
        sorted(compute_silhouette(with_nearest(df, centers), centers).collect())
        == expected
    )
