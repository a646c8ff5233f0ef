import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.mllib.clustering import KMeans, KMeansModel

from skytypes.frames import create_local_dataframe
from skytypes.functions import kernels
from skytypes.operators.kmeans import assign as assigning
from skytypes.operators.kmeans import points as point_sets
from skytypes.operators.kmeans.fit import KMeansSettings, fit, reseed_empty_clusters
from skytypes.operators.kmeans.lloyd import Run, evaluate_centers, run_lloyd
from skytypes.operators.kmeans.points import PointSet
from tests.brute_force import assign_clusters, close

RANDOM_POINTS = np.random.default_rng(0).normal(size=(2000, 3))


def frame(spark, vectors):
    return create_local_dataframe(
        spark, [(list(v),) for v in vectors], "features array<double>"
    )


def cached_points(spark, vectors, num_partitions=3):
    return PointSet.of(
        frame(spark, vectors).repartition(num_partitions), len(vectors[0])
    ).cached()


def grid_points_strategy(row_counts):
    return arrays(float, st.tuples(row_counts, st.just(3)), elements=st.integers(-2, 2))


@settings(deadline=None, database=None)
@given(
    grid_points_strategy(st.integers(1, 30)),
    grid_points_strategy(st.integers(1, 300)),
    st.sampled_from([0, 0.1, 1e9]),
)
def test_matrix_kernel_tie_breaking_matches_brute_force(points, centers, offset):
    points = points + offset
    centers = centers + offset
    assert (
        kernels.find_nearest_centers(points.T, centers)
        == assign_clusters(points, centers)[0]
    ).all()


@pytest.mark.parametrize("width", [1, 7, 300])
@pytest.mark.parametrize("scale", [1e-30, 1e-21, 1e-15, 1, 1e18, 1e19, 1e30, 1e100])
def test_float32_rounding_does_not_affect_near_ties(width, scale):
    """Check points nearly equidistant from two centers, even if float32 underflows or overflows."""
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(6, width))
    midpoints = (
        centers[rng.integers(6, size=4000)] + centers[rng.integers(6, size=4000)]
    ) / 2
    jitter = rng.normal(size=midpoints.shape) * 10 ** rng.uniform(
        -9, -3, size=(4000, 1)
    )
    points = (midpoints + jitter) * scale
    centers = centers * scale
    assert (
        kernels.find_nearest_centers(points.T, centers)
        == assign_clusters(points, centers)[0]
    ).all()


@pytest.mark.parametrize(
    "far, expected", [(False, [1 / 3] * 3), (True, [1 / 14, 4 / 14, 9 / 14])]
)
def test_sampling_matches_expected_probabilities(far, expected):
    points = np.array([[0.0, -0.0, 1.0, 2.0, 3.0, 3.0]])
    sampled_values = []
    for seed in range(3000):
        sample = np.full((1, 2), np.inf)
        kernels.update_sample(
            sample, points, np.zeros((1, 1)), kernels.generate_hash_keys([seed], 1), far
        )
        sampled_values.append(int(sample[0, 1]))
    assert np.bincount(sampled_values) / 3000 == pytest.approx([0, *expected], abs=0.03)


def test_scaler_rounding_error_does_not_change_sample():
    samples = []
    for error in (0, 1e-9):
        samples.append(np.full((200, 4), np.inf))
        keys = kernels.generate_hash_keys([1], 3)
        kernels.update_sample(
            samples[-1], RANDOM_POINTS.T + error, np.empty((0, 3)), keys, far=False
        )
    assert np.allclose(*samples)


@pytest.mark.parametrize("inline_limit", [0, 100], ids=["matrix", "inline"])
def test_matrix_and_inline_assignment_agree_on_ties_and_missing_values(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr(assigning, "MAX_INLINE_VALUES", inline_limit)
    centers = np.array([[0.0, 0.0], [2.0, 2.0], [2.0, 2.0]])
    df = frame(spark, [[1.0, 1.0], [2.0, 3.0], [None, 5.0], [math.nan, 0.5]])

    def collect_labels(**options):
        return assigning.with_nearest(df, centers, **options).drop("features").collect()

    assert collect_labels() == [(0, 2.0), (1, 1.0), (None, None), (None, None)]
    assert collect_labels(skip_missing=True) == [
        (0, 2.0),
        (1, 1.0),
        (1, 9.0),
        (0, 0.25),
    ]


@pytest.mark.parametrize("inline_limit", [0, 100], ids=["matrix", "inline"])
@pytest.mark.parametrize(
    "vector", [None, [1.0], [1.0, 2.0, 3.0]], ids=["null", "short", "long"]
)
def test_matrix_and_inline_assignment_reject_dimension_mismatch(
    spark, monkeypatch, inline_limit, vector
):
    monkeypatch.setattr(assigning, "MAX_INLINE_VALUES", inline_limit)
    df = create_local_dataframe(spark, [(vector,)], "features array<double>")
    with pytest.raises(Exception, match="every vector must have 2 values"):
        assigning.with_nearest(df, np.zeros((1, 2))).collect()


@pytest.mark.parametrize(
    "unmerged_limit", [0, 10**6], ids=["merged by shuffle", "collected"]
)
def test_lloyd_matches_mllib_with_same_initial_centers(
    spark, monkeypatch, unmerged_limit
):
    monkeypatch.setattr(point_sets, "MAX_UNMERGED_VALUES", unmerged_limit)
    vectors_rdd = spark.sparkContext.parallelize(list(RANDOM_POINTS), 2)
    mllib_model = KMeans.train(
        vectors_rdd,
        5,
        maxIterations=4,
        initialModel=KMeansModel(list(RANDOM_POINTS[:5])),
    )
    with cached_points(spark, RANDOM_POINTS) as points:
        (result,) = run_lloyd(points, [Run(RANDOM_POINTS[:5], max_iterations=4)])
    close(result.centers, mllib_model.clusterCenters)
    close(result.cost, mllib_model.computeCost(vectors_rdd))


def test_empty_cluster_keeps_its_center_until_reseeded(spark):
    initial_centers = np.array([[0.0, 0.0], [9.0, 0.0], [1000.0, 1000.0]])
    with cached_points(spark, [[float(x), 0.0] for x in range(10)]) as points:
        (result,) = run_lloyd(points, [Run(initial_centers)])
        reseeded = reseed_empty_clusters(points, result, seed=1)
    assert result.centers.tolist() == [[2, 0], [7, 0], [1000, 1000]]
    assert (result.sizes.tolist(), result.iterations) == ([5, 5, 0], 2)
    assert (
        len(reseeded.sizes) == 3
        and reseeded.sizes.all()
        and reseeded.cost < result.cost
    )


@pytest.mark.parametrize("mode", ["random", "k-means||"])
def test_seeded_fit_is_independent_of_partitioning_and_row_order(
    spark, monkeypatch, mode
):
    def fit_centers(vectors, num_partitions, seed):
        with cached_points(spark, vectors, num_partitions) as points:
            return fit(
                points, KMeansSettings(4, seed, iterations=2, start_mode=mode)
            ).centers

    baseline_centers = fit_centers(RANDOM_POINTS, 1, seed=5)
    monkeypatch.setattr(point_sets, "MAX_UNMERGED_VALUES", 0)
    close(fit_centers(RANDOM_POINTS[::-1], 7, seed=5), baseline_centers)
    assert not np.allclose(fit_centers(RANDOM_POINTS, 1, seed=6), baseline_centers)


@pytest.mark.parametrize("mode", ["random", "k-means||"])
@pytest.mark.parametrize("clusters, found", [(1, 1), (4, 4), (9, 4)])
def test_duplicate_points_do_not_reduce_center_count(spark, mode, clusters, found):
    with cached_points(
        spark, [[1.0]] * 3000 + [[2.0], [2.0 + 1e-12], [-0.0], [0.0]]
    ) as points:
        result = fit(
            points, KMeansSettings(clusters, seed=3, start_mode=mode, start_steps=1)
        )
    assert len(np.unique(result.centers)) == len(result.centers) == found
    assert result.points == 3004 and result.sizes.all()


@pytest.mark.parametrize(
    "vector, problem", [([1.0], "2 values"), ([1.0, math.nan], "NaN")]
)
def test_invalid_vectors_raise_descriptive_error(spark, vector, problem):
    with pytest.raises(Exception, match=problem):
        evaluate_centers(PointSet.of(frame(spark, [vector]), 2), [np.zeros((1, 2))])


@pytest.mark.parametrize(
    "changes",
    [
        {"clusters": None},
        {"clusters": 0},
        {"seed": None},
        {"iterations": -1},
        {"start_mode": "Random"},
        {"start_mode": ""},
        {"start_steps": 0},
        {"runs": 0},
    ],
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        KMeansSettings(**{"clusters": 2, "seed": 1} | changes)
