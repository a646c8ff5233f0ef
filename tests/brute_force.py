"""Naive NumPy reference implementations of k-means and related steps, used to verify the jobs."""

import numpy as np
from numpy.testing import assert_allclose

from skytypes.schema import FEATURES
from tests.comparing import run_sql


def values(data_dir, where="true", columns=FEATURES) -> np.ndarray:
    """Return the readings that match ``where`` and are finite in all of ``columns``."""
    finite_filter = " AND ".join(f"isfinite({name})" for name in columns)
    query = (
        f"SELECT {', '.join(columns)} FROM readings WHERE {finite_filter} AND {where}"
    )
    return np.reshape(run_sql(data_dir, query).fetchall(), (-1, len(columns)))


def read_center_set(data_dir, set_name) -> np.ndarray:
    query = (
        f"SELECT {', '.join(FEATURES)} FROM start_centers WHERE set_name = '{set_name}'"
    )
    return np.array(run_sql(data_dir, f"{query} ORDER BY cluster_no").fetchall())


def standardize(rows, training_rows=None) -> np.ndarray:
    training_rows = rows if training_rows is None else training_rows
    z_scores = np.zeros_like(rows)
    for i, column in enumerate(training_rows.T):
        if column.min() < column.max():
            z_scores[:, i] = (rows[:, i] - column.mean()) / column.std(ddof=1)
    return z_scores


def squared_distances(points, centers) -> np.ndarray:
    return np.column_stack([((points - center) ** 2).sum(axis=1) for center in centers])


def assign_clusters(points, centers) -> tuple[np.ndarray, np.ndarray]:
    sq_distances = squared_distances(points, centers)
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def sizes_and_costs(points, centers) -> tuple[np.ndarray, np.ndarray]:
    labels, sq_distances = assign_clusters(points, centers)
    return np.bincount(labels, minlength=len(centers)), np.bincount(
        labels, sq_distances, len(centers)
    )


def lloyd(points, centers, iterations=10, tolerance=1e-4) -> list[np.ndarray]:
    """Run Lloyd's algorithm and return the initial centers and those after each iteration."""
    history = [np.array(centers)]
    for _ in range(iterations):
        labels, _ = assign_clusters(points, history[-1])
        history.append(history[-1].astype(float))
        for j in set(labels):
            history[-1][j] = points[labels == j].mean(axis=0)
        if np.linalg.norm(history[-1] - history[-2], axis=1).max() <= tolerance:
            break
    return history


def best_kmeans_cost(points, num_clusters, num_runs=3) -> float:
    """Return the lowest cost across ``num_runs`` k-means++ fits."""
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(num_runs):
        centers = [rng.choice(points)]
        while (
            len(centers) < num_clusters
            and (sq_distances := assign_clusters(points, centers)[1]).any()
        ):
            centers.append(rng.choice(points, p=sq_distances / sq_distances.sum()))
        costs.append(assign_clusters(points, lloyd(points, centers, 40)[-1])[1].sum())
    return min(costs)


def close(actual, expected) -> None:
    assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)


def assert_sizes_and_costs(rows, points) -> None:
    """Assert that clusters are numbered 0, 1, ... and their sizes and costs match the reference."""
    rows = sorted(rows, key=lambda row: row.cluster_no)
    sizes, costs = sizes_and_costs(points, [row.center for row in rows])
    assert [(row.cluster_no, row.size) for row in rows] == list(enumerate(sizes))
    close([row.cost for row in rows], costs)


def assert_good_centers(centers, points, num_clusters, slack) -> None:
    """Assert as many distinct centers as possible, at most ``slack`` times the reference cost."""
    assert len(np.unique(centers, axis=0)) == len(centers)
    assert len(centers) == min(num_clusters, len(np.unique(points, axis=0)))
    assert (
        assign_clusters(points, centers)[1].sum()
        <= slack * best_kmeans_cost(points, num_clusters) + 1e-9
    )
