"""K-means training: initialize centers, iterate, and select the best run."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from skytypes.operators.kmeans.lloyd import (
    DEFAULT_ITERATIONS,
    DEFAULT_TOLERANCE,
    Clustering,
    Run,
    evaluate_centers,
    run_lloyd,
)
from skytypes.operators.kmeans.points import SampleRequest, PointSet
from skytypes.operators.kmeans.starts import (
    CandidateSearch,
    choose_initial_centers,
    find_candidates,
    build_sketches,
)

RANDOM = "random"
PARALLEL = "k-means||"
START_MODES = (RANDOM, PARALLEL)
DEFAULT_START_STEPS = 5


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters. With multiple ``runs``, run i (zero-based) uses ``seed + i``."""

    clusters: int
    seed: int
    iterations: int = DEFAULT_ITERATIONS
    start_mode: str = PARALLEL
    start_steps: int = DEFAULT_START_STEPS
    runs: int = 1
    tolerance: float = DEFAULT_TOLERANCE

    def __post_init__(self) -> None:
        for name, minimum in (
            ("clusters", 1),
            ("iterations", 0),
            ("start_steps", 1),
            ("runs", 1),
        ):
            value = getattr(self, name)
            if not isinstance(value, int) or value < minimum:
                raise ValueError(
                    f"{name} must be a whole number from {minimum} up, not {value!r}"
                )
        if not isinstance(self.seed, int):
            raise ValueError(f"seed must be a whole number, not {self.seed!r}")
        if self.start_mode not in START_MODES:
            raise ValueError(
                f"unknown start mode {self.start_mode!r}; choose from {START_MODES}"
            )

    def search(self, run_no: int = 0, group: int = 0) -> CandidateSearch:
        steps = self.start_steps if self.start_mode == PARALLEL else 0
        return CandidateSearch(self.clusters, self.seed + run_no, steps, group)

    def run_from(self, initial_centers: np.ndarray, group: int = 0) -> Run:
        return Run(initial_centers, group, self.iterations, self.tolerance)


def cluster_vectors(df: DataFrame, width: int, settings: KMeansSettings) -> Clustering:
    """Fit k-means to the vectors in ``df``, which must all have ``width`` finite values."""
    with PointSet.of(df, width).cached() as points:
        return fit(points, settings)


def fit(points: PointSet, settings: KMeansSettings) -> Clustering:
    """Return the best run, with fewer than k centers only if fewer distinct points exist."""
    (runs,) = fit_runs(points, [(0, settings)])
    return select_best_run(runs)


def fit_runs(
    points: PointSet, requests: Sequence[tuple[int, KMeansSettings]]
) -> list[list[Clustering]]:
    """Fit all runs for each ``(group, settings)`` pair, sharing passes over the data."""
    run_specs = [
        (settings, settings.search(run_no, group))
        for group, settings in requests
        for run_no in range(settings.runs)
    ]
    center_sets = choose_initial_centers(points, [search for _, search in run_specs])
    runs = [
        s.run_from(centers, search.group)
        for (s, search), centers in zip(run_specs, center_sets)
    ]
    results = iter(run_lloyd(points, runs))
    return [[next(results) for _ in range(settings.runs)] for _, settings in requests]


def select_best_run(runs: Sequence[Clustering]) -> Clustering:
    """Return the run with the lowest cost. Ties go to the first run."""
    return min(runs, key=lambda run: run.cost)


def fit_each_cluster_count(
    points: PointSet, settings: KMeansSettings
) -> list[Clustering]:
    """Fit a model for each k from 1 to ``settings.clusters``, sharing the candidate centers."""
    (sketch,) = build_sketches(
        points, find_candidates(points, [settings.search()]), [0]
    )
    center_sets = [
        sketch.centers(k, settings.seed) for k in range(1, settings.clusters + 1)
    ]
    return run_lloyd(points, [settings.run_from(centers) for centers in center_sets])


def reseed_empty_clusters(
    points: PointSet, clustering: Clustering, seed: int
) -> Clustering:
    """Reseed empty clusters by distance-weighted sampling. Each replacement lowers the cost."""
    while not clustering.sizes.all():
        nonempty_centers = clustering.centers[clustering.sizes > 0]
        num_empty = len(clustering.centers) - len(nonempty_centers)
        (sample,) = points.draw(
            [SampleRequest(0, num_empty, [seed % 2**64], nonempty_centers, far=True)]
        )
        (clustering,) = evaluate_centers(
            points, [np.vstack([nonempty_centers, sample])]
        )
    return clustering
