"""Lloyd's algorithm with explicit initial centers, which ``pyspark.ml`` does not support.

Each iteration assigns every point to its nearest center (ties go to the first) and updates each
center to the mean of its points. Centers of empty clusters are left unchanged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np

from skytypes.operators.kmeans.points import TotalsRequest, PointSet, ClusterTotals

DEFAULT_ITERATIONS = 10
DEFAULT_TOLERANCE = 1e-4


@dataclass(frozen=True, eq=False)
class Run:
    """Training state of one model after ``iterations`` iterations on one group of points.

    The run stops after ``max_iterations``, or once ``shift``, the largest center movement in the
    last iteration, is within ``tolerance``. A tolerance of None disables early stopping.
    """

    centers: np.ndarray
    group: int = 0
    max_iterations: int = DEFAULT_ITERATIONS
    tolerance: float | None = DEFAULT_TOLERANCE
    iterations: int = 0
    shift: float | None = None

    @property
    def is_over(self) -> bool:
        converged = (
            None not in (self.shift, self.tolerance) and self.shift <= self.tolerance
        )
        return converged or self.iterations >= self.max_iterations

    def moved(self, totals: ClusterTotals) -> "Run":
        centers = self.centers.astype(float)
        nonempty = totals.sizes > 0
        centers[nonempty] = totals.sums[nonempty] / totals.sizes[nonempty, None]
        shift = np.linalg.norm(centers - self.centers, axis=1).max(initial=0)
        return replace(
            self, centers=centers, iterations=self.iterations + 1, shift=float(shift)
        )


@dataclass(frozen=True, eq=False)
class Clustering:
    """Cluster centers with each cluster's size and cost (sum of squared distances)."""

    centers: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    iterations: int = 0

    @property
    def cost(self) -> float:
        return float(self.costs.sum())

    @property
    def points(self) -> int:
        return int(self.sizes.sum())

    @property
    def mean_cost(self) -> float | None:
        return self.cost / self.points if self.points else None

    def rows(self) -> list[tuple[int, list[float], int, float]]:
        """Return ``(cluster_no, center, size, cost)`` for each cluster, including empty ones."""
        columns = self.centers.tolist(), self.sizes.tolist(), self.costs.tolist()
        return [
            (cluster_no, *values) for cluster_no, values in enumerate(zip(*columns))
        ]


def run_lloyd(
    points: PointSet,
    runs: Sequence[Run],
    after_iteration: Callable[[Run], None] | None = None,
) -> list[Clustering]:
    """Iterate all runs to completion, sharing each pass over the data among the active runs.

    Sizes and costs are computed against the final centers, after the last update.
    """
    active = dict(enumerate(runs))
    results = {}
    while active:
        requests = [
            TotalsRequest(r.centers, r.group, with_costs=r.is_over)
            for r in active.values()
        ]
        for (index, run), totals in zip(list(active.items()), points.totals(requests)):
            if run.is_over:
                results[index] = Clustering(
                    run.centers, totals.sizes, totals.costs, run.iterations
                )
                del active[index]
            else:
                active[index] = run.moved(totals)
                if after_iteration:
                    after_iteration(active[index])
    return [results[index] for index in range(len(runs))]


def evaluate_centers(
    points: PointSet, center_sets: Sequence[np.ndarray]
) -> list[Clustering]:
    """Compute cluster sizes and costs for each set of fixed centers in a single pass."""
    return run_lloyd(
        points, [Run(centers, max_iterations=0) for centers in center_sets]
    )


def trace_convergence(
    points: PointSet, initial_centers: np.ndarray, iterations: int
) -> list[tuple[int, float, float | None, int | None]]:
    """Return (iteration, cost, max shift, points reassigned) per iteration, starting from 0."""
    run = Run(initial_centers)
    prev_centers = None
    history = []
    for _ in range(iterations + 1):
        (totals,) = points.totals([TotalsRequest(run.centers, earlier=prev_centers)])
        num_reassigned = None if prev_centers is None else int(totals.arrivals.sum())
        history.append(
            (run.iterations, float(totals.costs.sum()), run.shift, num_reassigned)
        )
        run, prev_centers = run.moved(totals), run.centers
    return history
