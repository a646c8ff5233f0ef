"""K-means center initialization.

Returns the requested number of distinct centers, or all distinct points if there are fewer.
Results depend on the seed and the set of points, not on row order or partitioning.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from skytypes.functions import kernels
from skytypes.operators.kmeans.points import SampleRequest, TotalsRequest, PointSet

# Number of candidates sampled per step for each requested center.
OVERSAMPLING = 2
_SKETCH_RESTARTS = 6
_SKETCH_ITERATIONS = 30


@dataclass(frozen=True)
class CandidateSearch:
    """Parameters for sampling at least ``count`` distinct candidate centers from a group.

    If ``steps`` is 0, sampling is uniform. Otherwise only the first point is sampled uniformly,
    and each step adds points weighted by squared distance from the existing candidates.
    """

    count: int
    seed: int
    steps: int = 0
    group: int = 0

    def stream(self, step: int) -> list[int]:
        """Return the RNG seed for the given step."""
        return [self.seed % 2**64, step]


@dataclass(frozen=True, eq=False)
class Sketch:
    """A small set of weighted vectors that approximates the full dataset."""

    vectors: np.ndarray
    weights: np.ndarray

    def cost(self, centers: np.ndarray) -> float:
        """Return the weighted sum of squared distances from each vector to its nearest center."""
        points = self.vectors.T
        distances = kernels.squared_distances(
            points, centers, kernels.find_nearest_centers(points, centers)
        )
        return float(distances @ self.weights)

    def centers(self, k: int, seed: int) -> np.ndarray:
        """Cluster the weighted vectors locally, as in the final step of k-means||."""
        if len(self.vectors) <= k:
            return self.vectors
        rng = np.random.default_rng(seed % 2**64)
        center_sets = [
            self._settle(self._plus_plus(k, rng)) for _ in range(_SKETCH_RESTARTS)
        ]
        return min(center_sets, key=self.cost)

    def _plus_plus(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Run greedy k-means++, picking the best of a few D²-sampled candidates per center."""
        center_indices = []
        sampling_weights = self.weights
        min_dist_sq = np.inf
        axes = np.ascontiguousarray(self.vectors.T)
        while len(center_indices) < k and sampling_weights.any():
            candidates = rng.choice(
                len(sampling_weights),
                2 + int(np.log(k)),
                p=sampling_weights / sampling_weights.sum(),
            )
            dist_sq = sum((axis - axis[candidates, None]) ** 2 for axis in axes)
            candidate_min_dist_sq = np.minimum(min_dist_sq, dist_sq)
            best = (candidate_min_dist_sq @ self.weights).argmin()
            center_indices.append(candidates[best])
            min_dist_sq = candidate_min_dist_sq[best]
            sampling_weights = min_dist_sq * self.weights
        return self.vectors[center_indices]

    def _settle(self, centers: np.ndarray) -> np.ndarray:
        points = np.ascontiguousarray(self.vectors.T)
        labels = kernels.find_nearest_centers(points, centers)
        for _ in range(_SKETCH_ITERATIONS):
            weight_sums = np.bincount(labels, self.weights, len(centers))
            sums = np.zeros_like(centers)
            np.add.at(sums, labels, self.vectors * self.weights[:, None])
            centers[weight_sums > 0] = (
                sums[weight_sums > 0] / weight_sums[weight_sums > 0, None]
            )
            labels, prev_labels = kernels.find_nearest_centers(points, centers), labels
            if (labels == prev_labels).all():
                break
        return centers


def find_candidates(
    points: PointSet, searches: Sequence[CandidateSearch]
) -> list[np.ndarray]:
    """Sample candidate centers for each search, sharing passes over the data."""
    candidates = [np.empty((0, points.width)) for _ in searches]
    active = dict(enumerate(searches))
    for step in itertools.count():
        if not active:
            break
        requests = [
            SampleRequest(
                s.group,
                OVERSAMPLING * s.count,
                s.stream(step),
                candidates[index],
                far=s.steps > 0,
            )
            for index, s in active.items()
        ]
        for (index, search), sample in zip(list(active.items()), points.draw(requests)):
            if search.steps and not step:
                sample = sample[:1]
            candidates[index] = np.vstack([candidates[index], sample])
            if not len(sample) or (
                step >= search.steps and len(candidates[index]) >= search.count
            ):
                del active[index]
    return candidates


def build_sketches(
    points: PointSet, candidates: Sequence[np.ndarray], groups: Sequence[int]
) -> list[Sketch]:
    """Build each group's sketch from the mean and count of the points nearest each candidate."""
    sketches = []
    for totals in points.totals(
        [TotalsRequest(*pair) for pair in zip(candidates, groups)]
    ):
        nonempty = totals.sizes > 0
        sketches.append(
            Sketch(
                totals.sums[nonempty] / totals.sizes[nonempty, None],
                totals.sizes[nonempty],
            )
        )
    return sketches


def choose_initial_centers(
    points: PointSet, searches: Sequence[CandidateSearch]
) -> list[np.ndarray]:
    """Choose initial centers at random, or with k-means|| (Bahmani et al.) if ``steps`` > 0."""
    candidates = find_candidates(points, searches)
    center_sets = [
        sample[: search.count] for sample, search in zip(candidates, searches)
    ]
    parallel_indices = [index for index, search in enumerate(searches) if search.steps]
    sketches = build_sketches(
        points,
        [candidates[i] for i in parallel_indices],
        [searches[i].group for i in parallel_indices],
    )
    for index, sketch in zip(parallel_indices, sketches):
        center_sets[index] = sketch.centers(searches[index].count, searches[index].seed)
    return center_sets
