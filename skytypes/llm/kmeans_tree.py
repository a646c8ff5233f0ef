"""Hierarchical k-means tree with best-bin-first leaf traversal (Muja and Lowe, 2009)."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

_ITERATIONS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. Leaves have no ``children``; siblings have consecutive IDs.

    ``reach`` estimates how far a node's vectors extend beyond its center along a unit direction.
    """

    centers: np.ndarray
    reach: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> "KMeansTree":
        """Split nodes with k-means until each leaf has at most ``leaf_size`` distinct vectors."""
        rng = np.random.default_rng(seed)
        sample = np.unique(sample, axis=0)
        members, centers, reach, children = (
            [np.arange(len(sample))],
            [sample.mean(0)],
            [],
            [],
        )
        while (node := len(children)) < (first_child := len(centers)):
            points = sample[members[node]]
            deviation = np.sqrt(np.mean((points - centers[node]) ** 2))
            reach.append(deviation * np.sqrt(2 * np.log(len(points) + 1)))
            if (
                len(points) > leaf_size
                and len(child_centers := _fit_kmeans(points, branching, rng)) > 1
            ):
                labels = _find_nearest_centers(points, child_centers)
                members += [
                    members[node][labels == label]
                    for label in range(len(child_centers))
                ]
                centers += list(child_centers)
            children.append(range(first_child, len(centers)))
        return cls(np.array(centers), np.array(reach), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest center at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                labels = _find_nearest_centers(
                    vectors[rows], self.centers[children.start : children.stop]
                )
                leaves[rows] = children.start + labels
                stack += [
                    (children[label], rows[labels == label])
                    for label in set(labels.tolist())
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, prioritized by estimated maximum inner product with the query."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            if not (children := self.children[node]):
                yield node
                continue
            child_slice = slice(children.start, children.stop)
            scores = (
                self.centers[child_slice] @ query + query_norm * self.reach[child_slice]
            )
            for entry in zip((-scores).tolist(), children):
                heappush(queue, entry)


def _find_nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centers.T - 0.5 * (centers**2).sum(1), axis=1)


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means and return up to ``n_clusters`` centers, dropping empty clusters."""
    centers = points[
        rng.choice(len(points), min(n_clusters, len(points)), replace=False)
    ]
    for _ in range(_ITERATIONS):
        labels = _find_nearest_centers(points, centers)
        membership = np.unique(labels)[:, None] == labels
        centers = membership @ points / membership.sum(1, keepdims=True)
    return centers[np.unique(_find_nearest_centers(points, centers))]
