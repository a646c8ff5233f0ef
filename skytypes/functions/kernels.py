"""NumPy kernels that run on executors, one block of points at a time.

``points`` is a matrix with one column per point, so NumPy operates on long contiguous rows.
``centers`` has one row per center. The functions are pickled by value and shipped with each task,
so executors need NumPy and Arrow but not this package.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of point-to-center scores per chunk, sized to fit in a CPU core's cache.
_SCORES_PER_CHUNK = 1 << 17
_FLOAT32_EPSILON = float(np.finfo(np.float32).eps)
# Outside this range, float32 scores risk underflow or overflow.
_SINGLE_FLOOR, _SINGLE_CEILING = 1e-30, 1e30


def as_points(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert an Arrow column of vectors to a block of points. Null elements become NaN."""
    if vectors.null_count or (np.diff(vectors.offsets) != width).any():
        raise ValueError(f"every vector must have {width} values")
    start = vectors.offsets[0].as_py()
    values = vectors.values.slice(start, len(vectors) * width).to_numpy(
        zero_copy_only=False
    )
    return np.ascontiguousarray(values.reshape(-1, width).T, dtype=np.float64)


def find_nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center, ignoring NaN coordinates.

    Ties go to the lowest index. A float32 matrix product assigns nearly all points. Where rounding
    error could affect the assignment, it falls back to direct float64 differences, so the result
    always matches the float64 computation.
    """
    chunk_size = max(1, _SCORES_PER_CHUNK // len(centers))
    with np.errstate(over="ignore", invalid="ignore"):
        labels, ambiguous = _nearest_by_product(points, centers, chunk_size)
    for start in range(0, len(ambiguous), chunk_size):
        indices = ambiguous[start : start + chunk_size]
        labels[indices] = _nearest_by_differences(points[:, indices], centers)
    return labels


def _nearest_by_product(
    points: np.ndarray, centers: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels that minimize ``|c|^2 - 2 c.x`` and the indices of ambiguous points."""
    width, num_points = points.shape
    # Use one of the points as the origin to avoid losing precision to a large common offset.
    origin = points[:, 0] if num_points else centers[0]
    shifted = centers - origin
    weights = np.column_stack([-2 * shifted, (shifted**2).sum(axis=1)]).astype(
        np.float32
    )
    if not weights.max() < _SINGLE_CEILING:
        return np.empty(num_points, dtype=np.intp), np.arange(num_points)
    padded = np.ones((width + 1, num_points), dtype=np.float32)
    np.subtract(points, origin[:, None], out=padded[:-1])
    squared_norms = np.einsum("ij,ij->j", padded[:-1], padded[:-1]) + _SINGLE_FLOOR
    tolerance = 8 * (width + 3) * _FLOAT32_EPSILON

    center_ids = np.arange(len(centers), dtype=np.min_scalar_type(len(centers)))[
        :, None
    ]
    labels = np.empty(num_points, dtype=np.intp)
    num_candidates = np.empty(num_points, dtype=center_ids.dtype)
    for start in range(0, num_points, chunk_size):
        chunk = slice(start, start + chunk_size)
        scores = weights @ padded[:, chunk]
        min_scores = scores.min(axis=0)
        is_candidate = (
            scores
            <= min_scores + tolerance * (np.abs(min_scores) + squared_norms[chunk])
        ).view(np.uint8)
        num_candidates[chunk] = is_candidate.sum(axis=0, dtype=center_ids.dtype)
        labels[chunk] = (is_candidate * center_ids).max(axis=0)
    return labels, np.flatnonzero(num_candidates != 1)


def _nearest_by_differences(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    distances = np.zeros((len(centers), points.shape[1]))
    for point_coords, center_coords in zip(points, centers.T):
        distances += np.fmax((point_coords - center_coords[:, None]) ** 2, 0)
    return distances.argmin(axis=0)


def squared_distances(
    points: np.ndarray, centers: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each point's squared distance to the center assigned by ``labels``.

    Dimensions are summed in a fixed order, so equal points get equal distances in any block.
    """
    distances = np.zeros(len(labels))
    for point_coords, center_coords in zip(points, centers.T):
        distances += (point_coords - center_coords.take(labels)) ** 2
    return distances


def cluster_totals(
    points: np.ndarray,
    centers: np.ndarray,
    previous_centers: np.ndarray | None,
    with_costs: bool,
) -> np.ndarray:
    """Return each cluster's point count, cost, reassigned point count and coordinate sums.

    A point counts as reassigned if ``previous_centers`` gives it a different label.
    """
    labels = find_nearest_centers(points, centers)
    reassigned = (
        labels[:0]
        if previous_centers is None
        else labels[labels != find_nearest_centers(points, previous_centers)]
    )
    k = len(centers)
    costs = np.full(k, np.nan)
    if with_costs:
        costs = np.bincount(labels, squared_distances(points, centers, labels), k)
    return np.column_stack(
        [
            np.bincount(labels, minlength=k),
            costs,
            np.bincount(reassigned, minlength=k),
            *(np.bincount(labels, point_coords, k) for point_coords in points),
        ]
    )


def update_sample(
    sample: np.ndarray,
    points: np.ndarray,
    centers: np.ndarray,
    hash_keys: np.ndarray,
    far: bool,
) -> None:
    """Update a reservoir sample in place. Each slot is a row holding a priority and a point.

    A slot keeps the point with the lowest priority. A point's slot and exponential priority come
    from hashing its coordinates with ``hash_keys``, so the result doesn't depend on how points are
    partitioned into blocks. Points already in ``centers`` are never sampled. If ``far`` is set,
    priorities are divided by the squared distance to the nearest center, making the sampling
    probability proportional to it (Efraimidis-Spirakis weighted sampling).
    """
    hashes = _hash_points(points, hash_keys)
    slots = (hashes.astype(np.uint32) % np.uint32(len(sample))).astype(np.intp)
    priorities = -np.log1p((hashes >> np.uint64(11)) * -(2.0**-53))
    # The squared distance to any one center bounds the weight, which prunes nearly every point.
    max_weight = 1.0
    if far and len(centers):
        deltas = points - centers[0][:, None]
        max_weight = np.einsum("ij,ij->j", deltas, deltas)
    with np.errstate(divide="ignore", invalid="ignore"):
        candidates = np.flatnonzero(priorities / max_weight < sample[:, 0].take(slots))
        points, slots, priorities = (
            points[:, candidates],
            slots[candidates],
            priorities[candidates],
        )
        if len(centers) and len(candidates):
            weights = squared_distances(
                points, centers, find_nearest_centers(points, centers)
            )
            priorities = priorities / (weights if far else weights > 0)
    min_priorities = sample[:, 0].copy()
    np.fmin.at(min_priorities, slots, priorities)
    selected = (priorities == min_priorities[slots]) & (priorities < sample[slots, 0])
    sample[slots[selected]] = np.column_stack(
        [priorities[selected], points[:, selected].T]
    )


def _hash_points(points: np.ndarray, hash_keys: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each point.

    Coordinates are truncated to 16 significant bits, so scaler rounding rarely changes the hash.
    """
    bits = (points.astype(np.float32) + np.float32(0)).view(np.uint32) >> np.uint32(8)
    hashes = (bits * hash_keys[3:, None]).sum(axis=0) + hash_keys[0]
    for key in hash_keys[1:3]:
        hashes ^= hashes >> np.uint64(32)
        hashes *= key
    return hashes ^ (hashes >> np.uint64(32))


def generate_hash_keys(seed: list[int], width: int) -> np.ndarray:
    """Generate the random odd multipliers :func:`update_sample` uses to hash points of this width."""
    return np.random.SeedSequence(seed).generate_state(
        width + 3, np.uint64
    ) | np.uint64(1)
