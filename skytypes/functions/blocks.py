"""``mapInArrow`` functions that pass a partition's points to the kernels in blocks.

Like the kernels, these functions are pickled by value and shipped with the tasks that use them.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType

from skytypes.functions.kernels import as_points, cluster_totals, update_sample

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]
Blocks = Iterator[tuple[int, np.ndarray]]
BlockReader = Callable[[Batches, int], Blocks]
Task = Callable[[Batches], Batches]

PACKED_SCHEMA = StructType().add("grp", LongType()).add("points", BinaryType())
RESULT_SCHEMA = (
    StructType()
    .add("model", LongType())
    .add("slot", LongType())
    .add("numbers", ArrayType(DoubleType()))
)

_VALUES_PER_BLOCK = 1 << 16
_MIN_POINTS_PER_BLOCK = 1 << 11
# Buffer this many values (32 MB) before sorting by group, so small groups still fill blocks.
_VALUES_PER_SORT = 1 << 22
# Spark sends Python 10,000 rows per batch. This many values per packed row limits a batch to 5 MB.
_VALUES_PER_ROW = 1 << 6


def from_vectors(batches: Batches, width: int) -> Blocks:
    """Yield blocks from (group ID, vector) rows, buffering only multi-group batches for sorting."""
    group_buffer = []
    point_buffer = []
    num_buffered = 0
    for batch in batches:
        group_ids = batch.column(0).to_numpy()
        points = as_points(batch.column(1), width)
        if not np.isfinite(points).all():
            raise ValueError("cannot cluster vectors with null, NaN or infinite values")
        if not np.diff(group_ids).any():
            yield from _split_by_group(group_ids, points)
            continue
        group_buffer.append(group_ids)
        point_buffer.append(points)
        num_buffered += points.size
        if num_buffered >= _VALUES_PER_SORT:
            yield from _split_by_group(
                np.concatenate(group_buffer), np.hstack(point_buffer)
            )
            group_buffer = []
            point_buffer = []
            num_buffered = 0
    if num_buffered:
        yield from _split_by_group(
            np.concatenate(group_buffer), np.hstack(point_buffer)
        )


def _split_by_group(group_ids: np.ndarray, points: np.ndarray) -> Blocks:
    order = np.argsort(group_ids, kind="stable")
    block_size = _points_per_block(len(points))
    for indices in np.split(order, np.flatnonzero(np.diff(group_ids[order])) + 1):
        for start in range(0, len(indices), block_size):
            yield int(group_ids[indices[0]]), points.take(
                indices[start : start + block_size], axis=1
            )


def _points_per_block(width: int) -> int:
    return max(_MIN_POINTS_PER_BLOCK, _VALUES_PER_BLOCK // width)


def from_packed(batches: Batches, width: int) -> Blocks:
    """Yield blocks from :func:`make_packing_task` output, concatenating a group's adjacent rows."""
    block_size = _points_per_block(width)
    for batch in filter(len, batches):
        group_ids = batch.column(0).to_numpy()
        packed = batch.column(1).cast(pa.large_binary())
        _, offsets, data = packed.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(packed) + 1, packed.offset * 8)
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(group_ids)) + 1, len(group_ids)]
        ):
            vectors = np.frombuffer(data[bounds[start] : bounds[stop]]).reshape(
                -1, width
            )
            for i in range(0, len(vectors), block_size):
                yield int(group_ids[start]), np.ascontiguousarray(
                    vectors[i : i + block_size].T
                )


def make_packing_task(read_blocks: BlockReader, width: int) -> Task:
    """Build a task that packs a few whole points into each binary row to speed up later passes."""
    values_per_row = max(1, _VALUES_PER_ROW // width) * width

    def pack_partition(batches: Batches) -> Batches:
        for group_id, points in read_blocks(batches, width):
            starts = np.arange(0, points.nbytes, values_per_row * points.itemsize)
            offsets = np.append(starts, points.nbytes).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(points.T.ravel())]
            packed = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
            yield pa.record_batch(
                [np.full(len(starts), group_id), packed], ["grp", "points"]
            )

    return pack_partition


def make_totals_task(
    read_blocks: BlockReader, width: int, model_specs: list[tuple]
) -> Task:
    """Build a task that aggregates cluster totals, emitting one row per non-empty cluster.

    Each model spec is a tuple of (centers, group_id, previous_centers, with_costs).
    """

    def aggregate_partition(batches: Batches) -> Batches:
        group_to_models = _models_by_group(group_id for _, group_id, *_ in model_specs)
        totals = defaultdict(int)
        for group_id, points in read_blocks(batches, width):
            for model_id in group_to_models[group_id]:
                centers, _, previous_centers, with_costs = model_specs[model_id]
                totals[model_id] += cluster_totals(
                    points, centers, previous_centers, with_costs
                )
        yield from _to_result_batches(totals, lambda sizes: sizes > 0)

    return aggregate_partition


def make_sampling_task(
    read_blocks: BlockReader, width: int, sample_specs: list[tuple]
) -> Task:
    """Build a task that samples points, emitting one row per filled slot.

    Each sample spec is a tuple of (group_id, num_slots, centers, hash_keys, far).
    """

    def sample_partition(batches: Batches) -> Batches:
        group_to_models = _models_by_group(group_id for group_id, *_ in sample_specs)
        samples = {}
        for group_id, points in read_blocks(batches, width):
            for model_id in group_to_models[group_id]:
                _, num_slots, centers, hash_keys, far = sample_specs[model_id]
                if model_id not in samples:
                    samples[model_id] = np.full((num_slots, width + 1), np.inf)
                update_sample(samples[model_id], points, centers, hash_keys, far)
        yield from _to_result_batches(samples, np.isfinite)

    return sample_partition


def _models_by_group(group_ids: Iterable[int]) -> Mapping[int, list[int]]:
    group_to_models = defaultdict(list)
    for model_id, group_id in enumerate(group_ids):
        group_to_models[group_id].append(model_id)
    return group_to_models


def _to_result_batches(
    results: Mapping[int, np.ndarray], predicate: Callable
) -> Batches:
    """Yield a batch of the per-model result rows whose first value satisfies ``predicate``."""
    if not results:
        return
    rows = np.vstack(list(results.values()))
    model_ids = np.repeat(list(results), [len(result) for result in results.values()])
    slots = np.concatenate([np.arange(len(result)) for result in results.values()])
    mask = predicate(rows[:, 0])
    offsets = np.arange(mask.sum() + 1, dtype=np.int32) * rows.shape[1]
    values = pa.ListArray.from_arrays(offsets, rows[mask].ravel())
    yield pa.record_batch(
        [model_ids[mask], slots[mask], values], ["model", "slot", "numbers"]
    )
