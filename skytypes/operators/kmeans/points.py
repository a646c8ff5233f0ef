"""Distributed aggregation and sampling passes for k-means training.

Points are never shuffled between passes. Each task aggregates its partition to one row per center,
and only those rows are transferred. One pass serves any number of models, on the same points or on
different groups, so fitting many models takes no more passes than fitting the slowest.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skytypes.frames import cached
from skytypes.functions import blocks, kernels
from skytypes.functions.sqltext import quoted
from skytypes.schema import VECTOR

# Maximum number of values in the result of one pass, across all models (128 MB).
MAX_RESULT_VALUES = 1 << 24
# Up to this many values across all tasks (8 MB), partial results are collected directly.
# Above it, they are merged with a shuffle first.
MAX_UNMERGED_VALUES = 1 << 20

_MIN_POINTS_PER_TASK = 20_000
_MAX_POINTS_PER_TASK = 4_000_000


class ModelsTooLargeError(ValueError):
    """Raised when the result of one pass is too large to collect to the driver."""


class TotalsRequest(NamedTuple):
    """A request to aggregate a group by nearest center, optionally comparing with previous centers.

    Disabling ``with_costs`` makes the pass cheaper and returns NaN costs.
    """

    centers: np.ndarray
    group: int = 0
    earlier: np.ndarray | None = None
    with_costs: bool = True


class ClusterTotals(NamedTuple):
    """Per-cluster size, sum of squared distances, newly assigned count and coordinate sums."""

    sizes: np.ndarray
    costs: np.ndarray
    arrivals: np.ndarray
    sums: np.ndarray


class SampleRequest(NamedTuple):
    """A request to sample up to ``count`` distinct points from a group, excluding ``chosen``.

    Sampling is uniform, or weighted by squared distance from the chosen points if ``far`` is set.
    Duplicate points count once.
    """

    group: int
    count: int
    seed: list[int]
    chosen: np.ndarray
    far: bool


def repartition_for_fit(df: DataFrame, count: int) -> DataFrame:
    """Repartition ``count`` rows evenly before fitting, to rebalance a filtered input."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(parallelism, math.ceil(count / _MIN_POINTS_PER_TASK))
    return df.repartition(
        max(1, target_partitions, math.ceil(count / _MAX_POINTS_PER_TASK))
    )


@dataclass(frozen=True)
class PointSet:
    """A distributed set of finite vectors of equal dimension, each with a group ID."""

    frame: DataFrame
    width: int
    is_grouped: bool = False
    read: blocks.BlockReader = blocks.from_vectors
    tasks: int | None = None

    @classmethod
    def of(cls, df: DataFrame, width: int, group: str | None = None) -> "PointSet":
        """Build from ``df``, using the non-null integer column ``group``, or group 0 if omitted."""
        group_expr = quoted(group) if group else "0"
        return cls(
            df.selectExpr(f"bigint({group_expr}) AS grp", VECTOR), width, bool(group)
        )

    @contextmanager
    def cached(self) -> Iterator["PointSet"]:
        """Cache the points as packed bytes for reuse across passes.

        Lineage is preserved, so partitions on a lost executor are recomputed from the source.
        """
        pack_task = blocks.make_packing_task(self.read, self.width)
        with cached(
            self.frame.mapInArrow(pack_task, blocks.PACKED_SCHEMA)
        ) as packed_df:
            num_partitions = packed_df.rdd.getNumPartitions()
            yield replace(
                self, frame=packed_df, read=blocks.from_packed, tasks=num_partitions
            )

    def totals(self, requests: Sequence[TotalsRequest]) -> list[ClusterTotals]:
        """Assign points to centers and return per-cluster totals for all requests in one pass."""
        if any(request.centers.shape[1] != self.width for request in requests):
            raise ValueError(
                f"every center must have {self.width} values, like the points"
            )
        num_cols = self.width + 3
        buffers = [np.zeros((len(request.centers), num_cols)) for request in requests]
        task = blocks.make_totals_task(
            self.read, self.width, [tuple(request) for request in requests]
        )
        sums = ", ".join(f"sum(numbers[{i}])" for i in range(num_cols))
        size = sum(buffer.size for buffer in buffers)
        for model, cluster, values in self._run(task, requests, f"array({sums})", size):
            buffers[model][cluster] += values
        return [
            ClusterTotals(b[:, 0].astype(int), b[:, 1], b[:, 2].astype(int), b[:, 3:])
            for b in buffers
        ]

    def draw(self, requests: Sequence[SampleRequest]) -> list[np.ndarray]:
        """Draw a randomly ordered sample per request in one pass, empty only if no points remain."""
        task_args = [
            (
                r.group,
                r.count,
                r.chosen,
                kernels.generate_hash_keys(r.seed, self.width),
                r.far,
            )
            for r in requests
        ]
        task = blocks.make_sampling_task(self.read, self.width, task_args)
        size = sum(request.count for request in requests) * (self.width + 1)
        candidates: list[dict[int, list]] = [defaultdict(list) for _ in requests]
        for model, slot, values in self._run(task, requests, "min(numbers)", size):
            candidates[model][slot].append(values)
        samples = [sorted(map(min, slots.values())) for slots in candidates]
        return [np.reshape(rows, (-1, self.width + 1))[:, 1:] for rows in samples]

    def _run(
        self,
        task: blocks.Task,
        requests: Sequence[TotalsRequest | SampleRequest],
        merge_expr: str,
        size: int,
    ) -> Sequence[tuple]:
        """Run and collect one pass. ``size`` is the value count of each partial or merged result."""
        if size > MAX_RESULT_VALUES:
            raise ModelsTooLargeError(
                f"the models hold {size} numbers; at most {MAX_RESULT_VALUES} fit"
            )
        if not size:
            return []
        df = self.frame
        if self.is_grouped:
            group_ids = ", ".join(sorted({f"{request.group}L" for request in requests}))
            df = df.filter(f"grp IN ({group_ids})")
        partials_df = df.mapInArrow(task, blocks.RESULT_SCHEMA)
        if self.tasks is None or self.tasks * size > MAX_UNMERGED_VALUES:
            partials_df = partials_df.groupBy("model", "slot").agg(expr(merge_expr))
        return partials_df.collect()
