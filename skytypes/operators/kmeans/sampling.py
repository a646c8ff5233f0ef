"""Stratified sampling for k-means that retains all outliers."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, rand

from skytypes.operators.kmeans.points import (
    SampleRequest,
    TotalsRequest,
    PointSet,
    ClusterTotals,
)
from skytypes.schema import VECTOR

_NEAR, _FAR = 0, 1


@dataclass(frozen=True)
class WeightedSample(PointSet):
    """A sample of the near stratum, weighted by ``1 / rate``, plus the entire far stratum.

    A point is *far* if its squared norm exceeds ``width / rate``. Standardized points have a mean
    squared norm of at most ``width``, so at most a fraction ``rate`` of them are far.
    """

    rate: float = 1.0

    @classmethod
    def of_standardized(
        cls, df: DataFrame, width: int, rate: float, seed: int
    ) -> "WeightedSample":
        if not 0 < rate <= 1:
            raise ValueError(
                f"the sampling rate must be above 0 and at most 1, not {rate!r}"
            )
        norm_sq = expr(
            " + ".join(f"{VECTOR}[{i}] * {VECTOR}[{i}]" for i in range(width))
        )
        flagged_df = df.select(
            VECTOR, (norm_sq > width / rate).alias("far"), rand(seed).alias("draw")
        )
        sample = PointSet.of(
            flagged_df.filter(col("far") | (col("draw") < rate)), width, "far"
        )
        return cls(sample.frame, width, is_grouped=True, rate=rate)

    def size(self) -> int:
        origin = np.zeros((1, self.width))
        strata = super().totals(
            [TotalsRequest(origin, _NEAR), TotalsRequest(origin, _FAR)]
        )
        return sum(int(totals.sizes[0]) for totals in strata)

    def totals(self, requests: Sequence[TotalsRequest]) -> list[ClusterTotals]:
        strata = super().totals(_expand_to_both_strata(requests))
        return [
            ClusterTotals(
                *(
                    near_sum / self.rate + far_sum
                    for near_sum, far_sum in zip(near, far)
                )
            )
            for near, far in zip(strata[::2], strata[1::2])
        ]

    def draw(self, requests: Sequence[SampleRequest]) -> list[np.ndarray]:
        """Sample up to the requested count from each stratum, returning the near points first."""
        strata = super().draw(_expand_to_both_strata(requests))
        return [np.vstack(pair) for pair in zip(strata[::2], strata[1::2])]


def _expand_to_both_strata[T: (TotalsRequest, SampleRequest)](
    requests: Sequence[T],
) -> list[T]:
    return [
        request._replace(group=group) for request in requests for group in (_NEAR, _FAR)
    ]
