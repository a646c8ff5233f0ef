"""Coresets: small weighted samples that approximate the full k-means cost for any centers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, floor, rand

from skytypes.frames import collect_bounded, create_local_dataframe
from skytypes.operators.kmeans.starts import Sketch
from skytypes.operators.vectors import unpack_vector
from skytypes.schema import VECTOR

_SHELLS_PER_DOUBLING = 2


def build_coreset(df: DataFrame, width: int, size: int, seed: int) -> Sketch:
    """Sample a weighted coreset of at most ``size`` standardized vectors.

    Points are stratified by distance from the mean and by nearest axis. Samples are allocated half
    by point count and half by squared distance, as in the lightweight coresets of Bachem, Lucic
    and Krause, with at least one per stratum. Each stratum is randomly split into that many
    buckets, and one random point per bucket is kept, weighted by the bucket size. As a result,
    cost estimates are unbiased, weights sum to the point count, and rare outliers are represented.
    """
    coord_cols = [f"_x{i}" for i in range(width)]
    norm_sq = " + ".join(f"{name} * {name}" for name in coord_cols)
    axes = [*coord_cols, *(f"-{name}" for name in coord_cols)]
    distance_bin = f"int({_SHELLS_PER_DOUBLING} * log2(1 + _length))"
    nearest_axis = (
        f"array_position(array({', '.join(axes)}), greatest({', '.join(axes)}))"
    )
    points_df = (
        unpack_vector(df, VECTOR, coord_cols)
        .selectExpr(*coord_cols, f"{norm_sq} AS _length")
        .selectExpr("*", f"{distance_bin} * {len(axes)} + {nearest_axis} AS stratum")
    )

    # Standardized points have a mean squared norm of about `width`.
    importance = expr(f"sum({width} + _length) AS importance")
    strata = collect_bounded(
        points_df.groupBy("stratum").agg(importance), size, "strata to sample"
    )
    remaining = size - len(strata)
    total = sum(row.importance for row in strata)
    allocations = [
        (row.stratum, 1 + int(remaining * row.importance / total)) for row in strata
    ]
    allocations_df = create_local_dataframe(
        df.sparkSession, allocations, "stratum bigint, cells int"
    )

    # One random value gives both the bucket (integer part) and the rank in it (fractional part).
    bucketed_df = points_df.join(broadcast(allocations_df), "stratum").withColumn(
        "_draw", rand(seed) * col("cells")
    )
    sample_sql = ", ".join(f"min_by({name}, _draw)" for name in coord_cols)
    sample_df = bucketed_df.groupBy("stratum", floor("_draw")).agg(
        expr(f"array({sample_sql})"), F.count("*")
    )
    rows = sorted(collect_bounded(sample_df, size, "summary vectors"))
    vectors = np.reshape([vector for _, _, vector, _ in rows], (-1, width))
    return Sketch(vectors, np.array([count for *_, count in rows], dtype=float))
