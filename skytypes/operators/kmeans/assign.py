"""Nearest-center assignment. Requires no shuffle and supports streaming DataFrames."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from skytypes.functions.kernels import (
    as_points,
    find_nearest_centers,
    squared_distances,
)
from skytypes.functions.sqltext import pushdown_barrier_sql, number, quoted
from skytypes.schema import VECTOR

# Up to this many center coordinates, distance expressions are inlined in one generated JVM method.
# Above it, the method is too large for the JIT compiler and matrix multiplication is faster.
MAX_INLINE_VALUES = 128


def with_nearest(
    df: DataFrame, centers: np.ndarray, skip_missing: bool = False
) -> DataFrame:
    """Add ``cluster_no`` and ``dist_sq``: the nearest center and the squared distance to it.

    Distances are Euclidean, and ties go to the first center. A vector with a null or NaN element
    yields nulls, unless ``skip_missing`` is set, in which case those elements are ignored. A null
    vector, or one whose dimension differs from the centers, raises an error.
    """
    if not len(centers):
        return df.selectExpr("*", "int(NULL) AS cluster_no", "double(NULL) AS dist_sq")
    if centers.size <= MAX_INLINE_VALUES and not skip_missing:
        return _nearest_inline(df, centers)
    return _nearest_by_matrix(df, centers, skip_missing)


def nearest_center_per_model(center_sets: Sequence[np.ndarray]) -> Column:
    """Return an array column of the nearest center index per model. Vectors must be finite."""

    @arrow_udf("array<int>")
    def nearest_centers(vectors: pa.Array) -> pa.Array:
        points = as_points(vectors, center_sets[0].shape[1])
        labels = np.column_stack(
            [find_nearest_centers(points, centers) for centers in center_sets]
        )
        offsets = np.arange(len(labels) + 1, dtype=np.int32) * len(center_sets)
        return pa.ListArray.from_arrays(offsets, labels.astype(np.int32).ravel())

    return nearest_centers(VECTOR)


def with_distances(
    df: DataFrame, centers: np.ndarray
) -> tuple[DataFrame, Sequence[str]]:
    """Add a squared distance column per center, returning the DataFrame and new column names."""
    input_cols = list(map(quoted, df.columns))
    # Non-nullable coordinates avoid a null check on every operation in the generated code.
    dims = range(centers.shape[1])
    coord_exprs = [
        f"coalesce(get({VECTOR}, {i}), double('nan')) AS _x{i}" for i in dims
    ]
    dist_cols = [f"_distance{j}" for j in range(len(centers))]
    dist_exprs = []
    for name, center in zip(dist_cols, centers):
        diffs = [f"(_x{i} - {number(value)})" for i, value in enumerate(center)]
        dist_exprs.append(
            " + ".join(f"{diff} * {diff}" for diff in diffs) + f" AS {name}"
        )
    return (
        df.selectExpr(*input_cols, *coord_exprs).selectExpr(*input_cols, *dist_exprs),
        dist_cols,
    )


def lookup_by_cluster(values: np.ndarray) -> Column:
    """Look up the scalar or vector in ``values`` for each row's ``cluster_no``."""

    def to_sql(value: np.ndarray) -> str:
        return (
            f"array({', '.join(map(to_sql, value))})" if value.ndim else number(value)
        )

    return expr(f"{to_sql(values)}[cluster_no]")


def _nearest_inline(df: DataFrame, centers: np.ndarray) -> DataFrame:
    dist_df, dist_cols = with_distances(df, centers)
    width = centers.shape[1]
    min_dist_expr = (
        f"IF(size({VECTOR}) = {width}, nanvl(least({', '.join(dist_cols)}, NULL), NULL), "
        f"raise_error('every vector must have {width} values')) AS _least"
    )
    cases = " ".join(f"WHEN {name} THEN {j}" for j, name in enumerate(dist_cols))
    label_expr = pushdown_barrier_sql(
        f"CASE _least {cases} END AS cluster_no", "_least AS dist_sq"
    )
    return dist_df.selectExpr("*", min_dist_expr).selectExpr(
        *map(quoted, df.columns), label_expr
    )


def _nearest_by_matrix(
    df: DataFrame, centers: np.ndarray, skip_missing: bool
) -> DataFrame:
    @arrow_udf("cluster_no int, dist_sq double")
    def nearest_center(vectors: pa.Array) -> pa.Array:
        points = as_points(vectors, centers.shape[1])
        labels = find_nearest_centers(points, centers)
        if skip_missing:
            points = np.where(np.isnan(points), centers[labels].T, points)
        distances = squared_distances(points, centers, labels)
        null_mask = np.isnan(distances)
        fields = [
            pa.array(labels, pa.int32(), null_mask),
            pa.array(distances, mask=null_mask),
        ]
        return pa.StructArray.from_arrays(fields, ["cluster_no", "dist_sq"])

    labelled_df = df.withColumn("_nearest", nearest_center(VECTOR))
    return labelled_df.select(*map(quoted, df.columns), "_nearest.*")
