"""Pearson correlation and PCA over columns of finite doubles."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from skytypes.frames import create_local_dataframe
from skytypes.operators.scaling import Scaler
from skytypes.operators.vectors import unpack_vector
from skytypes.schema import VECTOR


def correlation_matrix(
    df: DataFrame, columns: Sequence[str]
) -> tuple[Scaler, np.ndarray]:
    """Return the fitted scaler and the Pearson correlation matrix, with 0 for constant columns.

    Standardizing first leaves one sum per column pair. ``corr`` buffers six values per pair, which
    disables whole-stage codegen with only a few columns and is slower than the two passes here.
    """
    scaler = Scaler.fit(df, columns, allow_empty=True)
    matrix = np.zeros((len(columns), len(columns)))
    if scaler.rows > 1:
        z_cols = [f"z{i}" for i in range(len(columns))]
        z_scores = unpack_vector(scaler.transform(df).select(VECTOR), VECTOR, z_cols)
        row_idx, col_idx = np.triu_indices(len(columns))
        sums = z_scores.selectExpr(
            *(f"sum(z{i} * z{j})" for i, j in zip(row_idx, col_idx))
        ).first()
        matrix[row_idx, col_idx] = matrix[col_idx, row_idx] = np.array(sums) / (
            scaler.rows - 1
        )
    return scaler, matrix.clip(-1, 1)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson ``correlation`` of each column pair, or null if either is constant."""
    scaler, matrix = correlation_matrix(df, columns)
    rows = []
    for i, j in itertools.combinations(range(len(columns)), 2):
        correlation = float(matrix[i, j]) if scaler.stds[i] and scaler.stds[j] else None
        rows.append((columns[i], columns[j], scaler.rows, correlation))
    schema = "feature_a string, feature_b string, n bigint, correlation double"
    return create_local_dataframe(df.sparkSession, rows, schema)


def principal_components(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the principal components of the standardized columns, by descending ``variance``.

    ``loadings`` is a unit vector over the columns, signed so that its largest-magnitude entry is
    positive. The result is empty if all columns are constant.
    """
    _, matrix = correlation_matrix(df, columns)
    rows = []
    if matrix.any():
        variances, eigenvectors = np.linalg.eigh(matrix)
        variances, eigenvectors = variances[::-1].clip(0), eigenvectors.T[::-1]
        ratios = variances / variances.sum()
        loadings = [(v * np.sign(v[np.abs(v).argmax()])).tolist() for v in eigenvectors]
        rows = zip(range(len(columns)), variances, ratios, ratios.cumsum(), loadings)
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "component_no int, variance double, share double, cumulative_share double, "
        "loadings array<double>",
    )
