"""Standardizing features to mean 0 and sample standard deviation 1.

The columns must hold finite doubles, as :func:`skytypes.operators.vectors.usable_rows` leaves
them. A constant feature, or a single row, standardizes to 0.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from skytypes.functions import moments
from skytypes.functions.sqltext import number, quoted
from skytypes.operators.lookup import join_lookup
from skytypes.operators.statistics import summarize
from skytypes.operators.vectors import assemble_vector
from skytypes.schema import VECTOR

# With more columns than this, their aggregates side by side are too wide for generated code.
MAX_WIDE_AGG_COLUMNS = 12


@dataclass(frozen=True)
class Scaler:
    """The means and deviations of some columns, and the number of rows they were taken from."""

    columns: Sequence[str]
    means: Sequence[float]
    stds: Sequence[float]
    rows: int

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], allow_empty: bool = False
    ) -> "Scaler":
        """Measure the columns in one aggregation. No rows is an error unless allowed."""
        rows, means, stds = _compute_column_stats(df, columns)
        if not rows:
            if not allow_empty:
                raise ValueError("the input has no usable rows")
            means = stds = [0.0] * len(columns)
        if not all(
            value is not None and math.isfinite(value) for value in (*means, *stds)
        ):
            raise ValueError(
                "the features hold missing or infinite values, or overflow"
            )
        return cls(list(columns), means, stds, rows)

    def z_scores_sql(self) -> list[str]:
        return [
            f"({quoted(column)} - {number(mean)}) / {number(std)}" if std else "0D"
            for column, mean, std in zip(self.columns, self.means, self.stds)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each row's standardized vector. Works on streams too."""
        return df.withColumn(VECTOR, expr(f"array({', '.join(self.z_scores_sql())})"))

    def restore(self, vectors: np.ndarray) -> np.ndarray:
        """Standardized vectors, such as centers, in the columns' own units."""
        return vectors * np.array(self.stds) + np.array(self.means)


def standardize_by_group(
    df: DataFrame, columns: Sequence[str], key: str, scalers: DataFrame | None = None
) -> DataFrame:
    """Add each row's vector, standardized within its group. Rows with a null key are left out.

    ``scalers`` is a result of ``summarize`` by the key; by default that of the rows themselves.
    """
    if scalers is None:
        scalers = summarize(df, columns, by=[key])
    lookup = scalers.selectExpr(quoted(key), "mean AS _mean", "std AS _std")
    z_scores = [
        moments.z_score_sql(quoted(column), f"_mean[{position}]", f"_std[{position}]")
        for position, column in enumerate(columns)
    ]
    joined = join_lookup(df, lookup, key)
    return joined.withColumn(VECTOR, expr(f"array({', '.join(z_scores)})")).drop(
        "_mean", "_std"
    )


def _compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, list[float], list[float]]:
    """The row count, means and deviations. A wide table is aggregated by column number."""
    # As NaN, a null spoils its column's mean instead of being skipped in silence.
    names = list(map(quoted, columns))
    df = df.selectExpr(
        *(f"coalesce(double({name}), double('nan')) AS {name}" for name in names)
    )
    if len(columns) <= MAX_WIDE_AGG_COLUMNS:
        return summarize(df, columns).first()
    values = df.select(posexplode(assemble_vector(columns)).alias("position", "value"))
    measured = sorted(summarize(values, ["value"], by=["position"]).collect())
    rows = measured[0].n if measured else 0
    return rows, [row.mean[0] for row in measured], [row.std[0] for row in measured]
