"""Cluster assignment and imputation for rows with missing features."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from skytypes.functions.missing import finite_sql
from skytypes.functions.sqltext import quoted
from skytypes.operators.kmeans.assign import lookup_by_cluster, with_nearest
from skytypes.operators.scaling import Scaler
from skytypes.schema import VECTOR


def impute_missing_features(
    df: DataFrame, scaler: Scaler, centers: np.ndarray
) -> DataFrame:
    """Return rows with some, but not all, features missing, imputed from the nearest center.

    Adds ``missing_count``, the nearest ``cluster_no`` based on the finite features, and
    ``filled``: the unscaled features, with non-finite values replaced by that center's values.
    """
    finite_checks = [finite_sql(column) for column in scaler.columns]
    missing_count = " + ".join(f"int(NOT {check})" for check in finite_checks)
    z_scores = [
        f"IF({check}, {z}, NULL)"
        for check, z in zip(finite_checks, scaler.z_scores_sql())
    ]
    imputed_exprs = [
        f"IF({check}, {quoted(column)}, _center[{i}])"
        for i, (check, column) in enumerate(zip(finite_checks, scaler.columns))
    ]
    incomplete_df = df.selectExpr(
        "*",
        f"{missing_count} AS missing_count",
        f"array({', '.join(z_scores)}) AS {VECTOR}",
    ).filter(col("missing_count").between(1, len(finite_checks) - 1))
    return (
        with_nearest(incomplete_df, centers, skip_missing=True)
        .withColumn("_center", lookup_by_cluster(scaler.restore(centers)))
        .withColumn("filled", expr(f"array({', '.join(imputed_exprs)})"))
        .drop("_center")
    )
