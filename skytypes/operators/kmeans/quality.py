"""Clustering evaluation. Labelled DataFrames have a vector, ``cluster_no`` and ``dist_sq``."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    dense_rank,
    element_at,
    expr,
    lit,
    posexplode,
    row_number,
    spark_partition_id,
    sqrt,
    zip_with,
)

from skytypes.frames import collect_bounded, create_local_dataframe
from skytypes.functions.sqltext import number
from skytypes.operators.kmeans.assign import (
    nearest_center_per_model,
    lookup_by_cluster,
    with_distances,
)
from skytypes.operators.statistics import summarize
from skytypes.operators.vectors import unpack_vector
from skytypes.schema import VECTOR


def compute_silhouette(labelled_df: DataFrame, centers: np.ndarray) -> DataFrame:
    """Return each non-empty cluster's ``size`` and mean ``silhouette``, and the ``overall`` mean.

    Squared distances avoid pairwise comparisons: the mean squared distance from a point to a
    cluster is its squared distance to the cluster's mean plus the cluster's variance. A point
    scores 0 if its cluster is a singleton or the only non-empty cluster.
    """
    coord_cols = [f"_x{i}" for i in range(centers.shape[1])]
    stats_df = summarize(
        unpack_vector(labelled_df, VECTOR, coord_cols),
        coord_cols,
        ["cluster_no"],
        ["mean", "scatter"],
    )
    clusters = collect_bounded(stats_df, len(centers), "clusters")
    score_sums = {}
    if len(clusters) > 1:
        means = np.array([cluster.mean for cluster in clusters])
        dist_df, dist_cols = with_distances(
            labelled_df.select("cluster_no", VECTOR), means
        )
        intra_cases, inter_exprs = [], []
        for cluster, dist_col in zip(clusters, dist_cols):
            mean_dist = f"({dist_col} + {number(sum(cluster.scatter) / cluster.n)})"
            mean_dist_excl_self = (
                f"{mean_dist} * try_divide({cluster.n}D, {cluster.n - 1})"
            )
            intra_cases.append(f"WHEN {cluster.cluster_no} THEN {mean_dist_excl_self}")
            inter_exprs.append(
                f"IF(cluster_no = {cluster.cluster_no}, NULL, {mean_dist})"
            )
        mean_dist_df = dist_df.selectExpr(
            "cluster_no",
            f"CASE cluster_no {' '.join(intra_cases)} END AS a",
            f"least({', '.join(inter_exprs)}) AS b",
        )
        score_sum_expr = expr("sum(coalesce(try_divide(b - a, greatest(a, b)), 0))")
        score_sums = dict(
            mean_dist_df.groupBy("cluster_no").agg(score_sum_expr).collect()
        )
    num_points = sum(cluster.n for cluster in clusters)
    rows = [
        (
            c.cluster_no,
            c.n,
            score_sums.get(c.cluster_no, 0) / c.n,
            sum(score_sums.values()) / num_points,
        )
        for c in clusters
    ]
    schema = "cluster_no int, size bigint, silhouette double, overall double"
    return create_local_dataframe(labelled_df.sparkSession, rows, schema)


def compute_cluster_overlaps(
    df: DataFrame, centers: np.ndarray, other_centers: Sequence[np.ndarray]
) -> DataFrame:
    """Compute the overlap between the clusters of ``centers`` and those of each other model.

    Returns one row per ``cluster_no``, ``other_no`` and ``other_cluster`` with points in common.
    ``n`` is the intersection size and ``overlap`` is the Jaccard index.
    """
    labels_df = df.select(
        nearest_center_per_model([centers, *other_centers]).alias("labels")
    )
    pairs_df = labels_df.select(
        col("labels")[0].alias("cluster_no"),
        posexplode(F.slice("labels", 2, len(other_centers))).alias(
            "other_no", "other_cluster"
        ),
    )
    counts_df = pairs_df.groupBy(*pairs_df.columns).agg(count("*").alias("n"))
    cluster_size = F.sum("n").over(Window.partitionBy("other_no", "cluster_no"))
    other_size = F.sum("n").over(Window.partitionBy("other_no", "other_cluster"))
    return counts_df.withColumn(
        "overlap", col("n") / (cluster_size + other_size - col("n"))
    )


def find_exemplars(labelled_df: DataFrame, id_column: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows per cluster, ranked in ``place`` by ascending distance, then ID.

    Duplicate rows count once. Each input partition is first filtered to its local top N, so large
    clusters and heavily duplicated rows don't cause skew.
    """
    order_cols = ["dist_sq", id_column]
    local_window = Window.partitionBy("cluster_no", "_partition").orderBy(*order_cols)
    candidates_df = (
        labelled_df.withColumn("_partition", spark_partition_id())
        .withColumn("place", dense_rank().over(local_window))
        .filter(col("place") <= top_n)
        .drop("_partition", "place")
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("cluster_no").orderBy(*order_cols))
    return candidates_df.withColumn("place", rank).filter(col("place") <= top_n)


def find_outliers(
    labelled_df: DataFrame,
    centers: np.ndarray,
    features: Sequence[str],
    num_stddevs: float,
) -> DataFrame:
    """Return rows whose ``distance`` from their center exceeds their cluster's ``threshold``.

    The threshold is the mean distance plus ``num_stddevs`` sample standard deviations.
    ``main_feature`` is the feature that deviates most from the center; ties go to the first.
    """
    dist_df = labelled_df.withColumn("distance", sqrt("dist_sq"))
    thresholds = np.zeros(len(centers))
    stats_df = summarize(dist_df, ["distance"], ["cluster_no"])
    for cluster in collect_bounded(stats_df, len(centers), "clusters"):
        thresholds[cluster.cluster_no] = cluster.mean[0] + num_stddevs * cluster.std[0]
    outliers_df = dist_df.withColumn("threshold", lookup_by_cluster(thresholds)).filter(
        "distance > threshold"
    )
    abs_diffs = zip_with(
        VECTOR, lookup_by_cluster(centers), lambda value, center: F.abs(value - center)
    )
    max_diff_pos = array_position(abs_diffs, array_max(abs_diffs)).cast("int")
    return outliers_df.withColumn(
        "main_feature", element_at(lit(list(features)), max_diff_pos)
    )
