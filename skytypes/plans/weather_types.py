"""Jobs that analyze the weather types defined by fixed cluster centers.

Every job standardizes the usable readings with a scaler fitted on all of them, then assigns each
reading to its nearest center.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt

from skytypes.frames import create_local_dataframe
from skytypes.functions.clock import period_start
from skytypes.operators.conversion import Conversion
from skytypes.operators.kmeans import quality
from skytypes.operators.kmeans.gaps import impute_missing_features
from skytypes.operators.kmeans.lloyd import evaluate_centers
from skytypes.operators.kmeans.model import ClusterModel
from skytypes.operators.kmeans.points import PointSet
from skytypes.operators.scaling import Scaler
from skytypes.operators.sequences import SeriesSpec, find_episodes, count_transitions
from skytypes.operators.statistics import describe, percentiles
from skytypes.operators.vectors import usable_rows
from skytypes.plans.common import (
    read_labelled_readings,
    read_readings,
    read_standardized_readings,
)
from skytypes.schema import FEATURES, HAS_STATION_AND_TIME, READING_KEYS
from skytypes.sources.tables import (
    Centers,
    SourceLike,
    read_center_sets,
    read_centers,
    read_table,
)


def assign_nearest_center(
    spark: SparkSession, source: SourceLike, *, centers: Centers = "dense"
) -> DataFrame:
    """Label every usable reading with its nearest center and the squared distance to it."""
    _, labelled = read_labelled_readings(spark, source, centers, ["reading_id"])
    return labelled.select("reading_id", "cluster_no", "dist_sq")


def label_incomplete_readings(
    spark: SparkSession, source: SourceLike, *, centers: Centers = "base"
) -> DataFrame:
    """Label incomplete readings by their available features and impute the rest from the center."""
    center_matrix = read_centers(spark, source, centers)
    readings = read_readings(spark, source, ["reading_id"])
    scaler = Scaler.fit(usable_rows(readings, FEATURES), FEATURES, allow_empty=True)
    imputed = impute_missing_features(
        readings.filter(lit(scaler.rows > 0)), scaler, center_matrix
    )
    return imputed.select("reading_id", "missing_count", "cluster_no", "filled")


def center_set_sizes_and_costs(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute sizes and costs for all ``start_centers`` sets in one pass, with empty clusters."""
    center_sets = read_center_sets(spark, source)
    _, vectors = read_standardized_readings(spark, source)
    results = evaluate_centers(
        PointSet.of(vectors, len(FEATURES)), list(center_sets.values())
    )
    rows = [
        (name, cluster_no, size, cost, result.cost)
        for name, result in zip(center_sets, results)
        for cluster_no, _, size, cost in result.rows()
    ]
    schema = (
        "set_name string, cluster_no int, size bigint, cost double, set_cost double"
    )
    return create_local_dataframe(spark, rows, schema)


def center_set_overlap(
    spark: SparkSession,
    source: SourceLike,
    *,
    base: Centers = "base",
    fine: Centers = "fine",
) -> DataFrame:
    """Compute the shared point count and Jaccard overlap between the clusters of two models."""
    base_centers, fine_centers = (
        read_centers(spark, source, centers) for centers in (base, fine)
    )
    _, vectors = read_standardized_readings(spark, source)
    return quality.compute_cluster_overlaps(
        vectors, base_centers, [fine_centers]
    ).selectExpr(
        "cluster_no AS base_cluster", "other_cluster AS fine_cluster", "n", "overlap"
    )


def cluster_profiles(
    spark: SparkSession, source: SourceLike, *, centers: Centers = "base"
) -> DataFrame:
    """Compute each feature's mean, standard deviation and range per cluster.

    Values are in physical units, so the weather types can be interpreted and named.
    """
    _, labelled = read_labelled_readings(spark, source, centers)
    statistics = ["mean", "std", "min_value", "max_value"]
    profiles = describe(
        Conversion().apply(labelled), FEATURES, ["cluster_no"], statistics
    )
    return profiles.drop("feature_no")


def cluster_exemplars(
    spark: SparkSession,
    source: SourceLike,
    *,
    centers: Centers = "fine",
    count: int = 5,
) -> DataFrame:
    """Return the ``count`` distinct readings of each cluster that are closest to its center."""
    _, labelled = read_labelled_readings(spark, source, centers, READING_KEYS)
    distances = labelled.select(*READING_KEYS, "cluster_no", "dist_sq")
    exemplars = quality.find_exemplars(distances, "reading_id", count)
    return exemplars.select("cluster_no", "place", *READING_KEYS, "dist_sq")


def cluster_outliers(
    spark: SparkSession,
    source: SourceLike,
    *,
    centers: Centers = "base",
    deviations: float = 3.0,
) -> DataFrame:
    """Return distinct readings unusually far from their center, with the most deviating feature."""
    model, labelled = read_labelled_readings(
        spark, source, centers, ["reading_id", "station_id"]
    )
    outliers = quality.find_outliers(labelled, model.centers, FEATURES, deviations)
    columns = [
        "reading_id",
        "station_id",
        "cluster_no",
        "distance",
        "threshold",
        "main_feature",
    ]
    return outliers.select(*columns).distinct()


def cluster_silhouette(
    spark: SparkSession, source: SourceLike, *, centers: Centers = "base"
) -> DataFrame:
    """Measure cluster separation as the exact mean silhouette score over all points."""
    model, labelled = read_labelled_readings(spark, source, centers)
    return quality.compute_silhouette(labelled, model.centers)


def approx_cluster_radii(
    spark: SparkSession,
    source: SourceLike,
    *,
    centers: Centers = "base",
    percents: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate distance-to-center percentiles per cluster, as thresholds for new readings."""
    _, labelled = read_labelled_readings(spark, source, centers)
    distances = labelled.withColumn("distance", sqrt("dist_sq"))
    radii = percentiles(distances, ["distance"], "cluster_no", percents, rank_error)
    return radii.drop("feature").withColumnRenamed("estimate", "radius")


def cluster_shares_by_district_month(
    spark: SparkSession, source: SourceLike, *, centers: Centers = "base"
) -> DataFrame:
    """Compute cluster shares by district and month. Unknown stations get a null district."""
    _, labelled = read_labelled_readings(
        spark, source, centers, ["station_id", "observed_at"]
    )
    month = period_start("observed_at", "month").alias("observed_month")
    # Pre-aggregate by station to keep the join small and avoid skew.
    per_station = labelled.filter("observed_at IS NOT NULL").groupBy(
        "station_id", month, "cluster_no"
    )
    return (
        per_station.count()
        .join(read_table(spark, source, "stations"), "station_id", "left")
        .groupBy("district", "observed_month", "cluster_no")
        .agg(F.sum("count").alias("n"), F.count("station_id").alias("station_count"))
        .withColumn("share", col("n") / _group_total("district", "observed_month"))
    )


def cluster_episodes(
    spark: SparkSession,
    source: SourceLike,
    *,
    centers: Centers = "base",
    max_gap_minutes: int = 60,
) -> DataFrame:
    """Sessionize each station's readings into single-cluster episodes, with their peak gust.

    Readings are deduplicated by station and timestamp, keeping the highest ``reading_id``.
    """
    labelled, series, sampling_df = _read_station_series(
        spark, source, centers, max_gap_minutes
    )
    gusts = labelled.withColumn(
        "peak_gust_mph", col("max_wind_speed") * Conversion().factor
    )
    return find_episodes(gusts, series, "peak_gust_mph", sampling_df)


def cluster_transitions(
    spark: SparkSession,
    source: SourceLike,
    *,
    centers: Centers = "base",
    max_gap_minutes: int = 60,
) -> DataFrame:
    """Count cluster transitions between consecutive readings of the same station.

    Readings are deduplicated by station and timestamp, keeping the highest ``reading_id``.
    """
    counts = count_transitions(
        *_read_station_series(spark, source, centers, max_gap_minutes)
    )
    counts = counts.toDF("from_cluster", "to_cluster", "n")
    return counts.withColumn("share", col("n") / _group_total("from_cluster"))


def _read_station_series(
    spark: SparkSession, source: SourceLike, centers: Centers, max_gap_minutes: int
) -> tuple[DataFrame, SeriesSpec, DataFrame]:
    """Return the labelled readings, their series spec, and the raw readings for sampling.

    Both DataFrames exclude rows with a null station or timestamp.
    """
    center_matrix = read_centers(spark, source, centers)
    raw = read_readings(spark, source, READING_KEYS)
    scaler = Scaler.fit(usable_rows(raw, FEATURES), FEATURES, allow_empty=True)
    labelled = ClusterModel(scaler, center_matrix).label(raw)
    max_gap = timedelta(minutes=max_gap_minutes)
    series = SeriesSpec(
        "station_id", "observed_at", "cluster_no", "reading_id", max_gap
    )
    return (
        labelled.filter(HAS_STATION_AND_TIME),
        series,
        raw.filter(HAS_STATION_AND_TIME),
    )


def _group_total(*group_cols: str) -> Column:
    """Sum the count column ``n`` over a window partitioned by ``group_cols``."""
    return F.sum("n").over(Window.partitionBy(*group_cols))
