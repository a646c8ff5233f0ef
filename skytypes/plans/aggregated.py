"""Cluster readings averaged per station and hour, or per station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, cos, radians, sin

from skytypes.functions.clock import hour_start
from skytypes.operators.kmeans.assign import with_nearest
from skytypes.operators.kmeans.fit import KMeansSettings, fit, reseed_empty_clusters
from skytypes.operators.statistics import summarize
from skytypes.operators.vectors import unpack_vector, usable_rows
from skytypes.plans.common import build_cluster_table, standardized_points
from skytypes.schema import HAS_STATION_AND_TIME, VECTOR
from skytypes.sources.tables import SourceLike, read_table
from skytypes.storage.workspace import snapshot

CLIMATE_FEATURES = (
    "air_pressure",
    "air_temp",
    "avg_wind_speed",
    "max_wind_speed",
    "relative_humidity",
)
HOURLY_FEATURES = ("air_temp", "relative_humidity", "wind_from_east", "wind_from_north")


def hourly_wind_vector_clusters(
    spark: SparkSession,
    source: SourceLike,
    *,
    settings: KMeansSettings = KMeansSettings(clusters=8, seed=42),
) -> DataFrame:
    """Cluster hourly station means of temperature, humidity and two wind components.

    Hourly averaging keeps high-frequency loggers from dominating. Using wind components keeps
    359 degrees close to 0.
    """
    input_columns = [
        "air_temp",
        "relative_humidity",
        "avg_wind_speed",
        "avg_wind_direction",
    ]
    readings = read_table(
        spark, source, "readings", ["station_id", "observed_at", *input_columns]
    )
    readings = usable_rows(readings, input_columns)
    speed = col("avg_wind_speed")
    angle = radians("avg_wind_direction")
    features = readings.filter(HAS_STATION_AND_TIME).withColumns(
        {
            "hour_start": hour_start("observed_at"),
            "wind_from_east": speed * sin(angle),
            "wind_from_north": speed * cos(angle),
        }
    )
    hourly_means = _compute_group_means(
        features, HOURLY_FEATURES, ["station_id", "hour_start"]
    )
    with standardized_points(hourly_means, HOURLY_FEATURES) as (_, points):
        return build_cluster_table(spark, fit(points, settings))


def station_climate_groups(
    spark: SparkSession,
    source: SourceLike,
    *,
    settings: KMeansSettings = KMeansSettings(clusters=5, seed=42, runs=4),
) -> DataFrame:
    """Cluster stations by their long-term means to identify which can share a model."""
    readings = usable_rows(
        read_table(spark, source, "readings", ["station_id", *CLIMATE_FEATURES]),
        CLIMATE_FEATURES,
    )
    station_means = _compute_group_means(
        readings.filter("station_id IS NOT NULL"), CLIMATE_FEATURES, ["station_id"]
    )
    with standardized_points(station_means, CLIMATE_FEATURES) as (scaler, points):
        model = reseed_empty_clusters(points, fit(points, settings), settings.seed)
    labelled = with_nearest(scaler.transform(station_means), model.centers)
    return labelled.select(
        "station_id", "n", col(VECTOR).alias("climate"), "cluster_no"
    )


def _compute_group_means(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Materialize each group's row count and means, so the readings are aggregated only once."""
    return snapshot(
        unpack_vector(summarize(df, columns, by, ["mean"]), "mean", columns).drop(
            "mean"
        )
    )
