"""Detect dry, windy days relative to each station's baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    sort_array,
    struct,
    when,
)

from skytypes.frames import iter_pages
from skytypes.functions.moments import z_score_sql
from skytypes.operators.conversion import Conversion
from skytypes.operators.lookup import join_lookup
from skytypes.plans.common import read_usable_readings
from skytypes.plans.refitting import STATIONS_PER_STEP, fit_each_station
from skytypes.reporting import report
from skytypes.schema import FEATURES, HAS_STATION_AND_TIME
from skytypes.sources.tables import Centers, SourceLike, read_centers
from skytypes.storage.journal import Journal
from skytypes.storage.workspace import snapshot


def station_dry_wind_days(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    centers: Centers = "base",
    deviations: float = 0.3,
) -> DataFrame:
    """Return the days on which each station had readings in its dry-wind cluster.

    A separate model is fit per station. Its dry-wind cluster is the non-empty cluster whose
    standardized wind speed most exceeds its standardized humidity, among those more than
    ``deviations`` standard deviations windier and drier than the station mean. Reports that
    cluster's center in physical units for each station, and the stations that have none.
    """
    initial_centers = read_centers(spark, source, centers)
    readings = read_usable_readings(spark, source, ["station_id", "observed_at"])
    readings = readings.filter(HAS_STATION_AND_TIME)
    journal = Journal.for_job(spark, output, "dry-winds")
    clusters = fit_each_station(journal, readings, initial_centers)
    models = snapshot(
        _choices(clusters, deviations).join(journal.read("scalers"), "station_id")
    )
    _report_dry_wind_centers(models)

    joined_df = join_lookup(
        readings, models.filter("cluster_no IS NOT NULL").drop("n"), "station_id"
    )
    squared_diffs = [
        f"pow({z_score_sql(name, f'mean[{i}]', f'std[{i}]')} - center[{i}], 2)"
        for i, name in enumerate(FEATURES)
    ]
    distances = f"transform(centers, (center, j) -> struct({' + '.join(squared_diffs)}, j AS no))"
    is_dry = col("is_dry")
    gust_mph = when(is_dry, col("max_wind_speed") * Conversion().factor)
    return (
        joined_df.selectExpr("*", f"array_min({distances}).no = cluster_no AS is_dry")
        .groupBy("station_id", expr("date(observed_at) AS observed_day"), "cluster_no")
        .agg(
            count_if(is_dry).alias("n"),
            F.max(gust_mph).alias("peak_gust_mph"),
            (count_if(is_dry) / count("*")).alias("share"),
        )
        .filter("n > 0")
    )


def _choices(clusters: DataFrame, deviations: float) -> DataFrame:
    """Return each station's ``centers`` and dry-wind ``cluster_no`` (null if none qualifies)."""
    speed, humidity = (
        col("center")[FEATURES.index(name)]
        for name in ("avg_wind_speed", "relative_humidity")
    )
    is_candidate = (col("size") > 0) & (speed > deviations) & (humidity < -deviations)
    best_candidate = F.min(when(is_candidate, struct(humidity - speed, "cluster_no")))
    sorted_clusters = sort_array(collect_list(struct("cluster_no", "center")))
    return clusters.groupBy("station_id").agg(
        sorted_clusters["center"].alias("centers"),
        best_candidate["cluster_no"].alias("cluster_no"),
    )


def _report_dry_wind_centers(models: DataFrame) -> None:
    unscaled_center = "transform(centers[cluster_no], (z, i) -> mean[i] + z * std[i])"
    for page in iter_pages(
        models.selectExpr("station_id", unscaled_center),
        "station_id",
        STATIONS_PER_STEP,
    ):
        report(dry_wind_centers={station: center for station, center in page if center})
        report(
            stations_without_dry_wind=[
                station for station, center in page if not center
            ]
        )
