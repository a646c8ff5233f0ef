"""Wind analysis by weather type: wind roses and fire weather risk."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    try_divide,
    when,
)

from skytypes.frames import collect_bounded, create_local_dataframe
from skytypes.operators.conversion import Conversion
from skytypes.plans.common import read_labelled_readings
from skytypes.sources.tables import Centers, SourceLike

# The points of the compass, clockwise from north.
COMPASS_POINTS = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split()


def cluster_wind_roses(
    spark: SparkSession,
    source: SourceLike,
    *,
    centers: Centers = "base",
    calm_below_mph: float = 1,
) -> DataFrame:
    """Compute wind frequency and mean speed per cluster and compass sector.

    Directions are binned because their arithmetic mean is misleading: 350 and 10 degrees average
    to south. The sector is ``calm`` if the wind is too weak to turn a vane, and ``unknown`` if the
    direction is outside 0 to 360.
    """
    _, labelled = read_labelled_readings(spark, source, centers)
    direction = col("avg_wind_direction")
    sector_index = floor(direction / (360 / len(COMPASS_POINTS)) + 0.5) % len(
        COMPASS_POINTS
    )
    sector = (
        when(col("avg_wind_speed") < calm_below_mph, "calm")
        .when(
            direction.between(0, 360),
            get(lit(COMPASS_POINTS), sector_index.cast("int")),
        )
        .otherwise("unknown")
    )
    return (
        Conversion()
        .apply(labelled)
        .groupBy("cluster_no", sector.alias("sector"))
        .agg(count("*").alias("n"), avg("avg_wind_speed").alias("mean_speed_mph"))
        .withColumn(
            "share", col("n") / F.sum("n").over(Window.partitionBy("cluster_no"))
        )
    )


def fire_weather_by_cluster(
    spark: SparkSession,
    source: SourceLike,
    *,
    centers: Centers = "fine",
    max_humidity: float = 15,
    min_wind_mph: float = 25,
    min_gust_mph: float = 35,
) -> DataFrame:
    """Score each cluster as a predictor of fire weather (dry, windy conditions).

    ``precision`` is the fraction of the cluster's readings that are fire weather. ``recall`` is the
    fraction of all fire weather readings that fall in the cluster, or null if there are none.
    """
    model, labelled = read_labelled_readings(spark, source, centers)
    is_windy = (col("avg_wind_speed") >= min_wind_mph) | (
        col("max_wind_speed") >= min_gust_mph
    )
    is_fire_weather = is_windy & (col("relative_humidity") <= max_humidity)
    per_cluster = Conversion().apply(labelled).groupBy("cluster_no")
    counts = per_cluster.agg(
        count("*").alias("n"), count_if(is_fire_weather).alias("risky")
    )
    rows = collect_bounded(counts, len(model.centers), "clusters")
    recall = try_divide("risky", lit(sum(row.risky for row in rows)))
    scores = {"precision": col("risky") / col("n"), "recall": recall}
    return create_local_dataframe(spark, rows, counts.schema).withColumns(scores)
