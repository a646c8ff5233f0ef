"""Data quality checks for sensor faults that null filtering does not catch.

An outlier can form its own cluster, and a stuck sensor looks like a very stable weather type. These
jobs only flag such values; the user decides what to exclude.
"""

import operator
from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    isnan,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    zip_with,
)

from skytypes.functions import units
from skytypes.functions.missing import all_finite
from skytypes.functions.units import METERS_PER_SECOND
from skytypes.operators.conversion import multiply_columns
from skytypes.operators.selection import get_latest_per_key
from skytypes.operators.sequences import SeriesSpec, find_episodes, with_nearest_values
from skytypes.operators.vectors import cast_to_doubles, assemble_vector
from skytypes.plans.common import read_readings
from skytypes.reporting import report
from skytypes.schema import FEATURES, HAS_STATION_AND_TIME, READING_KEYS
from skytypes.sources.tables import SourceLike, as_source, read_table
from skytypes.storage.workspace import snapshot

# Inclusive (min, max) bounds for each column or SQL expression, in the table's units.
PLAUSIBLE_RANGES = {
    "air_pressure": (600, 1100),
    "air_temp": (-50, 60),
    "avg_wind_direction": (0, 360),
    "avg_wind_speed": (0, 60),
    "max_wind_direction": (0, 360),
    "max_wind_speed": (0, 80),
    "relative_humidity": (0, 100),
    "max_wind_speed - avg_wind_speed": (0, 20),
}
# Values that can legitimately stay constant for hours, in calm air or fog.
ALLOWED_CONSTANT_VALUES = {
    "avg_wind_speed": 0,
    "max_wind_speed": 0,
    "relative_humidity": 100,
}
# Features that portable kits and stations measure in the same way.
KIT_FEATURES = ("air_pressure", "air_temp", "avg_wind_speed", "relative_humidity")


def implausible_readings(
    spark: SparkSession,
    source: SourceLike,
    *,
    ranges: Mapping[str, tuple[float, float]] = PLAUSIBLE_RANGES,
) -> DataFrame:
    """Return deduplicated out-of-range values, each with the bound it violates."""
    conditions, violations = [], []
    for quantity, (low, high) in ranges.items():
        value = expr(quantity).cast("double")
        bound = when(value < low, float(low)).otherwise(float(high))
        conditions.append(~isnan(value) & ~value.between(low, high))
        violations.append(when(conditions[-1], struct(lit(quantity), value, bound)))
    out_of_range = (
        as_source(source)
        .read(spark, "readings")
        .filter(reduce(operator.or_, conditions))
    )
    violation_cols = inline(array_compact(array(*violations))).alias(
        "quantity", "value", "bound"
    )
    return out_of_range.select(*READING_KEYS, violation_cols).distinct()


def stuck_sensor_days(
    spark: SparkSession,
    source: SourceLike,
    *,
    min_readings: int = 6,
    min_hours: float = 2,
    max_gap_minutes: int = 120,
) -> DataFrame:
    """Find the days on which a station's sensor reported a constant value for hours.

    A run ends when the value changes or a gap exceeds ``max_gap_minutes``. Each run produces one
    row per day it spans, with its value, total reading count ``n``, and start and end times. Each
    sensor is checked independently on its finite values, deduplicated by timestamp to keep the
    highest reading id.
    """
    readings = read_readings(spark, source, READING_KEYS, where=HAS_STATION_AND_TIME)
    sensor_values = (
        readings.select(
            *READING_KEYS, posexplode(assemble_vector(FEATURES)).alias("place", "value")
        )
        .filter(all_finite(["value"]))
        .withColumn("sensor", struct("station_id", "place"))
    )
    max_gap = timedelta(minutes=max_gap_minutes)
    series_spec = SeriesSpec("sensor", "observed_at", "value", "reading_id", max_gap)
    allowed_value = lit([ALLOWED_CONSTANT_VALUES.get(name) for name in FEATURES])[
        col("place")
    ]
    days = sequence(col("started_at").cast("date"), col("ended_at").cast("date"))
    return (
        find_episodes(sensor_values, series_spec, "place")
        .filter(col("ended_at") - col("started_at") >= timedelta(hours=min_hours))
        .filter((col("n") >= min_readings) & ~col("value").eqNullSafe(allowed_value))
        .select(
            "sensor.station_id",
            explode(days).alias("observed_day"),
            lit(list(FEATURES))[col("place")].alias("feature"),
            *("value", "n", "started_at", "ended_at"),
        )
    )


def station_sensor_bias(
    spark: SparkSession, source: SourceLike, *, max_distance_minutes: int = 30
) -> DataFrame:
    """Compute each sensor's mean bias (station minus kit) and RMS error against portable kits.

    Each field reading is matched to its station's nearest reading in time, breaking ties by earlier
    timestamp and then highest id. Wind speeds in unknown units are excluded. Reports the number of
    unmatched field readings.
    """
    keys = ["station_id", "observed_at"]
    readings, field_df = (
        read_table(
            spark,
            source,
            table,
            [*keys, extra_col, *KIT_FEATURES],
            HAS_STATION_AND_TIME,
        )
        for table, extra_col in (
            ("readings", "reading_id"),
            ("field_readings", "wind_unit"),
        )
    )
    unit = col("wind_unit")
    to_mps = when(
        units.is_known_unit(unit), units.factor_column(unit, lit(METERS_PER_SECOND))
    )
    field_df = multiply_columns(
        cast_to_doubles(field_df, KIT_FEATURES), ["avg_wind_speed"], to_mps
    )
    reading = struct(
        "observed_at", assemble_vector(KIT_FEATURES).alias("values")
    ).alias("reading")
    timeline = snapshot(
        get_latest_per_key(readings, keys, ["reading_id"])
        .select(*keys, reading)
        .unionByName(
            field_df.select(*keys, assemble_vector(KIT_FEATURES).alias("kit")), True
        )
        .withColumn("is_form", isnotnull("kit"))
    )

    tolerance = lit(timedelta(minutes=max_distance_minutes))
    gap_before = col("observed_at") - col("reading_before.observed_at")
    gap_after = col("reading_after.observed_at") - col("observed_at")
    nearest = when(
        gap_before <= least(gap_after, tolerance), col("reading_before.values")
    )
    nearest = nearest.when(gap_after <= tolerance, col("reading_after.values"))
    pairs = snapshot(
        with_nearest_values(
            timeline, ["reading"], ["station_id"], ["observed_at", "is_form"]
        )
        .filter("is_form")
        .select(
            "station_id",
            zip_with(nearest, "kit", lambda a, b: a - b).alias("differences"),
        )
    )
    report(forms_without_reading=pairs.filter("differences IS NULL").count())
    return (
        pairs.select(
            "station_id", posexplode("differences").alias("number", "difference")
        )
        .filter(all_finite(["difference"]))
        .groupBy("station_id", lit(list(KIT_FEATURES))[col("number")].alias("feature"))
        .agg(
            count("*").alias("n"),
            avg("difference").alias("bias"),
            expr("sqrt(avg(difference * difference)) AS rms"),
        )
    )
