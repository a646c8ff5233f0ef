"""Column names and schemas of the weather tables."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Measurement columns, in feature vector order.
FEATURES = (
    "air_pressure",
    "air_temp",
    "avg_wind_direction",
    "avg_wind_speed",
    "max_wind_direction",
    "max_wind_speed",
    "relative_humidity",
)
WIND_SPEEDS = ("avg_wind_speed", "max_wind_speed")
WIND_DIRECTIONS = ("avg_wind_direction", "max_wind_direction")
DEFAULT_STATION = 92

READING_KEYS = ("reading_id", "station_id", "observed_at")
# Rows that tie on these sort keys are duplicates.
TIME_ORDER = ("observed_at", "reading_id")
HAS_STATION_AND_TIME = "station_id IS NOT NULL AND observed_at IS NOT NULL"

# The array<double> feature vector column passed between operators.
VECTOR = "features"

_FEATURE_FIELDS = [StructField(name, DoubleType()) for name in FEATURES]

READINGS_SCHEMA = StructType(
    [
        StructField("reading_id", LongType()),
        StructField("station_id", LongType()),
        StructField("observed_at", TimestampNTZType()),
        *_FEATURE_FIELDS,
        StructField("received_at", TimestampNTZType()),
        StructField("status_note", StringType()),
    ]
)

EXPORT_RECORD_SCHEMA = StructType(
    [
        StructField("station_id", LongType(), nullable=False),
        StructField("observed_at", TimestampNTZType(), nullable=False),
        *_FEATURE_FIELDS,
    ]
)
