"""Reference SQL for the deterministic jobs in :mod:`skytypes.plans.station`."""

from skytypes.plans.common_sql import (
    ALL_FINITE,
    FEATURE_COLUMNS,
    CONVERT_TO_MPH,
    ORDER_BY_TIME,
    z_vector,
)

NUMBERED_STATION_ROWS = f"""
SELECT {FEATURE_COLUMNS}, row_number() OVER ({ORDER_BY_TIME}) AS row_number
FROM readings
WHERE station_id = 92
"""

DERIVED_STATION_COLUMNS = """
SELECT reading_id,
    air_temp * 1.8 + 32 AS temp_f,
    max_wind_speed / nullif(avg_wind_speed, 0) AS gust_factor,
    hour(observed_at)::INT AS hour_of_day
FROM readings
WHERE station_id = 92
"""

STATION_VECTORS = f"""
SELECT row_number, {z_vector()} AS features
FROM (SELECT * {CONVERT_TO_MPH} FROM ({NUMBERED_STATION_ROWS}) WHERE {ALL_FINITE})
"""
