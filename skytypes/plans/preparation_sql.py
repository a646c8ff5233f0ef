"""Reference SQL for the jobs in :mod:`skytypes.plans.preparation`."""

from skytypes.plans.common_sql import (
    ALL_FINITE,
    ALL_PRESENT,
    FEATURE_COLUMNS,
    CONVERT_TO_MPH,
    USABLE_READINGS_IN_MPH,
    format_per_feature,
    plain_decimal,
)

_TYPED_FORMS = f"""(
SELECT * REPLACE ({format_per_feature("{f}::DOUBLE AS {f}")})
FROM (SELECT * REPLACE ({plain_decimal("max_wind_speed")} AS max_wind_speed) FROM field_readings)
)"""

COMPLETE_FORMS = """
SELECT * FROM field_readings
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(air_pressure) AND NOT isnan(air_temp)
"""

READINGS_IN_MPH = f"SELECT * {CONVERT_TO_MPH} FROM readings"

FIELD_WIND_IN_MPS = f"""
SELECT field_id, wind_unit,
    (CASE WHEN lower(wind_unit) = 'miles per hour' THEN 0.44704 ELSE 1 END)::DOUBLE AS factor,
    avg_wind_speed * factor AS avg_wind_speed,
    max_wind_speed * factor AS max_wind_speed
FROM {_TYPED_FORMS}
"""

FIELD_VECTORS = f"SELECT field_id, [{FEATURE_COLUMNS}] AS features FROM {_TYPED_FORMS} WHERE {ALL_FINITE}"

COMBINED_VECTORS = f"""
SELECT 'station' AS source, reading_id AS source_id, station_id, observed_at,
    [{FEATURE_COLUMNS}] AS features
FROM {USABLE_READINGS_IN_MPH}
UNION ALL
SELECT 'field', field_id, station_id, observed_at, [{FEATURE_COLUMNS}]
FROM (
    SELECT * {CONVERT_TO_MPH} FROM {_TYPED_FORMS} WHERE lower(wind_unit) = 'meters per second'
    UNION ALL
    SELECT * FROM {_TYPED_FORMS} WHERE lower(wind_unit) = 'miles per hour'
)
WHERE {ALL_FINITE}
"""

PREPARED_READINGS = f"""
SELECT reading_id, station_id, observed_at, {FEATURE_COLUMNS},
    date_trunc('month', observed_at)::DATE AS observed_month
FROM ({READINGS_IN_MPH})
WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND {ALL_PRESENT}
"""
