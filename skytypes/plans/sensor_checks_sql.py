"""Reference SQL for the jobs in :mod:`skytypes.plans.sensor_checks`."""

from skytypes.plans.common_sql import (
    LATEST_REPORTS,
    UNION_ALL,
    format_per_feature,
    unpivot_features,
)
from skytypes.plans.sensor_checks import KIT_FEATURES, PLAUSIBLE_RANGES

IMPLAUSIBLE_VALUES = UNION_ALL.join(f"""
    SELECT DISTINCT reading_id, station_id, observed_at, '{quantity}' AS quantity,
        {quantity} AS value, least(greatest(value, {low}), {high}) AS bound
    FROM readings
    WHERE NOT isnan(value) AND value != bound
    """ for quantity, (low, high) in PLAUSIBLE_RANGES.items())

STUCK_SENSOR_DAYS = f"""
WITH kept AS (
    SELECT station_id, feature, observed_at, arg_max(value, reading_id) AS value
    FROM ({unpivot_features("readings")}) AS sensors
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND isfinite(sensors.value)
    GROUP BY ALL
), compared AS (
    SELECT *, value = lag(value) OVER series
        AND observed_at - lag(observed_at) OVER series <= INTERVAL 2 HOURS AS goes_on
    FROM kept
    WINDOW series AS (PARTITION BY station_id, feature ORDER BY observed_at)
), runs AS (
    SELECT station_id, feature, value, count(*) AS n,
        min(observed_at) AS started_at, max(observed_at) AS ended_at
    FROM (
        SELECT *, count_if(goes_on IS NOT TRUE)
            OVER (PARTITION BY station_id, feature ORDER BY observed_at) AS run
        FROM compared
    )
    GROUP BY station_id, feature, value, run
)
SELECT station_id,
    unnest(generate_series(started_at::DATE, ended_at::DATE, INTERVAL 1 DAY))::DATE AS observed_day,
    feature, value, n, started_at, ended_at
FROM runs
WHERE n >= 6
    AND ended_at - started_at >= INTERVAL 2 HOURS
    AND NOT (feature LIKE '%wind_speed' AND value = 0)
    AND NOT (feature = 'relative_humidity' AND value = 100)
"""

_DIFFERENCE = (
    "SELECT station_id, '{f}' AS feature, reading.{f} - {f}::DOUBLE AS d FROM pairs"
)

SENSOR_BIASES = f"""
WITH reports AS {LATEST_REPORTS}, pairs AS (
    SELECT * REPLACE (
        avg_wind_speed::DOUBLE * CASE lower(wind_unit)
            WHEN 'miles per hour' THEN 0.44704::DOUBLE WHEN 'meters per second' THEN 1 END
        AS avg_wind_speed
    ), (
        SELECT r FROM reports r
        WHERE r.station_id = f.station_id
            AND abs(epoch_us(r.observed_at) - epoch_us(f.observed_at)) <= 30 * 60e6
        ORDER BY abs(epoch_us(r.observed_at) - epoch_us(f.observed_at)), r.observed_at
        LIMIT 1
    ) AS reading
    FROM field_readings f
)
SELECT station_id, feature, count(*) AS n, avg(d) AS bias, sqrt(avg(d * d)) AS rms
FROM ({format_per_feature(_DIFFERENCE, UNION_ALL, KIT_FEATURES)})
WHERE isfinite(d)
GROUP BY ALL
"""
