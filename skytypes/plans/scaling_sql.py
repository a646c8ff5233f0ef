"""Reference SQL for the jobs in :mod:`skytypes.plans.scaling`."""

from skytypes.plans.common_sql import (
    STANDARDIZED_READINGS,
    USABLE_READINGS,
    USABLE_READINGS_IN_MPH,
    unpivot_features,
    std,
    z_score,
    z_vector,
)

_IN_BASELINE_PERIOD = "observed_at < TIMESTAMP '2024-04-01'"

FEATURE_MEANS_AND_DEVIATIONS = f"""
SELECT feature, feature_no, count(*) AS n, avg(value) AS mean, {std("value")} AS std
FROM ({unpivot_features(USABLE_READINGS_IN_MPH)})
GROUP BY ALL
"""

ARCHIVE_VECTORS = f"SELECT reading_id, z AS features FROM {STANDARDIZED_READINGS}"

PER_STATION_VECTORS = f"""
SELECT station_id, reading_id, {z_vector("OVER (PARTITION BY station_id)")} AS features
FROM {USABLE_READINGS}
WHERE station_id IS NOT NULL
"""

TRAILING_DAY_VECTORS = f"""
SELECT reading_id, count(*) OVER history AS history_rows,
    CASE WHEN history_rows > 1 THEN {z_vector("OVER history")} END AS features
FROM (SELECT DISTINCT * FROM {USABLE_READINGS} WHERE station_id IS NOT NULL AND observed_at IS NOT NULL)
WINDOW history AS (
    PARTITION BY station_id ORDER BY observed_at
    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
"""

MONTHLY_DRIFT = f"""
SELECT date_trunc('month', observed_at)::DATE AS observed_month, feature, count(*) AS n,
    avg(z) AS z_mean, {std("z")} AS z_std, count(*) FILTER (abs(z) > 3) AS beyond_three
FROM (
    SELECT observed_at, feature, {z_score("value", "OVER (PARTITION BY feature)", _IN_BASELINE_PERIOD)} AS z
    FROM ({unpivot_features(USABLE_READINGS)})
)
WHERE NOT {_IN_BASELINE_PERIOD} AND EXISTS (SELECT 1 FROM {USABLE_READINGS} WHERE {_IN_BASELINE_PERIOD})
GROUP BY ALL
"""

SCALER_VERSIONS = f"""
SELECT received_month, feature, count(*) AS n, avg(value) AS mean, {std("value")} AS std
FROM (SELECT DISTINCT date_trunc('month', received_at)::DATE AS received_month FROM {USABLE_READINGS})
JOIN ({unpivot_features(USABLE_READINGS_IN_MPH)}) ON received_at < received_month + INTERVAL 1 MONTH
GROUP BY ALL
"""
