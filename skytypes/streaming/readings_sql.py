"""Reference SQL for the final output of the jobs in :mod:`skytypes.streaming.readings`."""

from skytypes.plans.common_sql import (
    ALL_PRESENT,
    USABLE_READINGS_IN_MPH,
    unpivot_features,
    std,
)
from skytypes.plans.preparation_sql import PREPARED_READINGS

DISTINCT_PREPARED_READINGS = (
    f"SELECT DISTINCT * EXCLUDE observed_month FROM ({PREPARED_READINGS})"
)

KEPT_COUNTS = f"""
SELECT station_id, count(*) AS row_count, count(*) FILTER ({ALL_PRESENT}) AS kept_count,
    max(received_at) AS last_received_at
FROM readings
GROUP BY station_id
"""

STATION_SCALERS = f"""
SELECT station_id, feature, count(*) AS n, avg(value) AS mean, {std("value")} AS std
FROM ({unpivot_features(USABLE_READINGS_IN_MPH)})
WHERE station_id IS NOT NULL
GROUP BY ALL
"""
