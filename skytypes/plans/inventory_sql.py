"""Reference SQL for the jobs in :mod:`skytypes.plans.inventory` with exact results."""

import itertools

from skytypes.plans.common_sql import (
    ALL_PRESENT,
    FEATURE_COLUMNS,
    ORDER_BY_TIME,
    UNION_ALL,
    USABLE_READINGS,
    format_per_feature,
)
from skytypes.schema import FEATURES

NUMBERED_READINGS = f"""
SELECT reading_id, station_id, observed_at, row_number() OVER ({ORDER_BY_TIME}) AS row_number
FROM readings
"""

EVERY_TENTH_READING = f"""
SELECT station_id, row_number() OVER (PARTITION BY station_id {ORDER_BY_TIME}) AS row_number,
    reading_id, observed_at, {FEATURE_COLUMNS}
FROM readings
WHERE station_id IS NOT NULL
QUALIFY row_number % 10 = 0
"""

STATION_COUNTS_AND_FIRST_ROWS = f"""
SELECT station_id,
    count(reading_id) AS row_count,
    count(reading_id) FILTER ({ALL_PRESENT}) AS kept_count,
    first(reading_id {ORDER_BY_TIME}) AS first_reading_id,
    first(observed_at {ORDER_BY_TIME}) AS first_observed_at
FROM stations LEFT JOIN readings USING (station_id)
GROUP BY station_id
"""

MISSING_VALUE_PATTERNS = f"""
SELECT station_id,
    concat_ws(',', {format_per_feature("CASE WHEN {f} IS NULL OR isnan({f}) THEN '{f}' END")}) AS pattern,
    count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share
FROM readings
GROUP BY station_id, pattern
"""

FEATURE_CORRELATIONS = UNION_ALL.join(f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM {USABLE_READINGS}
    """ for a, b in itertools.combinations(FEATURES, 2))
