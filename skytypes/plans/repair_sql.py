"""Reference SQL for the job in :mod:`skytypes.plans.repair`."""

from skytypes.plans.common_sql import (
    LATEST_REPORTS,
    format_per_feature,
    unpivot_features,
)

REPAIRED_READINGS = f"""
WITH cells AS (
    SELECT station_id, observed_at, reading_id, feature,
        CASE WHEN isfinite(value) THEN value END AS x
    FROM ({unpivot_features(LATEST_REPORTS)})
), known AS (
    SELECT * FROM cells WHERE x IS NOT NULL
), lines AS (
    SELECT c.*, feature LIKE '%direction' AS is_angle, ((b.x - a.x) % 360 + 360) % 360 AS turn,
        epoch_us(b.observed_at) - epoch_us(a.observed_at) AS span,
        a.x + (epoch_us(c.observed_at) - epoch_us(a.observed_at)) / span
            * if(is_angle, if(turn > 180, turn - 360, turn), b.x - a.x) AS y
    FROM cells c
    ASOF LEFT JOIN (SELECT station_id AS s, feature AS f, observed_at, x FROM known) a
        ON c.station_id = a.s AND c.feature = a.f AND c.observed_at > a.observed_at
    ASOF LEFT JOIN (SELECT station_id AS s, feature AS f, observed_at, x FROM known) b
        ON c.station_id = b.s AND c.feature = b.f AND c.observed_at < b.observed_at
), filled AS (
    SELECT *, (y % 360 + 360) % 360 AS angle, coalesce(x, CASE
        WHEN span > 120 * 60e6 THEN NULL WHEN NOT is_angle THEN y
        WHEN angle >= 360 - 1e-6 THEN 0 ELSE angle END) AS repaired
    FROM lines
)
SELECT station_id, observed_at, reading_id, {format_per_feature("max(repaired) FILTER (feature = '{f}') AS {f}")},
    (count(repaired) - count(x))::INT AS filled_count
FROM filled
GROUP BY ALL
"""
