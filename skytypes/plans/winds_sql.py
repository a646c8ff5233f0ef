"""SQL equivalents of the jobs in :mod:`skytypes.plans.winds`."""

from skytypes.plans.common_sql import CONVERT_TO_MPH, assign_clusters
from skytypes.plans.winds import COMPASS_POINTS

WIND_ROSES = f"""
SELECT cluster_no,
    CASE
        WHEN avg_wind_speed < 1 THEN 'calm'
        WHEN avg_wind_direction NOT BETWEEN 0 AND 360 THEN 'unknown'
        ELSE {COMPASS_POINTS}[1 + floor((avg_wind_direction + 11.25) % 360 / 22.5)::INT]
    END AS sector,
    count(*) AS n,
    avg(avg_wind_speed) AS mean_speed_mph,
    count(*) / sum(count(*)) OVER (PARTITION BY cluster_no) AS share
FROM (SELECT * {CONVERT_TO_MPH} FROM {assign_clusters()})
GROUP BY cluster_no, sector
"""

FIRE_WEATHER_SHARES = f"""
SELECT *, risky / n AS precision, risky / nullif(sum(risky) OVER (), 0) AS recall
FROM (
    SELECT cluster_no, count(*) AS n,
        count(*) FILTER (relative_humidity <= 15 AND (avg_wind_speed >= 25 OR max_wind_speed >= 35))
            AS risky
    FROM (SELECT * {CONVERT_TO_MPH} FROM {assign_clusters("fine")})
    GROUP BY cluster_no
)
"""
