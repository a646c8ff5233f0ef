"""Reference SQL for the job in :mod:`skytypes.plans.profiles` with exact results."""

from skytypes.plans.common_sql import z_score

PROFILE_VECTORS = f"""
SELECT profile_id, list(z ORDER BY height) AS features
FROM (
    SELECT profile_id, height, {z_score("speed", "OVER (PARTITION BY height)")} AS z
    FROM (
        SELECT profile_id, unnest(speeds) AS speed, generate_subscripts(speeds, 1) AS height
        FROM wind_profiles
        WHERE len(speeds) = 32 AND len(list_filter(speeds, lambda x: isfinite(x))) = 32
    )
)
GROUP BY profile_id
"""
