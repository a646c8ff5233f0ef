"""Reference SQL for the final output of :mod:`skytypes.streaming.alerts`."""

from skytypes.plans.common_sql import assign_clusters

CLUSTER_CHANGES = f"""
WITH accepted AS (
    SELECT reading_id, station_id, observed_at, cluster_no
    FROM {assign_clusters()}
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY station_id ORDER BY received_at, reading_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY coalesce(observed_at > max(observed_at) OVER earlier, true)
)
SELECT reading_id, station_id, observed_at,
    lag(cluster_no) OVER (PARTITION BY station_id ORDER BY observed_at) AS from_cluster,
    cluster_no AS to_cluster
FROM accepted
QUALIFY from_cluster != to_cluster
"""
