"""Reference SQL for the final output of the jobs in :mod:`skytypes.streaming.clusters`."""

from skytypes.plans.common_sql import center_set, assign_clusters

LABELLED_READINGS = f"""
SELECT reading_id, station_id, observed_at, cluster_no, dist_sq FROM {assign_clusters()}
"""

CLUSTER_TOTALS = f"""
SELECT cluster_no, count(dist_sq) AS size, coalesce(sum(dist_sq), 0) AS cost
FROM {center_set("base")} LEFT JOIN {assign_clusters()} USING (cluster_no)
GROUP BY cluster_no
"""

HOURLY_CLUSTER_COUNTS = f"""
SELECT district, date_trunc('hour', observed_at) AS hour_start, cluster_no,
    count(*) AS n, sum(dist_sq) AS cost
FROM {assign_clusters()} LEFT JOIN stations USING (station_id)
WHERE received_at <= observed_at + INTERVAL 24 HOURS
GROUP BY ALL
"""

LATEST_STATION_CLUSTERS = f"""
SELECT DISTINCT ON (station_id) station_id, observed_at, reading_id, cluster_no, dist_sq
FROM {assign_clusters()}
WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
ORDER BY observed_at DESC, reading_id DESC
"""
