"""SQL equivalents of the exact jobs in :mod:`skytypes.plans.weather_types`."""

from skytypes.plans.common_sql import (
    ALL_FINITE,
    CONVERT_TO_MPH,
    STANDARDIZED_READINGS,
    UNION_ALL,
    USABLE_READINGS,
    center_set,
    format_per_feature,
    assign_clusters,
    unpivot_features,
    nearest_center,
    std,
    z_score,
)

_CENTER_ABS_DIFFS = f"[{format_per_feature('abs(z[{i} + 1] - center[{i} + 1])')}]"
_PARTIAL_Z = format_per_feature(
    f"CASE WHEN isfinite({{f}}) THEN {z_score('{f}', fitted_on=ALL_FINITE)} END"
)
_IMPUTED_FEATURES = format_per_feature(
    "CASE WHEN isfinite({f}) THEN {f} ELSE center[{i} + 1] * std{i} + mean{i} END"
)
_WITH_PREVIOUS_CLUSTER = f"""(
SELECT *,
    CASE WHEN observed_at - lag(observed_at) OVER series <= INTERVAL 60 MINUTES
        THEN lag(cluster_no) OVER series END AS from_cluster
FROM (
    SELECT DISTINCT ON (station_id, observed_at) station_id, observed_at, cluster_no, max_wind_speed
    FROM {assign_clusters()}
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
    ORDER BY reading_id DESC
)
WINDOW series AS (PARTITION BY station_id ORDER BY observed_at)
)"""
_LABELS_BY_CENTER_SET = UNION_ALL.join(
    f"SELECT '{name}' AS set_name, cluster_no, dist_sq FROM {assign_clusters(name)}"
    for name in ("coarse", "base", "fine", "dense")
)

NEAREST_DENSE_CENTER = (
    f"SELECT reading_id, cluster_no, dist_sq FROM {assign_clusters('dense')}"
)

FILLED_READINGS = f"""
WITH partial AS (
    SELECT *, (7 - list_count(z))::INT AS missing_count
    FROM (SELECT *, [{_PARTIAL_Z}] AS z FROM readings)
    WHERE missing_count BETWEEN 1 AND 6
), scaler AS (
    SELECT {format_per_feature("avg({f}) AS mean{i}, " + std("{f}") + " AS std{i}")}
    FROM {USABLE_READINGS}
    HAVING count(*) > 0
)
SELECT reading_id, missing_count, cluster_no, (SELECT [{_IMPUTED_FEATURES}] FROM scaler) AS filled
FROM {assign_clusters(rows="partial")}
JOIN {center_set("base")} USING (cluster_no)
WHERE EXISTS (SELECT 1 FROM scaler)
"""

CENTER_SET_SIZES_AND_COSTS = f"""
SELECT *, sum(cost) OVER (PARTITION BY set_name) AS set_cost
FROM (
    SELECT set_name, cluster_no, count(dist_sq) AS size, coalesce(sum(dist_sq), 0) AS cost
    FROM start_centers LEFT JOIN ({_LABELS_BY_CENTER_SET}) USING (set_name, cluster_no)
    GROUP BY ALL
)
"""

CENTER_SET_OVERLAP = f"""
SELECT *,
    n / (sum(n) OVER (PARTITION BY base_cluster) + sum(n) OVER (PARTITION BY fine_cluster) - n)
        AS overlap
FROM (
    SELECT base.cluster_no AS base_cluster, fine.cluster_no AS fine_cluster, count(*) AS n
    FROM (SELECT {nearest_center("base")} AS base, {nearest_center("fine")} AS fine FROM {STANDARDIZED_READINGS})
    GROUP BY ALL
)
"""

CLUSTER_PROFILES = f"""
WITH physical AS (SELECT * {CONVERT_TO_MPH} FROM {assign_clusters()})
SELECT cluster_no, feature, count(*) AS n, avg(value) AS mean, {std("value")} AS std,
    min(value) AS min_value, max(value) AS max_value
FROM ({unpivot_features("physical")})
GROUP BY ALL
"""

CLUSTER_EXEMPLARS = f"""
SELECT cluster_no,
    (row_number() OVER (PARTITION BY cluster_no ORDER BY dist_sq, reading_id))::INT AS place,
    reading_id, station_id, observed_at, dist_sq
FROM (SELECT DISTINCT * FROM {assign_clusters("fine")})
QUALIFY place <= 5
"""

CLUSTER_OUTLIERS = f"""
SELECT DISTINCT reading_id, station_id, cluster_no, distance,
    avg(distance) OVER members + 3 * stddev_samp(distance) OVER members AS threshold,
    [{format_per_feature("'{f}'")}][list_position({_CENTER_ABS_DIFFS}, list_max({_CENTER_ABS_DIFFS}))] AS main_feature
FROM (SELECT *, sqrt(dist_sq) AS distance FROM {assign_clusters()})
JOIN {center_set("base")} USING (cluster_no)
WINDOW members AS (PARTITION BY cluster_no)
QUALIFY distance > threshold AND distance > min(distance) OVER members
"""

DISTRICT_MONTH_SHARES = f"""
SELECT *, n / sum(n) OVER (PARTITION BY district, observed_month) AS share
FROM (
    SELECT district, date_trunc('month', observed_at)::DATE AS observed_month, cluster_no,
        count(*) AS n, count(DISTINCT station_id) AS station_count
    FROM {assign_clusters()} LEFT JOIN stations USING (station_id)
    WHERE observed_at IS NOT NULL
    GROUP BY ALL
)
"""

CLUSTER_EPISODES = f"""
SELECT station_id, min(observed_at) AS started_at, max(observed_at) AS ended_at, cluster_no,
    count(*) AS n, max(max_wind_speed) * 2.23694 AS peak_gust_mph
FROM (
    SELECT *, count(*) FILTER (from_cluster IS DISTINCT FROM cluster_no)
        OVER (PARTITION BY station_id ORDER BY observed_at) AS episode
    FROM {_WITH_PREVIOUS_CLUSTER}
)
GROUP BY station_id, episode, cluster_no
"""

CLUSTER_TRANSITIONS = f"""
SELECT from_cluster, cluster_no AS to_cluster, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY from_cluster) AS share
FROM {_WITH_PREVIOUS_CLUSTER}
WHERE from_cluster IS NOT NULL
GROUP BY from_cluster, cluster_no
"""
