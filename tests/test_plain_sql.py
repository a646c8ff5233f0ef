"""Compare every SQL-expressible job with its reference query on sample, edge-case and empty tables."""

import pytest

from skytypes.plans import (
    inventory,
    inventory_sql,
    loading,
    loading_sql,
    preparation,
    preparation_sql,
    profiles,
    profiles_sql,
    repair,
    repair_sql,
    requests,
    requests_sql,
    scaling,
    scaling_sql,
    sensor_checks,
    sensor_checks_sql,
    weather_types,
    weather_types_sql,
    winds,
    winds_sql,
)
from skytypes.streaming import (
    alerts,
    alerts_sql,
    clusters,
    clusters_sql,
    readings,
    readings_sql,
)
from tests.comparing import assert_matches_sql

PLAIN_SQL = {
    inventory.archive_row_numbers: inventory_sql.NUMBERED_READINGS,
    inventory.every_tenth_reading: inventory_sql.EVERY_TENTH_READING,
    inventory.station_counts_and_first_rows: inventory_sql.STATION_COUNTS_AND_FIRST_ROWS,
    inventory.missing_value_patterns: inventory_sql.MISSING_VALUE_PATTERNS,
    inventory.feature_correlations: inventory_sql.FEATURE_CORRELATIONS,
    preparation.drop_incomplete_rows: preparation_sql.COMPLETE_FORMS,
    preparation.convert_wind_to_mph: preparation_sql.READINGS_IN_MPH,
    preparation.convert_field_wind_to_mps: preparation_sql.FIELD_WIND_IN_MPS,
    preparation.field_feature_vectors: preparation_sql.FIELD_VECTORS,
    preparation.combine_field_and_station_readings: preparation_sql.COMBINED_VECTORS,
    preparation.prepare_archive: preparation_sql.PREPARED_READINGS,
    loading.load_export_files: loading_sql.VALID_EXPORT_LINES,
    loading.upsert_prepared_readings: loading_sql.CURRENT_READINGS,
    scaling.feature_mean_std: scaling_sql.FEATURE_MEANS_AND_DEVIATIONS,
    scaling.standardize_archive: scaling_sql.ARCHIVE_VECTORS,
    scaling.standardize_per_station: scaling_sql.PER_STATION_VECTORS,
    scaling.standardize_trailing_day: scaling_sql.TRAILING_DAY_VECTORS,
    scaling.monthly_feature_drift: scaling_sql.MONTHLY_DRIFT,
    scaling.incremental_scaler_updates: scaling_sql.SCALER_VERSIONS,
    profiles.standardize_wind_profiles: profiles_sql.PROFILE_VECTORS,
    requests.requested_scalers: requests_sql.REQUESTED_SCALERS,
    weather_types.assign_nearest_center: weather_types_sql.NEAREST_DENSE_CENTER,
    weather_types.label_incomplete_readings: weather_types_sql.FILLED_READINGS,
    weather_types.center_set_sizes_and_costs: weather_types_sql.CENTER_SET_SIZES_AND_COSTS,
    weather_types.center_set_overlap: weather_types_sql.CENTER_SET_OVERLAP,
    weather_types.cluster_profiles: weather_types_sql.CLUSTER_PROFILES,
    weather_types.cluster_exemplars: weather_types_sql.CLUSTER_EXEMPLARS,
    weather_types.cluster_outliers: weather_types_sql.CLUSTER_OUTLIERS,
    weather_types.cluster_shares_by_district_month: weather_types_sql.DISTRICT_MONTH_SHARES,
    weather_types.cluster_episodes: weather_types_sql.CLUSTER_EPISODES,
    weather_types.cluster_transitions: weather_types_sql.CLUSTER_TRANSITIONS,
    winds.cluster_wind_roses: winds_sql.WIND_ROSES,
    winds.fire_weather_by_cluster: winds_sql.FIRE_WEATHER_SHARES,
    sensor_checks.implausible_readings: sensor_checks_sql.IMPLAUSIBLE_VALUES,
    sensor_checks.stuck_sensor_days: sensor_checks_sql.STUCK_SENSOR_DAYS,
    sensor_checks.station_sensor_bias: sensor_checks_sql.SENSOR_BIASES,
    repair.fill_short_gaps: repair_sql.REPAIRED_READINGS,
    readings.stream_prepare_readings: readings_sql.DISTINCT_PREPARED_READINGS,
    readings.stream_kept_counts: readings_sql.KEPT_COUNTS,
    readings.stream_running_scaler: readings_sql.STATION_SCALERS,
    clusters.stream_assign_clusters: clusters_sql.LABELLED_READINGS,
    clusters.stream_cluster_totals: clusters_sql.CLUSTER_TOTALS,
    clusters.stream_hourly_cluster_counts: clusters_sql.HOURLY_CLUSTER_COUNTS,
    clusters.stream_latest_station_cluster: clusters_sql.LATEST_STATION_CLUSTERS,
    alerts.stream_cluster_change_alerts: alerts_sql.CLUSTER_CHANGES,
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", PLAIN_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), data_dir, PLAIN_SQL[job])
