"""Registry of jobs by name, for the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from skytypes.plans import (
    aggregated,
    drift,
    dry_winds,
    inventory,
    loading,
    models,
    preparation,
    profiles,
    refitting,
    repair,
    requests,
    scaling,
    sensor_checks,
    station,
    training,
    weather_types,
    winds,
)
from skytypes.streaming import alerts, clusters, readings

Job = Callable[..., DataFrame]

TOPICS: dict[str, list[Job]] = {
    "One station": [
        station.station_scan,
        station.scan_column_expressions,
        station.station_standardized_vectors,
        station.station_weather_clusters,
        station.station_clusters_from_start,
        requests.requested_scalers,
        requests.requested_cluster_runs,
    ],
    "Loading and cleaning": [
        loading.load_export_files,
        loading.upsert_prepared_readings,
        preparation.drop_incomplete_rows,
        preparation.convert_wind_to_mph,
        preparation.convert_field_wind_to_mps,
        preparation.field_feature_vectors,
        preparation.combine_field_and_station_readings,
        preparation.prepare_archive,
        repair.fill_short_gaps,
    ],
    "Knowing the archive": [
        inventory.archive_row_numbers,
        inventory.every_tenth_reading,
        inventory.station_counts_and_first_rows,
        inventory.missing_value_patterns,
        inventory.approx_feature_quantiles,
        inventory.feature_correlations,
        inventory.feature_principal_components,
        sensor_checks.implausible_readings,
        sensor_checks.stuck_sensor_days,
        sensor_checks.station_sensor_bias,
    ],
    "Scaling": [
        scaling.feature_mean_std,
        scaling.standardize_archive,
        scaling.standardize_per_station,
        scaling.standardize_trailing_day,
        scaling.monthly_feature_drift,
        scaling.incremental_scaler_updates,
        profiles.standardize_wind_profiles,
    ],
    "Fitting": [
        models.network_weather_clusters,
        models.score_with_saved_model,
        training.kmeans_random_start,
        training.kmeans_parallel_start,
        training.kmeans_best_of_runs,
        training.kmeans_cluster_stability,
        training.kmeans_elbow_curve,
        training.kmeans_on_sample,
        training.kmeans_weighted_summary,
        refitting.kmeans_to_convergence,
        refitting.kmeans_cost_by_round,
        refitting.kmeans_holdout_cost,
        refitting.quarterly_warm_start,
        refitting.per_station_kmeans,
        drift.refit_on_drift,
        aggregated.hourly_wind_vector_clusters,
        aggregated.station_climate_groups,
        profiles.wind_profile_clusters,
    ],
    "Describing weather types": [
        weather_types.assign_nearest_center,
        weather_types.label_incomplete_readings,
        weather_types.center_set_sizes_and_costs,
        weather_types.center_set_overlap,
        weather_types.cluster_profiles,
        weather_types.cluster_exemplars,
        weather_types.cluster_outliers,
        weather_types.cluster_silhouette,
        weather_types.approx_cluster_radii,
        weather_types.cluster_shares_by_district_month,
        weather_types.cluster_episodes,
        weather_types.cluster_transitions,
        winds.cluster_wind_roses,
        winds.fire_weather_by_cluster,
        dry_winds.station_dry_wind_days,
    ],
    "Streams": [
        readings.stream_prepare_readings,
        readings.stream_kept_counts,
        readings.stream_running_scaler,
        clusters.stream_assign_clusters,
        clusters.stream_cluster_totals,
        clusters.stream_hourly_cluster_counts,
        clusters.stream_latest_station_cluster,
        clusters.stream_kmeans_updates,
        alerts.stream_cluster_change_alerts,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
