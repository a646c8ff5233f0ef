"""Seeded clustering jobs must report accurate sizes and costs and find low-cost centers."""

import numpy as np
import pytest
from skytypes.plans import aggregated, models, profiles, refitting, training
from skytypes.storage.journal import Journal
from tests import awkward
from tests.brute_force import (
    assert_good_centers,
    assert_sizes_and_costs,
    assign_clusters,
    read_center_set,
    close,
    lloyd,
    best_kmeans_cost,
    sizes_and_costs,
    standardize,
    values,
)
from tests.comparing import run_sql
from tests.stopping import stop_at_commit


def assert_good_cluster_table(rows, points, num_clusters, slack):
    assert_sizes_and_costs(rows, points)
    assert {row.points for row in rows} == {len(points)}
    assert_good_centers([row.center for row in rows], points, num_clusters, slack)


def test_network_model_and_labels_match_after_restart(spark, data_dir, tmp_path):
    with stop_at_commit(1):
        models.network_weather_clusters(spark, data_dir, output=str(tmp_path))
    with pytest.raises(FileNotFoundError):
        models.load_model(spark, str(tmp_path))
    rows = models.network_weather_clusters(
        spark, data_dir, output=str(tmp_path)
    ).collect()

    assert_good_cluster_table(rows, standardize(values(data_dir)), 12, slack=1.15)
    label_counts_df = (
        Journal(spark, str(tmp_path)).read("labels").groupBy("cluster_no").count()
    )
    assert dict(label_counts_df.collect()) == {row.cluster_no: row.size for row in rows}
    model = models.load_model(spark, str(tmp_path))
    assert model.centers.tolist() == [row.center for row in rows]
    assert model.conversion.factor == 2.23694


def test_random_init_samples_input_points_and_determines_final_centers(spark, data_dir):
    rows = training.kmeans_random_start(spark, data_dir).collect()
    points = standardize(values(data_dir))
    initial_centers = np.array([row.start_center for row in rows])
    assert len(np.unique(initial_centers, axis=0)) == 8
    close(assign_clusters(initial_centers, points)[1], 0)
    close([row.center for row in rows], lloyd(points, initial_centers)[-1])
    assert_sizes_and_costs(rows, points)


def test_parallel_init_produces_reusable_low_cost_centers(spark, data_dir, tmp_path):
    rows = training.kmeans_parallel_start(
        spark, data_dir, output=str(tmp_path)
    ).collect()
    assert_good_cluster_table(rows, standardize(values(data_dir)), 64, slack=1.2)
    saved_centers = models.load_model(spark, str(tmp_path)).centers
    refit_rows = refitting.kmeans_cost_by_round(
        spark, data_dir, centers=saved_centers, iterations=1
    ).collect()
    close(refit_rows[0].cost, sum(row.cost for row in rows))


def test_best_of_runs(spark, data_dir):
    rows = training.kmeans_best_of_runs(spark, data_dir).collect()
    points = standardize(values(data_dir))
    assert [row.run_no for row in rows] == [0, 1, 2, 3, 4]
    assert [row for row in rows if row.is_best] == [min(rows, key=lambda row: row.cost)]
    assert len({row.cost for row in rows}) > 1
    for row in rows:
        close(row.cost, assign_clusters(points, row.centers)[1].sum())
        assert_good_centers(row.centers, points, 8, slack=1.15 if row.is_best else 1.4)


def test_stability_uses_max_jaccard_similarity_per_run(spark, data_dir):
    rows = sorted(training.kmeans_cluster_stability(spark, data_dir).collect())
    runs = sorted(
        training.kmeans_best_of_runs(spark, data_dir).collect(), key=lambda r: r.cost
    )
    points = standardize(values(data_dir))
    best_labels, *other_run_labels = (
        assign_clusters(points, run.centers)[0] for run in runs
    )
    assert [row.cluster_no for row in rows] == sorted(set(best_labels))
    for row in rows:
        mask = best_labels == row.cluster_no
        jaccard_scores = [
            max(
                (mask & (labels == j)).sum() / (mask | (labels == j)).sum()
                for j in set(labels)
            )
            for labels in other_run_labels
        ]
        close(row.center, runs[0].centers[row.cluster_no])
        close(row[2:], [mask.sum(), np.mean(jaccard_scores), min(jaccard_scores)])


def test_elbow_curve(spark, data_dir):
    rows = training.kmeans_elbow_curve(spark, data_dir).collect()
    points = standardize(values(data_dir))
    assert [row.k for row in rows] == list(range(1, 13))
    close(rows[0].centers, 0)
    for row in rows:
        sizes, costs = sizes_and_costs(points, row.centers)
        assert (row.sizes, row.points) == (sizes.tolist(), len(points))
        close(row.cost, costs.sum())
        assert_good_centers(row.centers, points, row.k, slack=1.2)


@pytest.mark.parametrize("rate, fitted_on_sample", [(0.1, True), (0.005, False)])
def test_sampled_fit_is_evaluated_on_full_dataset(
    spark, sample_dir, reported, rate, fitted_on_sample
):
    rows = training.kmeans_on_sample(spark, sample_dir, rate=rate).collect()
    points = standardize(values(sample_dir))
    assert_good_cluster_table(rows, points, 8, slack=1.3)
    assert reported()["fitted_on_sample"] == fitted_on_sample
    assert reported()["sample_points"] == pytest.approx(rate * len(points), abs=70)


def test_rare_outliers_get_separate_centers(spark, tmp_path, reported):
    outliers = [
        awkward.make_reading(
            9000 + i,
            92,
            None,
            np.where(np.arange(7) == i, -99999, awkward.TYPICAL_VALUES),
        )
        for i in range(3)
    ]
    data_dir = awkward.write_tables(
        tmp_path, readings=awkward.readings() * 20 + outliers
    )
    best_cost = best_kmeans_cost(standardize(values(data_dir)), 8)
    runs = training.kmeans_best_of_runs(spark, data_dir).collect()
    assert max(run.cost for run in runs) < 1.2 * best_cost
    sampled_fit = training.kmeans_on_sample(spark, data_dir).collect()
    assert (
        sum(row.cost for row in sampled_fit) < 1.2 * best_cost
        and reported()["fitted_on_sample"]
    )
    assert reported()["cost_ratio"] == pytest.approx(1, abs=0.15)


def test_weighted_summary_approximates_full_dataset_cost(
    spark, data_dir, reported, tmp_path
):
    rows = training.kmeans_weighted_summary(
        spark, data_dir, output=str(tmp_path)
    ).collect()
    points = standardize(values(data_dir))
    vectors = np.array([row.vector for row in rows])
    weights = [row.weight for row in rows]
    assert [row.vector_no for row in rows] == list(range(len(rows)))
    assert len(rows) <= 2000 and min(weights) > 0 and sum(weights) == len(points)
    for name in ("coarse", "base", "fine", "dense"):
        centers = read_center_set(data_dir, name)
        error = (
            assign_clusters(vectors, centers)[1]
            @ weights
            / assign_clusters(points, centers)[1].sum()
            - 1
        )
        assert abs(error) < 0.05
        close(reported()["cost_errors"][name], error)
    journal = Journal(spark, str(tmp_path))
    assert journal.read("summary").count() == len(rows)
    close(journal.latest().facts["scaler"]["means"], values(data_dir).mean(axis=0))


def test_wind_profile_clusters(spark, data_dir, reported):
    rows = profiles.wind_profile_clusters(spark, data_dir).collect()
    profile_rows = run_sql(data_dir, "SELECT speeds FROM wind_profiles").fetchall()
    speed_vectors = [speeds or [] for (speeds,) in profile_rows]
    points = np.array(
        [speeds for speeds in speed_vectors if len(speeds) == 32], dtype=float
    )
    points = points[np.isfinite(points).all(axis=1)]
    assert_good_cluster_table(rows, points, 50, slack=1.2)
    assert reported()["unusable_vectors"] == len(speed_vectors) - len(points)


def test_hourly_wind_vector_clusters(spark, data_dir):
    rows = aggregated.hourly_wind_vector_clusters(spark, data_dir).collect()
    hourly_sql = """
        SELECT avg(air_temp), avg(relative_humidity),
            avg(avg_wind_speed * sin(radians(avg_wind_direction))),
            avg(avg_wind_speed * cos(radians(avg_wind_direction)))
        FROM readings
        WHERE isfinite(air_temp + relative_humidity + avg_wind_speed + avg_wind_direction)
            AND station_id IS NOT NULL AND observed_at IS NOT NULL
        GROUP BY station_id, date_trunc('hour', observed_at)
    """
    assert_good_cluster_table(
        rows,
        standardize(np.array(run_sql(data_dir, hourly_sql).fetchall())),
        8,
        slack=1.2,
    )


def test_station_climate_groups(spark, data_dir):
    rows = sorted(aggregated.station_climate_groups(spark, data_dir).collect())
    table = values(data_dir, columns=["station_id", *aggregated.CLIMATE_FEATURES])
    stations, counts = np.unique(table[:, 0], return_counts=True)
    climates = standardize(
        np.array([table[table[:, 0] == s, 1:].mean(axis=0) for s in stations])
    )
    assert [(row.station_id, row.n) for row in rows] == list(zip(stations, counts))
    close([row.climate for row in rows], climates)
    labels = np.array([row.cluster_no for row in rows])
    assert set(labels) == set(range(5))
    groups = [climates[labels == label] for label in range(5)]
    cost = sum(group.var(axis=0).sum() * len(group) for group in groups)
    assert cost < 1.2 * best_kmeans_cost(climates, 5)


@pytest.mark.parametrize(
    "job, rows",
    [
        (models.network_weather_clusters, 0),
        (training.kmeans_random_start, 0),
        (training.kmeans_parallel_start, 0),
        (training.kmeans_best_of_runs, 5),
        (training.kmeans_cluster_stability, 0),
        (training.kmeans_elbow_curve, 12),
        (training.kmeans_on_sample, 0),
        (training.kmeans_weighted_summary, 0),
        (profiles.wind_profile_clusters, 0),
        (aggregated.hourly_wind_vector_clusters, 0),
        (aggregated.station_climate_groups, 0),
    ],
)
def test_empty_input_produces_no_centers(spark, empty_dir, job, rows):
    assert job(spark, empty_dir).count() == rows
